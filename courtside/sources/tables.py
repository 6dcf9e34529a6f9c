"""Scans of the landed page archive and the dimension tables.

Each reader declares its schema, so a file with a drifting type fails loudly
instead of changing a column's meaning, and Catalyst can push filters on
``kind`` and ``page_date`` straight into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import schemas
from courtside.session import tuned


def _path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_pages(spark: SparkSession, base: str) -> DataFrame:
    """The raw page archive: one row per fetch, as the crawler landed it.

    Applies the session settings the page jobs are sized for (see
    :func:`courtside.session.tuned`). Each row also tells where it is stored
    (``stored_file``, ``stored_row``), so that the newest fetches can be picked
    without moving their HTML.
    """
    tuned(spark)
    return stored_pages(spark, _path(base, "raw_pages"))


def stored_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages in the Parquet files of ``path``, a folder or glob, with the place where each is stored."""
    rows = spark.read.schema(schemas.RAW_PAGES).parquet(path)
    return rows.select("*", F.col("_metadata.file_path").alias("stored_file"), F.col("_metadata.row_index").alias("stored_row"))


def read_teams(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(schemas.TEAMS).parquet(_path(base, "teams"))


def read_aliases(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(schemas.TEAM_ALIASES).parquet(_path(base, "team_aliases"))


def read_arenas(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(schemas.ARENAS).parquet(_path(base, "arenas"))


class Inputs:
    """The four input tables of one archive folder, read lazily.

    With ``first_day`` (and ``last_day``, else that day alone), only pages requested
    for those days are read; pages that asked for no date are then left out. The box
    scores of those days are found through the slates' links instead (see
    :func:`courtside.plans.loads.day_inputs`).
    """

    def __init__(self, spark: SparkSession, base: str, first_day: dt.date | None = None, last_day: dt.date | None = None):
        self.spark = spark
        self.base = base
        self.links: DataFrame | None = None  # box links of the slates, once read
        self.days = None if first_day is None else (first_day, last_day or first_day)
        self.pages = read_pages(spark, base)
        if self.days:
            self.pages = self.pages.where(F.col("page_date").between(*self.days))
        self.teams = read_teams(spark, base)
        self.aliases = read_aliases(spark, base)
        self.arenas = read_arenas(spark, base)


def read_html_files(spark: SparkSession, path: str, kind: str, address: str | None = None) -> DataFrame:
    """Pages saved as loose HTML files, as rows of the page archive.

    Each file under ``path`` (a folder or glob) is one fetch, read whole:
    ``fetched_at`` is the file's modification time and ``url`` the file's
    address, or ``address`` with ``{name}`` replaced by the file name without
    its extension when the files were named after what they hold. The
    requested date is read from a ``d=`` or ``date=`` parameter, or a
    ``YYYY-MM-DD`` in the name; the stat from a ``/stat/<name>`` address.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("html"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("modified"))
    name = F.regexp_extract(F.col("file"), r"([^/]+?)(?:\.[A-Za-z0-9]+)?$", 1)
    url = F.col("file") if address is None else F.replace(F.lit(address), F.lit("{name}"), name)
    day = F.coalesce(F.nullif(F.regexp_extract(url, r"[?&](?:d|date)=(\d{4}-\d{2}-\d{2})", 1), F.lit("")),
                     F.nullif(F.regexp_extract(name, r"(\d{4}-\d{2}-\d{2})", 1), F.lit("")))
    stat = F.nullif(F.regexp_extract(url, r"/stat/([^/?#]+)", 1), F.lit(""))
    return files.select(
        F.lit(kind).alias("kind"), url.alias("url"), F.try_to_date(day, "yyyy-MM-dd").alias("page_date"),
        stat.alias("stat_name"), F.col("modified").cast("timestamp_ntz").alias("fetched_at"), "html")
