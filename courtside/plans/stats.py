"""Team statistics: ranking pages to the daily (team, stat, date) series.

One scan covers every stat and date. Each page's first table is read by
position: ``Team`` is found by its header name, the value is the third column
whatever its header says (it names the season). One broadcast join resolves
the names, and one aggregation keeps a single row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions import html as H
from courtside.functions.fields import season_start, stat_value, to_int
from courtside.operators.current import current_pages
from courtside.operators.joins import small
from courtside.operators.resolve import resolve, team_lookup
from courtside.sources.tables import Inputs

# The ten ranking pages read every day: five team stats, then the same five
# for opponents.
TEAM_STATS = ["three-point-pct", "two-point-pct", "free-throw-pct",
              "free-throws-made-per-game", "three-point-rate"]
STATS = TEAM_STATS + [f"opponent-{s}" for s in TEAM_STATS]
SOURCE = "TR"
# Where the stat pages lie; the stat's name, its date and its league follow.
STAT_ADDRESS = "https://statboard.example/stat/"


def stat_pages(pages: DataFrame) -> DataFrame:
    """Current stat pages with ``header`` (th texts) and ``lines`` (td-cell arrays)."""
    cur = current_pages(pages, "stat")
    table = H.first_table(H.strip_noise(F.col("html")))
    df = cur.withColumn("__rows", H.rows(table)).withColumn("has_table", table.isNotNull())
    df = df.withColumn("header", F.transform(H.th_cells(F.get(F.col("__rows"), 0)), lambda c: H.text(c, "")))
    df = df.withColumn("lines", F.filter(F.transform("__rows", H.td_cells), lambda c: F.size(c) > 0))
    df = df.withColumn("team_idx", F.array_position(F.col("header"), "Team"))
    return df.drop("__rows", "html")


def _plain(cell: Column) -> Column:
    """Whether a cell is mere text, as most are: it needs no parsing then."""
    return ~cell.contains("<") & ~cell.contains("&")


def stat_rows(pages: DataFrame) -> DataFrame:
    """Team and raw value text of every data row of every current stat page."""
    # Pages without a Team column are left out by exploding ``when``: a filter would be moved
    # below the parse and do it again.
    x = stat_pages(pages).select("url", "page_date", "stat_name", "fetched_at", "team_idx",
                                 F.posexplode(F.when(F.col("team_idx") > 0, F.col("lines"))).alias("__i", "__c"))
    team, value, rank = F.get(F.col("__c"), (F.col("team_idx") - 1).cast("int")), F.get(F.col("__c"), 2), F.get(F.col("__c"), 0)
    return x.select(
        "url",
        (F.col("__i") + 1).cast("int").alias("row_pos"),
        F.when(_plain(team), H.ustrip(team)).otherwise(H.ustrip(H.raw_text(team))).alias("team"),
        F.when(_plain(value), H.ustrip(value)).otherwise(H.text(value, "")).alias("value"),
        F.col("page_date").alias("stat_date"),
        "stat_name",
        F.when(rank.rlike("^[0-9]{1,9}$"), rank.try_cast("int")).otherwise(to_int(H.text(rank, ""))).alias("rank"),
        "fetched_at",
    )


def resolved_stat_rows(inp: Inputs, rows: DataFrame | None = None) -> DataFrame:
    """Stat rows with ``team_id`` (team names win over aliases; trimmed exact match)."""
    lookup = small(team_lookup(inp.teams, inp.aliases, alias_wins=False))
    return resolve(stat_rows(inp.pages) if rows is None else rows, lookup, "team", "team_id")


def build_team_stats(inp: Inputs, resolved: DataFrame | None = None) -> DataFrame:
    """The daily team statistics, one row per (team, stat, date).

    When rows share a key, the page fetched last wins, then the lowest rank.
    NULL values are kept: a team without a figure that day is a fact too.
    """
    r = resolved_stat_rows(inp) if resolved is None else resolved
    r = r.where(F.col("team_id").isNotNull() & F.col("stat_date").isNotNull() & F.col("stat_name").isNotNull())
    order = F.struct(
        F.col("fetched_at"),
        (F.lit(0) - F.coalesce(F.col("rank"), F.lit(2**31 - 1))).alias("neg_rank"),
        (F.lit(0) - F.col("row_pos")).alias("neg_pos"),
        F.col("url"),
        stat_value(F.col("value")).alias("stat_value"),
    )
    key = ["team_id", "stat_name", "stat_date"]
    # Few rows share a key, so they are dealt out first: else each is sorted once before the shuffle and again after it.
    out = r.repartition(*key).groupBy(*key).agg(F.max(order).alias("w"))
    return out.select(
        "team_id", "stat_name", F.col("w.stat_value").alias("stat_value"), "stat_date",
        season_start(F.col("stat_date")).cast("int").alias("season_year"),
        F.lit(SOURCE).alias("source"),
    )


def stat_rejects(inp: Inputs, resolved: DataFrame | None = None) -> DataFrame:
    """Stat rows whose team name resolves to no team, and pages without a table."""
    r = resolved_stat_rows(inp) if resolved is None else resolved
    names = r.where(F.col("team_id").isNull()).select(
        F.lit("stats").alias("pipeline"), F.col("stat_date").alias("page_date"), "url", "row_pos",
        F.lit("unresolved_team").alias("reject_reason"), F.col("team").alias("detail"))
    dated = r.where(F.col("team_id").isNotNull() & F.col("stat_date").isNull()).select(
        F.lit("stats").alias("pipeline"), F.col("stat_date").alias("page_date"), "url", "row_pos",
        F.lit("no_page_date").alias("reject_reason"), F.col("team").alias("detail"))
    pages = stat_pages(inp.pages).where(~F.col("has_table") | (F.col("team_idx") == 0)).select(
        F.lit("stats").alias("pipeline"), "page_date", "url", F.lit(None).cast("int").alias("row_pos"),
        F.lit("no_table").alias("reject_reason"), F.lit(None).cast("string").alias("detail"))
    return names.unionByName(dated).unionByName(pages)
