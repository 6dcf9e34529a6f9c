"""Shared fixtures: one local Spark session and helpers to land made-up archives."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from courtside import schemas


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="courtside-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sample tables (sf0.001, sf0.01, sf0.1 and odd)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def archive(spark, tmp_path):
    """Writes a made-up archive folder and returns its path."""

    def land(pages, teams, aliases=(), arenas=()):
        base = str(tmp_path / "archive")
        spark.createDataFrame(list(pages), schemas.RAW_PAGES).write.parquet(f"{base}/raw_pages.parquet")
        spark.createDataFrame(list(teams), schemas.TEAMS).write.parquet(f"{base}/teams.parquet")
        spark.createDataFrame(list(aliases), schemas.TEAM_ALIASES).write.parquet(f"{base}/team_aliases.parquet")
        spark.createDataFrame(list(arenas), schemas.ARENAS).write.parquet(f"{base}/arenas.parquet")
        return base

    return land


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
