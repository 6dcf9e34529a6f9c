"""Session helpers: where jobs may write, and the settings jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and cut lineage only there, so every executor
    sees the same files and a lost executor loses nothing. The setting must
    be present; a job never falls back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/courtside/{name}-{uuid.uuid4().hex[:12]}"


def tuned(spark: SparkSession) -> SparkSession:
    """Turn on the settings the jobs are written for.

    Adaptive execution with skew-join splitting, dynamic partition overwrite,
    and partition coalescing sized for page parsing: HTML compresses about
    tenfold in a shuffle while parsing it is CPU-bound, so the default 1 MB
    floor and 64 MB target would merge a stage's pages into a handful of
    tasks. A smaller floor and target keep the parse spread over the cores. For
    the same reason a small archive is split over all cores when it is read.
    """
    spark.conf.set("spark.sql.files.openCostInBytes", "256k")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark
