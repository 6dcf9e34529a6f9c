"""Ranks over a whole table without gathering it in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with its 0-based position in ``order`` as column ``name``.

    Rows are dealt into ranges and numbered within each; the driver sees one
    count per range. ``order`` must have no ties for reruns to agree. The
    result is checkpointed, so that later reads see the same ranges.
    """
    parts = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    numbered = parts.withColumn(name, F.row_number().over(Window.partitionBy("_part").orderBy(*order)).cast("long") - 1).checkpoint()
    counts = dict(numbered.groupBy("_part").count().collect())
    before = dict(zip(sorted(counts), accumulate((counts[k] for k in sorted(counts)), initial=0), strict=False))
    if not before:
        return numbered.drop("_part")
    starts = numbered.sparkSession.createDataFrame(list(before.items()), "_part int, _before long")
    return numbered.join(F.broadcast(starts), "_part").withColumn(name, F.col(name) + F.col("_before")).drop("_part", "_before")
