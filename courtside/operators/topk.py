"""Top-k per group, with ties at the cut kept, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-groups a group is split into for the first cut.
DEFAULT_BUCKETS = 64


def top_k_with_ties(df: DataFrame, group: list[str], order: Column, k: int,
                    bucket_on: list[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Rows whose ``rank()`` by ``order`` (descending) within ``group`` is at most ``k``.

    A first cut keeps the top ``k`` (with ties) inside each hash bucket of
    ``bucket_on``; every row of the true answer survives it, since a row
    beaten by ``k`` rows of its bucket is beaten by at least ``k`` rows of its
    group. The exact rank is then taken over the small survivor set. Adds
    ``rank`` (int).
    """
    keyed = df.withColumn("__v", order).withColumn(
        "__b", F.pmod(F.xxhash64(*[F.col(c) for c in bucket_on]), F.lit(buckets)))
    first = keyed.withColumn("__r", F.rank().over(
        Window.partitionBy(*group, "__b").orderBy(F.col("__v").desc()))).where(F.col("__r") <= k)
    final = first.withColumn("rank", F.rank().over(
        Window.partitionBy(*group).orderBy(F.col("__v").desc())).cast("int")).where(F.col("rank") <= k)
    return final.drop("__v", "__b", "__r")
