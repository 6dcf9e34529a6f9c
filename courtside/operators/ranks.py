"""Ranks within large groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """``rows`` with ``name`` (int): one more than the rows of the same ``group`` with a higher ``value``.

    Rows are dealt into ranges of their group and value and ranked within each;
    each range then adds the rows of its group in the ranges before it. Equal
    values always share a range.
    """
    dealt = rows.repartitionByRange(F.col(group), F.col(value).desc()).withColumn("__range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(group, "__range").agg(F.count("*").alias("__held")).select(group, "__range", F.coalesce(F.sum("__held").over(before), F.lit(0)).alias("__before"))
    own = F.rank().over(Window.partitionBy(group, "__range").orderBy(F.col(value).desc()))
    return dealt.withColumn("__own", own).join(counts, [group, "__range"]).withColumn(name, (F.col("__own") + F.col("__before")).cast("int")).drop("__range", "__own", "__before")
