"""Cases that once gave wrong rows: unlinked opponents, empty loads, equal column names, wide integers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from courtside.functions.fields import clean_team_name, to_int


def test_columns_of_two_tables_are_told_apart(spark):
    a, b = spark.createDataFrame([(1, "Alder (7)")], "k int, name string"), spark.createDataFrame([(1, "Birch (2)")], "k int, name string")
    row = a.join(b, a["k"] == b["k"]).select(clean_team_name(a["name"]).alias("x"), clean_team_name(b["name"]).alias("y")).first()
    assert tuple(row) == ("Alder", "Birch")


def test_integers_up_to_the_type_limit(spark):
    rows = spark.createDataFrame([("2147483647",), ("2147483648",), ("1d",)], "t string").select(to_int(F.col("t"))).collect()
    assert [r[0] for r in rows] == [2147483647, None, None]
