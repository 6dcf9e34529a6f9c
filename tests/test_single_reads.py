"""Jobs over many pages read and move their rows no more often than they need to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from courtside import schemas
from courtside.plans import reports
from courtside.plans.models import total_points_model


def test_total_points_model_reads_every_stat_once(spark):
    """Made-up games of two seasons, with a value of every statistic before each."""
    first, seen = dt.date(2023, 1, 1), spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(value):
        seen.add(1)
        return value

    games = spark.createDataFrame(
        [(str(i), first + dt.timedelta(10 * i), 1, 2, 2023 + i // 36, 120 + i * 7 % 31, 60 + i % 9) for i in range(72)],
        "game_id string, game_date date, winner_id long, loser_id long, season int, game_total int, predicted_possessions int")
    values = spark.createDataFrame(
        [(team, name, first + dt.timedelta(10 * i - 1), float((i * (3 + at) + team) % 17)) for i in range(72) for team in (1, 2) for at, name in enumerate(reports.WIDE_NAMES)],
        schemas.T.StructType([schemas.T.StructField("team_id", schemas.T.LongType()), schemas.T.StructField("stat_name", schemas.T.StringType()),
                              schemas.T.StructField("stat_date", schemas.T.DateType()), schemas.T.StructField("stat_value", schemas.T.DoubleType())]))
    scores = total_points_model(games, values.withColumn("stat_value", counted("stat_value"))).collect()
    assert sorted((r.season, r.split, r.games) for r in scores) == [(2023, "train", 36), (2024, "holdout", 36)]
    assert seen.value == 72 * 2 * len(reports.WIDE_NAMES)
