"""Declared schemas of the input and output tables."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_PAGES = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("page_date", T.DateType()),
    T.StructField("stat_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

TEAMS = T.StructType([
    T.StructField("team_id", T.LongType()),
    T.StructField("team_name", T.StringType()),
])

TEAM_ALIASES = T.StructType([
    T.StructField("alias_name", T.StringType()),
    T.StructField("canonical_team_id", T.LongType()),
])

ARENAS = T.StructType([
    T.StructField("arena_id", T.LongType()),
    T.StructField("arena_name", T.StringType()),
    T.StructField("team_id", T.LongType()),
])

# The keyed games table: team1 is the winner.
GAMES = T.StructType([
    T.StructField("game_id", T.StringType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("team1_id", T.LongType()),
    T.StructField("team1_rank", T.StringType()),
    T.StructField("team2_id", T.LongType()),
    T.StructField("team2_rank", T.StringType()),
    T.StructField("winner_id", T.LongType()),
    T.StructField("winner_score", T.IntegerType()),
    T.StructField("loser_id", T.LongType()),
    T.StructField("loser_score", T.IntegerType()),
    T.StructField("predicted_score", T.StringType()),
    T.StructField("game_total", T.IntegerType()),
    T.StructField("actual_score", T.StringType()),
    T.StructField("win_probability", T.StringType()),
    T.StructField("predicted_possessions", T.IntegerType()),
    T.StructField("actual_possessions", T.IntegerType()),
    T.StructField("ot", T.BooleanType()),
    T.StructField("ot_count", T.IntegerType()),
    T.StructField("arena_id", T.LongType()),
    T.StructField("home_team_id", T.LongType()),
    T.StructField("is_neutral_site", T.BooleanType()),
    T.StructField("location_text", T.StringType()),
    T.StructField("predicted_winner", T.LongType()),
    T.StructField("predicted_loser", T.LongType()),
    T.StructField("favorite_spread", T.DoubleType()),
    T.StructField("underdog_spread", T.DoubleType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("h1_t1_score", T.IntegerType()),
    T.StructField("h2_t1_score", T.IntegerType()),
    T.StructField("ot_t1_score", T.IntegerType()),
    T.StructField("h1_t2_score", T.IntegerType()),
    T.StructField("h2_t2_score", T.IntegerType()),
    T.StructField("ot_t2_score", T.IntegerType()),
])

RESULT_COLUMNS = [f.name for f in GAMES.fields][:27]
PERIOD_COLUMNS = ["h1_t1_score", "h2_t1_score", "ot_t1_score",
                  "h1_t2_score", "h2_t2_score", "ot_t2_score"]

DAY_SCHEDULE = T.StructType([
    T.StructField("game_date", T.DateType()),
    T.StructField("team1_id", T.LongType()),
    T.StructField("team2_id", T.LongType()),
    T.StructField("predicted_winner", T.LongType()),
    T.StructField("predicted_loser", T.LongType()),
    T.StructField("predicted_score", T.StringType()),
    T.StructField("predicted_possessions", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("home_team_id", T.LongType()),
])

TEAM_DAILY_STATS = T.StructType([
    T.StructField("team_id", T.LongType()),
    T.StructField("stat_name", T.StringType()),
    T.StructField("stat_value", T.DoubleType()),
    T.StructField("stat_date", T.DateType()),
    T.StructField("season_year", T.IntegerType()),
    T.StructField("source", T.StringType()),
])

REJECTS = T.StructType([
    T.StructField("pipeline", T.StringType()),
    T.StructField("page_date", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("detail", T.StringType()),
])

# How many box rows of a day's slates a load found, matched to stored games and skipped.
BOX_COUNTS = T.StructType([
    T.StructField("game_date", T.DateType()),
    T.StructField("box_rows", T.LongType()),
    T.StructField("matched", T.LongType()),
    T.StructField("skipped", T.LongType()),
])
