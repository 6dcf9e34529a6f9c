"""Results and schedule: slate games resolved to team and arena ids.

Both tables come from the same typed slate games. The name lookups and the
arena lookup are small dimensions, broadcast behind a size check, so the
resolution is a map-side join; the only shuffle after parsing is the
deduplication of a game key (date and unordered team pair).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.fields import clean_rank, clean_team_name, implied_spread, season_start
from courtside.operators.joins import small
from courtside.operators.resolve import arena_lookup, resolve, team_lookup
from courtside.plans.slate import slate_games
from courtside.sources.tables import Inputs

# ``games.season`` names the year a season ends: the start year plus this.
SEASON_OFFSET = 1
# Slate columns that neither results nor schedule hold.
NOT_STORED = ["game", "conference", "tournament", "mvp", "tip_time", "network", "team_link_tails", "predicted_mov", "thrill_score",
              "thrill_score_rank", "comeback", "comeback_rank", "excitement", "excitement_rank"]


def game_id(game_date, a, b):
    """``yyyyMMdd-<lower id>-<higher id>``: stable under page order and side order."""
    return F.concat(
        F.date_format(game_date, "yyyyMMdd"), F.lit("-"),
        F.least(a, b).cast("string"), F.lit("-"), F.greatest(a, b).cast("string"),
    )


def resolved_games(inp: Inputs, games: DataFrame | None = None) -> DataFrame:
    """Slate games with ``team1_id``/``team2_id`` (page order), arena and home team.

    Names are cleaned of seeds and trimmed, then resolved with aliases
    winning over team names. ``arena_id`` is the lowest id with the exact
    arena name; the arena's team is home only if it is playing.
    """
    g = slate_games(inp.pages) if games is None else games
    lookup = small(team_lookup(inp.teams, inp.aliases, alias_wins=True))
    arenas = small(arena_lookup(inp.arenas).select(
        F.col("arena_name").alias("__arena"), "arena_id", F.col("team_id").alias("arena_team_id")))
    g = g.withColumn("team1_clean", clean_team_name(F.col("team1"))) \
         .withColumn("team2_clean", clean_team_name(F.col("team2")))
    g = resolve(g, lookup, "team1_clean", "team1_id")
    g = resolve(g, lookup, "team2_clean", "team2_id")
    g = g.join(arenas, F.col("arena") == F.col("__arena"), "left").drop("__arena")
    home = F.when(
        F.col("arena_team_id").isNotNull()
        & ((F.col("arena_team_id") == F.col("team1_id")) | (F.col("arena_team_id") == F.col("team2_id"))),
        F.col("arena_team_id"),
    )
    return g.withColumn("home_team_id", home).withColumn("is_neutral_site", F.col("home_team_id").isNull())


def _last_row_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep the last page row per key (highest url, then row position)."""
    return (
        df.groupBy(*key)
        .agg(F.max(F.struct(F.col("url"), F.col("row_pos"), F.struct(*[c for c in df.columns if c not in key])
                            .alias("r"))).alias("w"))
        .select(*key, "w.r.*")
    )


def build_results(inp: Inputs, resolved: DataFrame | None = None, keep_source: bool = False) -> DataFrame:
    """Completed games as rows of the games table, winner first.

    One row per game id: both teams resolved and both scores read. With
    ``keep_source`` the row also keeps ``url``, ``league`` and ``row_pos`` of
    the slate row it came from.
    """
    g = resolved_games(inp) if resolved is None else resolved
    g = g.where(F.col("team1_id").isNotNull() & F.col("team2_id").isNotNull()
                & F.col("team1_score").isNotNull() & F.col("team2_score").isNotNull())
    t1_wins = F.col("team1_score") > F.col("team2_score")
    pw = clean_team_name(F.col("predicted_winner"))
    win_name = F.when(t1_wins, F.col("team1_clean")).otherwise(F.col("team2_clean"))
    lose_name = F.when(t1_wins, F.col("team2_clean")).otherwise(F.col("team1_clean"))
    winner_id = F.when(t1_wins, F.col("team1_id")).otherwise(F.col("team2_id"))
    loser_id = F.when(t1_wins, F.col("team2_id")).otherwise(F.col("team1_id"))
    spread = implied_spread(F.col("win_probability"), F.col("predicted_score"))
    rows = g.select(
        game_id(F.col("page_date"), F.col("team1_id"), F.col("team2_id")).alias("game_id"),
        F.col("page_date").alias("game_date"),
        winner_id.alias("team1_id"),
        clean_rank(F.when(t1_wins, F.col("team1_rank")).otherwise(F.col("team2_rank")).cast("string"))
        .alias("team1_rank"),
        loser_id.alias("team2_id"),
        clean_rank(F.when(t1_wins, F.col("team2_rank")).otherwise(F.col("team1_rank")).cast("string"))
        .alias("team2_rank"),
        winner_id.alias("winner_id"),
        F.col("winner_score"),
        loser_id.alias("loser_id"),
        F.col("loser_score"),
        F.col("predicted_score"),
        (F.col("winner_score") + F.col("loser_score")).alias("game_total"),
        F.concat(F.col("winner_score").cast("string"), F.lit("-"), F.col("loser_score").cast("string"))
        .alias("actual_score"),
        F.col("win_probability"),
        F.col("predicted_possessions"),
        F.col("possessions").alias("actual_possessions"),
        (F.col("ot_count") > 0).alias("ot"),
        F.col("ot_count"),
        F.col("arena_id"),
        F.col("home_team_id"),
        F.col("is_neutral_site"),
        F.col("city").alias("location_text"),
        F.when(pw == win_name, winner_id).when(pw == lose_name, loser_id).alias("predicted_winner"),
        F.when(pw == win_name, loser_id).when(pw == lose_name, winner_id).alias("predicted_loser"),
        (F.lit(0.0) - spread).alias("favorite_spread"),
        spread.alias("underdog_spread"),
        (season_start(F.col("page_date")) + SEASON_OFFSET).cast("int").alias("season"),
        F.col("url"), F.col("league"), F.col("row_pos"),
    )
    out = _last_row_per_key(rows, ["game_id"])
    cols = [c for c in out.columns if keep_source or c not in ("url", "league", "row_pos")]
    return out.select(*cols)


def build_schedule(inp: Inputs, resolved: DataFrame | None = None) -> DataFrame:
    """Every slate game whose two teams resolve, played or not: predicted winner first.

    If the prediction names neither team, both prediction ids are NULL and
    page order stays. One row per date and unordered pair; the last page row
    wins.
    """
    g = resolved_games(inp) if resolved is None else resolved
    g = g.where(F.col("team1_id").isNotNull() & F.col("team2_id").isNotNull())
    pw = clean_team_name(F.col("predicted_winner"))
    first_is_fav = pw == F.col("team1_clean")
    second_is_fav = pw == F.col("team2_clean")
    known = F.coalesce(first_is_fav | second_is_fav, F.lit(False))
    fav = F.when(F.coalesce(second_is_fav, F.lit(False)) & ~F.coalesce(first_is_fav, F.lit(False)),
                 F.col("team2_id")).otherwise(F.col("team1_id"))
    dog = F.when(F.coalesce(second_is_fav, F.lit(False)) & ~F.coalesce(first_is_fav, F.lit(False)),
                 F.col("team1_id")).otherwise(F.col("team2_id"))
    location = F.when(
        F.col("city").isNotNull(),
        F.concat(F.col("city"), F.lit(", "), F.col("state"),
                 F.coalesce(F.concat(F.lit(" "), F.col("arena")), F.lit(""))),
    )
    rows = g.select(
        F.col("page_date").alias("game_date"),
        fav.alias("team1_id"),
        dog.alias("team2_id"),
        F.when(known, fav).alias("predicted_winner"),
        F.when(known, dog).alias("predicted_loser"),
        F.col("predicted_score"),
        F.col("predicted_possessions"),
        location.alias("location"),
        F.col("home_team_id"),
        F.least("team1_id", "team2_id").alias("__lo"),
        F.greatest("team1_id", "team2_id").alias("__hi"),
        F.col("url"), F.col("row_pos"),
    )
    out = _last_row_per_key(rows, ["game_date", "__lo", "__hi"])
    return out.select("game_date", "team1_id", "team2_id", "predicted_winner", "predicted_loser",
                      "predicted_score", "predicted_possessions", "location", "home_team_id")


def unresolved_schedule_pairs(inp: Inputs, resolved: DataFrame | None = None) -> DataFrame:
    """Slate games with an unresolved team, reported as ``'A vs B'`` rejects."""
    g = resolved_games(inp) if resolved is None else resolved
    bad = g.where(F.col("team1_id").isNull() | F.col("team2_id").isNull())
    return bad.select(
        F.lit("schedule").alias("pipeline"), "page_date", "url", "row_pos",
        F.lit("unresolved_team").alias("reject_reason"),
        F.concat_ws(" vs ", F.coalesce("team1_clean", F.lit("?")), F.coalesce("team2_clean", F.lit("?")))
        .alias("detail"),
    )
