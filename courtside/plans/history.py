"""How each game's state changed as its slates were fetched again, as validity periods.

Every fetch is parsed where it is read and reduced to one narrow row per game, so no HTML
is moved. Only where different pages list a game at the same instant is their HTML
compared, the greatest counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.fields import clean_team_name
from courtside.operators.joins import small
from courtside.operators.resolve import resolve, team_lookup
from courtside.plans.results import game_id
from courtside.plans.slate import game_rows, parse_games, with_page_date_check
from courtside.sources.tables import Inputs

STATE = ["completed", "winner_id", "winner_score", "loser_score"]


def game_states(inp: Inputs) -> DataFrame:
    """One row per game and instant at which a slate listed it: ``(game_id, fetched_at, *STATE)``.

    All fetches with HTML and the right heading count, not only the newest. The last
    row of a page wins if it repeats a game.
    """
    slates = inp.pages.where((F.col("kind") == "slate") & F.col("html").isNotNull() & F.col("page_date").isNotNull())
    pages = slates.withColumn("digest", F.xxhash64("html"))
    games = parse_games(game_rows(with_page_date_check(pages).where("date_ok").withColumn("league", F.lit(None).cast("int"))))
    games = games.withColumn("name1", clean_team_name(F.col("team1"))).withColumn("name2", clean_team_name(F.col("team2")))
    lookup = small(team_lookup(inp.teams, inp.aliases, alias_wins=True))
    games = resolve(resolve(games, lookup, "name1", "id1"), lookup, "name2", "id2").where("id1 is not null and id2 is not null")
    done = F.col("team1_score").isNotNull() & F.col("team2_score").isNotNull()
    rows = games.select(
        game_id(F.col("page_date"), F.col("id1"), F.col("id2")).alias("game_id"), "fetched_at", "digest", "row_pos", done.alias("completed"),
        F.when(done, F.when(F.col("team1_score") > F.col("team2_score"), F.col("id1")).otherwise(F.col("id2"))).alias("winner_id"),
        F.when(done, F.col("winner_score")).alias("winner_score"), F.when(done, F.col("loser_score")).alias("loser_score"))
    listed = rows.groupBy("game_id", "fetched_at", "digest").agg(F.max(F.struct("row_pos", *STATE)).alias("last")).checkpoint()

    moment = ["game_id", "fetched_at"]
    tied = listed.groupBy(*moment).agg(F.count("*").alias("pages")).where("pages > 1").drop("pages")
    tied = listed.join(tied, moment, "left_semi").select(*moment, "digest")
    compared = pages.join(small(tied.select("digest").distinct()), "digest", "left_semi").select("digest", "html").dropDuplicates(["digest"])
    greatest = tied.join(compared, "digest").groupBy(*moment).agg(F.max_by("digest", "html").alias("greatest"))
    chosen = listed.join(greatest, moment, "left").where(F.coalesce(F.col("digest") == F.col("greatest"), F.lit(True)))
    return chosen.select(*moment, *[f"last.{c}" for c in STATE])


def game_history(inp: Inputs) -> DataFrame:
    """One row per unbroken run of equal states of a game, with the period in which it was the latest known.

    ``valid_to`` is NULL for the state that still holds. A state that returns
    later gets a row of its own.
    """
    in_order = Window.partitionBy("game_id").orderBy("fetched_at")
    state = F.struct(*STATE)
    rows = game_states(inp).withColumn("changed", ~state.eqNullSafe(F.lag(state).over(in_order)))
    runs = rows.withColumn("run", F.sum(F.col("changed").cast("int")).over(in_order)).groupBy("game_id", "run", *STATE).agg(
        F.min("fetched_at").alias("valid_from"), F.count("*").alias("fetches"))
    following = F.lead("valid_from").over(Window.partitionBy("game_id").orderBy("valid_from"))
    return runs.select("game_id", "valid_from", following.alias("valid_to"), *STATE, "fetches")
