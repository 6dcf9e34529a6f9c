"""Reports that weigh a team by its opponents, its predictions and what was known before each game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.fields import season_start
from courtside.operators.ranks import rank_within
from courtside.plans.reports import WIDE_NAMES, team_game_log, team_season_records

# Shares of a team's own, its opponents' and their opponents' win shares in the rating percentage index.
INDEX_WEIGHTS = (0.25, 0.5, 0.25)


def _log(games: DataFrame) -> DataFrame:
    """Every game from each side, without games of a team against itself."""
    return team_game_log(games.where("winner_id <> loser_id"))


def matchup_preview(schedule: DataFrame, games: DataFrame, stats: DataFrame) -> DataFrame:
    """Two rows per scheduled game, one per team, with what was known of the team the day before.

    Scheduled games, results and stats of a team's season are put in one order
    by date, and each game looks back over a frame that ends the day before it, so
    nothing of its own day or later can enter. Seasons start on 1 July.
    """
    def event(date: str, **columns: Column) -> list[Column]:
        kinds = {"opponent_id": "long", "scheduled": "boolean", "won": "boolean", "margin": "int", "played": "date", "stat_name": "string", "stat_value": "double"}
        return ["team_id", season_start(F.col(date)).alias("season"), F.datediff(F.col(date), F.lit("1970-01-01")).alias("day"),
                *[columns.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()]]

    pairs = schedule.where("team1_id <> team2_id").select("game_date", F.inline(F.array(
        F.struct(F.col("team1_id").alias("team_id"), F.col("team2_id").alias("opponent_id")),
        F.struct(F.col("team2_id").alias("team_id"), F.col("team1_id").alias("opponent_id")))))
    events = pairs.select(*event("game_date", opponent_id=F.col("opponent_id"), scheduled=F.lit(True))).unionByName(
        _log(games).select(*event("game_date", won=F.col("won"), margin=F.col("points_for") - F.col("points_against"), played=F.col("game_date")))).unionByName(
        stats.where("stat_value is not null").select(*event("stat_date", stat_name=F.col("stat_name"), stat_value=F.col("stat_value"))))
    before = Window.partitionBy("team_id", "season").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.col("day"))
    known = events.select(
        "scheduled", day.alias("game_date"), "team_id", "opponent_id",
        F.count(F.when(F.col("won"), 1)).over(before).alias("wins"), F.count(F.when(~F.col("won"), 1)).over(before).alias("losses"),
        F.avg("margin").over(before).alias("avg_margin"), F.datediff(day, F.max("played").over(before)).alias("rest_days"),
        *[F.last(F.when(F.col("stat_name") == stat, F.col("stat_value")), ignorenulls=True).over(before).alias(name) for stat, name in WIDE_NAMES.items()])
    return known.where("scheduled").drop("scheduled")


def strength_of_schedule(games: DataFrame) -> DataFrame:
    """Per team and season: own, opponents' and their opponents' win shares, and the rating percentage index.

    An opponent's share leaves out its games against the team itself; opponents
    met twice count twice, and those that played nobody else not at all.
    """
    pairs = _log(games).groupBy("season", "team_id", "opponent_id").agg(F.count("*").alias("met"), F.count_if("won").alias("won")).checkpoint()
    own = pairs.groupBy("season", "team_id").agg(F.sum("met").alias("games"), F.sum("won").alias("wins"))

    def of_opponents(share: DataFrame, value: Column) -> DataFrame:
        """Mean of ``value`` over each team's games, read from its opponents' rows of ``share``."""
        met = pairs.join(share.withColumnRenamed("team_id", "opponent_id"), ["season", "opponent_id"]).withColumn("value", value).where("value is not null")
        return met.groupBy("season", "team_id").agg((F.sum(F.col("met") * F.col("value")) / F.sum("met")).alias("mean"))

    others = F.try_divide(F.col("wins") - (F.col("met") - F.col("won")), F.col("games") - F.col("met"))
    owp = of_opponents(own, others).withColumnRenamed("mean", "owp")
    oowp = of_opponents(owp, F.col("owp")).withColumnRenamed("mean", "oowp")
    wp = F.col("wins") / F.col("games")
    index = sum(weight * share for weight, share in zip(INDEX_WEIGHTS, (wp, F.col("owp"), F.col("oowp")), strict=True))
    rows = own.join(owp, ["season", "team_id"], "left").join(oowp, ["season", "team_id"], "left")
    return rows.select("team_id", "season", "games", wp.alias("wp"), "owp", "oowp", index.alias("rpi"))


def spread_cover_record(games: DataFrame) -> DataFrame:
    """Per team and season: games in which it beat, missed or met the spread that the prediction implied."""
    predicted = games.where("predicted_winner is not null and favorite_spread is not null and winner_id <> loser_id")
    margin = F.col("winner_score") - F.col("loser_score")

    def side(team: str, own: Column) -> Column:
        spread = F.when(F.col(team) == F.col("predicted_winner"), F.col("favorite_spread")).otherwise(F.col("underdog_spread"))
        return F.struct(F.col(team).alias("team_id"), (own + spread).alias("edge"))

    sides = predicted.select("season", F.inline(F.array(side("winner_id", margin), side("loser_id", -margin))))
    return sides.groupBy("team_id", "season").agg(
        F.count_if(F.col("edge") > 0).alias("covers"), F.count_if(F.col("edge") < 0).alias("fails"), F.count_if(F.col("edge") == 0).alias("pushes"),
        F.avg("edge").alias("avg_edge"))


def season_power_index(games: DataFrame, ratings: DataFrame, elo: DataFrame, teams: DataFrame) -> DataFrame:
    """Per season and team: rank by margin rating, name, record, rating and Elo. Equal ratings share a rank."""
    rows = team_season_records(games).select("season", "team_id", "wins", "losses").join(ratings.drop("games"), ["season", "team_id"], "left")
    rows = rows.join(elo.drop("games"), ["season", "team_id"], "left").join(teams.select("team_id", "team_name"), "team_id", "left")
    ranked = rank_within(rows, "season", "rating", "rating_rank")
    return ranked.select("season", "rating_rank", "team_id", "team_name", "wins", "losses", "rating", "elo")


def stat_win_value(games: DataFrame, stats: DataFrame) -> DataFrame:
    """Per season and stat: how often the team with the higher value won, and how the difference goes with the margin.

    A team's value is its latest one dated before the game in the same season. Games
    count for a stat if both teams have one. The correlation is taken about zero,
    as both difference and margin are the winner's less the loser's.
    """
    def day(date: str) -> Column:
        return F.datediff(F.col(date), F.lit("1970-01-01")).alias("day")

    margin = (F.col("winner_score") - F.col("loser_score")).cast("double").alias("margin")
    sides = games.where("winner_id <> loser_id").select("season", "game_id", margin, season_start(F.col("game_date")).alias("year"), day("game_date"), F.inline(F.array(
        F.struct(F.col("winner_id").alias("team_id"), F.lit(True).alias("won")), F.struct(F.col("loser_id").alias("team_id"), F.lit(False).alias("won")))))
    values = stats.where("stat_value is not null").select("team_id", season_start(F.col("stat_date")).alias("year"), day("stat_date"), "stat_name", "stat_value")
    before = Window.partitionBy("team_id", "year").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    latest = [F.last(F.when(F.col("stat_name") == stat, F.col("stat_value")), ignorenulls=True).over(before).alias(name) for stat, name in WIDE_NAMES.items()]
    known = sides.unionByName(values, allowMissingColumns=True).select("season", "game_id", "margin", "won", *latest).where("game_id is not null")

    def lead(name: str) -> Column:
        return F.max(F.when(F.col("won"), F.col(name))) - F.max(F.when(~F.col("won"), F.col(name)))

    per_game = known.groupBy("game_id").agg(F.first("season").alias("season"), F.first("margin").alias("margin"), F.array(
        *[F.struct(F.lit(stat).alias("stat_name"), lead(name).alias("lead")) for stat, name in WIDE_NAMES.items()]).alias("leads"))
    leads = per_game.select("season", "margin", F.inline("leads")).where("lead is not null")
    scale = F.sqrt(F.sum(F.col("lead") ** 2) * F.sum(F.col("margin") ** 2))
    share = F.sum(F.col("lead") * F.col("margin")) / scale
    return leads.groupBy("season", "stat_name").agg(
        F.count("*").alias("games"), F.count_if(F.col("lead") > 0).alias("higher_wins"), F.count_if(F.col("lead") == 0).alias("equal_values"),
        F.when(scale > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), share))).alias("correlation"))
