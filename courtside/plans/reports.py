"""Reports over the loaded tables: days, teams, seasons, predictions and venues.

All are aggregations and windows over the games table (as the results load
builds it, optionally after box scores) or the daily stats table. Windows are
partitioned by team and season or by day, which stay bounded as the archive
grows; season-wide top lists are cut per bucket first, so no season lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.fields import season_start, to_double, win_fraction
from courtside.operators.topk import top_k_with_ties


def _pred_parts(games: DataFrame) -> tuple[Column, Column]:
    a = F.split(F.col("predicted_score"), "-").getItem(0).try_cast("int")
    b = F.split(F.col("predicted_score"), "-").getItem(1).try_cast("int")
    return a, b


def daily_scoring(games: DataFrame) -> DataFrame:
    """Per game date: points per team per game, efficiency and possessions per 40 minutes."""
    poss = F.col("actual_possessions")
    has = poss.isNotNull()
    return games.groupBy("game_date").agg(
        F.count(F.lit(1)).alias("games"),
        (F.sum("game_total") / (F.lit(2.0) * F.count(F.lit(1)))).alias("ppg"),
        F.try_divide(F.lit(100.0) * F.sum(F.when(has, F.col("game_total"))), F.lit(2.0) * F.sum(poss)).alias("avg_eff"),
        F.try_divide(F.sum(F.when(has, F.lit(40.0) * poss / (F.lit(40.0) + F.lit(5.0) * F.col("ot_count")))),
                     F.count(F.when(has, F.lit(1)))).alias("pos_40"),
    )


def prediction_error(games: DataFrame) -> DataFrame:
    """Per date: errors of the predicted total and margin, bias and exact margins ``k/n``."""
    a, b = _pred_parts(games)
    g = games.where(F.col("predicted_score").rlike(r"^\d+-\d+$") & F.col("predicted_winner").isNotNull())
    actual_mov = F.when(F.col("predicted_winner") == F.col("winner_id"),
                        F.col("winner_score") - F.col("loser_score")).otherwise(
        F.col("loser_score") - F.col("winner_score"))
    g = g.select("game_date", ((a + b) - F.col("game_total")).alias("te"), ((a - b) - actual_mov).alias("me"))
    return g.groupBy("game_date").agg(
        F.avg(F.abs("te")).alias("mae_total"), F.avg("te").cast("double").alias("bias_total"),
        F.avg(F.abs("me")).alias("mae_mov"),
        F.concat(F.count_if(F.col("me") == 0).cast("string"), F.lit("/"), F.count(F.lit(1)).cast("string"))
        .alias("exact_mov"))


def favourites_record(games: DataFrame) -> DataFrame:
    """Per date: predicted favourites' wins and losses against the expected record."""
    p = win_fraction(F.col("win_probability"))
    g = games.where(F.col("predicted_winner").isNotNull() & p.isNotNull()).select(
        "game_date", (F.col("predicted_winner") == F.col("winner_id")).alias("won"), p.alias("p"))
    out = g.groupBy("game_date").agg(
        F.count_if("won").alias("fav_wins"), F.count_if(~F.col("won")).alias("fav_losses"),
        F.sum("p").alias("expected_wins"), F.sum(F.lit(1.0) - F.col("p")).alias("expected_losses"))
    return out.withColumn("record", F.concat(F.col("fav_wins").cast("string"), F.lit("-"),
                                             F.col("fav_losses").cast("string")))


def team_game_log(games: DataFrame) -> DataFrame:
    """Every game from each side: opponent, points for and against, result and site."""
    def side(me: str, opp: str, pf: str, pa: str, won: bool) -> Column:
        return F.struct(F.col(me).alias("team_id"), F.col(opp).alias("opponent_id"), F.col(pf).alias("points_for"),
                        F.col(pa).alias("points_against"), F.lit(won).alias("won"))

    x = games.select("game_id", "game_date", "season", "home_team_id", F.explode(F.array(
        side("winner_id", "loser_id", "winner_score", "loser_score", True),
        side("loser_id", "winner_id", "loser_score", "winner_score", False))).alias("s"))
    site = (F.when(F.col("home_team_id") == F.col("s.team_id"), F.lit("home"))
            .when(F.col("home_team_id") == F.col("s.opponent_id"), F.lit("away")).otherwise(F.lit("neutral")))
    return x.select("game_id", "s.team_id", "game_date", "season", "s.opponent_id", "s.points_for",
                    "s.points_against", "s.won", site.alias("site"))


def team_season_records(games: DataFrame) -> DataFrame:
    """Per team and season: wins, losses, points for and against, average margin, home wins."""
    log = team_game_log(games)
    return log.groupBy("team_id", "season").agg(
        F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses"),
        F.sum("points_for").cast("long").alias("points_for"),
        F.sum("points_against").cast("long").alias("points_against"),
        ((F.sum("points_for") - F.sum("points_against")) / F.count(F.lit(1))).cast("double").alias("avg_margin"),
        F.count_if(F.col("won") & (F.col("site") == "home")).alias("home_wins"))


def running_record(games: DataFrame) -> DataFrame:
    """Each team's cumulative wins and losses in its season, up to and including each game's date."""
    log = team_game_log(games)
    w = Window.partitionBy("team_id", "season").orderBy("game_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return log.select("team_id", "game_id", "game_date",
                      F.sum(F.col("won").cast("long")).over(w).alias("wins_to_date"),
                      F.sum((~F.col("won")).cast("long")).over(w).alias("losses_to_date"))


def longest_win_streak(games: DataFrame) -> DataFrame:
    """Each team's longest run of consecutive wins per season, with the run's last date.

    The earliest run wins a tie; 0 and NULL for a team without a win.
    """
    log = team_game_log(games)
    w = Window.partitionBy("team_id", "season").orderBy("game_date", "game_id")
    runs = log.withColumn("run", F.sum((~F.col("won")).cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # A run starts with the loss before it, so a team without a win has runs of length 0.
    per_run = runs.groupBy("team_id", "season", "run").agg(
        F.count_if("won").alias("len"), F.max(F.when(F.col("won"), F.col("game_date"))).alias("end"))
    best = per_run.groupBy("team_id", "season").agg(
        F.max(F.struct(F.col("len"), (F.lit(0) - F.col("run")).alias("neg_run"), F.col("end"))).alias("b"))
    return best.select("team_id", "season", F.col("b.len").cast("int").alias("longest_streak"), F.col("b.end").alias("streak_end"))


def rest_days(games: DataFrame, cap: int = 7) -> DataFrame:
    """Win rate by days of rest before a team's game (``cap`` means that many or more)."""
    log = team_game_log(games)
    w = Window.partitionBy("team_id", "season").orderBy("game_date", "game_id")
    x = log.withColumn("rest", F.datediff("game_date", F.lag("game_date").over(w))).where(
        F.col("rest").isNotNull())
    return x.groupBy(F.least(F.col("rest"), F.lit(cap)).cast("int").alias("rest")).agg(
        F.count(F.lit(1)).alias("games"), F.avg(F.col("won").cast("double")).alias("win_rate"))


def head_to_head(games: DataFrame) -> DataFrame:
    """Meetings and wins of every pair of teams that met; ``team_a`` is the lower id."""
    a = F.least("winner_id", "loser_id")
    b = F.greatest("winner_id", "loser_id")
    return games.groupBy(a.alias("team_a"), b.alias("team_b")).agg(
        F.count(F.lit(1)).alias("meetings"), F.count_if(F.col("winner_id") == a).alias("a_wins"),
        F.count_if(F.col("winner_id") == b).alias("b_wins"), F.max("game_date").alias("last_met"))


def home_court_edge(games: DataFrame) -> DataFrame:
    """Per season: home teams' average margin and win rate, against neutral-site margins."""
    home = F.col("home_team_id").isNotNull()
    margin = F.when(home, F.when(F.col("home_team_id") == F.col("winner_id"),
                                 F.col("winner_score") - F.col("loser_score"))
                    .otherwise(F.col("loser_score") - F.col("winner_score"))).otherwise(
        F.abs(F.col("winner_score") - F.col("loser_score")))
    g = games.select("season", F.when(home, F.lit("home")).otherwise(F.lit("neutral")).alias("site"),
                     margin.alias("m"), (F.col("home_team_id") == F.col("winner_id")).alias("hw"))
    return g.groupBy("season", "site").agg(
        F.count(F.lit(1)).alias("games"), F.avg("m").cast("double").alias("avg_margin"),
        F.when(F.col("site") == "home", F.avg(F.col("hw").cast("double"))).alias("home_win_rate"))


def upsets(games: DataFrame) -> DataFrame:
    """Games the predicted loser won, with the winner's pre-game probability."""
    return games.where(F.col("predicted_winner").isNotNull() & (F.col("predicted_winner") != F.col("winner_id"))) \
        .select("game_id", "game_date", "winner_id", "loser_id",
                (F.lit(1.0) - win_fraction(F.col("win_probability"))).alias("underdog_p"))


def prediction_calibration(games: DataFrame, width: int = 5) -> DataFrame:
    """Predicted probability against the favourites' actual win rate, per probability band."""
    pct = to_double(F.regexp_replace(F.col("win_probability"), "%$", ""))
    g = games.where(pct.isNotNull() & F.col("predicted_winner").isNotNull()).select(
        (pct / 100.0).alias("p"), pct.alias("pct"), (F.col("predicted_winner") == F.col("winner_id")).alias("won"))
    band = F.least(F.floor(F.col("pct") / width) * width, F.lit(100 - width)).cast("int")
    return g.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("games"), F.avg("p").alias("mean_p"),
        F.avg(F.col("won").cast("double")).alias("win_rate"))


def arena_usage(games: DataFrame) -> DataFrame:
    """Games per arena and season, split into own-team and neutral games."""
    return games.where(F.col("arena_id").isNotNull()).groupBy("arena_id", "season").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("home_team_id").isNotNull()).alias("own_team_games"),
        F.count_if(F.col("home_team_id").isNull()).alias("neutral_games"))


def tournament_results(games_with_source: DataFrame, slate: DataFrame) -> DataFrame:
    """Tournament games with both teams, the winner and the tournament tag."""
    tags = slate.select("url", "row_pos", "tournament").where(F.col("tournament").isNotNull())
    return games_with_source.join(tags, ["url", "row_pos"], "inner").select(
        "game_id", "tournament", "winner_id", "loser_id",
        (F.col("winner_score") - F.col("loser_score")).cast("int").alias("margin"))


def conference_standings(games_with_source: DataFrame, slate: DataFrame) -> DataFrame:
    """Teams ranked within conference and season by conference-game win share."""
    conf = slate.select("url", "row_pos", "conference").where(
        F.col("conference").isNotNull() & (F.col("conference") != ""))
    g = games_with_source.join(conf, ["url", "row_pos"], "inner")
    x = g.select("conference", "season", F.explode(F.array(
        F.struct(F.col("winner_id").alias("team_id"), F.lit(1).alias("w")),
        F.struct(F.col("loser_id").alias("team_id"), F.lit(0).alias("w")))).alias("s"))
    rec = x.groupBy("conference", "season", F.col("s.team_id").alias("team_id")).agg(
        F.sum("s.w").cast("long").alias("wins"), F.sum(F.lit(1) - F.col("s.w")).cast("long").alias("losses"))
    w = Window.partitionBy("conference", "season").orderBy((F.col("wins") / (F.col("wins") + F.col("losses"))).desc())
    return rec.withColumn("rank", F.rank().over(w).cast("int"))


def overtime_rate(games: DataFrame) -> DataFrame:
    """Per season: share of games with overtime and with two or more overtimes."""
    return games.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("ot_count") >= 1).alias("ot_games"),
        F.count_if(F.col("ot_count") >= 2).alias("multi_ot_games")).withColumn(
        "ot_share", F.col("ot_games") / F.col("games"))


def halftime_leader_wins(games: DataFrame) -> DataFrame:
    """Per season: how often the team leading at half time won (team1 is the winner)."""
    g = games.where(F.col("h1_t1_score").isNotNull() & F.col("h1_t2_score").isNotNull())
    lead = F.col("h1_t1_score") - F.col("h1_t2_score")
    return g.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(lead == 0).alias("tied_at_half"),
        F.try_divide(F.count_if(lead > 0).cast("double"), F.count_if(lead != 0).cast("double")).alias("leader_won"),
        F.count_if(lead < 0).alias("comebacks"))


def box_slate_consistency(games: DataFrame) -> DataFrame:
    """Games whose period scores do not add up to the final score of either side."""
    g = games.where(F.greatest(*[F.col(c).isNull().cast("int") for c in (
        "h1_t1_score", "h2_t1_score", "ot_t1_score", "h1_t2_score", "h2_t2_score", "ot_t2_score")]) == 0)
    d1 = F.col("h1_t1_score") + F.col("h2_t1_score") + F.col("ot_t1_score") - F.col("winner_score")
    d2 = F.col("h1_t2_score") + F.col("h2_t2_score") + F.col("ot_t2_score") - F.col("loser_score")
    return g.select("game_id", d1.alias("diff1"), d2.alias("diff2")).where(
        (F.col("diff1") != 0) | (F.col("diff2") != 0))


def mvp_leaders(slate: DataFrame, k: int = 10) -> DataFrame:
    """Per season, the ``k`` players with most MVP mentions in completed games (ties kept)."""
    g = slate.where(F.col("completed") & F.col("mvp").isNotNull()).select(
        season_start(F.col("page_date")).alias("season"), F.trim(F.col("mvp")).alias("mvp"))
    counts = g.where(F.col("mvp") != "").groupBy("season", "mvp").agg(F.count(F.lit(1)).alias("mentions"))
    return top_k_with_ties(counts, ["season"], F.col("mentions"), k, bucket_on=["mvp"]).select(
        "season", "mvp", "mentions", "rank")


def top_thrill_games(slate: DataFrame, k: int = 20) -> DataFrame:
    """Per season, the ``k`` most thrilling completed games (ties at the cut kept)."""
    g = slate.where(F.col("completed") & F.col("thrill_score").isNotNull()).select(
        season_start(F.col("page_date")).alias("season"), "url", "row_pos", "thrill_score", "page_date")
    return top_k_with_ties(g, ["season"], F.col("thrill_score"), k, bucket_on=["page_date"]).select(
        "season", "url", "row_pos", "thrill_score")


# Column name of each stat in the wide table, in the order of the ten stats.
WIDE_NAMES = {
    "three-point-pct": "three_point_pct",
    "two-point-pct": "two_point_pct",
    "free-throw-pct": "free_throw_pct",
    "free-throws-made-per-game": "free_throws_made_per_game",
    "three-point-rate": "three_point_rate",
    "opponent-three-point-pct": "opp_three_point_pct",
    "opponent-two-point-pct": "opp_two_point_pct",
    "opponent-free-throw-pct": "opp_free_throw_pct",
    "opponent-free-throws-made-per-game": "opp_free_throws_made_per_game",
    "opponent-three-point-rate": "opp_three_point_rate",
}


def team_stats_wide(stats: DataFrame) -> DataFrame:
    """One row per team and date with a column per stat."""
    p = stats.groupBy("team_id", "stat_date").pivot("stat_name", list(WIDE_NAMES)).agg(F.max("stat_value"))
    return p.select("team_id", "stat_date", *[F.col(f"`{k}`").alias(v) for k, v in WIDE_NAMES.items()])


def stat_daily_rank(stats: DataFrame) -> DataFrame:
    """Teams ranked on every stat and date, highest first; NULL values have no rank."""
    w = Window.partitionBy("stat_name", "stat_date").orderBy(F.col("stat_value").desc())
    return stats.select("team_id", "stat_name", "stat_date", "stat_value",
                        F.when(F.col("stat_value").isNotNull(), F.rank().over(w)).cast("int").alias("rank"))


def stat_change(stats: DataFrame) -> DataFrame:
    """Change of each team's stat since its previous observed date in the same season."""
    w = Window.partitionBy("team_id", "stat_name", "season_year").orderBy("stat_date")
    return stats.select("team_id", "stat_name", "stat_date", F.lag("stat_date").over(w).alias("prev_date"),
                        (F.col("stat_value") - F.lag("stat_value").over(w)).alias("change"))


def stat_season_average(stats: DataFrame) -> DataFrame:
    """Per team, stat and season: observations, mean and the value on the latest date."""
    return stats.groupBy("team_id", "stat_name", "season_year").agg(
        F.count("stat_value").alias("observations"), F.avg("stat_value").alias("mean_value"),
        F.max_by("stat_value", "stat_date").alias("last_value"))


def stat_quantiles_approx(stats: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of every stat per date across teams (rank error ≤ n/accuracy)."""
    q = F.percentile_approx("stat_value", [0.25, 0.5, 0.75], accuracy)
    return stats.where(F.col("stat_value").isNotNull()).groupBy("stat_name", "stat_date").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "stat_name", "stat_date", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"))
