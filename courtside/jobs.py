"""Runnable jobs: one function per report or load, each ``(spark, base) -> DataFrame``.

``base`` is the folder holding the input tables (``raw_pages``, ``teams``,
``team_aliases``, ``arenas``). Every job reads those tables whole and returns
a lazy DataFrame (loads write their tables first, under the shared checkpoint
folder, and return the stored table). Jobs that report on games use the games
a results load builds from the same inputs; jobs that need period scores use
the games after the box-score load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.merge import merge_games
from courtside.operators.resolve import arena_lookup as _arena_lookup
from courtside.operators.resolve import dimension_conflicts as _dimension_conflicts
from courtside.operators.resolve import team_lookup
from courtside.plans import audit, boxscore, history, matchups, models, pages, ratings, reports, results, slate, slate_views, stats, summary
from courtside.plans.loads import box_score_load, date_range_load, games_with_periods, results_load, schedule_load, team_stats_load
from courtside.session import new_workspace
from courtside.sources.tables import Inputs, read_aliases, read_arenas, read_pages, read_teams
from courtside.streaming.pages import PageStreamLoad, landed_pages

__all__ = ["results_load", "schedule_load", "box_score_load", "team_stats_load", "date_range_load"]


def _games(spark: SparkSession, base: str) -> DataFrame:
    """Games as the results load builds them (before box scores)."""
    return merge_games(None, results.build_results(Inputs(spark, base)))


def _stats(spark: SparkSession, base: str) -> DataFrame:
    return stats.build_team_stats(Inputs(spark, base))


def _resolved_once(inp: Inputs, *also: str) -> DataFrame:
    """Resolved slate games for jobs that need them more than once: read once and kept.

    What neither schedule nor results hold is not read from the slates, but for the columns ``also``.
    """
    return results.resolved_games(inp).drop(*[c for c in results.NOT_STORED if c not in also]).checkpoint()


def _slate(spark: SparkSession, base: str) -> DataFrame:
    return slate.slate_games(read_pages(spark, base))


# Archive and page jobs.

def current_pages(spark: SparkSession, base: str) -> DataFrame:
    return pages.current_pages_report(read_pages(spark, base))


def page_rejects(spark: SparkSession, base: str) -> DataFrame:
    """A verdict on every stored page; the rejected ones are also stored as a table of their own, by reason."""
    root = new_workspace(spark, "page-rejects")
    pages.page_rejects(read_pages(spark, base)).write.parquet(f"{root}/verdicts")
    verdicts = spark.read.parquet(f"{root}/verdicts")
    verdicts.where("reject_reason is not null").write.partitionBy("reject_reason").parquet(f"{root}/rejects")
    return verdicts.select("url", "fetched_at", "kind", "page_date", "reject_reason")


def fetch_audit(spark: SparkSession, base: str) -> DataFrame:
    return pages.fetch_audit(read_pages(spark, base))


def page_date_check(spark: SparkSession, base: str) -> DataFrame:
    return pages.page_date_check(read_pages(spark, base))


def date_range_days(spark: SparkSession, base: str) -> DataFrame:
    return pages.date_range_days_job(spark, base)


def missing_pages(spark: SparkSession, base: str) -> DataFrame:
    return pages.missing_pages(read_pages(spark, base))


def stat_page_gaps(spark: SparkSession, base: str) -> DataFrame:
    return pages.stat_page_gaps(read_pages(spark, base))


def missing_stat_box_pages(spark: SparkSession, base: str) -> DataFrame:
    return pages.missing_stat_box_pages(read_pages(spark, base))


# Dimension lookups.

def team_lookup_alias_wins(spark: SparkSession, base: str) -> DataFrame:
    return team_lookup(read_teams(spark, base), read_aliases(spark, base), alias_wins=True)


def team_lookup_team_wins(spark: SparkSession, base: str) -> DataFrame:
    return team_lookup(read_teams(spark, base), read_aliases(spark, base), alias_wins=False)


def arena_lookup(spark: SparkSession, base: str) -> DataFrame:
    return _arena_lookup(read_arenas(spark, base))


def dimension_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return _dimension_conflicts(read_teams(spark, base), read_aliases(spark, base), read_arenas(spark, base))


def unresolved_team_names(spark: SparkSession, base: str) -> DataFrame:
    return audit.unresolved_team_names(Inputs(spark, base))


def alias_proposals(spark: SparkSession, base: str) -> DataFrame:
    return audit.alias_proposals(stats.resolved_stat_rows(Inputs(spark, base)))


def distinct_names_approx(spark: SparkSession, base: str) -> DataFrame:
    return audit.distinct_names_approx(Inputs(spark, base))


# Slate parsing views.

def slate_extract(spark: SparkSession, base: str) -> DataFrame:
    return slate.slate_extract(read_pages(spark, base))


def completed_game_parse(spark: SparkSession, base: str) -> DataFrame:
    return slate_views.completed_game_parse(_slate(spark, base))


def prediction_parse(spark: SparkSession, base: str) -> DataFrame:
    return slate_views.prediction_parse(_slate(spark, base))


def venue_parse(spark: SparkSession, base: str) -> DataFrame:
    return slate_views.venue_parse(_slate(spark, base))


def tip_time_network(spark: SparkSession, base: str) -> DataFrame:
    return slate_views.tip_time_network(_slate(spark, base))


def game_metrics_parse(spark: SparkSession, base: str) -> DataFrame:
    return slate_views.game_metrics_parse(_slate(spark, base))


def game_tags_parse(spark: SparkSession, base: str) -> DataFrame:
    return slate_views.game_tags_parse(_slate(spark, base))


def implied_spread(spark: SparkSession, base: str) -> DataFrame:
    return slate_views.implied_spread_view(_slate(spark, base))


def daily_metric_rank(spark: SparkSession, base: str) -> DataFrame:
    return slate_views.daily_metric_rank(_slate(spark, base))


def game_number_label(spark: SparkSession, base: str) -> DataFrame:
    return slate_views.game_number_label(_slate(spark, base))


def game_label(spark: SparkSession, base: str) -> DataFrame:
    return slate_views.game_label(Inputs(spark, base))


def scores_after_links(spark: SparkSession, base: str) -> DataFrame:
    return slate_views.scores_after_links(_slate(spark, base))


def home_or_neutral(spark: SparkSession, base: str) -> DataFrame:
    g = results.resolved_games(Inputs(spark, base))
    return g.where(F.col("team1_id").isNotNull() & F.col("team2_id").isNotNull()).select(
        "url", "row_pos", "team1_id", "team2_id", F.col("arena").alias("arena_name"), "arena_id",
        "home_team_id", "is_neutral_site")


def day_summary_extract(spark: SparkSession, base: str) -> DataFrame:
    return summary.day_summaries(read_pages(spark, base))


def lines_of_night(spark: SparkSession, base: str) -> DataFrame:
    return summary.lines_of_night_view(read_pages(spark, base))


def mvp_leaders(spark: SparkSession, base: str) -> DataFrame:
    return reports.mvp_leaders(_slate(spark, base))


def top_thrill_games(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_thrill_games(_slate(spark, base))


def result_corrections(spark: SparkSession, base: str) -> DataFrame:
    return audit.result_corrections(Inputs(spark, base))


def game_history(spark: SparkSession, base: str) -> DataFrame:
    return history.game_history(Inputs(spark, base))


# Box pages.

def box_links(spark: SparkSession, base: str) -> DataFrame:
    return boxscore.box_links(read_pages(spark, base)).select("game_date", "league", "team1", "team2", "box_url")


def line_scores(spark: SparkSession, base: str) -> DataFrame:
    return boxscore.line_scores(read_pages(spark, base))


def unmatched_box_rows(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    return audit.unmatched_box_rows(inp, merge_games(None, results.build_results(inp)))


def load_counts(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    g = slate.slate_games(inp.pages)
    resolved = results.resolved_games(inp, g)
    games = merge_games(None, results.build_results(inp, resolved))
    return audit.load_counts(inp, g, resolved, games)


def box_slate_consistency(spark: SparkSession, base: str) -> DataFrame:
    return reports.box_slate_consistency(games_with_periods(Inputs(spark, base)))


def overtime_rate(spark: SparkSession, base: str) -> DataFrame:
    return reports.overtime_rate(games_with_periods(Inputs(spark, base)))


def halftime_leader_wins(spark: SparkSession, base: str) -> DataFrame:
    return reports.halftime_leader_wins(games_with_periods(Inputs(spark, base)))


# Game reports.

def daily_scoring(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_scoring(_games(spark, base))


def prediction_error(spark: SparkSession, base: str) -> DataFrame:
    return reports.prediction_error(_games(spark, base))


def favourites_record(spark: SparkSession, base: str) -> DataFrame:
    return reports.favourites_record(_games(spark, base))


def team_game_log(spark: SparkSession, base: str) -> DataFrame:
    return reports.team_game_log(_games(spark, base))


def team_season_records(spark: SparkSession, base: str) -> DataFrame:
    return reports.team_season_records(_games(spark, base))


def running_record(spark: SparkSession, base: str) -> DataFrame:
    return reports.running_record(_games(spark, base))


def longest_win_streak(spark: SparkSession, base: str) -> DataFrame:
    return reports.longest_win_streak(_games(spark, base))


def rest_days(spark: SparkSession, base: str) -> DataFrame:
    return reports.rest_days(_games(spark, base))


def head_to_head(spark: SparkSession, base: str) -> DataFrame:
    return reports.head_to_head(_games(spark, base))


def home_court_edge(spark: SparkSession, base: str) -> DataFrame:
    return reports.home_court_edge(_games(spark, base))


def upsets(spark: SparkSession, base: str) -> DataFrame:
    return reports.upsets(_games(spark, base))


def prediction_calibration(spark: SparkSession, base: str) -> DataFrame:
    return reports.prediction_calibration(_games(spark, base))


def arena_usage(spark: SparkSession, base: str) -> DataFrame:
    return reports.arena_usage(_games(spark, base))


def tournament_results(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    g = _resolved_once(inp, "tournament")
    return reports.tournament_results(results.build_results(inp, g, keep_source=True), g)


def conference_standings(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    g = _resolved_once(inp, "conference")
    return reports.conference_standings(results.build_results(inp, g, keep_source=True), g)


def margin_ratings(spark: SparkSession, base: str) -> DataFrame:
    return ratings.margin_ratings(_games(spark, base))


def adjusted_efficiency(spark: SparkSession, base: str) -> DataFrame:
    return ratings.adjusted_efficiency(_games(spark, base))


def elo_ratings(spark: SparkSession, base: str) -> DataFrame:
    return ratings.elo_ratings(_games(spark, base))


def win_model_fit(spark: SparkSession, base: str) -> DataFrame:
    """Win probability of the home or favoured team from prior-season ratings; held-out season scores."""
    games = _games(spark, base).checkpoint()  # each pass of the fit reads them again
    return models.win_model_fit(games, ratings.margin_ratings(games))


def total_points_model(spark: SparkSession, base: str) -> DataFrame:
    """Game total points from both teams' latest stats and predicted possessions; held-out season scores."""
    return models.total_points_model(_games(spark, base).checkpoint(), _stats(spark, base))


def season_power_index(spark: SparkSession, base: str) -> DataFrame:
    """Ratings report of every season, stored as one table per season."""
    games = _games(spark, base).checkpoint()
    path = new_workspace(spark, "power-index")
    report = matchups.season_power_index(games, ratings.margin_ratings(games), ratings.elo_ratings(games), read_teams(spark, base))
    report.write.partitionBy("season").parquet(path)
    return spark.read.schema(report.schema).parquet(path).select(*report.columns)


def strength_of_schedule(spark: SparkSession, base: str) -> DataFrame:
    return matchups.strength_of_schedule(_games(spark, base))


def spread_cover_record(spark: SparkSession, base: str) -> DataFrame:
    return matchups.spread_cover_record(_games(spark, base))


def stat_win_value(spark: SparkSession, base: str) -> DataFrame:
    return matchups.stat_win_value(_games(spark, base), _stats(spark, base))


def matchup_preview(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    resolved = _resolved_once(inp)
    return matchups.matchup_preview(results.build_schedule(inp, resolved), merge_games(None, results.build_results(inp, resolved)), stats.build_team_stats(inp))


# Stat reports.

def stat_rows(spark: SparkSession, base: str) -> DataFrame:
    return stats.stat_rows(read_pages(spark, base)).select(
        "url", "row_pos", "team", "value", "stat_date", "stat_name")


def team_stats_wide(spark: SparkSession, base: str) -> DataFrame:
    return reports.team_stats_wide(_stats(spark, base))


def stat_daily_rank(spark: SparkSession, base: str) -> DataFrame:
    return reports.stat_daily_rank(_stats(spark, base))


def stat_change(spark: SparkSession, base: str) -> DataFrame:
    return reports.stat_change(_stats(spark, base))


def stat_season_average(spark: SparkSession, base: str) -> DataFrame:
    return reports.stat_season_average(_stats(spark, base))


def stat_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return reports.stat_quantiles_approx(_stats(spark, base))


# Streaming loads: the landed page files are read as a stream (all files not yet
# processed, then stop); each micro-batch is merged by key.

def stat_stream_load(spark: SparkSession, base: str) -> DataFrame:
    """Stat pages streamed into the daily team statistics table."""
    load = PageStreamLoad(spark, new_workspace(spark, "stat-stream"), base, tables=("team_daily_stats",))
    load.run(landed_pages(base))
    return load.stats.read()


def incremental_page_load(spark: SparkSession, base: str) -> DataFrame:
    """Games (with box scores), schedule and stats maintained from the page stream; row count per table."""
    load = PageStreamLoad(spark, new_workspace(spark, "page-stream"), base,
                          tables=("games", "day_schedule", "team_daily_stats"))
    load.run(landed_pages(base))
    return load.row_counts()


def live_scoreboard(spark: SparkSession, base: str) -> DataFrame:
    """Latest known state of every slate game row, maintained as polls arrive."""
    load = PageStreamLoad(spark, new_workspace(spark, "scoreboard"), base, tables=("live_scoreboard",))
    load.run(landed_pages(base))
    return load.scoreboard.read().select("url", "row_pos", "completed", "score1", "score2", "as_of")
