"""Every job over the deliberately messy sample (NULLs, stored copies, repeated keys).

Each job must run over the whole tables and give at most one row per key.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from courtside import jobs

KEYS = {
    "results_load": ["game_id"],
    "schedule_load": ["game_date", "team1_id", "team2_id"],
    "box_score_load": ["game_id"],
    "team_stats_load": ["team_id", "stat_name", "stat_date"],
    "current_pages": ["url"],
    "fetch_audit": ["url"],
    "date_range_days": ["day"],
    "missing_pages": ["url"],
    "stat_page_gaps": ["league", "page_date", "stat_name"],
    "team_lookup_alias_wins": ["name"],
    "team_lookup_team_wins": ["name"],
    "arena_lookup": ["arena_name"],
    "dimension_conflicts": ["source", "name"],
    "unresolved_team_names": ["kind", "name"],
    "distinct_names_approx": ["kind", "season"],
    "completed_game_parse": ["url", "row_pos"],
    "prediction_parse": ["url", "row_pos"],
    "venue_parse": ["url", "row_pos"],
    "tip_time_network": ["url", "row_pos"],
    "game_metrics_parse": ["url", "row_pos"],
    "game_tags_parse": ["url", "row_pos"],
    "implied_spread": ["url", "row_pos"],
    "daily_metric_rank": ["url", "row_pos"],
    "game_number_label": ["url", "row_pos"],
    "game_label": ["url", "row_pos"],
    "scores_after_links": ["url", "row_pos"],
    "home_or_neutral": ["url", "row_pos"],
    "lines_of_night": ["url"],
    "mvp_leaders": ["season", "mvp"],
    "top_thrill_games": ["url", "row_pos"],
    "result_corrections": ["url", "team_a", "team_b"],
    "box_links": ["game_date", "league", "team1", "team2"],
    "line_scores": ["box_url", "row_pos"],
    "unmatched_box_rows": ["game_date", "team1_id", "team2_id"],
    "load_counts": ["game_date"],
    "box_slate_consistency": ["game_id"],
    "overtime_rate": ["season"],
    "halftime_leader_wins": ["season"],
    "daily_scoring": ["game_date"],
    "prediction_error": ["game_date"],
    "favourites_record": ["game_date"],
    "team_game_log": ["game_id", "team_id"],
    "team_season_records": ["team_id", "season"],
    "running_record": ["team_id", "game_id"],
    "longest_win_streak": ["team_id", "season"],
    "rest_days": ["rest"],
    "head_to_head": ["team_a", "team_b"],
    "home_court_edge": ["season", "site"],
    "upsets": ["game_id"],
    "prediction_calibration": ["band"],
    "arena_usage": ["arena_id", "season"],
    "tournament_results": ["game_id"],
    "conference_standings": ["conference", "season", "team_id"],
    "stat_rows": ["url", "row_pos"],
    "team_stats_wide": ["team_id", "stat_date"],
    "stat_daily_rank": ["team_id", "stat_name", "stat_date"],
    "stat_change": ["team_id", "stat_name", "stat_date"],
    "stat_season_average": ["team_id", "stat_name", "season_year"],
    "stat_quantiles_approx": ["stat_name", "stat_date"],
    "margin_ratings": ["team_id", "season"],
    "elo_ratings": ["team_id", "season"],
    "adjusted_efficiency": ["team_id", "season"],
    "alias_proposals": ["league", "spelling"],
    "stat_win_value": ["season", "stat_name"],
    "stat_stream_load": ["team_id", "stat_name", "stat_date"],
    "live_scoreboard": ["url", "row_pos"],
    "incremental_page_load": ["table_name"],
}


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("name", sorted(KEYS))
def test_one_row_per_key(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    key = KEYS[name]
    assert set(key) <= set(df.columns)
    dupes = df.groupBy(*key).count().where(F.col("count") > 1).limit(5).collect()
    assert dupes == []


def test_page_rejects_covers_every_stored_row(spark, odd):
    from courtside.sources.tables import read_pages

    assert jobs.page_rejects(spark, odd).count() == read_pages(spark, odd).count()
