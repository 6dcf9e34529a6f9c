"""Reports over three made-up games and a few made-up figures, with results worked out by hand."""

from __future__ import annotations

import pytest
from conftest import day

from courtside.plans import reports

GAMES_SCHEMA = """game_id string, game_date date, season int, url string, row_pos int, winner_id long, loser_id long,
    winner_score int, loser_score int, game_total int, actual_possessions int, ot_count int, home_team_id long, arena_id long,
    predicted_score string, predicted_winner long, win_probability string,
    h1_t1_score int, h2_t1_score int, ot_t1_score int, h1_t2_score int, h2_t2_score int, ot_t2_score int"""
FIRST, SECOND = day("2024-03-17"), day("2024-03-18")


@pytest.fixture(scope="module")
def games(spark):
    return spark.createDataFrame([
        ("a", FIRST, 2024, "u", 1, 1, 0, 75, 70, 145, 70, 1, 0, 10, "75-70", 0, "66%", 35, 35, 5, 40, 25, 5),
        ("b", FIRST, 2024, "u", 2, 2, 3, 60, 58, 118, None, 0, None, 11, "88-58", 2, "99.7%", 30, 30, 0, 28, 29, 0),
        ("c", SECOND, 2024, "u", 3, 0, 2, 80, 60, 140, 70, 2, 0, 10, None, None, None, None, None, None, None, None, None),
    ], GAMES_SCHEMA).cache()


def check(result, *expected):
    """Rows equal ``expected`` in any order; fractions may differ in their last digits."""
    rows = sorted((tuple(r) for r in result.collect()), key=repr)
    assert len(rows) == len(expected)
    for row, want in zip(rows, sorted(expected, key=repr), strict=True):
        assert list(row) == [pytest.approx(x) if isinstance(x, float) else x for x in want]


def test_daily_figures(games):
    check(reports.daily_scoring(games), (FIRST, 2, 65.75, 14500 / 140, 2800 / 45), (SECOND, 1, 70.0, 100.0, 56.0))
    check(reports.prediction_error(games), (FIRST, 14.0, 14.0, 19.0, "0/2"))
    check(reports.favourites_record(games), (FIRST, 1, 1, 1.657, 0.343, "1-1"))


def test_predictions_against_results(games):
    check(reports.upsets(games), ("a", FIRST, 1, 0, 0.34))
    check(reports.prediction_calibration(games), (65, 1, 0.66, 0.0), (95, 1, 0.997, 1.0))


def test_sites_and_arenas(games):
    check(reports.arena_usage(games), (10, 2024, 2, 2, 0), (11, 2024, 1, 0, 1))
    check(reports.home_court_edge(games), (2024, "home", 2, 7.5, 0.5), (2024, "neutral", 1, 2.0, None))


def test_periods(games):
    check(reports.overtime_rate(games), (2024, 3, 2, 1, 2 / 3))
    check(reports.halftime_leader_wins(games), (2024, 2, 0, 0.5, 1))
    check(reports.box_slate_consistency(games), ("b", 0, -1))


def test_tournaments_and_conferences(spark, games):
    slate = spark.createDataFrame([("u", 1, "HI-T", "HI"), ("u", 2, None, "HI"), ("u", 3, None, "")],
                                  "url string, row_pos int, tournament string, conference string")
    check(reports.tournament_results(games, slate), ("a", "HI-T", 1, 0, 5))
    check(reports.conference_standings(games, slate), ("HI", 2024, 0, 0, 1, 3), ("HI", 2024, 1, 1, 0, 1),
          ("HI", 2024, 2, 1, 0, 1), ("HI", 2024, 3, 0, 1, 3))


def test_mvp_mentions_count_completed_games(spark):
    slate = spark.createDataFrame([(True, "Jo Smith", FIRST), (True, " Jo Smith", SECOND), (True, "Al Poe", FIRST),
                                   (False, "Al Poe", FIRST), (False, "Al Poe", SECOND), (True, "", FIRST)],
                                  "completed boolean, mvp string, page_date date")
    check(reports.mvp_leaders(slate, 1).drop("season"), ("Jo Smith", 2, 1))


def test_team_statistics(spark):
    name = "three-point-pct"
    rows = [(0, name, FIRST, 10.0), (0, name, SECOND, 20.0), (1, name, FIRST, 30.0), (2, name, FIRST, 40.0), (3, name, FIRST, 50.0),
            (4, name, FIRST, None)]
    stats = spark.createDataFrame([(*r, 2023) for r in rows], "team_id long, stat_name string, stat_date date, stat_value double, season_year int")
    check(reports.stat_quantiles_approx(stats), (name, FIRST, 4, 10.0, 30.0, 40.0), (name, SECOND, 1, 20.0, 20.0, 20.0))
    check(reports.stat_season_average(stats).where("team_id in (0, 4)"), (0, name, 2023, 2, 15.0, 20.0), (4, name, 2023, 0, None, None))
    wide = reports.team_stats_wide(stats).where("team_id = 0").select("stat_date", "three_point_pct", "two_point_pct")
    check(wide, (FIRST, 10.0, None), (SECOND, 20.0, None))
