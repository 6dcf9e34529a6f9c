"""Adjusted efficiency, proposed aliases and the worth of statistics against plain Python, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from math import sqrt

import numpy as np
import pytest

from courtside.plans import matchups, ratings
from courtside.plans.stats import STATS

GAMES = "game_id string, season int, game_date date, winner_id bigint, loser_id bigint, winner_score int, loser_score int, actual_possessions int"


def made_up_games(count: int) -> list[tuple]:
    """Games of two seasons, some without possessions, some of a team against itself."""
    draw = random.Random(5)
    rows = []
    for i in range(count):
        date = dt.date(2023, 6, 20) + dt.timedelta(days=draw.randrange(25))
        winner, loser = draw.randrange(9), draw.choice([0, 1, 2, 3, 4, 5, 6, 7, 8, 20])
        low = draw.randrange(40, 80)
        rows.append((f"g{i}", date.year + (date.month > 6), date, winner, loser, low + draw.randrange(1, 30), low, draw.choice([None, 0, 61, 68, 75, 80])))
    return rows


def test_adjusted_efficiency_solves_the_penalised_fit(spark):
    games = made_up_games(150)
    got = {(r.season, r.team_id): r for r in ratings.adjusted_efficiency(spark.createDataFrame(games, GAMES)).collect()}
    expected = {}
    for season in (2023, 2024):
        used = [g for g in games if g[1] == season and g[7] and g[3] != g[4]]
        teams = sorted({t for g in used for t in g[3:5]})
        rates = [(teams.index(a), teams.index(b), 100 * points / g[7]) for g in used for a, b, points in ((g[3], g[4], g[5]), (g[4], g[3], g[6]))]
        mean = np.mean([rate for *_, rate in rates])
        x = np.zeros((len(rates), 2 * len(teams)))
        for i, (a, b, _) in enumerate(rates):
            x[i, a] = x[i, len(teams) + b] = 1
        fit = np.linalg.solve(x.T @ x + np.eye(2 * len(teams)), x.T @ np.array([rate - mean for *_, rate in rates]))
        for i, team in enumerate(teams):
            expected[season, team] = (sum(team in g[3:5] for g in used), mean + fit[i], mean + fit[len(teams) + i])
    assert got.keys() == expected.keys()
    for key, (played, attack, defence) in expected.items():
        assert got[key].games == played
        assert (got[key].off_eff, got[key].def_eff, got[key].net_eff) == pytest.approx((attack, defence, attack - defence), rel=1e-7, abs=1e-7)


def test_elo_follows_games_of_one_day_in_order(spark):
    games, elo, played = made_up_games(300), defaultdict(lambda: 1500.0), defaultdict(int)
    for game_id, season, _, winner, loser, *_ in sorted(games, key=lambda g: (g[2], g[0])):
        gain = 20 / (1 + 10 ** ((elo[season, winner] - elo[season, loser]) / 400))
        for team, change in ((winner, gain), (loser, -gain)):
            elo[season, team] += change
            played[season, team] += 1
    got = {(r.season, r.team_id): r for r in ratings.elo_ratings(spark.createDataFrame(games, GAMES)).collect()}
    assert {key: r.games for key, r in got.items()} == played
    assert {key: r.elo for key, r in got.items()} == pytest.approx(dict(elo), abs=1e-7)


def test_ratings_of_no_games_are_empty(spark):
    none = spark.createDataFrame([], GAMES)
    assert ratings.elo_ratings(none).count() == 0
    assert ratings.adjusted_efficiency(none).count() == 0 and ratings.margin_ratings(none).count() == 0


def test_stat_win_value_uses_only_earlier_values_of_the_season(spark):
    draw, games = random.Random(8), made_up_games(120)
    stats = {(team, stat, dt.date(2023, 6, 15) + dt.timedelta(days=day)): draw.choice([None, 10.0, 20.0, 30.5])
             for team in range(9) for stat in STATS[:3] for day in range(30) if draw.random() < 0.3}
    stats[0, "another-stat", dt.date(2023, 6, 16)] = stats[1, "another-stat", dt.date(2023, 6, 16)] = 1.0

    def known(team, stat, date):
        start = dt.date(2023, 7, 1) if date >= dt.date(2023, 7, 1) else dt.date(2022, 7, 1)
        values = [(d, v) for (t, s, d), v in stats.items() if (t, s) == (team, stat) and start <= d < date and v is not None]
        return max(values)[1] if values else None

    pairs = defaultdict(list)
    for _, season, date, winner, loser, high, low, _ in games:
        for stat in STATS:
            a, b = known(winner, stat, date), known(loser, stat, date)
            if winner != loser and a is not None and b is not None:
                pairs[season, stat].append((a - b, high - low))
    rows = spark.createDataFrame([(*key, value) for key, value in stats.items()], "team_id bigint, stat_name string, stat_date date, stat_value double")
    got = {(r.season, r.stat_name): r for r in matchups.stat_win_value(spark.createDataFrame(games, GAMES), rows).collect()}
    assert got.keys() == pairs.keys() and len(got) == 6
    for key, found in pairs.items():
        scale = sqrt(sum(d * d for d, _ in found) * sum(m * m for _, m in found))
        assert (got[key].games, got[key].higher_wins, got[key].equal_values) == (len(found), sum(d > 0 for d, _ in found), sum(d == 0 for d, _ in found))
        assert got[key].correlation == (pytest.approx(sum(d * m for d, m in found) / scale) if scale else None)
