"""Game and stat reports against brute-force Python over small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from courtside.operators.merge import upsert
from courtside.operators.topk import top_k_with_ties
from courtside.plans import reports

GAMES_SCHEMA = ("game_id string, game_date date, winner_id bigint, loser_id bigint, winner_score int, "
                "loser_score int, home_team_id bigint, season int")


def made_up_games(n_days=40, teams=6, seed=7):
    """Random round of games: each team plays at most once a day."""
    rng = random.Random(seed)
    rows = []
    start = dt.date(2023, 11, 3)
    for d in range(n_days):
        date = start + dt.timedelta(days=d)
        ids = list(range(teams))
        rng.shuffle(ids)
        for a, b in zip(ids[::2], ids[1::2]):
            if rng.random() < 0.4:
                continue
            w, l = (a, b) if rng.random() < 0.5 else (b, a)
            ws = rng.randint(60, 90)
            home = rng.choice([a, b, None])
            rows.append((f"{date:%Y%m%d}-{min(a, b)}-{max(a, b)}", date, w, l, ws, ws - rng.randint(1, 20), home, 2024))
    return rows


@pytest.fixture(scope="module")
def games(spark):
    return spark.createDataFrame(made_up_games(), GAMES_SCHEMA)


def team_games(rows):
    per = defaultdict(list)
    for gid, d, w, l, ws, ls, home, season in rows:
        per[(w, season)].append((d, gid, True, ws, ls, home))
        per[(l, season)].append((d, gid, False, ls, ws, home))
    for v in per.values():
        v.sort()
    return per


def test_running_record(games):
    expect = {}
    for (t, _), gs in team_games(made_up_games()).items():
        for d, gid, _, _, _, _ in gs:
            expect[(t, gid)] = (sum(g[2] for g in gs if g[0] <= d), sum(not g[2] for g in gs if g[0] <= d))
    got = {(r["team_id"], r["game_id"]): (r["wins_to_date"], r["losses_to_date"])
           for r in reports.running_record(games).collect()}
    assert got == expect


def test_longest_win_streak(games):
    expect = {}
    for (t, s), gs in team_games(made_up_games()).items():
        best, end, run = 0, None, 0
        for d, _, won, _, _, _ in gs:
            run = run + 1 if won else 0
            if run > best:
                best, end = run, d
        expect[(t, s)] = (best, end)
    got = {(r["team_id"], r["season"]): (r["longest_streak"], r["streak_end"])
           for r in reports.longest_win_streak(games).collect()}
    assert got == expect


def test_rest_days(games):
    count, wins = defaultdict(int), defaultdict(int)
    for gs in team_games(made_up_games()).values():
        for prev, cur in zip(gs, gs[1:]):
            rest = min((cur[0] - prev[0]).days, 7)
            count[rest] += 1
            wins[rest] += cur[2]
    got = {r["rest"]: (r["games"], r["win_rate"]) for r in reports.rest_days(games).collect()}
    assert set(got) == set(count)
    for k in count:
        assert got[k][0] == count[k] and got[k][1] == pytest.approx(wins[k] / count[k])


def test_head_to_head_and_season_records(games):
    rows = made_up_games()
    meet = defaultdict(lambda: [0, 0, 0, None])
    for _, d, w, l, *_ in rows:
        a, b = min(w, l), max(w, l)
        m = meet[(a, b)]
        m[0] += 1
        m[1 if w == a else 2] += 1
        m[3] = d if m[3] is None or d > m[3] else m[3]
    got = {(r["team_a"], r["team_b"]): [r["meetings"], r["a_wins"], r["b_wins"], r["last_met"]]
           for r in reports.head_to_head(games).collect()}
    assert got == dict(meet)
    rec = {(r["team_id"], r["season"]): r.asDict() for r in reports.team_season_records(games).collect()}
    for (t, s), gs in team_games(rows).items():
        r = rec[(t, s)]
        assert (r["wins"], r["losses"]) == (sum(g[2] for g in gs), sum(not g[2] for g in gs))
        assert r["points_for"] == sum(g[3] for g in gs) and r["points_against"] == sum(g[4] for g in gs)
        assert r["home_wins"] == sum(g[2] and g[5] == t for g in gs)


def test_top_k_keeps_ties_at_the_cut(spark):
    rng = random.Random(3)
    rows = [(s, i, float(rng.randint(0, 15))) for s in (1, 2) for i in range(200)]
    df = spark.createDataFrame(rows, "season int, id int, v double")
    got = {(r["season"], r["id"]) for r in top_k_with_ties(df, ["season"], F.col("v"), 20, ["id"], buckets=8).collect()}
    expect = set()
    for s in (1, 2):
        vals = sorted((v for ss, _, v in rows if ss == s), reverse=True)
        cut = vals[19]
        expect |= {(s, i) for ss, i, v in rows if ss == s and v >= cut}
    assert got == expect


def test_upsert_lets_a_supplied_null_overwrite(spark):
    old = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, s string, v int")
    new = spark.createDataFrame([(2, None), (3, "c")], "k int, s string")
    got = sorted(map(tuple, upsert(old, new, ["k"]).collect()))
    assert got == [(1, "a", 10), (2, None, 20), (3, "c", None)]


def test_stat_daily_rank_and_change(spark):
    rows = [(1, "x", 5.0, dt.date(2024, 1, 1), 2023), (2, "x", 7.0, dt.date(2024, 1, 1), 2023),
            (3, "x", 7.0, dt.date(2024, 1, 1), 2023), (4, "x", None, dt.date(2024, 1, 1), 2023),
            (1, "x", 6.5, dt.date(2024, 1, 3), 2023)]
    stats = spark.createDataFrame(rows, "team_id bigint, stat_name string, stat_value double, stat_date date, "
                                        "season_year int")
    ranks = {(r["team_id"], r["stat_date"].day): r["rank"] for r in reports.stat_daily_rank(stats).collect()}
    assert ranks == {(1, 1): 3, (2, 1): 1, (3, 1): 1, (4, 1): None, (1, 3): 1}
    change = {(r["team_id"], r["stat_date"].day): r["change"] for r in reports.stat_change(stats).collect()}
    assert change[(1, 3)] == pytest.approx(1.5) and change[(1, 1)] is None


def test_margin_ratings_solve_least_squares(spark):
    import numpy as np

    from courtside.plans.ratings import margin_ratings

    rows = made_up_games(n_days=25, teams=8, seed=11)
    # A second group of teams that never meets the first.
    rows += [("x1", dt.date(2023, 12, 1), 20, 21, 70, 60, None, 2024),
             ("x2", dt.date(2023, 12, 2), 21, 22, 66, 65, None, 2024),
             ("x3", dt.date(2023, 12, 3), 22, 20, 80, 71, None, 2024)]
    got = {(r["season"], r["team_id"]): r["rating"]
           for r in margin_ratings(spark.createDataFrame(rows, GAMES_SCHEMA)).collect()}
    teams = sorted({t for r in rows for t in (r[2], r[3])})
    index = {t: i for i, t in enumerate(teams)}
    a = np.zeros((len(rows), len(teams)))
    y = np.zeros(len(rows))
    for k, r in enumerate(rows):
        a[k, index[r[2]]], a[k, index[r[3]]], y[k] = 1.0, -1.0, r[4] - r[5]
    exact = np.linalg.lstsq(a, y, rcond=None)[0]  # minimum norm: zero mean per connected group
    for t in teams:
        assert got[(2024, t)] == pytest.approx(exact[index[t]], rel=1e-6, abs=1e-6)


def test_latest_stats_before_takes_the_last_earlier_value(spark):
    from courtside.plans.models import latest_stats_before

    games = spark.createDataFrame([("g1", dt.date(2024, 1, 10), 1, 2), ("g2", dt.date(2024, 1, 12), 2, 1)],
                                  "game_id string, game_date date, winner_id bigint, loser_id bigint")
    rows = [(1, "three-point-pct", 30.0, dt.date(2024, 1, 8)), (1, "three-point-pct", 31.0, dt.date(2024, 1, 10)),
            (1, "three-point-pct", None, dt.date(2024, 1, 11)), (2, "three-point-pct", 40.0, dt.date(2024, 1, 12)),
            (2, "free-throw-pct", 70.0, dt.date(2024, 1, 1))]
    stats = spark.createDataFrame(rows, "team_id bigint, stat_name string, stat_value double, stat_date date")
    got = {(r["game_id"], r["side"]): (r["three_point_pct"], r["free_throw_pct"])
           for r in latest_stats_before(games, stats).collect()}
    # Same-day values are not known before tip-off; a NULL value does not hide an earlier one.
    assert got == {("g1", 1): (30.0, None), ("g1", 2): (None, 70.0),
                   ("g2", 1): (None, 70.0), ("g2", 2): (31.0, None)}


def test_elo_ratings_match_a_sequential_pass(spark):
    from courtside.plans.ratings import elo_ratings

    rows = made_up_games(n_days=30, teams=6, seed=5)
    rows += [("x1", dt.date(2023, 12, 1), 20, 21, 70, 60, None, 2024),
             ("x2", dt.date(2023, 12, 1), 22, 23, 66, 65, None, 2024),
             ("x3", dt.date(2023, 12, 3), 21, 22, 80, 71, None, 2025)]
    expect, played = {}, defaultdict(int)
    for gid, d, w, l, _, _, _, season in sorted(rows, key=lambda r: (r[7], r[1], r[0])):
        rw, rl = expect.get((w, season), 1500.0), expect.get((l, season), 1500.0)
        change = 20.0 * (1 - 1 / (1 + 10 ** ((rl - rw) / 400)))
        expect[(w, season)], expect[(l, season)] = rw + change, rl - change
        played[(w, season)] += 1
        played[(l, season)] += 1
    got = {(r["team_id"], r["season"]): (r["elo"], r["games"])
           for r in elo_ratings(spark.createDataFrame(rows, GAMES_SCHEMA)).collect()}
    assert set(got) == set(expect)
    for k, v in expect.items():
        assert got[k][0] == pytest.approx(v) and got[k][1] == played[k]
