"""Day loads, game history and matchup reports against plain Python, on made-up games and the smallest sample."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from statistics import mean

import pytest

from courtside import jobs, schemas
from courtside.functions import html as H
from courtside.operators.ranks import rank_within
from courtside.plans import matchups
from conftest import day, ts
from pages import BOX_URL, SLATE_URL, STAT_URL, box_page, rank, row, slate_page, stat_page, team

# Made-up teams.
TEAMS = [(0, "Alder"), (1, "Birch"), (2, "Cedar")]


def result(a: str, sa: int, b: str, sb: int, g: int | None = None, prediction: str = "") -> str:
    box = f'<a href="box.php?g={g}">box</a>' if g else ""
    return row(f"{rank('5')} {team(a)} {sa}, {rank('6')} {team(b)} {sb} [70]", prediction, box, "", "1.0")


def slate(date: str, heading: str, fetched: str, *rows: str) -> tuple:
    return ("slate", SLATE_URL.format(d=date, lg=0), day(date), None, ts(fetched), slate_page(f"Games for {heading}", list(rows)))


BOX = box_page([("Alder", ["20", "15", "15", "20", "70"]), ("Birch", ["10", "15", "15", "20", "60"])])


@pytest.fixture()
def season(archive):
    """Three days in March; box pages ask for no date, and one was fetched weeks later."""
    return archive([
        slate("2024-03-17", "Sunday, March 17th", "2024-03-18 01:00:00", result("Alder", 70, "Birch", 60, 1)),
        slate("2024-03-18", "Monday, March 18th", "2024-03-19 01:00:00", result("Alder", 70, "Birch", 60, 2), result("Nobody", 1, "Cedar", 2)),
        slate("2024-03-19", "Sunday, March 17th", "2024-03-20 01:00:00", result("Cedar", 70, "Birch", 60)),
        ("box", BOX_URL.format(g=1), None, None, ts("2024-03-18 02:00:00"), BOX),
        ("box", BOX_URL.format(g=2), None, None, ts("2024-05-01 02:00:00"), BOX),
        ("stat", STAT_URL.format(s="three-point-pct", d="2024-03-18", lg=0), day("2024-03-18"), "three-point-pct", ts("2024-03-18 06:00:00"),
         stat_page("three-point-pct", [(1, "Alder", "38.2%"), (2, "Nobody", "30%")])),
    ], TEAMS)


def test_a_tie_between_fetches_goes_to_the_greatest_html(spark, archive):
    d = "2024-03-17"
    same = [slate(d, "Sunday, March 17th", "2024-03-18 01:00:00", result("Alder", n, "Birch", 60)) for n in (70, 90, 80, 90)]
    folder = archive([*same, slate(d, "Sunday, March 17th", "2024-03-17 01:00:00", result("Alder", 99, "Birch", 60))], TEAMS)
    assert [r.team1_score for r in jobs.completed_game_parse(spark, folder).collect()] == [90]
    states = jobs.game_history(spark, folder).orderBy("valid_from").collect()
    assert [(r.winner_score, r.fetches) for r in states] == [(99, 1), (90, 1)]


def test_history_keeps_a_state_that_returns(spark, archive):
    d, words = "2024-03-17", "Sunday, March 17th"
    early = row(f"{rank('5')} {team('Alder')} vs. {rank('6')} {team('Birch')}", "", "", "", "1.0")
    first, second = result("Alder", 70, "Birch", 60), result("Alder", 60, "Birch", 70)
    fetched = [("10", early), ("11", early), ("12", first), ("13", second), ("14", result("Alder", 1, "Cedar", 2)), ("15", first), ("16", first)]
    folder = archive([slate(d, words, f"2024-03-17 {hour}:00:00", game) for hour, game in fetched] + [slate(d, words, "2024-03-17 16:00:00", first)], TEAMS)
    rows = jobs.game_history(spark, folder).where("game_id = '20240317-0-1'").orderBy("valid_from").collect()
    assert [(r.valid_from.hour, r.valid_to and r.valid_to.hour, r.completed, r.winner_id, r.winner_score, r.fetches) for r in rows] == [
        (10, 12, False, None, None, 2), (12, 13, True, 0, 70, 1), (13, 15, True, 1, 70, 1), (15, None, True, 0, 70, 2)]


@pytest.fixture(scope="module")
def games(spark):
    """A made-up season and a half of 9 teams, with a game of a team against itself and predictions for most games."""
    draw, rows = random.Random(4), []
    for i in range(130):
        w, l = draw.sample(range(8), 2) if i else (8, 8)
        if i == 1:
            w, l = 8, 0
        date = dt.date(2024, 3, 1) + dt.timedelta(days=i if i < 40 else 200 + i // 2)
        spread = draw.choice([None, 5.0, 7.5, 10.0])
        rows.append({"game_id": f"g{i}", "game_date": date, "season": 2024 if i < 40 else 2025, "winner_id": w, "loser_id": l, "winner_score": 70 + draw.randrange(12), "loser_score": 65,
                     "predicted_winner": draw.choice([w, l]) if spread else None, "favorite_spread": -spread if spread else None, "underdog_spread": spread})
    return rows, spark.createDataFrame([tuple(r.get(f.name) for f in schemas.GAMES.fields) for r in rows], schemas.GAMES).cache()


def test_strength_of_schedule_equals_plain_averages(games):
    rows, table = games
    met = defaultdict(list)
    for r in rows:
        if r["winner_id"] != r["loser_id"]:
            met[r["season"], r["winner_id"]].append((r["loser_id"], 1))
            met[r["season"], r["loser_id"]].append((r["winner_id"], 0))

    def average(values):
        values = [v for v in values if v is not None]
        return mean(values) if values else None

    def without(s, t, other):
        return average([won for o, won in met[s, t] if o != other])

    owp = {(s, t): average([without(s, o, t) for o, _ in played]) for (s, t), played in met.items()}
    found = {(r.season, r.team_id): r for r in matchups.strength_of_schedule(table).collect()}
    assert set(found) == set(met)
    for (s, t), played in met.items():
        wp, oowp = mean(won for _, won in played), average([owp[s, o] for o, _ in played])
        rpi = None if None in (owp[s, t], oowp) else 0.25 * wp + 0.5 * owp[s, t] + 0.25 * oowp
        assert found[s, t][2:] == pytest.approx((len(played), wp, owp[s, t], oowp, rpi))


def test_spread_covers_add_up(games):
    rows, table = games
    want = defaultdict(list)
    for r in rows:
        if r["predicted_winner"] is not None and r["winner_id"] != r["loser_id"]:
            margin = r["winner_score"] - r["loser_score"]
            for t, m in ((r["winner_id"], margin), (r["loser_id"], -margin)):
                want[t, r["season"]].append(m + (r["favorite_spread"] if t == r["predicted_winner"] else r["underdog_spread"]))
    found = {(r.team_id, r.season): r[2:] for r in matchups.spread_cover_record(table).collect()}
    assert found == {k: (sum(e > 0 for e in v), sum(e < 0 for e in v), sum(e == 0 for e in v), pytest.approx(mean(v))) for k, v in want.items()}
    assert sum(r[0] for r in found.values()) == sum(r[1] for r in found.values())


def test_preview_knows_nothing_of_the_day_itself(spark, games):
    rows, table = games
    schedule = table.selectExpr("game_date", "winner_id team1_id", "loser_id team2_id").dropDuplicates()
    dates = [dt.date(2024, 2, 28) + dt.timedelta(days=3 * i) for i in range(100)]
    stats = [(t, "three-point-pct", None if (i + t) % 7 == 0 else float(i), d, 0, "TR") for t in range(9) for i, d in enumerate(dates)]
    found = matchups.matchup_preview(schedule, table, spark.createDataFrame(stats, schemas.TEAM_DAILY_STATS)).collect()
    assert len(found) == 2 * len({(r["game_date"], r["winner_id"], r["loser_id"]) for r in rows if r["winner_id"] != r["loser_id"]})

    def year(d):
        return d.year - (d.month < 7)

    for f in found:
        def earlier(d):
            return d < f.game_date and year(d) == year(f.game_date)

        past = [(r["game_date"], (1 if r["winner_id"] == f.team_id else -1) * (r["winner_score"] - r["loser_score"])) for r in rows
                if f.team_id in (r["winner_id"], r["loser_id"]) and r["winner_id"] != r["loser_id"] and earlier(r["game_date"])]
        value = [v for t, _, v, d, *_ in stats if t == f.team_id and v is not None and earlier(d)]
        assert (f.wins, f.losses, f.avg_margin) == (sum(m > 0 for _, m in past), sum(m < 0 for _, m in past), pytest.approx(mean(m for _, m in past)) if past else None)
        assert f.rest_days == ((f.game_date - max(d for d, _ in past)).days if past else None)
        assert f.three_point_pct == (value[-1] if value else None) and f.two_point_pct is None


def test_ranks_share_ties_in_every_group(spark):
    rows = [(i % 3, (i * 7 % 50) / 10) for i in range(300)]
    found = rank_within(spark.createDataFrame(rows, "season int, rating double"), "season", "rating", "place").collect()
    assert len(found) == 300
    assert all(r.place == 1 + sum(s == r.season and v > r.rating for s, v in rows) for r in found)


def test_missing_pages_are_those_without_html(spark, season):
    found = jobs.missing_stat_box_pages(spark, season)
    assert found.where("kind = 'box'").count() == 0
    stats = {r.url for r in found.collect()}
    assert STAT_URL.format(s="three-point-pct", d="2024-03-18", lg=0) not in stats
    assert STAT_URL.format(s="two-point-pct", d="2024-03-18", lg=0) in stats and len(stats) == found.count()


def test_own_text_is_found_outside_elements_of_any_depth(spark):
    from pyspark.sql import functions as F

    nested = "a<br>b" + "<b>" * 6 + "no" + "</b>" * 6 + "<i>no<img src='x'>no</i>c"
    assert spark.createDataFrame([(nested,)], "x string").select(H.own_text(F.col("x"), "|")).first()[0] == "a|b|c"


def test_day_figures_are_read_by_their_labels(spark, archive):
    lines = ["Points per game: 61.0 Average efficiency: 105.3 Possessions per 40 minutes: 67.5", "Mean absolute error of predicted total score: 10.5 Bias: +4.6",
             "Mean absolute error of predicted margin: 7.2", "Record of favorites today: 1-0 (expected: 0.8-0.2) Exact margin: 1 of 1"]
    page = slate("2024-03-17", "Sunday, March 17th", "2024-03-18 01:00:00", result("Alder", 70, "Birch", 60), *[row(x) for x in lines])
    found = jobs.day_summary_extract(spark, archive([page], TEAMS)).first()
    assert found[5:] == (61.0, 105.3, 67.5, 10.5, 4.6, 7.2, "1-0", "0.8-0.2", "1/1")


def test_a_week_equals_the_load_of_everything(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    first, last = dt.date(2025, 3, 14), dt.date(2025, 3, 20)
    every = {r.game_id: r for r in jobs.results_load(spark, base).where("game_date between '2025-03-14' and '2025-03-20'").collect()}
    boxes = {r.game_id: r for r in jobs.box_score_load(spark, base).collect()}
    week = jobs.date_range_load(spark, base, first, last).collect()
    assert {r.game_id for r in week} == set(every)
    for r in week:
        box = boxes[r.game_id]
        assert all(r[c] == box[c] for c in box.__fields__)
        assert all(r[c] == every[r.game_id][c] for c in schemas.RESULT_COLUMNS if c not in ("ot", "ot_count"))
