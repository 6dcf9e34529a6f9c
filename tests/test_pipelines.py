"""The four loads end to end over a small made-up archive.

The archive holds a slate fetched in the morning (games unplayed) and again at
night (results), a stored copy of the night fetch, a failed fetch, a page
whose heading shows another day, an empty day, two box pages (one with an
unreadable cell) and a stat page. All names and numbers are invented.
"""

from __future__ import annotations

from statistics import NormalDist

import pytest
from conftest import day, ts
from pages import BOX_URL, SLATE_URL, STAT_URL, box_page, rank, row, slate_page, stat_page, team, venue

from courtside import jobs

D = "2024-03-17"
URL = SLATE_URL.format(d=D, lg=0)

TEAMS = [(0, "Alder"), (1, "Birch St."), (2, "Cedar A&M"), (3, "Dune Tech")]
ALIASES = [("Univ. of Birch", 1), ("Univ. of Birch", 1), ("Old Dune", None)]
ARENAS = [(10, "Alder Arena", 0), (11, "Neutral Center", None), (12, "Alder Arena", 3)]

MORNING = slate_page("Games for Sunday, March 17th", [
    row(f"{rank('5')} {team('Alder (3)')} at {rank('6')} {team('Birch St.')}",
        "Alder 75-70 (66%) [68]", '7:00 pm <span class="seed-gray-block">ESB</span>',
        venue("Springfield, OH", "Alder Arena"), "55.1"),
])
NIGHT = slate_page("Games for Sunday, March 17th", [
    row(f"{rank('5')} {team('Alder (3)')} 70, {rank('6')} {team('Birch St.')} 75 (OT) [70] MVP: Jo Smith HI-T",
        "Alder 75-70 (66%) [68]", '<a href="box.php?g=1">box</a>',
        venue("Springfield, OH", "Alder Arena"), '61.2<span class="seed-gray-block">4</span>',
        '12.5<span class="seed-gray-block">3</span>', '40.0<span class="win-prob-link">&middot;2&middot;</span>'),
    row(f"{rank('NR')} {team('Cedar A&amp;M')} 60, {rank('NR')} {team('Dune Tech')} 58 [65]",
        "Cedar A&amp;M 88-58 (99.7%) [65]", '<a href="box.php?g=2">box</a>',
        venue("Riverside, CA", "Neutral Center"), "20.0", close=False),
    row(f"NR Zed College at {rank('9')} {team('Alder')}", "", "8:00 pm", venue("Springfield, OH", None), "5.0"),
], tail=[row("Lines of the night"), row("Jo Smith &bull; 30 pts,  9 reb"), row("Points per game: 65.8")])

BOX_ALDER_BIRCH = box_page([("Univ. of Birch", ["20", "15", "18", "17", "5", "75"]),
                            ("Alder", ["18", "17", "15", "15", "5", "70"])], overtimes=1)
BOX_BAD = box_page([("Cedar A&amp;M", ["10", "--", "20", "15", "60"]), ("Dune Tech", ["10", "10", "20", "18", "58"])])

STAT = stat_page("three-point-pct", [(1, "Alder", "38.2%"), (2, "Univ. of Birch", "35.0%"),
                                     (3, "Zed College", "30.0%"), (4, "Cedar A&amp;M", "--")])


def pages():
    night = ("slate", URL, day(D), None, ts("2024-03-18 01:00:00"), NIGHT)
    return [
        ("slate", URL, day(D), None, ts("2024-03-17 08:00:00"), MORNING),
        night,
        night,
        ("slate", URL, day(D), None, ts("2024-03-19 09:00:00"), None),
        ("slate", SLATE_URL.format(d="2024-03-16", lg=0), day("2024-03-16"), None, ts("2024-03-16 09:00:00"),
         slate_page("Games for Sunday, March 17th", [row(f"{team('Alder')} at {team('Dune Tech')}", "", "", "", "")])),
        ("slate", SLATE_URL.format(d="2024-03-15", lg=0), day("2024-03-15"), None, ts("2024-03-15 09:00:00"),
         "<html><body>Sorry, no games today.</body></html>"),
        ("box", BOX_URL.format(g=1), day(D), None, ts("2024-03-18 02:00:00"), BOX_ALDER_BIRCH),
        ("box", BOX_URL.format(g=2), day(D), None, ts("2024-03-18 02:00:00"), BOX_BAD),
        ("stat", STAT_URL.format(s="three-point-pct", d=D, lg=0), day(D), "three-point-pct",
         ts("2024-03-18 06:00:00"), STAT),
    ]


@pytest.fixture()
def base(archive):
    return archive(pages(), TEAMS, ALIASES, ARENAS)


def by(rows, key):
    return {r[key]: r.asDict() for r in rows}


def test_slate_extract_reads_the_newest_fetch(spark, base):
    rows = jobs.slate_extract(spark, base).orderBy("row_pos").collect()
    assert [r["row_pos"] for r in rows] == [1, 2, 3]
    first, second, third = rows
    assert (first["team1"], first["team1_rank"], first["team2"], first["team2_rank"]) == ("Alder (3)", 5, "Birch St.", 6)
    assert (first["winner"], first["winner_score"], first["loser"], first["loser_score"]) == ("Birch St.", 75, "Alder (3)", 70)
    assert (first["ot"], first["possessions"], first["mvp"], first["tournament"]) == (True, 70, "Jo Smith", "HI-T")
    assert (first["predicted_winner"], first["predicted_loser"], first["predicted_score"]) == ("Alder", "Birch St.", "75-70")
    assert (first["win_probability"], first["predicted_possessions"], first["predicted_mov"]) == ("66%", 68, 5.0)
    assert (first["city"], first["state"], first["arena"]) == ("Springfield", "OH", "Alder Arena")
    assert (first["thrill_score"], first["thrill_score_rank"]) == (61.2, 4)
    assert (first["comeback"], first["comeback_rank"], first["excitement"], first["excitement_rank"]) == (12.5, 3, 40.0, 2)
    assert second["team1"] == "Cedar A&M" and second["win_probability"] == "99.7%" and second["thrill_score"] == 20.0
    assert third["team1"] == "Zed College" and third["winner"] is None and third["tip_time"] == "8:00 pm"


def test_results_load_puts_the_winner_first(spark, base):
    games = by(jobs.results_load(spark, base).collect(), "game_id")
    assert set(games) == {"20240317-0-1", "20240317-2-3"}
    g = games["20240317-0-1"]
    assert (g["team1_id"], g["team1_rank"], g["team2_id"], g["team2_rank"]) == (1, "6", 0, "5")
    assert (g["winner_score"], g["loser_score"], g["game_total"], g["actual_score"]) == (75, 70, 145, "75-70")
    assert (g["ot"], g["ot_count"], g["actual_possessions"], g["predicted_possessions"]) == (True, 1, 70, 68)
    assert (g["arena_id"], g["home_team_id"], g["is_neutral_site"], g["location_text"]) == (10, 0, False, "Springfield")
    assert (g["predicted_winner"], g["predicted_loser"], g["season"]) == (0, 1, 2024)
    s = 11.06 * NormalDist().inv_cdf(0.66)
    assert g["underdog_spread"] == pytest.approx(s) and g["favorite_spread"] == pytest.approx(-s)
    h = games["20240317-2-3"]
    assert (h["team1_id"], h["team1_rank"], h["team2_rank"], h["ot"], h["ot_count"]) == (2, "NR", "NR", False, 0)
    assert (h["arena_id"], h["home_team_id"], h["is_neutral_site"]) == (11, None, True)
    assert (h["favorite_spread"], h["underdog_spread"]) == (-30.0, 30.0)


def test_schedule_load_puts_the_predicted_winner_first(spark, base):
    rows = jobs.schedule_load(spark, base).collect()
    assert len(rows) == 2
    s = {(r["team1_id"], r["team2_id"]): r.asDict() for r in rows}
    a = s[(0, 1)]
    assert (a["predicted_winner"], a["predicted_loser"], a["predicted_score"]) == (0, 1, "75-70")
    assert (a["location"], a["home_team_id"], a["predicted_possessions"]) == ("Springfield, OH Alder Arena", 0, 68)
    assert s[(2, 3)]["location"] == "Riverside, CA Neutral Center"


def test_box_score_load_aligns_sides_and_skips_bad_pages(spark, base):
    games = by(jobs.box_score_load(spark, base).collect(), "game_id")
    g = games["20240317-0-1"]
    # Stored team1 is the winner (id 1), listed first on the box page under an alias.
    assert (g["h1_t1_score"], g["h2_t1_score"], g["ot_t1_score"]) == (35, 35, 5)
    assert (g["h1_t2_score"], g["h2_t2_score"], g["ot_t2_score"]) == (35, 30, 5)
    assert (g["ot_count"], g["ot"]) == (1, True)
    bad = games["20240317-2-3"]
    assert bad["h1_t1_score"] is None and bad["ot_count"] == 0


def test_line_scores_rejects_a_page_with_an_unreadable_cell(spark, base):
    rows = jobs.line_scores(spark, base).collect()
    assert {r["box_url"] for r in rows} == {BOX_URL.format(g=1)}
    assert sorted((r["team_name"], r["h1"], r["h2"], r["ot"], r["ot_count"]) for r in rows) == [
        ("Alder", 35, 30, 5, 1), ("Univ. of Birch", 35, 35, 5, 1)]


def test_team_stats_load_resolves_names_and_keeps_null_values(spark, base):
    rows = {r["team_id"]: r.asDict() for r in jobs.team_stats_load(spark, base).collect()}
    assert set(rows) == {0, 1, 2}
    assert rows[0]["stat_value"] == 38.2 and rows[1]["stat_value"] == 35.0 and rows[2]["stat_value"] is None
    assert {(r["season_year"], r["source"], r["stat_name"]) for r in rows.values()} == {(2023, "TR", "three-point-pct")}


def test_page_rejects_gives_every_row_one_verdict(spark, base):
    rows = jobs.page_rejects(spark, base).collect()
    assert len(rows) == len(pages())
    reasons = sorted((r["url"][-20:], r["reject_reason"] or "") for r in rows)
    got = [reason for _, reason in reasons]
    assert got.count("superseded") == 2  # the morning fetch and the stored copy
    assert got.count("no_html") == 1
    assert {"wrong_date", "no_games", "bad_number"} <= set(got)


def test_lines_of_night_cleans_highlights(spark, base):
    rows = jobs.lines_of_night(spark, base).collect()
    assert [r["lines"] for r in rows] == [["Jo Smith 30 pts, 9 reb"]]


def test_unresolved_names_are_reported(spark, base):
    rows = {(r["kind"], r["name"]): r["occurrences"] for r in jobs.unresolved_team_names(spark, base).collect()}
    assert rows == {("slate", "Zed College"): 1, ("stat", "Zed College"): 1}
