"""Pages are parsed once however the jobs filter what they hold, and newest fetches are found by bitmaps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtside import jobs, schemas
from courtside.operators import current
from courtside.plans.stats import build_team_stats, stat_rows
from courtside.sources.tables import Inputs, read_pages

# Made-up pages for these tests.
SLATE = ('<div class="lh12">Games for Saturday, January 18th</div><table id="fanmatch-table"><tbody><tr>'
         '<td>1 <a href="team.php?t=A">A</a> 71, 2 <a href="team.php?t=B">B</a> 65</td><td>A 70-60 (80%)</td><td></td><td></td><td>5</td></tr></tbody></table>')
STAT = "<table><tr><th>Rank</th><th>Team</th><th>2025</th></tr><tr><td>1</td><td>A</td><td>5%</td></tr></table>"


@pytest.fixture
def archive(spark, tmp_path):
    rows = [("slate", f"http://x/s?d=2025-01-18&lg={n}", "2025-01-18", None, f"2025-01-{19 + late} 06:00:00", SLATE) for n in range(3) for late in range(2)]
    rows += [("stat", "http://x/stat/s?lg=0", "2025-01-18", "s", "2025-01-19 06:00:00", STAT)]
    columns = "kind string, url string, page_date string, stat_name string, fetched_at string, html string"
    pages = spark.createDataFrame(rows, columns).withColumn("page_date", F.to_date("page_date")).withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    pages.coalesce(1).write.parquet(f"{tmp_path}/raw_pages.parquet")
    return str(tmp_path)


def row_cuts(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("<tr(?=")


def test_stat_rows_cut_each_page_into_rows_once(spark, archive):
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")
    rows = stat_rows(read_pages(spark, archive))
    assert row_cuts(rows) == 1
    assert [(r["team"], r["value"]) for r in rows.collect()] == [("A", "5%")]


def test_plain_stat_cells_are_taken_as_they_are(spark, tmp_path):
    # A made-up page with plain cells and marked-up ones.
    cells = [("1", " A ", "5%"), ("<b>2</b>", "B &amp; C", "<i>6</i> %"), ("+3", "<a>D</a> E", " 7 "), ("x", "", "--")]
    page = "<table><tr><th>Rank</th><th>Team</th><th>2025</th></tr>" + "".join(f"<tr><td>{r}</td><td>{t}</td><td>{v}</td></tr>" for r, t, v in cells) + "</table>"
    spark.createDataFrame([("stat", "http://x/stat/s?lg=0", "s", page)], "kind string, url string, stat_name string, html string").selectExpr(
        "kind", "url", "date'2025-01-18' page_date", "stat_name", "timestamp_ntz'2025-01-19 06:00:00' fetched_at", "html").write.parquet(f"{tmp_path}/raw_pages.parquet")
    rows = stat_rows(read_pages(spark, str(tmp_path)))
    assert [(r["rank"], r["team"], r["value"]) for r in rows.orderBy("row_pos").collect()] == [(1, "A", "5%"), (2, "B & C", "6%"), (3, "D E", "7"), (None, "", "--")]
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("CASE WHEN (NOT Contains(__c") == 2


@pytest.fixture
def league(spark, archive):
    spark.createDataFrame([(0, "A"), (1, "B")], schemas.TEAMS).write.parquet(f"{archive}/teams.parquet")
    spark.createDataFrame([], schemas.TEAM_ALIASES).write.parquet(f"{archive}/team_aliases.parquet")
    spark.createDataFrame([], schemas.ARENAS).write.parquet(f"{archive}/arenas.parquet")
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")
    return archive


def test_tournament_and_conference_jobs_read_slates_once(spark, league):
    assert row_cuts(jobs.tournament_results(spark, league)) == 0
    assert row_cuts(jobs.conference_standings(spark, league)) == 0


def test_win_streaks_read_slates_once(spark, league):
    streaks = jobs.longest_win_streak(spark, league)
    assert row_cuts(streaks) == 1
    assert sorted((r["team_id"], r["longest_streak"], str(r["streak_end"])) for r in streaks.collect()) == [(0, 1, "2025-01-18"), (1, 0, "None")]


def test_newest_fetches_are_sent_as_one_bitmap_for_each_file(spark, archive, monkeypatch):
    pages = read_pages(spark, archive)
    assert current._newest_places(pages, None).count() == 1
    newest = sorted(map(str, current.current_pages(pages).select("url", "fetched_at").collect()))
    assert len(newest) == 4 and sum("2025, 1, 20" in r for r in newest) == 3
    monkeypatch.setattr(current, "MAX_BITMAPS", 0)
    current._newest_places.cache_clear()
    assert sorted(map(str, current.current_pages(pages).select("url", "fetched_at").collect())) == newest


def test_team_stats_sort_rows_once(spark, league):
    found = build_team_stats(Inputs(spark, league))
    assert found._jdf.queryExecution().executedPlan().toString().count("Sort [team_id") == 1
    assert [(r["team_id"], r["stat_value"]) for r in found.collect()] == [(0, 5.0)]
