"""Column functions: HTML pieces, typed fields and implied spreads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtside.functions import html as H
from courtside.functions.fields import clean_team_name, extract, implied_spread, page_mmdd, season_start, to_int


def one(spark, col, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_cells_survive_missing_closing_tags(spark):
    row = "<td>a <b>x</b><td>b &amp; c</td><th>h</th>"
    cells = one(spark, H.cells(F.col("x")), row)
    assert [c["tag"] for c in cells] == ["td", "td", "th"]
    assert [c["html"] for c in cells] == ["a <b>x</b>", "b &amp; c", "h"]


def test_text_trims_nodes_and_decodes_entities(spark):
    assert one(spark, H.text(F.col("x"), " "), " <a>A&amp;M</a>  vs. <b> B </b>") == "A&M vs. B"
    assert one(spark, H.decode_entities(F.col("x")), "&amp;lt;&bull;") == "&lt;•"


def test_own_text_skips_child_elements(spark):
    nodes = one(spark, H.own_text_nodes(F.col("x")), '37.9<span class="seed-gray-block">25</span>')
    assert nodes == ["37.9"]


def test_links_carry_the_text_after_them(spark):
    links = one(spark, H.links(F.col("x")), '<a href="team.php?t=1">One</a> 71, <a href="team.php?t=2">Two</a> 65')
    assert [(l["href"], l["html"], l["tail"]) for l in links] == [
        ("team.php?t=1", "One", " 71, "), ("team.php?t=2", "Two", " 65")]


@pytest.mark.parametrize("name,clean", [
    ("Alder (7)", "Alder"), ("Miami (FL)", "Miami (FL)"), (" Alder St. (12) ", "Alder St."), (None, None)])
def test_clean_team_name(spark, name, clean):
    assert one(spark, clean_team_name(F.col("x")), name) == clean


@pytest.mark.parametrize("heading,mmdd", [
    ("Games for Thursday, February 29th", "02-29"),
    ("Games for Monday, March 1st", "03-01"),
    ("Games for Saturday, November 22nd", "11-22"),
    ("Games for Saturday, Smarch 3rd", None),
    ("No date here", None),
])
def test_page_mmdd(spark, heading, mmdd):
    assert one(spark, page_mmdd(F.col("x")), heading) == mmdd


@pytest.mark.parametrize("prob,score,spread", [
    ("50%", "70-70", 0.0), ("75%", "71-64", 7.459857), ("97%", "80-60", 20.801577),
    ("99.7%", "88-58", 30.0), ("0%", "60-70", None), (None, "70-60", None), ("99%", None, None),
])
def test_implied_spread(spark, prob, score, spread):
    got = spark.createDataFrame([(prob, score)], "p string, s string").select(
        implied_spread(F.col("p"), F.col("s")).alias("r")).first()["r"]
    if spread is None:
        assert got is None
    else:
        assert got == pytest.approx(spread, abs=1e-6)


def test_season_starts_in_july(spark):
    df = spark.createDataFrame([("2024-06-30",), ("2024-07-01",), ("2025-03-20",)], "d string")
    got = [r["s"] for r in df.select(season_start(F.to_date("d")).alias("s")).collect()]
    assert got == [2023, 2024, 2024]


def test_loose_html_files_become_archive_rows(spark, tmp_path):
    from courtside.sources.tables import read_html_files

    folder = tmp_path / "landed"
    folder.mkdir()
    (folder / "2024-03-17.html").write_text("<html><body>Sorry, no games today.</body>\n</html>")
    (folder / "2024-03-18.html").write_text("<html><table id=\"fanmatch-table\"></table></html>")
    rows = read_html_files(spark, str(folder), "slate",
                           "https://ratings.example/games.html?d={name}&lg=0").orderBy("url").collect()
    assert [r["url"] for r in rows] == ["https://ratings.example/games.html?d=2024-03-17&lg=0",
                                        "https://ratings.example/games.html?d=2024-03-18&lg=0"]
    assert [str(r["page_date"]) for r in rows] == ["2024-03-17", "2024-03-18"]
    assert rows[0]["html"].endswith("</html>") and "\n" in rows[0]["html"]
    assert all(r["kind"] == "slate" and r["fetched_at"] is not None and r["stat_name"] is None for r in rows)


def test_nested_readings_compute_a_shared_value_once(spark):
    deep = to_int(extract(H.text(F.col("x"), ""), r"(\d+)"))
    plan = spark.createDataFrame([("<b>7</b>",)], "x string").where(deep > 0)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") <= 2  # the filter and the null check it implies
    assert one(spark, deep, "<b>7</b>") == 7


def test_unclosed_table_and_white_space(spark):
    assert one(spark, H.table_by_id(F.col("x"), "t"), '<p><table id="t"><tr><td>a') == '<table id="t"><tr><td>a'
    assert one(spark, H.first_table(F.col("x")), "<p>no") is None
    assert one(spark, H.ustrip(F.col("x")), "\u00a0\t a b\u2003\n") == "a b"


@pytest.mark.parametrize("page,table", [
    ("<p>x<TABLE a><tr><td>1</TABLE ><table>2</table>", "<TABLE a><tr><td>1</TABLE >"),
    ("<table>1</tables></table", "<table>1</tables></table"),
    ("</table><table>1</table>2", "<table>1</table>"), ("<tables>1</table>", None), (None, None)])
def test_first_table_ends_at_its_closing_tag(spark, page, table):
    assert one(spark, H.first_table(F.col("x")), page) == table


@pytest.mark.parametrize("page,clean", [
    ("a<!-- <td> -->b", "ab"), ("a<SCRIPT>x</script >b", "ab"), ("a<Style>x\n</STYLE>b", "ab"), ("a<span>b</span>", "a<span>b</span>"), (None, None)])
def test_noise_is_removed_however_it_is_written(spark, page, clean):
    assert one(spark, H.strip_noise(F.col("x")), page) == clean
