"""The slate parser against an independent parser built on Python's html.parser.

Runs over the whole smallest sample archive: current slates (newest fetch with
HTML per address, printed date equal to the requested one), game rows of five
or more cells, completed results read from the game cell's text.
"""

from __future__ import annotations

import os
import re
from datetime import date
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from courtside import jobs

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December"]


class SlateReader(HTMLParser):
    """Heading text and the td cells (as text nodes) of each tbody row of the games table."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.skip = 0
        self.heading: list[str] | None = None
        self.in_heading = False
        self.state = "before"  # before, table, body, after
        self.rows: list[list[list[str]]] = []
        self.cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag in ("script", "style"):
            self.skip += 1
        elif tag == "div" and self.heading is None and "lh12" in (a.get("class") or "").split():
            self.heading, self.in_heading = [], True
        elif tag == "table" and self.state == "before" and a.get("id") == "fanmatch-table":
            self.state = "table"
        elif tag == "tbody" and self.state == "table":
            self.state = "body"
        elif tag == "tr" and self.state == "body":
            self.rows.append([])
            self.cell = None
        elif tag == "td" and self.state == "body" and self.rows:
            self.cell = []
            self.rows[-1].append(self.cell)

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip -= 1
        elif tag == "div":
            self.in_heading = False
        elif tag == "td":
            self.cell = None
        elif tag in ("tbody", "table") and self.state in ("table", "body"):
            self.state = "after"

    def handle_data(self, data):
        if self.skip:
            return
        if self.in_heading:
            self.heading.append(data)
        if self.cell is not None:
            self.cell.append(data)


def result(game: str) -> tuple[str, int, str, int] | None:
    """Both names and scores of ``rank name score, rank name score``, read word by word; None for other texts."""
    words = game.split(" ")
    ranks = [i for i, w in enumerate(words) if w == "NR" or w.isdigit()]
    commas = [i for i, w in enumerate(words) if w[-1:] == "," and w[:-1].isdigit()]
    if not ranks or not commas or ranks[0] + 2 > commas[0]:
        return None
    second = words[commas[0] + 1 :]
    scores = [i for i, w in enumerate(second) if i > 1 and w.isdigit()]
    if not scores or not (second[0] == "NR" or second[0].isdigit()):
        return None
    return " ".join(words[ranks[0] + 1 : commas[0]]), int(words[commas[0]][:-1]), " ".join(second[1 : scores[0]]), int(second[scores[0]])


def text(nodes: list[str]) -> str:
    return " ".join(n.strip() for n in nodes if n.strip())


def expected_completed(base: str) -> set[tuple]:
    pages = pq.read_table(f"{base}/raw_pages.parquet").to_pylist()
    newest: dict[str, dict] = {}
    for p in pages:
        if p["kind"] != "slate" or p["html"] is None:
            continue
        cur = newest.get(p["url"])
        if cur is None or (p["fetched_at"], p["html"]) > (cur["fetched_at"], cur["html"]):
            newest[p["url"]] = p
    out = set()
    for url, p in newest.items():
        if p["page_date"] is None or "Sorry, no games today." in p["html"]:
            continue
        r = SlateReader()
        r.feed(p["html"])
        m = re.search(r"for \w+, (\w+) (\d{1,2})[a-z]{2}", "".join(r.heading or []))
        if not m or m.group(1) not in MONTHS:
            continue
        if date(2000, MONTHS.index(m.group(1)) + 1, int(m.group(2))).strftime("%m-%d") != p["page_date"].strftime("%m-%d"):
            continue
        for pos, cells in enumerate(r.rows, start=1):
            if len(cells) < 5:
                continue
            game = text(cells[0]).split("MVP:")[0].strip()
            found = result(game)
            if found:
                one, s1, two, s2 = found
                out.add((url, pos, one, s1, two, s2, one if s1 > s2 else two))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_completed_games_match_an_independent_parser(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = {(r["url"], r["row_pos"], r["team1"], r["team1_score"], r["team2"], r["team2_score"], r["winner"])
           for r in jobs.completed_game_parse(spark, base).collect()}
    expect = expected_completed(base)
    assert len(expect) > 0
    assert got == expect


class TableReader(HTMLParser):
    """Rows of one table (by id, or the first table) as lists of (tag, text nodes) cells."""

    def __init__(self, table_id: str | None):
        super().__init__(convert_charrefs=True)
        self.table_id = table_id
        self.skip = 0
        self.state = "before"
        self.rows: list[list[tuple[str, list[str]]]] = []
        self.cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag in ("script", "style"):
            self.skip += 1
        elif tag == "table" and self.state == "before" and (self.table_id is None or a.get("id") == self.table_id):
            self.state = "in"
        elif tag == "tr" and self.state == "in":
            self.rows.append([])
            self.cell = None
        elif tag in ("td", "th") and self.state == "in" and self.rows:
            self.cell = []
            self.rows[-1].append((tag, self.cell))

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip -= 1
        elif tag in ("td", "th"):
            self.cell = None
        elif tag == "table" and self.state == "in":
            self.state = "after"

    def handle_data(self, data):
        if not self.skip and self.cell is not None:
            self.cell.append(data)


def newest_pages(base: str, kind: str) -> dict[str, dict]:
    newest: dict[str, dict] = {}
    for p in pq.read_table(f"{base}/raw_pages.parquet").to_pylist():
        if p["kind"] == kind and p["html"] is not None:
            cur = newest.get(p["url"])
            if cur is None or (p["fetched_at"], p["html"]) > (cur["fetched_at"], cur["html"]):
                newest[p["url"]] = p
    return newest


def as_int(t: str):
    return int(t) if re.fullmatch(r"[+-]?\d{1,9}", t) else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_line_scores_match_an_independent_parser(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    expect = set()
    for url, p in newest_pages(base, "box").items():
        r = TableReader("linescore-table2")
        r.feed(p["html"])
        if not r.rows:
            continue
        header = [text(c) for tag, c in r.rows[0] if tag == "th"]
        if not all(q in header for q in ("Q1", "Q2", "Q3", "Q4", "T")):
            continue
        lines = [[text(c) for tag, c in row if tag == "td"] for row in r.rows[1:]]
        lines = [line for line in lines if line]
        idx = {q: header.index(q) for q in ("Q1", "Q2", "Q3", "Q4", "T")}
        vals = [{q: as_int(line[i]) if i < len(line) else None for q, i in idx.items()} for line in lines]
        if any(v is None for line in vals for v in line.values()):
            continue
        ot_count = max(0, len(header) - 6)
        for pos, (line, v) in enumerate(zip(lines, vals), start=1):
            h1, h2 = v["Q1"] + v["Q2"], v["Q3"] + v["Q4"]
            expect.add((url, pos, line[0], h1, h2, v["T"] - h1 - h2 if ot_count else 0, ot_count))
    got = {(r["box_url"], r["row_pos"], r["team_name"], r["h1"], r["h2"], r["ot"], r["ot_count"])
           for r in jobs.line_scores(spark, base).collect()}
    assert len(expect) > 0
    assert got == expect


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stat_rows_match_an_independent_parser(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    expect = set()
    for url, p in newest_pages(base, "stat").items():
        r = TableReader(None)
        r.feed(p["html"])
        if not r.rows:
            continue
        header = [text(c) for tag, c in r.rows[0] if tag == "th"]
        if "Team" not in header:
            continue
        t = header.index("Team")
        lines = [[text(c) for tag, c in row if tag == "td"] for row in r.rows]
        lines = [line for line in lines if line]
        for pos, line in enumerate(lines, start=1):
            expect.add((url, pos, line[t] if t < len(line) else None, line[2] if len(line) > 2 else None))
    got = {(r["url"], r["row_pos"], r["team"], r["value"]) for r in jobs.stat_rows(spark, base).collect()}
    assert len(expect) > 0
    assert got == expect
