"""Made-up page markup for tests, written the way the sites write it.

All team names, players, places and numbers here are invented for the tests.
"""

from __future__ import annotations

SLATE_URL = "https://ratings.example/games.html?d={d}&lg={lg}"
BOX_URL = "https://ratings.example/box.php?g={g}"
STAT_URL = "https://statboard.example/stat/{s}?date={d}&lg={lg}"


def team(name: str, href_name: str | None = None) -> str:
    return f'<a href="team.php?team={(href_name or name).replace(" ", "+")}&amp;y=2024">{name}</a>'


def rank(r: str) -> str:
    return f'<span class="seed-gray">{r}</span>'


def venue(city_state: str, arena: str | None) -> str:
    if arena is None:
        return city_state
    return f'{city_state} <a href="arena.php?a=1"><span class="win-prob-link">{arena}</span></a>'


def slate_page(heading: str, rows: list[str], tail: list[str] = ()) -> str:
    body = "\n".join(rows + list(tail))
    return (
        '<html><head><script>var x="<td>not a cell</td>";</script></head><body>\n'
        f'<div class="lh12">{heading}</div>\n'
        '<table id="fanmatch-table"><thead><tr><th>Game</th><th>Prediction</th><th>Time (ET)</th>'
        '<th>Location</th><th>Thrill</th><th>Comeback</th><th>Excitement</th></tr></thead><tbody>\n'
        f"{body}\n</tbody></table><!-- <tr><td>commented</td></tr> --></body></html>"
    )


def row(*cells: str, close: bool = True) -> str:
    end = "</td>" if close else ""
    return "<tr>" + "".join(f"<td>{c}{end}" for c in cells) + "</tr>"


def box_page(lines: list[tuple[str, list[str]]], overtimes: int = 0) -> str:
    head = "<tr><th></th><th>Q1</th><th>Q2</th><th>Q3</th><th>Q4</th>" + "".join(
        f"<th>OT{i + 1}</th>" for i in range(overtimes)) + "<th>T</th></tr>"
    body = "".join("<tr><td>" + name + "</td>" + "".join(f"<td>{v}</td>" for v in vals) + "</tr>"
                   for name, vals in lines)
    return f'<html><body><h2>Box score</h2><table id="linescore-table2">{head}{body}</table></body></html>'


def stat_page(stat: str, rows: list[tuple[int, str, str]]) -> str:
    head = "<tr><th>Rank</th><th>Team</th><th>2024</th><th>Last 3</th><th>Last 1</th><th>Home</th><th>Away</th></tr>"
    body = "".join(f"<tr><td>{r}</td><td>{t}</td><td>{v}</td><td>1</td><td>1</td><td>1</td><td>1</td></tr>"
                   for r, t, v in rows)
    return f'<html><body><h1>{stat}</h1><table class="tr-table">{head}{body}</table></body></html>'
