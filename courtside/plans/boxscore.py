"""Box scores: period points per side, added to stored games.

Both page kinds are reduced to narrow rows before any join (links from the
slates, line rows from the box pages), so no HTML is shuffled into a join.
The links join the lines on the box URL and the games on date and the
unordered team pair, an equi-join on ``least``/``greatest`` of the two ids,
which finds a game whichever team a page lists first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions import html as H
from courtside.functions.fields import clean_team_name, to_int
from courtside.operators.current import current_pages
from courtside.operators.joins import small
from courtside.operators.resolve import resolve, team_lookup
from courtside.plans.slate import TABLE_ID, current_slates
from courtside.schemas import PERIOD_COLUMNS
from courtside.sources.tables import Inputs

LINE_TABLE_ID = "linescore-table2"
# Header names of the four quarters and the total on a box page.
QUARTERS = ["Q1", "Q2", "Q3", "Q4"]
TOTAL = "T"


def _page_base(url: Column) -> Column:
    """Directory part of a page address, for resolving relative links."""
    return F.regexp_extract(url, r"^([^?#]*/)", 1)


def box_links(pages: DataFrame) -> DataFrame:
    """Box-score link of each listed game: ``(game_date, league, team1, team2, box_url, row_pos, url)``.

    Rows of the games table with exactly two team links and a box link; the
    first box link, made absolute against the slate's address. A repeated
    ordered pair on one page keeps the later row.
    """
    sl = current_slates(pages)
    table = H.table_by_id(H.strip_noise(F.col("html")), TABLE_ID)
    rows = sl.select("url", "league", F.col("page_date").alias("game_date"),
                     F.posexplode(H.rows(table)).alias("__i", "__row"))
    # Exploded as an expression, so that the filter below cannot read the links again.
    rows = rows.select("*", F.explode(F.array(H.links(F.col("__row")))).alias("__links"))
    links = F.col("__links")
    team_texts = F.transform(F.filter(links, lambda l: l["href"].contains("team.php?")),
                             lambda l: H.ustrip(H.raw_text(l["html"])))
    box_hrefs = F.transform(F.filter(links, lambda l: l["href"].contains("box.php?")),
                            lambda l: H.decode_entities(l["href"]))
    r = rows.select("url", "league", "game_date", (F.col("__i") + 1).cast("int").alias("row_pos"),
                    team_texts.alias("teams"), box_hrefs.alias("boxes"))
    r = r.where((F.size("teams") == 2) & (F.size("boxes") >= 1))
    r = r.select("game_date", "league", F.get("teams", 0).alias("team1"), F.get("teams", 1).alias("team2"),
                 F.concat(_page_base(F.col("url")), F.get("boxes", 0)).alias("box_url"), "row_pos", "url")
    key = ["game_date", "league", "team1", "team2"]
    return (r.groupBy(*key).agg(F.max(F.struct("row_pos", "box_url", "url")).alias("w"))
            .select(*key, "w.box_url", "w.row_pos", "w.url"))


def box_pages(pages: DataFrame) -> DataFrame:
    """Per current box page: header cells, line rows and whether every number reads.

    Adds ``has_table``, ``header`` (th texts), ``__vals`` (one struct per line
    row: team name and the Q1-Q4 and T numbers, NULL where unreadable) and
    ``readable``.

    The header positions are carried into every line as a struct field
    (``arrays_zip`` with a repeated index struct) rather than referenced from
    inside the array lambda: an outer column used in a lambda is inlined by the
    optimizer and recomputed for every element.
    """
    cur = current_pages(pages, "box")
    table = H.table_by_id(H.strip_noise(F.col("html")), LINE_TABLE_ID)
    df = cur.withColumn("__rows", H.rows(table)).withColumn("has_table", table.isNotNull())
    df = df.withColumn("header", F.transform(H.th_cells(F.get(F.col("__rows"), 0)), lambda c: H.text(c, "")))
    df = df.withColumn("__lines", F.filter(F.transform(F.filter(F.col("__rows"), lambda x, i: i > 0), H.td_cells),
                                           lambda c: F.size(c) > 0))
    names = QUARTERS + [TOTAL]
    df = df.withColumn("__idx", F.struct(*[F.array_position(F.col("header"), q).cast("int").alias(q) for q in names]))
    df = df.withColumn("__all_found", F.forall(F.array(*[F.col("__idx")[q] > 0 for q in names]), lambda b: b))
    zipped = F.arrays_zip(F.col("__lines").alias("c"),
                          F.array_repeat(F.col("__idx"), F.size(F.col("__lines"))).alias("k"))

    def line(z: Column) -> Column:
        c, k = z["c"], z["k"]
        return F.struct(
            H.ustrip(H.raw_text(F.get(c, 0))).alias("team_name"),
            *[to_int(H.text(F.get(c, k[q] - 1), "")).alias(q.lower()) for q in names],
        )

    df = df.withColumn("__vals", F.transform(zipped, line))
    numbers_ok = F.forall(F.col("__vals"), lambda v: F.greatest(*[v[q.lower()].isNull().cast("int") for q in names]) == 0)
    df = df.withColumn("readable", F.col("has_table") & F.col("__all_found") & F.coalesce(numbers_ok, F.lit(True)))
    return df.drop("__rows", "__lines", "__idx", "__all_found", "html")


def line_scores(pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Per-team period scores of every readable box page.

    ``h1 = Q1 + Q2``, ``h2 = Q3 + Q4``, ``ot_count = max(0, header cells - 6)``
    and ``ot = T - h1 - h2`` when there was overtime, else 0. A page with any
    unreadable number gives no rows at all.
    """
    # Exploding ``when(readable, lines)`` drops unreadable pages without a
    # filter: a filter on the parsed flag would be pushed below the parsing
    # projections and evaluate the whole parse a second time.
    bp = box_pages(pages) if parsed is None else parsed
    x = bp.select(F.col("url").alias("box_url"), "page_date",
                  F.greatest(F.lit(0), F.size("header") - 6).cast("int").alias("ot_count"),
                  F.posexplode(F.when(F.col("readable"), F.col("__vals"))).alias("__i", "v"))
    h1 = F.col("v.q1") + F.col("v.q2")
    h2 = F.col("v.q3") + F.col("v.q4")
    return x.select(
        "box_url", (F.col("__i") + 1).cast("int").alias("row_pos"), F.col("v.team_name").alias("team_name"),
        h1.alias("h1"), h2.alias("h2"),
        F.when(F.col("ot_count") > 0, F.col("v.t") - h1 - h2).otherwise(F.lit(0)).alias("ot"),
        "ot_count", "page_date",
    )


def links_of(inp: Inputs) -> DataFrame:
    """The box links of ``inp``'s slates, read once and kept, as every step of a box load needs them."""
    if inp.links is None:
        inp.links = box_links(inp.pages).checkpoint()
    return inp.links


def resolved_box_links(inp: Inputs) -> DataFrame:
    """Box links whose two names resolve (aliases win), with the unordered pair."""
    lookup = small(team_lookup(inp.teams, inp.aliases, alias_wins=True))
    bl = links_of(inp)
    bl = bl.withColumn("__n1", clean_team_name(F.col("team1"))).withColumn("__n2", clean_team_name(F.col("team2")))
    bl = resolve(bl, lookup, "__n1", "team1_id")
    bl = resolve(bl, lookup, "__n2", "team2_id")
    return (bl.where(F.col("team1_id").isNotNull() & F.col("team2_id").isNotNull())
            .withColumn("lo", F.least("team1_id", "team2_id"))
            .withColumn("hi", F.greatest("team1_id", "team2_id"))
            .drop("__n1", "__n2"))


def box_games(inp: Inputs) -> DataFrame:
    """Resolved box links whose page parses: one row per link with its lines' count."""
    links = resolved_box_links(inp)
    parsed = line_scores(inp.pages).select("box_url", "ot_count").distinct()
    return links.join(parsed, "box_url", "inner")


def period_updates(inp: Inputs, games: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Period scores for stored games, sides aligned to the stored team order.

    One row per stored game that a parsed box page matches: the six period
    columns (NULL for a side the page lacks) and the box overtime count.
    """
    lookup = small(team_lookup(inp.teams, inp.aliases, alias_wins=True))
    links = resolved_box_links(inp)
    lines = line_scores(inp.pages) if lines is None else lines
    stored = games.select("game_id", "game_date", F.col("team1_id").alias("g1"), F.col("team2_id").alias("g2"),
                          F.least("team1_id", "team2_id").alias("lo"),
                          F.greatest("team1_id", "team2_id").alias("hi"))
    matched = links.join(stored, ["game_date", "lo", "hi"], "inner")
    matched = matched.join(lines.select("box_url").distinct(), "box_url", "left_semi")
    # One box page per game: the last listed row.
    chosen = (matched.groupBy("game_id", "g1", "g2")
              .agg(F.max(F.struct("league", "row_pos", "box_url")).alias("w"))
              .select("game_id", "g1", "g2", F.col("w.box_url").alias("box_url")))
    counts = chosen.join(lines.select("box_url", "ot_count").distinct(), "box_url", "inner") \
        .select("game_id", "ot_count")
    lines = resolve(lines.withColumn("__n", clean_team_name(F.col("team_name"))), lookup, "__n", "line_team_id")
    per_side = chosen.join(lines, "box_url", "inner")
    side = (F.when(F.col("line_team_id") == F.col("g1"), F.lit(1))
            .when(F.col("line_team_id") == F.col("g2"), F.lit(2)))
    per_side = per_side.withColumn("side", side)
    last = (per_side.where(F.col("side").isNotNull())
            .groupBy("game_id", "side")
            .agg(F.max(F.struct("row_pos", "h1", "h2", "ot")).alias("w")))
    wide = last.groupBy("game_id").agg(
        *[F.max(F.when(F.col("side") == s, F.col(f"w.{p}"))).alias(f"{p}_t{s}_score")
          for s in (1, 2) for p in ("h1", "h2", "ot")]
    )
    return counts.join(wide, "game_id", "left").select("game_id", *PERIOD_COLUMNS, "ot_count")


def box_row_counts(inp: Inputs, games: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Per date: box rows found (slate links whose page reads), matched to a stored game, and skipped."""
    parsed = (line_scores(inp.pages) if lines is None else lines).select("box_url").distinct()
    stored = games.select("game_date", F.least("team1_id", "team2_id").alias("lo"),
                          F.greatest("team1_id", "team2_id").alias("hi")).distinct()
    found = links_of(inp).join(parsed, "box_url", "left_semi").groupBy("game_date").agg(F.count(F.lit(1)).alias("box_rows"))
    matched = (resolved_box_links(inp).join(parsed, "box_url", "left_semi").join(stored, ["game_date", "lo", "hi"], "left_semi")
               .groupBy("game_date").agg(F.count(F.lit(1)).alias("matched")))
    matches = F.coalesce("matched", F.lit(0))
    return found.join(matched, "game_date", "left").select(
        "game_date", "box_rows", matches.alias("matched"), (F.col("box_rows") - matches).alias("skipped"))


def apply_period_updates(games: DataFrame, updates: DataFrame) -> DataFrame:
    """Update stored games in place: never insert; a supplied NULL overwrites.

    ``ot_count`` comes from the box page when one matched, and ``ot`` is
    recomputed from it.
    """
    u = updates.select("game_id", F.lit(True).alias("__hit"),
                       *[F.col(c).alias(f"__u_{c}") for c in PERIOD_COLUMNS + ["ot_count"]])
    j = games.join(u, "game_id", "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    out = j
    for c in PERIOD_COLUMNS + ["ot_count"]:
        base = F.col(c) if c in games.columns else F.lit(None).cast("int")
        out = out.withColumn(c, F.when(hit, F.col(f"__u_{c}")).otherwise(base))
    out = out.withColumn("ot", F.col("ot_count") > 0)
    return out.drop("__hit", *[f"__u_{c}" for c in PERIOD_COLUMNS + ["ot_count"]])


def line_scores_rejects(pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Box pages that cannot be loaded, with a reason."""
    bp = box_pages(pages) if parsed is None else parsed
    return bp.where(~F.col("readable")).select(
        F.lit("box").alias("pipeline"), "page_date", "url", F.lit(None).cast("int").alias("row_pos"),
        F.when(~F.col("has_table"), F.lit("no_table")).otherwise(F.lit("bad_number")).alias("reject_reason"),
        F.lit(None).cast("string").alias("detail"),
    )
