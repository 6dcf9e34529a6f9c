"""Reading HTML tables with native Spark column expressions.

Pages are flat, machine-written tables, so every step here is a regular
expression, a split or an array lambda that runs inside the JVM: no Python
worker sees a page. Cells are cut at the next *opening* cell tag, which keeps
rows whose closing ``</td>`` tags are missing from bleeding into one cell.

Every function takes and returns :class:`pyspark.sql.Column` objects so the
callers can compose them inside one ``select``. Spark copies an expression to every
place that reads it, so a value that a function reads twice is bound with
:func:`once`; nested functions would otherwise repeat the work many times over.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.memo import reused

# Named and numeric HTML entities decoded after tags are removed, as
# (entity, character) pairs. ``&amp;`` is applied last so that ``&amp;lt;``
# decodes to the text ``&lt;`` and not to ``<``.
ENTITIES = [
    ("&nbsp;", "\u00a0"),
    ("&middot;", "·"),
    ("&bull;", "•"),
    ("&quot;", '"'),
    ("&apos;", "'"),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&ndash;", "–"),
    ("&mdash;", "—"),
    ("&hellip;", "…"),
    ("&eacute;", "é"),
    ("&#160;", "\u00a0"),
    ("&#183;", "·"),
    ("&#8226;", "•"),
    ("&#34;", '"'),
    ("&#39;", "'"),
    ("&#x27;", "'"),
    ("&#60;", "<"),
    ("&#62;", ">"),
    ("&#38;", "&"),
    ("&amp;", "&"),
]

# What Unicode counts as white space.
WHITE_SPACE = "\t\n\x0b\f\r \x85\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# The opening tag of an element that can hold others: not empty by its name, nor closed at once.
_OPENS = r"(?i)^<(?!area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr)[a-z][^>]*(?<!/)>$"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), lambda x: use(x)), 1)


def _decoded(x: Column) -> Column:
    """:func:`decode_entities` of a value at hand; most texts have no entity."""
    c = x
    for entity, char in ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    return F.when(x.contains("&"), c).otherwise(x)


@reused
def decode_entities(c: Column) -> Column:
    """Decode the HTML entities in ``ENTITIES``; ``&amp;`` goes last."""
    return once(c, _decoded)


@reused
def ustrip(c: Column) -> Column:
    """Trim Unicode white space (tabs, no-break spaces) from both ends."""
    return F.btrim(c, F.lit(WHITE_SPACE))


@reused
def strip_noise(html: Column) -> Column:
    """Remove comments, scripts and style blocks, which never hold table text.

    A plain search for how they start is much faster than the pattern, and many pages have none.
    """
    clean = F.regexp_replace(
        html, r"(?is)<(?:!--.*?-->|script\b.*?</script\s*>|style\b.*?</style\s*>)", ""
    )
    return F.when(html.contains("<!--") | html.contains("<s") | html.contains("<S"), clean).otherwise(html)


def _until(tag: str) -> str:
    """Pattern of everything up to the closing ``tag``, or to the end; it never steps back."""
    return rf"(?:[^<]++|<(?!/{tag}\s*>))*+"


def _first(markup: Column, pattern: str) -> Column:
    """The first match of ``pattern``, or NULL."""
    return once(F.regexp_extract(markup, pattern, 0), lambda x: F.nullif(x, F.lit("")))


@reused
def table_by_id(html: Column, table_id: str) -> Column:
    """Markup of the first ``<table id=...>`` with that id, or NULL if absent."""
    return _first(html, rf'(?is)<table\b[^>]*\bid\s*=\s*"{table_id}"[^>]*>{_until("table")}(?:</table\s*>)?')


@reused
def first_table(html: Column) -> Column:
    """Markup of the first ``<table>`` of the page, or NULL if the page has none."""
    def closed(x: Column) -> Column:
        end = F.concat(F.lit("<"), F.regexp_extract(F.get(x, 1), r"(?i)^/table\s*>", 0))
        return F.concat(F.get(x, 0), F.coalesce(end, F.lit("")))

    opened = F.nullif(F.regexp_extract(html, r"(?is)<table\b.*", 0), F.lit(""))
    return once(F.split(opened, r"(?i)<(?=/table\s*>)", 2), closed)


@reused
def tbody(table: Column) -> Column:
    """Inner markup of the table's ``<tbody>``, or NULL when it has none."""
    return once(table, lambda x: F.when(
        x.rlike(r"(?i)<tbody\b"),
        F.regexp_extract(x, rf'(?is)<tbody\b[^>]*>({_until("tbody")})', 1),
    ))


@reused
def rows(markup: Column) -> Column:
    """The ``<tr>`` rows of a table body, in page order, as markup strings.

    A row ends at the next opening ``<tr>``; the text before the first row is
    dropped.
    """
    parts = F.split(markup, r"(?i)<tr(?=[\s>])[^>]*>")
    return F.filter(parts, lambda x, i: i > 0)


def _cells(row: Column, tag: str, group: int) -> Column:
    """The tag (group 1) or inner markup (group 2) of a row's cells whose tag matches ``tag``.

    A cell ends at its closing tag or at the next cell, so a missing ``</td>`` costs nothing.
    """
    ends = r"t[dh][\s>]|/(?:t[dhr]|tbody|thead|table)\s*>"
    return F.regexp_extract_all(row, F.lit(rf"(?is)<({tag})(?=[\s>])[^>]*(?:>|$)((?:[^<]++|<(?!{ends}))*+)"), group)


@reused
def cells(row: Column) -> Column:
    """Cells of one row as ``struct<tag, html>``; a cell ends at the next cell.

    ``tag`` is ``td`` or ``th``; ``html`` is the inner markup.
    """
    return F.zip_with(_cells(row, "t[dh]", 1), _cells(row, "t[dh]", 2), lambda x, y: F.struct(F.lower(x).alias("tag"), y.alias("html")))


@reused
def td_cells(row: Column) -> Column:
    """Only the ``td`` cells' inner markup of a row."""
    return _cells(row, "td", 2)


@reused
def th_cells(row: Column) -> Column:
    """Only the ``th`` cells' inner markup of a row."""
    return _cells(row, "th", 2)


@reused
def text_nodes(markup: Column) -> Column:
    """All text nodes of a fragment, decoded, in order (may be blank)."""
    return F.transform(F.split(markup, r"<[^>]*>"), lambda x: _decoded(x))


@reused
def text(markup: Column, sep: str = "") -> Column:
    """Text of a fragment: each node trimmed, blank nodes dropped, joined by ``sep``."""
    def joined(x: Column) -> Column:
        nodes = F.transform(F.split(x, r"<[^>]*>"), lambda y: ustrip(_decoded(y)))
        return F.when(x.contains("<"), F.array_join(F.filter(nodes, lambda y: y != ""), sep)).otherwise(ustrip(_decoded(x)))

    return once(markup, joined)


@reused
def raw_text(markup: Column) -> Column:
    """Text of a fragment with tags removed and nothing trimmed."""
    return decode_entities(F.regexp_replace(markup, r"<[^>]*>", ""))


@reused
def own_text_nodes(markup: Column) -> Column:
    """Text nodes that are direct children of the fragment, in order, however deep its elements nest.

    The fragment's tags and texts are read in order while the number of open
    elements is kept; texts outside all of them are its own. Nodes of length zero
    are not nodes; blank ones are kept, as an HTML parser keeps them.
    """
    parts = F.regexp_extract_all(markup, F.lit("<[^>]*>|[^<]+"), 0)
    start = F.struct(F.lit(0).alias("depth"), F.array().cast("array<string>").alias("own"))

    def read(state: Column, part: Column) -> Column:
        change = F.when(part.startswith("</"), -1).when(part.rlike(_OPENS), 1).otherwise(0)
        own = F.when((state["depth"] == 0) & ~part.startswith("<"), F.array_append(state["own"], part)).otherwise(state["own"])
        return F.struct(F.greatest(state["depth"] + change, F.lit(0)).alias("depth"), own.alias("own"))

    return F.transform(F.aggregate(parts, start, read)["own"], lambda x: _decoded(x))


@reused
def own_text(markup: Column, sep: str = " ") -> Column:
    """Direct-child text nodes, trimmed, blank ones dropped, joined by ``sep``."""
    nodes = F.transform(own_text_nodes(markup), ustrip)
    return F.array_join(F.filter(nodes, lambda x: x != ""), sep)


@reused
def elements(markup: Column, tag: str) -> Column:
    """Whole ``<tag ...>...</tag>`` elements of a fragment, in order."""
    return F.regexp_extract_all(markup, F.lit(rf"(?is)(<{tag}\b[^>]*>.*?</{tag}\s*>)"), 1)


@reused
def attr(element: Column, name: str) -> Column:
    """Value of one attribute of an element's opening tag (NULL if missing)."""
    found = F.regexp_extract(element, rf'(?is)^<[a-z]+\b[^>]*?\b{name}\s*=\s*"([^"]*)"', 1)
    return once(found, lambda x: F.nullif(x, F.lit("")))


@reused
def inner(element: Column) -> Column:
    """Inner markup of a whole element."""
    return F.regexp_replace(
        F.regexp_replace(element, r"(?is)^<[a-z]+\b[^>]*>", ""), r"(?is)</[a-z]+\s*>$", ""
    )


@reused
def links(markup: Column) -> Column:
    """Links of a fragment as ``struct<href, html, tail>``.

    ``tail`` is the text right after the closing ``</a>`` up to the next tag,
    the text node a parser would give as the link's next sibling.
    """
    found = F.regexp_extract_all(
        markup, F.lit(r"(?is)(<a\b[^>]*>.*?</a\s*>(?:[^<]*))"), 1
    )
    return F.transform(
        found,
        lambda x: F.struct(
            attr(x, "href").alias("href"),
            F.regexp_extract(x, r"(?is)^<a\b[^>]*>(.*?)</a\s*>", 1).alias("html"),
            decode_entities(F.regexp_extract(x, r"(?is)</a\s*>([^<]*)$", 1)).alias("tail"),
        ),
    )


@reused
def spans(markup: Column) -> Column:
    """Spans of a fragment as ``struct<classes array<string>, style, html>``."""
    return F.transform(
        elements(markup, "span"),
        lambda x: F.struct(
            F.split(F.coalesce(attr(x, "class"), F.lit("")), r"\s+").alias("classes"),
            F.coalesce(attr(x, "style"), F.lit("")).alias("style"),
            inner(x).alias("html"),
        ),
    )


@reused
def first_span_with_class(markup: Column, cls: str) -> Column:
    """Inner markup of the first span carrying the whole class name ``cls``."""
    return F.get(
        F.transform(
            F.filter(spans(markup), lambda s: F.array_contains(s["classes"], cls)),
            lambda s: s["html"],
        ),
        0,
    )


@reused
def spans_with_class(markup: Column, cls: str) -> Column:
    """Inner markup of every span carrying the whole class name ``cls``."""
    return F.transform(
        F.filter(spans(markup), lambda s: F.array_contains(s["classes"], cls)), lambda s: s["html"]
    )
