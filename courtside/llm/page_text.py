"""Main text of web pages, by text density over a stream of parser events.

The page is read once as events. Every block (paragraph, heading, list item,
table cell) becomes a line with its text length and number of tags. Parts that
are never article text, such as menus, forms, adverts and reader comments, are
skipped by element, role or class name. But for comments and consent notices, no name
skips an element that holds most of the text. Over the remaining lines the ratio of
text to tags is smoothed, and lines above a threshold form content clusters. The
article elements, or on pages without one the smallest container around all
clusters, give all of their lines, so that a short paragraph, a list or
a table between long paragraphs is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content is never article text.
SKIPPED = frozenset(["aside", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object", "option", "script", "select", "style", "svg", "template", "textarea", "title"])
#: Elements that end a line of text and begin another.
BLOCKS = frozenset(["address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"]) | SKIPPED
#: Elements without an end tag.
VOID = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"])
#: Words that mark readers' comments and consent notices, which are no article text however long they are.
ALWAYS = frozenset(["comment", "comments", "consent", "cookie", "cookies", "disqus", "gdpr", "replies", "reply"])
#: Words in a class, id or role that mark other parts around the article.
MARKS = frozenset(["advert", "advertisement", "breadcrumb", "breadcrumbs", "complementary", "contentinfo", "footer", "masthead", "modal", "navbar", "navigation", "newsletter", "pagination", "popup", "sidebar", "signup", "sponsored", "subscribe", "toolbar"])
#: Words that do so only in names made of such words and of words for a part of a page: not in "share-price".
VAGUE = frozenset(["ad", "ads", "banner", "menu", "nav", "notice", "promo", "promotion", "related", "search", "share", "sharing", "social", "sponsor", "widget"])
PARTS = frozenset(["area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "footer", "form", "icons", "inner", "item", "items", "left", "links", "list", "main", "media", "page", "panel", "posts", "right", "section", "site", "slot", "top", "unit", "wrapper"])
#: Words that say what a page has or allows, as in "has-sidebar" and "comments-open".
STATES = frozenset(["closed", "enabled", "has", "no", "open", "with", "without"])
SMOOTHING = 1.0  # standard deviation of the Gaussian, in lines
THRESHOLD = 0.5  # of the mean smoothed ratio


def skipping(name: str) -> int:
    """What a class, id or role says of its element: 2 never article text, 1 a part around the article, 0 nothing."""
    words = set(re.split(r"[^a-z]+", name.lower())) - {""}
    if words & STATES:
        return 0
    if words & ALWAYS:
        return 2
    return int(bool(words & MARKS) or bool(words & VAGUE) and words <= VAGUE | PARTS)


class _Lines(HTMLParser):
    """Collects (text, tags, container) for each block of text that may be content.

    Elements are numbered in page order; the names of those in ``wrappers`` skip nothing.
    """

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.open: list[tuple[str, tuple[int, ...] | None, int]] = [("", (), 0)]  # tag, elements whose names skip it (None: always skipped), container
        self.text: list[str] = []
        self.tags = self.elements = 0
        self.parents = [0]  # of every container
        self.articles: set[int] = set()
        self.wrappers = wrappers
        self.held: Counter[tuple[int, bool]] = Counter()  # characters by element with a skipping name (0: the page), in articles or not

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, self.tags, self.open[-1][2]))
        self.text, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag == "body":
            self.open = [x for x in self.open if x[0] not in SKIPPED]
        self.elements += 1
        _, marks, container = self.open[-1]
        within = any(x[0] in ("article", "main") for x in self.open)
        found = dict(attrs)
        if marks is not None and tag not in ("html", "body", "article", "main"):
            names = " ".join(found.get(k) or "" for k in ("class", "id", "role")).split()
            skips = max(map(skipping, names), default=0)
            hidden = "hidden" in found or "display:none" in (found.get("style") or "").replace(" ", "").lower()
            if tag in SKIPPED or hidden or tag == "header" and not within or skips == 2:
                marks = None
            elif self.elements not in self.wrappers and skips:
                marks = (*marks, self.elements)
        if tag in ("article", "main") or tag in ("div", "section", "td", "ul", "ol", "table") and not within:
            self.parents.append(container)
            container = len(self.parents) - 1
            if tag in ("article", "main"):
                self.articles.add(container)
        self.open.append((tag, marks, container))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if self.open[i][0] in ("article", "main", "body") and tag not in ("body", "html", "main"):
                break  # a stray end tag does not close the article

    def handle_data(self, data: str) -> None:
        _, marks, container = self.open[-1]
        if marks is None:
            return
        for element in (0, *marks):
            self.held[element, container in self.articles] += len(data.strip())
        if not marks:
            self.text.append(data)

    def find_wrappers(self) -> frozenset[int]:
        """Elements with a skipping name that hold most of the articles' text, or of the page's if it has no article."""
        inside = self.held[0, True] > 0
        return frozenset(x for (x, within), n in self.held.items() if x and within == inside and 2 * n > self.held[0, inside])


def _read(html: str, wrappers: frozenset[int] = frozenset()) -> _Lines:
    parser = _Lines(wrappers)
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser


def _enclosed(boxes: set[int], parents: list[int]) -> set[int]:
    """The smallest container around all of ``boxes``, and every container in it."""
    boxes = set(boxes)
    while len(boxes) > 1:  # a container has a higher number than its parent
        last = max(boxes)
        boxes = boxes - {last} | {parents[last]}
    for box, parent in enumerate(parents):
        if box and parent in boxes:
            boxes.add(box)
    return boxes


def main_text(html: str | None) -> str:
    """Article text of one page, one line per block; empty for a page without any."""
    parser = _read(html or "")
    if wrappers := parser.find_wrappers():
        parser = _read(html or "", wrappers)
    lines = parser.lines
    if not lines:
        return ""
    ratios = np.array([len(text) / max(1, tags) for text, tags, _ in lines])
    boxes = np.array([box for _, _, box in lines])
    kernel = np.exp(-(np.arange(-3, 4) ** 2) / (2 * SMOOTHING**2))
    smooth = np.zeros(len(lines))
    for box in np.unique(boxes):  # a menu next to an article must not share in its density
        smooth[boxes == box] = np.convolve(np.pad(ratios[boxes == box], 3, mode="edge"), kernel / kernel.sum(), "valid")
    chosen = set(boxes[smooth >= THRESHOLD * smooth.mean()].tolist())
    if parser.articles.isdisjoint(boxes.tolist()):
        chosen = _enclosed(chosen, parser.parents)
    else:
        chosen |= parser.articles  # a page's headline or second article may be short
    return "\n".join(text for text, _, box in lines if box in chosen)


def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line feeds in page order. A null or empty
    page, and one without article text, gives an empty text. Rows are handled
    one by one, so repeated rows give repeated results. Other columns are ignored.
    """
    extract = F.pandas_udf(_main_texts, "string")
    found = pages.select("page_id", "url", extract(F.col("html").cast("string")).alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    return extract_pages(spark.read.parquet(f"{base}/pages.parquet"))
