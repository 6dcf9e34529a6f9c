"""Newest usable fetch of every URL.

The crawler fetches a URL many times (morning and night, live polls,
re-crawls weeks later) and sometimes stores a row twice. The newest fetch that
has HTML is the truth; a tie on ``fetched_at`` goes to the greatest HTML so
the choice never depends on file order.

HTML is the bulk of the archive, so the choice is made on narrow rows: a first
pass reduces each fetch to its time, a hash and where it is stored, and keeps one
place for each URL. HTML itself is compared only where two different pages
share a URL and an instant. The places are marked in bitmaps, one bit for each stored
row, which go to every task. It then takes just the
chosen rows from the files: no HTML is moved, and pages are parsed where they
are read. Where the archive has too many files to send their bitmaps round, or the
pages come from elsewhere than the archive's files, one aggregation over the pages picks the newest; it is combined
map-side, so that a URL polled all day crosses the network once a task.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CARRIED = ["kind", "page_date", "stat_name"]
# Where a page is stored: its file and its row there. ``read_pages`` adds these.
PLACE = ["stored_file", "stored_row"]
# Most bitmaps that are sent to every task, at 4 KB each. One marks 32,768 rows of a file.
MAX_BITMAPS = 50_000


@lru_cache(maxsize=16)
def _newest_places(src: DataFrame, kind: str | None) -> DataFrame | None:
    """Bitmaps (marked_file, block, marks) of the rows that hold each URL's newest usable fetch; None if they are too many to send round.

    Kept for the last few archives read, since a load asks for the same pages several times.
    """
    rows = (src if kind is None else src.where(F.col("kind") == kind)).where(F.col("html").isNotNull())
    digest = F.xxhash64("html", *_CARRIED)
    narrow = rows.select("url", "fetched_at", digest.alias("digest"), *PLACE)
    found = narrow.groupBy("url").agg(
        F.max(F.struct("fetched_at", "digest", *PLACE)).alias("w"),
        F.max(F.struct("fetched_at", F.bitwise_not("digest").alias("other"))).alias("v")).checkpoint()
    tied = F.col("w.digest") != F.bitwise_not("v.other")
    urls = found.where(tied).select("url")
    if urls.isEmpty():
        return _bitmaps(found.select("w.*"))
    first = rows.join(F.broadcast(urls), "url", "left_semi").groupBy("url").agg(
        F.max(F.struct("fetched_at", "html", *_CARRIED, *PLACE)).alias("w")).select("w.*").select(*PLACE)
    return _bitmaps(found.where(~tied).select("w.*").select(*PLACE).unionByName(first))


def _bitmaps(places: DataFrame) -> DataFrame | None:
    marks = places.groupBy(F.col("stored_file").alias("marked_file"), F.bitmap_bucket_number("stored_row").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("stored_row")).alias("marks")).checkpoint()
    return marks if marks.count() <= MAX_BITMAPS else None


def _marked() -> Column:
    """Whether the bit of ``stored_row`` is set in ``marks``."""
    bit = F.bitmap_bit_position("stored_row").cast("int")
    byte = F.conv(F.hex(F.substring(F.col("marks"), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), bit % 8 + 1)) != 0


def current_pages(pages: DataFrame, kind: str | None = None, with_count: bool = False) -> DataFrame:
    """One row per URL with usable HTML: the newest fetch (ties: greatest HTML).

    ``kind`` restricts the scan to one page kind (pushed into the Parquet
    reader). ``with_count`` adds ``fetch_count``, the number of stored rows of
    the URL, failed fetches and stored copies included.
    """
    src = pages if kind is None else pages.where(F.col("kind") == kind)
    if not with_count and set(PLACE) <= set(pages.columns):
        places = _newest_places(pages, kind)
        if places is not None:
            here = (F.col("stored_file") == F.col("marked_file")) & (F.bitmap_bucket_number("stored_row") == F.col("block"))
            return src.join(F.broadcast(places), here & _marked(), "left_semi").select("url", *_CARRIED, "fetched_at", "html")
    winner = F.max(
        F.when(
            F.col("html").isNotNull(),
            F.struct(F.col("fetched_at"), F.col("html"), *[F.col(c) for c in _CARRIED]),
        )
    ).alias("w")
    aggs: list[Column] = [winner]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("fetch_count"))
    out = src.groupBy("url").agg(*aggs).where(F.col("w").isNotNull())
    cols = ["url", *[F.col(f"w.{c}").alias(c) for c in (*_CARRIED, "fetched_at", "html")]]
    return out.select(*cols, *["fetch_count"] * with_count)
