"""Documents that hold passages of a benchmark, found by SimHash windows.

A window as long as a benchmark item moves over each text, and its word shingles
vote on a 64-bit fingerprint. Fingerprints within ``RADIUS`` bits of an item's are
found by a multi-index: of ``BLOCKS`` blocks of bits at least one must be within
``RADIUS // BLOCKS`` bits, so looking up each block's near values misses none.
What they find is settled by the exact similarity of the weighted shingles. In a
short item every shingle decides many bits, so short items are looked up by their
shingles themselves, which misses none. The
benchmark is a set of questions put to all texts, in parts of bounded size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.words import shingle_runs

SIMILARITY = 0.75
RADIUS, BLOCKS = 15, 4
STRIDE = 2  # shingles from one window to the next
SHORT = 32  # shingles of the longest item that is looked up by its shingles
MAX_ITEMS = 2_000  # in one part of the benchmark
CHUNK_BYTES = 1 << 18
PASSAGES = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("similarity", pa.float64())]))


def _votes(hashes: np.ndarray) -> np.ndarray:
    """-1 or 1 of every shingle for each of 64 bits."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).view(np.int8) * np.int8(2) - np.int8(1)


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums < 0, axis=1).view(np.uint64).ravel()


def _blocks(prints: np.ndarray) -> np.ndarray:
    """The ``BLOCKS`` parts of every fingerprint, one row each."""
    return prints.view(np.uint16).reshape(-1, BLOCKS)


@dataclass
class SizeIndex:
    """Items of one window size, and for each block value the items that are near it."""

    size: int
    items: np.ndarray
    prints: np.ndarray
    starts: list[np.ndarray]
    counts: list[np.ndarray]
    filled: list[np.ndarray]
    near: list[np.ndarray]

    def find(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) of all fingerprints within the radius."""
        pairs = []
        for block, keys in enumerate(_blocks(prints).T.astype(np.intp)):
            hit = np.flatnonzero(self.filled[block][keys])  # most windows are near no item
            begin, count = self.starts[block][keys[hit]], self.counts[block][keys[hit]]
            window = np.repeat(hit, count)
            item = self.near[block][np.arange(len(window)) + np.repeat(begin - np.cumsum(count) + count, count)]
            close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
            pairs.append(window[close] * len(self.items) + item[close])
        found = np.unique(np.concatenate(pairs))
        return found // len(self.items), self.items[found % len(self.items)]


def _index(shingles: list[np.ndarray]) -> list[SizeIndex]:
    """Index of the items that are not short by window size, in whole strides."""
    sizes = np.array([-(-len(x) // STRIDE) if len(x) > SHORT else 0 for x in shingles])
    values = np.arange(1 << 16, dtype=np.uint16)
    found = []
    for size in np.unique(sizes[sizes > 0]):
        items = np.flatnonzero(sizes == size)
        prints = _fingerprints(np.array([_votes(shingles[i]).sum(0, dtype=np.int64) for i in items]))
        starts, counts, near = [], [], []
        for part in _blocks(prints).T:
            value, item = np.nonzero(np.column_stack([np.bitwise_count(values ^ p) <= RADIUS // BLOCKS for p in part]))
            counts.append(np.bincount(value, minlength=1 << 16).astype(np.int32))
            starts.append(np.cumsum(counts[-1], dtype=np.int32) - counts[-1])
            near.append(item)
        found.append(SizeIndex(int(size), items, prints, starts, counts, [n > 0 for n in counts], near))
    return found


@dataclass
class ShortItems:
    """The distinct shingles of all short items, in order, each with its item."""

    shingles: np.ndarray
    items: np.ndarray
    sizes: np.ndarray
    filled: np.ndarray  # by the low 16 bits of a shingle

    @classmethod
    def of(cls, shingles: list[np.ndarray]) -> ShortItems:
        own = [np.unique(x) if len(x) <= SHORT else x[:0] for x in shingles]
        values, items = np.concatenate(own), np.repeat(np.arange(len(own)), [len(x) for x in own])
        order, filled = np.argsort(values, kind="stable"), np.zeros(1 << 16, bool)
        filled[values.astype(np.uint16)] = True
        return cls(values[order], items[order], np.array([len(x) for x in shingles]), filled)

    def find(self, hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, item) of all windows that begin with a shingle of the item and hold enough of them.

        A window that begins elsewhere is never more similar than the one from its first common shingle on.
        """
        at = np.flatnonzero(self.filled[hashes.astype(np.uint16)])
        begin = np.searchsorted(self.shingles, hashes[at])
        count = np.searchsorted(self.shingles, hashes[at], "right") - begin
        place = np.repeat(at, count)
        item = self.items[np.arange(len(place)) + np.repeat(begin - np.cumsum(count) + count, count)]
        apart = place + text[place] * SHORT  # no window reaches into the next text
        keys = item * (len(hashes) + (len(text) and int(text[-1]) + 2) * SHORT) + apart
        order = np.argsort(keys)
        keys, place, item = keys[order], place[order], item[order]
        enough = np.searchsorted(keys, keys + self.sizes[item]) - np.arange(len(keys)) >= SIMILARITY * self.sizes[item]
        return place[enough], item[enough]


def _similarity(hashes: np.ndarray, begin: int, item: Counter, size: int, around: int = STRIDE) -> tuple[float, int]:
    """Best weighted Jaccard similarity of the item with the windows ``around`` ``begin``, and that window's start."""
    best = (0.0, begin)
    for start in range(max(0, begin - around), begin + around + 1):
        window = Counter(hashes[start : start + size].tolist())
        common = (window & item).total()
        best = max(best, (common / (window.total() + item.total() - common), -start))
    return best[0], abs(best[1])


def _search(texts: pa.Array, index: list[SizeIndex], short: ShortItems, shingles: list[np.ndarray]) -> Iterator[tuple[int, int, int, float]]:
    """Yield (row, item, first word, similarity) for every item that a text holds."""
    counts, known = [Counter(x.tolist()) for x in shingles], np.unique(np.concatenate(shingles))
    longest = max(len(x) for x in shingles)
    for first, hashes, bounds in shingle_runs(texts, max_bytes=CHUNK_BYTES):
        sizes = np.diff(bounds)
        lacking = np.minimum(longest * (1 - SIMILARITY), sizes * (1 / SIMILARITY - 1))  # what a cut copy at a text's end may lack
        room = -(-sizes // STRIDE) + np.ceil(lacking / STRIDE).astype(np.int64) + 4  # texts start on a stride, with a gap behind them
        begins = np.concatenate(([0], np.cumsum(room)))
        votes = np.zeros((begins[-1] * STRIDE, 64), np.int8)
        text = np.repeat(np.arange(len(sizes)), sizes)
        votes[np.arange(len(hashes)) - bounds[text] + begins[text] * STRIDE] = _votes(hashes)
        total = np.zeros((begins[-1] + 1, 64), np.int16)  # differences stay right when a sum wraps round
        steps = sum(votes[i::STRIDE] for i in range(STRIDE))
        np.cumsum(steps, axis=0, dtype=np.int16, out=total[1:])
        narrow = total.astype(np.int8)
        owner = np.repeat(np.arange(len(sizes)), room)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        places, items = short.find(hashes, text)
        for place, item, row in zip(places.tolist(), items.tolist(), text[places].tolist(), strict=True):
            found = _similarity(hashes[bounds[row] : bounds[row + 1]], place - int(bounds[row]), counts[item], len(shingles[item]), 0)
            if found[0] >= SIMILARITY and found[0] > best.get((row, item), (0.0, 0))[0]:
                best[row, item] = found
        for part in index:
            if len(total) <= part.size:
                continue
            sums = narrow if part.size * STRIDE < 128 else total  # a difference fits if the window's votes do
            windows, items = part.find(_fingerprints(sums[part.size :] - sums[: -part.size]))
            rows = owner[windows]
            inside = windows + part.size <= begins[rows + 1]
            for window, item, row in zip(windows[inside].tolist(), items[inside].tolist(), rows[inside].tolist(), strict=True):
                own = hashes[bounds[row] : bounds[row + 1]]
                begin, size = (window - int(begins[row])) * STRIDE, len(shingles[item])
                at = own[begin : begin + size]
                if np.count_nonzero(known[np.minimum(np.searchsorted(known, at), len(known) - 1)] == at) * 2 < size:
                    continue  # the windows around it share too few shingles with any item
                found = _similarity(own, begin, counts[item], size)
                if found[0] >= SIMILARITY and found[0] > best.get((row, item), (0.0, 0))[0]:
                    best[row, item] = found
        for (row, item), (value, start) in sorted(best.items()):
            yield first + row, item, start, value


def _searcher(sent: Broadcast) -> Callable[[pa.Array], pa.Array]:
    def search(texts: pa.Array) -> pa.Array:
        ids, shingles, index, short = sent.value
        hits: list[list[dict]] = [[] for _ in range(len(texts))]
        for row, item, start, value in _search(texts, index, short, shingles):
            hits[row].append({"item_id": ids[item], "start": start, "similarity": value})
        return pa.array(hits, PASSAGES)

    return search


def with_passages(documents: DataFrame, benchmark: DataFrame, max_items: int = MAX_ITEMS) -> DataFrame:
    """``documents`` with ``passages``: an array of the benchmark items that each text holds.

    A passage is (item_id, start, similarity); ``start`` is its first word in the
    text, counted from 0. A null text, and items and texts without words, match
    nothing; an item with fewer than five words matches texts that consist of
    the same words. Equal items each match. A column named ``passages`` is replaced.
    """
    spark = documents.sparkSession
    items = benchmark.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(F.col("item_id").cast("long"), "text")
    parts = 1 + items.count() // max_items
    kind = "array<struct<item_id:long,start:long,similarity:double>>"
    found = [F.array().cast(kind)]
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        if not rows:
            continue
        shingles = [hashes[a:b] for _, hashes, bounds in shingle_runs(pa.array([row["text"] for row in rows])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        sent = spark.sparkContext.broadcast(([row["item_id"] for row in rows], shingles, _index(shingles), ShortItems.of(shingles)))
        found.append(F.arrow_udf(_searcher(sent), kind)(F.col("text")))
    return documents.withColumn("passages", F.concat(*found))


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, similarity): a row for every passage that ``with_passages`` finds."""
    return with_passages(documents.select("doc_id", "text"), benchmark).select("doc_id", F.explode("passages").alias("found")).select("doc_id", "found.*")


def leaked_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the ``documents`` table."""
    return find_passages(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
