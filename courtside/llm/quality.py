"""Document quality by a generalised additive model with pairwise interactions.

A text is measured by a dozen shares and averages. Shallow trees are boosted in
turn on one measure at a time, and then on the pairs of measures that explain
most of what is left. A tree on binned measures only adds to a lookup table, so
the model ends as one small table a measure or pair, and scoring adds up bins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.samples import in_fold, labelled_texts
from courtside.llm.words import text_chunks, word_bounds, word_hashes

MAX_TRAINING_ROWS = 20_000  # labelled texts that the model is fitted on
HELD_OUT = (5, 0)
CUTOFF = 0.3
BINS, PAIR_BINS = 32, 8
ROUNDS, RATE, PAIRS = 150, 0.1, 6
MEASURES = ("words", "bytes a word", "symbols", "exclamation marks", "capitals", "digits", "words equal to the one before", "distinct words", "words without letters", "words a line", "repeated lines", "one-letter words")


def _share(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, the number of true entries."""
    total = np.concatenate(([0], np.cumsum(mask)))
    return (total[offsets[1:]] - total[offsets[:-1]]).astype(float)


def _is(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in characters])


_SYMBOL, _MARK, _DIGIT = _is("#*$%&|<>{}[]\\^~_="), _is("!?"), _is("0123456789")
_UPPER = _is("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | _is("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)


def measure(column: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` for every text; a text without words has zeros throughout."""
    parts = [np.zeros((0, len(MEASURES)))]
    for _, _, data, offsets in text_chunks(column):
        starts, ends, firsts = word_bounds(data, offsets)
        hashes, _ = word_hashes(data, offsets)
        letters = np.concatenate(([0], np.cumsum(_LETTER[data])))
        n, size = np.diff(firsts), np.diff(offsets)
        repeat = np.zeros(len(hashes), bool)
        repeat[1:] = hashes[1:] == hashes[:-1]
        repeat[firsts[:-1][n > 0]] = False
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(firsts[:-1], firsts[1:], strict=True)], float)
        lines = _share(data == 10, offsets) + 1
        breaks = np.flatnonzero(data == 10)
        whole = np.union1d(breaks + 1, offsets)
        totals = np.concatenate(([0], np.cumsum(hashes)))
        at = np.searchsorted(starts, whole)
        line = totals[at[1:]] - totals[at[:-1]]
        bounds = np.searchsorted(whole, offsets)
        again = np.array([b - a - len(np.unique(line[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], float)
        words, full = np.maximum(n, 1), np.maximum(size, 1)
        lettered = np.maximum(_share(_LETTER[data], offsets), 1)
        rows = np.column_stack((
            np.log1p(n), _share(np.ones(len(data), bool), offsets) / words, _share(_SYMBOL[data], offsets) / full, _share(_MARK[data], offsets) / full,
            _share(_UPPER[data], offsets) / lettered, _share(_DIGIT[data], offsets) / full, _share(repeat, firsts) / words, distinct / words,
            _share(letters[ends] == letters[starts], firsts) / words, np.log1p(n / lines), again / lines, _share(ends - starts == 1, firsts) / words))
        rows[n == 0] = 0
        parts.append(rows)
    return np.concatenate(parts)


@dataclass
class AdditiveModel:
    """Bin edges by measure, a table of scores by measure, and a table by pair of measures."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    base: float
    single: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of measures."""
        total = np.full(len(rows), self.base)
        small = [np.searchsorted(e, x, "right") for e, x in zip(self.coarse, rows.T, strict=True)]
        for table, edges, x in zip(self.single, self.edges, rows.T, strict=True):
            total += table[np.searchsorted(edges, x, "right")]
        for (i, j), table in self.pairs.items():
            total += table[small[i], small[j]]
        return 1 / (1 + np.exp(-total))


def _edges(x: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins`` - 1 cuts between distinct values, at even ranks."""
    return np.unique(np.quantile(x, np.arange(1, bins) / bins, method="higher"))


def _split(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Best cut of ordered bins into two by summed gradient and weight: (gain, bins on the left)."""
    left, weight = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = left**2 / (weight + 1) + (g.sum() - left) ** 2 / (h.sum() - weight + 1)
    at = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[at]) if len(gain) else 0.0), at + 1


def _stump(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values, by bin, of a tree that halves the bins ``depth`` times."""
    if depth == 0 or len(g) < 2:
        return np.full(len(g), g.sum() / (h.sum() + 1))
    _, cut = _split(g, h)
    return np.concatenate((_stump(g[:cut], h[:cut], depth - 1), _stump(g[cut:], h[cut:], depth - 1)))


def fit(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the tables on labelled measures; without both labels the model is a constant."""
    width = len(MEASURES)
    share = (labels.sum() + 1) / (len(labels) + 2)
    edges = [_edges(x, BINS) if len(rows) else np.zeros(0) for x in rows.T]
    coarse = [_edges(x, PAIR_BINS) if len(rows) else np.zeros(0) for x in rows.T]
    model = AdditiveModel(edges, coarse, float(np.log(share / (1 - share))), np.zeros((width, BINS)), {})
    if len(np.unique(labels)) < 2:
        return model
    bins = [np.searchsorted(e, x, "right") for e, x in zip(edges, rows.T, strict=True)]
    small = [np.searchsorted(e, x, "right") for e, x in zip(coarse, rows.T, strict=True)]
    total = np.full(len(rows), model.base)

    def gradient() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    def grid(i: int, j: int, x: np.ndarray) -> np.ndarray:
        return np.bincount(small[i] * PAIR_BINS + small[j], x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)

    for _ in range(ROUNDS):
        for k in range(width):
            g, h = gradient()
            step = RATE * _stump(np.bincount(bins[k], g, BINS), np.bincount(bins[k], h, BINS), 2)
            model.single[k] += step
            total += step[bins[k]]
    g, h = gradient()
    gains = {(i, j): float((grid(i, j, g) ** 2 / (grid(i, j, h) + 1)).sum()) for i, j in combinations(range(width), 2)}
    for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros((PAIR_BINS, PAIR_BINS))
    for _ in range(ROUNDS // 3):
        for (i, j), table in model.pairs.items():
            g, h = gradient()
            gs, hs = grid(i, j, g), grid(i, j, h)
            _, cut = _split(gs.sum(1), hs.sum(1))
            step = np.zeros_like(table)
            for part in (slice(0, cut), slice(cut, PAIR_BINS)):
                step[part] = RATE * _stump(gs[part].sum(0), hs[part].sum(0), 1)
            table += step
            total += step[small[i], small[j]]
    return model


def train(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = measure(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), batch.column("label")], ["x", "label"])

    labels = labels.select("doc_id", F.col("quality").cast("int"))
    sample = labelled_texts(documents, labels, "quality", in_fold(*HELD_OUT), max_rows).mapInArrow(read, "x array<double>, label int").toPandas()
    sample = sample.iloc[np.lexsort(np.array(sample["x"].tolist()).reshape(-1, len(MEASURES)).T)]  # the same sums in any order of tasks
    return fit(np.array(sample["x"].tolist()).reshape(-1, len(MEASURES)), sample["label"].to_numpy(float))


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """``documents`` with ``quality_score`` (0 to 1) of every whole text; a null text scores as an empty one.

    A column of that name is replaced.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(measure(texts)))

    return documents.withColumn("quality_score", F.arrow_udf(score, "double")(F.col("text")))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of the ``documents`` table, learnt from ``labels``."""
    documents = spark.read.parquet(f"{base}/documents.parquet")
    model = train(documents, spark.read.parquet(f"{base}/labels.parquet"))
    scored = score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", in_fold(*HELD_OUT).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= CUTOFF).cast("int").alias("predicted"))
