"""Toxic texts, found by a support vector machine with a string kernel.

The kernel compares two words by the four-letter subsequences that they share,
gaps allowed at a price, so that an insult with letters put between its own, or
with an ending grown onto it, stays close to the plain one. Accents, digits in
place of letters, punctuation within a word and single spaced letters are
levelled first. The machine sees a word through its kernel with a set of
landmark words (Nyström), which makes it linear in subsequences: after training,
a word is scored by adding up table entries. A text is as toxic as its worst word.

Labels are given to texts, not to sentences. The sentence that makes a labelled
text toxic is found by its most telling letter groups, and the word that carries
them is learnt as toxic; words of clean texts, the most suspect ones above all,
are learnt as clean.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.samples import in_fold, labelled_texts
from courtside.llm.words import mix, text_chunks, word_bounds
from courtside.session import checkpoint_root

MAX_TRAINING_ROWS = 20_000
HELD_OUT = (4, 2)
CUTOFF = 0.3
ORDER, SPAN, DECAY = 4, 7, 0.6  # letters in a subsequence, its widest reach, the price of a step
LANDMARKS = 160
COST = 10.0
WINDOW = 24  # letters; longer words are read in windows that overlap by half
STEPS = [s for s in combinations(range(1, SPAN + 1), ORDER - 1)]
SIZE = 1 << 5 * ORDER
PLAIN = STEPS.index((1, 2, 3))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Letter code of every UTF-8 byte: a to z as 0 to 25, other scripts as 26 to 31, -1 for what is skipped."""
    codes = np.full(256, -1, np.int64)
    for b in range(256):
        if b < 128 and chr(b).isalpha():
            codes[b] = ord(chr(b).lower()) - 97
        elif 0x80 <= b < 0xC0:  # second byte of an accented Latin letter
            base = unicodedata.normalize("NFKD", chr(b + 0x40).lower())[0]
            codes[b] = ord(base) - 97 if "a" <= base <= "z" else 26
        elif b >= 0xC4:
            codes[b] = 27 + b % 5
    for digit, letter in zip(b"013457@", b"oieasta", strict=True):
        codes[digit] = letter - 97
    return codes


@dataclass
class Units:
    """Distinct levelled words of some texts: letter codes, bounds of each word, and which words each text has."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    members: np.ndarray
    firsts: np.ndarray

    def word(self, i: int) -> str:
        return bytes((self.codes[self.starts[i] : self.ends[i]] + 97).astype(np.uint8)).decode("latin-1")


def units(data: np.ndarray, offsets: np.ndarray) -> Units:
    """Levelled words of at least ``ORDER`` letters; runs of single letters are read as one word."""
    starts, ends, firsts = word_bounds(data, offsets)
    codes = _letters()[data]
    place = np.concatenate(([0], np.cumsum(codes >= 0)))
    codes = codes[codes >= 0]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    a, b = place[starts], place[ends]
    text, a, b = text[b > a], a[b > a], b[b > a]
    joined = np.zeros(len(a), bool)
    joined[1:] = (b - a == 1)[1:] & (b - a == 1)[:-1] & (text[1:] == text[:-1])
    begins = np.flatnonzero(~joined)
    a, b, text = a[begins], b[np.append(begins[1:], len(b)) - 1] if len(b) else b, text[begins]
    parts = np.maximum(1, -(-(b - a) // (WINDOW // 2)) - 1)
    step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    a, b, text = np.repeat(a, parts) + step * (WINDOW // 2), np.repeat(b, parts), np.repeat(text, parts)
    b = np.minimum(b, a + WINDOW)
    long = b - a >= ORDER
    a, b, text = a[long], b[long], text[long]
    with np.errstate(over="ignore"):
        odd = np.uint64(0x9E3779B97F4A7C15)
        up = np.cumprod(np.full(len(codes) + 1, odd, np.uint64))
        down = np.cumprod(np.full(len(codes) + 1, pow(int(odd), -1, 1 << 64), np.uint64))
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix((codes + 1).astype(np.uint64)) * up[:-1])))
        _, first, members = np.unique((total[b] - total[a]) * down[a], return_index=True, return_inverse=True)
    return Units(codes, a[first], b[first], members, np.searchsorted(text, np.arange(len(offsets))))


def subsequences(found: Units) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield (word, subsequence, weight) for each way to step through the words."""
    sizes = found.ends - found.starts
    word = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(found.starts, sizes)
    room = np.repeat(found.ends, sizes) - at
    for steps in STEPS:
        fits = room > steps[-1]
        here = at[fits]
        key = found.codes[here]
        for s in steps:
            key = key << 5 | found.codes[here + s]
        yield word[fits], key, DECAY ** (steps[-1] + 1 - ORDER)


def word_scores(found: Units, table: np.ndarray) -> np.ndarray:
    """Sum of the table's entries over each word's subsequences."""
    total = np.zeros(len(found.starts))
    for word, key, weight in subsequences(found):
        total += np.bincount(word, table[key] * weight, len(total))
    return total


def _worst(found: Units, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Highest word score of every text and that word; -inf and -1 for a text without words."""
    n = len(found.firsts) - 1
    top, word = np.full(n, -np.inf), np.full(n, -1)
    full = np.flatnonzero(np.diff(found.firsts))
    if len(full):
        values = scores[found.members]
        top[full] = np.maximum.reduceat(values, found.firsts[full])
        hit = np.flatnonzero(values == np.repeat(top, np.diff(found.firsts)))
        text = np.searchsorted(found.firsts, hit, "right") - 1
        word[text[::-1]] = found.members[hit[::-1]]
    return top, word


def _packed(words: list[str]) -> Units:
    codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8).astype(np.int64) - 97
    ends = np.cumsum([len(w) for w in words])
    return Units(codes, np.concatenate(([0], ends[:-1])), ends, np.arange(len(words)), np.arange(len(words) + 1))


def _kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel of every word with every landmark."""
    marks = list(subsequences(_packed(landmarks)))
    known = np.unique(np.concatenate([key for _, key, _ in marks]))
    table = np.zeros((len(known) + 1, len(landmarks)), np.float32)
    for mark, key, weight in marks:
        np.add.at(table, (np.searchsorted(known, key), mark), weight)
    found = np.zeros((len(words), len(landmarks)), np.float32)
    for i in range(0, len(words), 2000):
        for word, key, weight in subsequences(_packed(words[i : i + 2000])):
            at = np.searchsorted(known, key)
            hit = known[np.minimum(at, len(known) - 1)] == key
            np.add.at(found, i + word[hit], table[at[hit]] * np.float32(weight))
    return found


def fit(words: list[str], labels: np.ndarray) -> np.ndarray:
    """Train on labelled words; gives the table of subsequence weights, with the offset as its last entry."""
    landmarks = sorted({w for label in (1, 0) for w in np.array(words, object)[labels == label][:: max(1, int((labels == label).sum() / (LANDMARKS / 2)))]})
    among = _kernel(landmarks, landmarks).astype(float)
    values, vectors = np.linalg.eigh(among)
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    x = np.column_stack((_kernel(words, landmarks) @ root, np.ones(len(words))))
    y = np.where(labels > 0, 1.0, -1.0)
    cost = COST * np.where(labels > 0, len(y) / (2 * max(1, (y > 0).sum())), len(y) / (2 * max(1, (y < 0).sum())))
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps on the squared hinge loss
        near = y * (x @ w) < 1
        left = x[near].T * cost[near]
        new = np.linalg.solve(left @ x[near] + np.eye(len(w)), left @ y[near])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    table = np.zeros(SIZE + 1)
    part = root @ w[:-1]
    for mark, key, weight in subsequences(_packed(landmarks)):
        np.add.at(table, key, part[mark] * weight)
    table[-1] = w[-1]
    return table


@dataclass
class ToxicityModel:
    """Subsequence weights, and the line that turns a text's worst margin into a log odds."""

    table: np.ndarray
    slope: float
    offset: float

    def score(self, column: pa.Array) -> np.ndarray:
        parts = [np.zeros(0)]
        for _, _, data, offsets in text_chunks(column):
            found = units(data, offsets)
            parts.append(_worst(found, word_scores(found, self.table) + self.table[-1])[0])
        margin = np.clip(np.concatenate(parts), -3, 3)
        return 1 / (1 + np.exp(-(self.slope * margin + self.offset)))


def _calibrated(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the clipped margin, slightly held back towards no slope."""
    x = np.column_stack((np.clip(margins, -3, 3), np.ones(len(margins))))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(2), x.T @ (labels - p) - 0.1 * w)
    return float(w[0]), float(w[1])


def train(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold."""
    checkpoint_root(documents.sparkSession)
    labels = labels.select("doc_id", F.col("toxic").cast("int"))
    sample = labelled_texts(documents, labels, "toxic", in_fold(*HELD_OUT), max_rows).checkpoint()
    n = dict(sample.groupBy("label").count().collect())
    if not n.get(0) or not n.get(1):
        share = (n.get(1, 0) + 1) / (sum(n.values()) + 2)
        return ToxicityModel(np.zeros(SIZE + 1), 0.0, float(np.log(share / (1 - share))))

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, SIZE), np.int64)
        for batch in batches:
            marks = batch.column("label").to_numpy()
            for first, end, data, offsets in text_chunks(batch.column("text")):
                found = units(data, offsets)
                word, key, _ = next(x for i, x in enumerate(subsequences(found)) if i == PLAIN)
                begin = np.searchsorted(word, np.arange(len(found.starts) + 1))
                for row in range(end - first):
                    own = np.unique(found.members[found.firsts[row] : found.firsts[row + 1]])
                    keys = [key[begin[i] : begin[i + 1]] for i in own]
                    if keys:
                        counts[marks[first + row], np.unique(np.concatenate(keys))] += 1
        at = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[0, at]), pa.array(counts[1, at])], ["key", "clean", "toxic"])
        at = np.flatnonzero((counts[1] == 0) & (counts[0] > 0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[0, at]), pa.array(counts[1, at])], ["key", "clean", "toxic"])

    counts = sample.mapInArrow(groups, "key long, clean long, toxic long").groupBy("key").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic > 1").toPandas()
    telling = np.zeros(SIZE)
    telling[counts["key"]] = np.log((counts["toxic"] + 0.5) / (n[1] + 1)) - np.log((counts["clean"] + 0.5) / (n[0] + 1))

    def suspects(table: np.ndarray, plain: bool) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Each sample text's worst word by ``table``, with its score and the text's label; clean texts add some other words."""

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                marks, rows = batch.column("label").to_numpy(), []
                for first, _, data, offsets in text_chunks(batch.column("text")):
                    found = units(data, offsets)
                    if plain:
                        word, key, _ = next(x for i, x in enumerate(subsequences(found)) if i == PLAIN)
                        scores = np.zeros(len(found.starts))
                        np.maximum.at(scores, word, table[key])
                    else:
                        scores = word_scores(found, table) + table[-1]
                    for row, (top, i) in enumerate(zip(*_worst(found, scores), strict=True)):
                        if i >= 0:
                            rows.append((found.word(i), float(top), int(marks[first + row])))
                        if plain and i >= 0 and not marks[first + row]:
                            own = found.members[found.firsts[row] : found.firsts[row + 1]]
                            rows += [(found.word(j), 0.0, 0) for j in own[:: len(own) // 2 + 1]]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True) if rows else ([], [], []), (pa.string(), pa.float64(), pa.int32()), strict=True)], ["word", "score", "label"])

        found = sample.mapInArrow(read, "word string, score double, label int").toPandas().sort_values(["word", "score", "label"])
        return found["word"].tolist(), found["score"].to_numpy(), found["label"].to_numpy()

    words, scores, marks = suspects(telling, True)
    sure = (marks == 0) | (scores > np.log(4))
    known = dict(zip((w for w, s in zip(words, sure, strict=True) if s), marks[sure].tolist(), strict=True))
    for _ in range(2):
        table = fit(list(known), np.array(list(known.values())))
        words, scores, marks = suspects(table, False)
        known |= {w: 0 for w, s, m in zip(words, scores, marks, strict=True) if m == 0 and s > -1}
    return ToxicityModel(table, *_calibrated(scores, marks))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``toxicity`` (0 to 1) of every whole text; a null text scores as an empty one."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return documents.withColumn("toxicity", F.arrow_udf(score, "double")(F.col("text")))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of the ``documents`` table, learnt from ``labels``."""
    documents = spark.read.parquet(f"{base}/documents.parquet")
    model = train(documents, spark.read.parquet(f"{base}/labels.parquet"))
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", in_fold(*HELD_OUT).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= CUTOFF).cast("int").alias("predicted"))
