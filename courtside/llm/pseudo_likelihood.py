"""Scores of whole texts by a small masked language model, trained on the texts themselves.

The model predicts every word from the two words on either side of it, never
from the word itself. Summed log probabilities give a text's pseudo-likelihood;
noise, lists and foreign matter score low. The network (word vectors by position,
one hidden layer, a softmax in two steps over groups of words) is written in numpy.

Training reads the whole corpus once, in ``ROUNDS`` parts. In each round every task
trains a copy on its own texts, and the copies are averaged by their number of
words. Frequent words have outputs of their own; the others share classes by hash,
and a word's share of its class is its count in the corpus over that of the class.
Every task holds the counts of the common words; those of the rest are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.words import text_chunks, word_hashes
from courtside.session import new_workspace

GROUP = 32
CLASSES = GROUP * GROUP  # outputs, chosen in two steps
FREQUENT = 768  # words with an output of their own; number 0 is the end of a text
SHARED = CLASSES - FREQUENT - 1  # classes of all other words
MAX_COMMON = 1_000_000  # words whose counts every task holds
HIDDEN = 32
REACH = (-2, -1, 1, 2)
BATCH = 8192
ROUNDS, RATE = 3, 0.1
SUMS = 64  # partial sums of trained copies that reach the driver at most


def word_classes(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Class of every word: its place in the sorted ``vocabulary`` plus 1, or a class shared by hash."""
    shared = FREQUENT + 1 + hashes.view(np.int64) % SHARED
    if not len(vocabulary):
        return shared
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at + 1, shared)


def contexts(classes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The classes around every word, one row a word; 0 stands beyond either end of its text."""
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    at = np.arange(len(classes))
    found = np.zeros((len(classes), len(REACH)), np.int64)
    for j, step in enumerate(REACH):
        near = at + step
        inside = (near >= firsts[:-1][text]) & (near < firsts[1:][text])
        found[inside, j] = classes[near[inside]]
    return found


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = np.minimum(x, np.float32(60))  # keeps the sum finite
    return x - np.log(np.exp(x) @ np.ones((x.shape[1], 1), np.float32))


@dataclass
class WindowNetwork:
    """All weights as one vector, so that copies can be averaged, with views of its parts."""

    weights: np.ndarray

    SHAPES = ((len(REACH) * CLASSES, HIDDEN), (HIDDEN + 1, GROUP), (GROUP, HIDDEN + 1, GROUP))

    @classmethod
    def fresh(cls, seed: int = 7) -> WindowNetwork:
        size = sum(int(np.prod(s)) for s in cls.SHAPES)
        return cls(np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32))

    def parts(self, vector: np.ndarray) -> list[np.ndarray]:
        cuts = np.cumsum([np.prod(s) for s in self.SHAPES])[:-1]
        return [x.reshape(s) for x, s in zip(np.split(vector, cuts), self.SHAPES, strict=True)]

    def hidden(self, around: np.ndarray) -> np.ndarray:
        """Hidden layer of every row of contexts, with a constant 1 as its last column."""
        vectors = self.parts(self.weights)[0]
        total = np.ones((len(around), HIDDEN + 1), np.float32)
        total[:, :HIDDEN] = np.tanh(sum(vectors[j * CLASSES + around[:, j]] for j in range(len(REACH))))
        return total

    def log_probabilities(self, classes: np.ndarray, around: np.ndarray) -> np.ndarray:
        """Log probability of every word in its context."""
        _, groups, members = self.parts(self.weights)
        found = np.zeros(len(classes), np.float32)
        for i in range(0, len(classes), BATCH):
            order = i + np.argsort(classes[i : i + BATCH] // GROUP, kind="stable")
            group, member = np.divmod(classes[order], GROUP)
            hidden = self.hidden(around[order])
            value = _log_softmax(hidden @ groups)[np.arange(len(order)), group]
            cuts = np.searchsorted(group, np.arange(GROUP + 1))
            for g in np.unique(group):
                part = slice(cuts[g], cuts[g + 1])
                value[part] += _log_softmax(hidden[part] @ members[g])[np.arange(cuts[g + 1] - cuts[g]), member[part]]
            found[order] = value
        return found

    def step(self, classes: np.ndarray, around: np.ndarray, squares: np.ndarray) -> None:
        """One Adagrad step on a batch; ``squares`` sums the squared gradients so far."""
        vectors, groups, members = self.parts(self.weights)
        change = np.zeros_like(self.weights)
        d_vectors, d_groups, d_members = self.parts(change)
        order = np.argsort(classes // GROUP, kind="stable")
        (group, member), around, n = np.divmod(classes[order], GROUP), around[order], len(order)
        hidden = self.hidden(around)
        error = -np.exp(_log_softmax(hidden @ groups))
        error[np.arange(n), group] += 1
        d_groups += hidden.T @ error
        back = error @ groups.T
        cuts = np.searchsorted(group, np.arange(GROUP + 1))
        for g in np.unique(group):
            part = slice(cuts[g], cuts[g + 1])
            error = -np.exp(_log_softmax(hidden[part] @ members[g]))
            error[np.arange(len(error)), member[part]] += 1
            d_members[g] += hidden[part].T @ error
            back[part] += error @ members[g].T
        back = (back * (1 - hidden**2))[:, :HIDDEN]
        for j in range(len(REACH)):
            by = np.argsort(around[:, j].astype(np.int16), kind="stable")
            ids = around[by, j]
            starts = np.flatnonzero(np.diff(ids, prepend=-1))
            d_vectors[j * CLASSES + ids[starts]] += np.add.reduceat(back[by], starts, axis=0)
        change /= n
        squares += change**2
        self.weights += RATE * change / np.sqrt(squares + 1e-8)


def _read(column: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for _, _, data, offsets in text_chunks(column):
        hashes, firsts = word_hashes(data, offsets)
        classes = word_classes(hashes, vocabulary)
        yield hashes, classes, contexts(classes, firsts), firsts


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): the hash of every word of all texts, and how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_hashes(data, offsets)[0] for _, _, data, offsets in text_chunks(batch.column("text"))]
            words, n = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Lexicon:
    """The frequent words, the counts of the common ones, and the count of every shared class."""

    vocabulary: np.ndarray
    common: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, max_common: int) -> Lexicon:
        """From a table of all words; a word is common if it is at least one in ``max_common`` of the corpus."""
        top = counts.orderBy(F.col("n").desc(), "word").limit(FREQUENT).toPandas()
        sums = counts.groupBy(F.pmod("word", F.lit(SHARED)).alias("class")).agg(F.sum("n").alias("n")).toPandas()
        totals = np.zeros(SHARED, np.int64)
        totals[sums["class"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
        common = counts.where(F.col("n") * max_common >= int(totals.sum())).toPandas()
        np.subtract.at(totals, top["word"].to_numpy(np.int64) % SHARED, top["n"].to_numpy(np.int64))
        words = common["word"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(words)
        return cls(np.sort(top["word"].to_numpy(np.int64).view(np.uint64)), words[order], common["n"].to_numpy(np.int64)[order], totals)

    def log_shares(self, hashes: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log of every word's share of its class, and the places of words that are not common, which count as one here."""
        found = np.zeros(len(hashes))
        at = np.flatnonzero(classes > FREQUENT)
        n, rare = np.ones(len(at), np.int64), np.ones(len(at), bool)
        if len(self.common):
            place = np.minimum(np.searchsorted(self.common, hashes[at]), len(self.common) - 1)
            rare = self.common[place] != hashes[at]
            n = np.where(rare, 1, self.counts[place])
        found[at] = np.log(n / self.totals[classes[at] - FREQUENT - 1])
        return found, at[rare]


def train(texts: DataFrame, vocabulary: np.ndarray) -> WindowNetwork:
    """Train on every text of ``texts`` (text), each once."""
    network = WindowNetwork.fresh()
    for part in range(ROUNDS):
        start = network.weights

        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = start) -> Iterator[pa.RecordBatch]:
            own, squares, n = WindowNetwork(start.copy()), np.zeros_like(start), 0
            for batch in batches:
                for _, classes, around, _ in _read(batch.column("text"), vocabulary):
                    mixed = np.random.default_rng(len(classes)).permutation(len(classes))
                    for i in range(0, len(mixed), BATCH):
                        own.step(classes[mixed[i : i + BATCH]], around[mixed[i : i + BATCH]], squares)
                    n += len(classes)
            if n:
                yield pa.RecordBatch.from_pydict({"n": [n], "weights": [(own.weights * np.float64(n)).tobytes()]})

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, total = 0, np.zeros(len(start))
            for batch in batches:
                for size, weights in zip(batch.column("n").to_pylist(), batch.column("weights").to_pylist(), strict=True):
                    n, total = n + size, total + np.frombuffer(weights)
            if n:
                yield pa.RecordBatch.from_pydict({"n": [n], "weights": [total.tobytes()]})

        kind = "n long, weights binary"
        copies = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == part).mapInArrow(learn, kind)
        sums = copies.repartition(SUMS).mapInArrow(add, kind).toPandas()
        if len(sums):
            network = WindowNetwork((sum(np.frombuffer(x) for x in sums["weights"]) / sums["n"].sum()).astype(np.float32))
    return network


def score_texts(documents: DataFrame, max_common: int = MAX_COMMON) -> DataFrame:
    """(doc_id, n_words, log_likelihood, mean_log_likelihood) for every row of ``documents`` (doc_id, text).

    The sum runs over all words of the whole text. A null, empty or blank text
    has no words, sum 0 and a null mean. Repeated rows train the model as often
    as they occur and score alike. Other columns are ignored. ``max_common``
    bounds the memory of a task and does not change the scores.
    """
    spark, root = documents.sparkSession, new_workspace(documents.sparkSession, "likelihood")
    texts = documents.where("text is not null").select(F.col("text").cast("string"))
    count_words(texts).write.parquet(f"{root}/words")
    counts = spark.read.parquet(f"{root}/words")
    lexicon = Lexicon.of(counts, max_common)
    network = train(texts, lexicon.vocabulary)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, rare, ends = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
            for hashes, classes, around, firsts in _read(batch.column("text"), lexicon.vocabulary):
                shares, places = lexicon.log_shares(hashes, classes)
                total = np.concatenate(([0.0], np.cumsum(network.log_probabilities(classes, around) + shares)))
                sizes.append(np.diff(firsts))
                sums.append(np.where(np.diff(firsts) > 0, total[firsts[1:]] - total[firsts[:-1]], 0.0))
                rare.append(hashes[places])
                ends.append(ends[-1][-1] + np.searchsorted(places, firsts[1:]))
            words = pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(rare).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(sums)), words], ["doc_id", "n_words", "common", "rare"])

    found = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, n_words long, common double, rare array<long>")
    found.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{root}/scores")
    scores = spark.read.parquet(f"{root}/scores")
    again = scores.select("row", F.explode("rare").alias("word")).join(counts.where("n > 1"), "word")  # the log of 1 adds nothing
    sums = again.groupBy("row").agg(F.sum(F.log("n")).alias("more"))
    total = F.col("common") + F.coalesce("more", F.lit(0.0))
    return scores.join(sums, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Pseudo-likelihood of every row of the ``documents`` table."""
    return score_texts(spark.read.parquet(f"{base}/documents.parquet"))
