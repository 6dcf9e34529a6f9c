"""Languages of whole texts, with the spans of each in mixed ones.

Every word gets a score for each language from its byte trigrams, learnt from
labelled texts. The script of a word narrows the languages it may have. The best
path through a text's words then pays a fixed price for every change of language
(Viterbi), so that single odd words do not break a span. Texts of a batch walk
their paths side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.samples import in_fold
from courtside.llm.words import text_chunks, word_bounds

PARTS = 256  # that a language's documents are dealt into, to choose the training texts
MAX_TRAINING_TEXTS = 2_000  # for each language
HELD_OUT = (4, 2)
SWITCH_PRICE = 12.0  # in units of log probability
BUCKETS = 1 << 15
UNKNOWN = "und"
BATCH_WORDS = 1_000_000  # words whose paths are found side by side

#: First UTF-8 lead byte of a script's letters: Latin, Greek, Cyrillic, Armenian and Hebrew, Arabic and
#: neighbours, Indic and South-East Asian, general symbols, Kana and Han, Hangul, private and rare.
SCRIPT_STARTS = (0x00, 0xCD, 0xD0, 0xD4, 0xD8, 0xE0, 0xE2, 0xE3, 0xEA, 0xEE)
SCRIPTS = len(SCRIPT_STARTS)

_SCRIPT = np.searchsorted(SCRIPT_STARTS, np.arange(256), "right").astype(np.int8) - 1
_SCRIPT[0x80:0xC0] = 0  # continuation bytes
_LETTER = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b >= 128 else 0 for b in range(256)], np.uint32)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of the trigram around every byte; what is no letter counts as a gap, as do the ends of a text."""
    here = _LETTER[data]
    before, after = np.zeros_like(here), np.zeros_like(here)
    before[1:], after[:-1] = here[:-1], here[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = 0
    after[offsets[1:][offsets[1:] > 0] - 1] = 0
    return ((before << np.uint32(16) | here << np.uint32(8) | after) * np.uint32(2654435761)) >> np.uint32(17)


@dataclass
class LanguageModel:
    """Log probability of each trigram bucket, and whether a script is used, by language."""

    names: list[str]
    scores: np.ndarray
    scripts: np.ndarray

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of every word by language, its letters, and each text's first word."""
        starts, ends, firsts = word_bounds(data, offsets)
        grams, lettered = _trigrams(data, offsets), _LETTER[data] > 0
        letters = np.concatenate(([0], np.cumsum(lettered)))
        found = np.zeros((len(starts), len(self.names)), np.float32)
        for k, table in enumerate(self.scores):
            total = np.concatenate(([0.0], np.cumsum(table[grams] * lettered)))
            found[:, k] = total[ends] - total[starts]
        if len(starts) and data.max() >= SCRIPT_STARTS[1]:
            script = np.maximum.reduceat(_SCRIPT[data], starts)
            allowed = self.scripts[:, script].T
            found[~allowed & allowed.any(1)[:, None]] -= 1000
        return found, letters[ends] - letters[starts], firsts


def best_paths(scores: np.ndarray, firsts: np.ndarray, price: float = SWITCH_PRICE) -> np.ndarray:
    """Language of every word on the best path of its text; text i has the words from firsts[i] to firsts[i + 1]."""
    kind = np.int8 if scores.shape[1] < 128 else np.int32  # of a language's number
    path = np.zeros(len(scores), kind)
    if scores.shape[1] < 2 or not len(scores):
        return path
    sizes = np.diff(firsts)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = firsts[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")  # texts longer than each step
    came = np.zeros(scores.shape, kind)
    value = np.zeros((len(sizes), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1], dtype=kind)
    for step, n in enumerate(active.tolist()):
        now, at = value[:n], begin[:n] + step
        top = now.argmax(1)
        best = now[np.arange(n), top] - np.float32(price)
        stay = now >= best[:, None]
        came[at] = np.where(stay, own, top[:, None])
        now = np.where(stay, now, best[:, None]) + scores[at]
        value[:n] = now - now.max(1, keepdims=True)  # only differences matter, and stay exact in long texts
    state = value.argmax(1).astype(kind)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = begin[:n] + step
        path[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return path


def train(documents: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> LanguageModel:
    """Learn from at most ``max_texts`` texts of each ``lang`` outside the held-out fold, the first in hash order."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, counts = np.array(batch.column("lang").to_pylist(), object), {}
            for first, end, data, offsets in text_chunks(batch.column("text")):
                grams = np.where(_LETTER[data] > 0, _trigrams(data, offsets), BUCKETS + SCRIPTS)
                script = np.where(_LETTER[data] > 0, BUCKETS + _SCRIPT[data].astype(np.int64), BUCKETS + SCRIPTS)
                for row in range(end - first):
                    part = slice(offsets[row], offsets[row + 1])
                    total = counts.setdefault(names[first + row], np.zeros(BUCKETS + SCRIPTS + 1, np.int64))
                    total += np.bincount(np.concatenate((grams[part], script[part])), minlength=len(total))
            for name, total in counts.items():
                at = np.flatnonzero(total[:-1])
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int64()), pa.array(total[at])], ["lang", "bucket", "n"])

    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    part = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(PARTS))
    chosen = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~in_fold(*HELD_OUT))
    for group in (["lang", part], ["lang"]):  # each part first, so that no task ranks all documents of a language
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        chosen = chosen.select("doc_id", "lang", rank.alias("rank")).where(F.col("rank") <= max_texts)
    chosen = chosen.select("doc_id").distinct()
    texts = documents.where("lang is not null and text is not null").select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text")
    rows = texts.mapInArrow(read, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows["lang"].unique())
    counts = np.zeros((len(names), BUCKETS + SCRIPTS))
    counts[np.searchsorted(names, rows["lang"].to_numpy(str)) if len(rows) else [], rows["bucket"].to_numpy(int)] = rows["n"].to_numpy(float)
    grams, scripts = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
    return LanguageModel(names, np.log(grams / grams.sum(1, keepdims=True)), scripts > 0.001 * scripts.sum(1, keepdims=True))


def label_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred``, ``lang_score`` and ``lang_spans`` of every whole text.

    Spans are (lang, start, end) over the text's words, the end excluded. The
    text's language is the one with most letters, its score their share. A null
    text, and one without a letter, is ``und`` with score 0 and no spans. Columns of
    ``documents`` with these three names are replaced.
    """
    documents = documents.drop("lang_pred", "lang_score", "lang_spans")
    spans = "array<struct<lang:string,start:long,end:long>>"
    if not model.names:
        return documents.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("lang_score"), F.array().cast(spans).alias("lang_spans"))
    kinds = [pa.field("lang", pa.string()), pa.field("start", pa.int64()), pa.field("end", pa.int64())]

    def label(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.StructArray:
        scores, letters = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        sizes = np.concatenate([np.diff(p[2]) for p in parts])
        firsts = np.concatenate(([0], np.cumsum(sizes)))
        path = best_paths(scores, firsts)
        text = np.repeat(np.arange(len(sizes)), sizes)
        share = np.bincount(text * len(model.names) + path, letters, len(sizes) * len(model.names)).reshape(len(sizes), -1)
        change = np.ones(len(path), bool)
        change[1:] = (path[1:] != path[:-1]) | (text[1:] != text[:-1])
        cuts = np.flatnonzero(change)
        start, end = cuts - firsts[text[cuts]], np.append(cuts[1:], len(path))[: len(cuts)] - firsts[text[cuts]]
        names = pa.array(model.names)
        found = pa.StructArray.from_arrays([names.take(pa.array(path[cuts])), pa.array(start), pa.array(end)], fields=kinds)
        bounds = np.searchsorted(text[cuts], np.arange(len(sizes) + 1))
        columns = [names.take(pa.array(share.argmax(1))), pa.array(share.max(1) / np.maximum(share.sum(1), 1)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "spans"])

    def read(texts: pa.Array) -> pa.Array:
        found, parts, held = [], [], 0
        for _, end, data, offsets in text_chunks(texts):
            parts.append(model.words(data, offsets))
            held += len(parts[-1][0])
            if held > BATCH_WORDS or end == len(texts):
                found.append(label(parts))
                parts, held = [], 0
        return pa.concat_arrays(found) if found else label([(np.zeros((0, len(model.names)), np.float32), np.zeros(0), np.zeros(1, int))])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    whole = documents.select("text", F.struct("*").alias("row"))
    found = whole.withColumn("found", F.arrow_udf(read, f"struct<lang:string,score:double,spans:{spans}>")(F.col("text")))
    return found.select(
        "row.*", F.when(lettered, F.col("found.lang")).otherwise(UNKNOWN).alias("lang_pred"), F.when(lettered, F.col("found.score")).otherwise(0.0).alias("lang_score"),
        F.when(lettered, F.col("found.spans")).otherwise(F.array().cast(spans)).alias("lang_spans"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of the ``documents`` table."""
    documents = spark.read.parquet(f"{base}/documents.parquet")
    found = label_languages(documents.select("doc_id", "text"), train(documents))
    return found.select("doc_id", in_fold(*HELD_OUT).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
