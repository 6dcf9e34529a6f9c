"""Quality rules for documents, led by lines that a host repeats on many pages.

Menus, cookie notes and licence lines stand on page after page of one host.
Lines are normalised and hashed, the documents holding each are counted per
host, lines on too many documents are taken out, and a document is rejected if
too little is left of it. The document with the smallest id keeps such a line,
so that one copy of every text survives. Simple per-document rules come first.
All of it is column expressions and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.words import SPACES

MAX_DOCUMENTS = 20  # documents of a host that may hold a line
MIN_LEFT = 0.3  # share of its words that a document must keep
MIN_WORDS = 50
MAX_REPEATED = 0.5  # share of words in repeated three-word windows


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that occur more than once in the array ``words``."""
    size = F.size(words)
    windows = F.transform(F.slice(words, F.lit(1), F.greatest(size - 2, F.lit(0))), lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))

    def starts(ranked: Column) -> Column:
        again = F.filter(ranked, lambda x, i: (x["h"] == F.get(ranked, i - 1)["h"]) | (x["h"] == F.get(ranked, i + 1)["h"]))
        return F.sort_array(F.transform(again, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(3), F.get(at, i + 1) - x))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    return _let(_let(F.sort_array(windows), starts), covered)


def _word_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")


def measures(text: Column) -> Column:
    """Struct of the counts that the per-document rules read; a null text has none of anything."""
    text = F.coalesce(text, F.lit(""))

    def of_pieces(pieces: Column) -> Column:
        return _let(F.filter(pieces, lambda x: x != ""), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.length(text) - F.size(pieces) + 1).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words")))

    return F.struct(
        _let(F.split(text, r"[\x20\x09-\x0D]", -1), of_pieces).alias("words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(_word_lines(text), lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")).alias("n_dup_lines"))


def _keys() -> list[Column]:
    """What tells documents apart; equal rows get equal verdicts."""
    return [F.col("doc_id"), F.xxhash64("source", F.lit("|"), "text").alias("text_key")]


def host_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, at, line): the normalised lines of each document with their numbers, hashed with its host."""
    line = F.transform(F.split("text", "\n", -1), lambda x: F.btrim(F.regexp_replace(F.lower(x), r"[^\p{L}]+", F.lit(" "))))
    lines = documents.select(*_keys(), "source", F.posexplode(line).alias("at", "line")).where("line <> ''")
    return lines.select("doc_id", "text_key", "at", F.xxhash64(F.coalesce("source", F.lit("")), "line").alias("line"))


def _without(text: Column, lost: Column) -> Column:
    """``text`` without the lines whose numbers are in the array ``lost``."""
    def rest(lines: Column) -> Column:
        return F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), lost), lambda i: F.get(lines, i))

    return F.array_join(_let(F.split(text, "\n", -1), rest), "\n")


def remove_frequent_lines(documents: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``documents`` (doc_id, text, source) with ``clean_text``: the text without its host's frequent lines.

    These are the lines that over ``max_documents`` documents of the same source
    hold, whatever their case, digits and punctuation. The document with the
    smallest id keeps them. The other lines stay as they are, in their order. A
    null text stays null; a null source is a host of its own (with the empty
    one); repeated rows count once.
    """
    lines = host_lines(documents)
    frequent = lines.groupBy("line").agg(F.count_distinct("doc_id").alias("n"), F.min("doc_id").alias("keeper")).where(F.col("n") > max_documents)
    lost = lines.join(frequent, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    lost = lost.groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("lost")).select(F.col("doc_id").alias("lost_id"), F.col("text_key").alias("lost_key"), "lost")
    own = F.col("doc_id").eqNullSafe(F.col("lost_id")) & (_keys()[1] == F.col("lost_key"))
    clean = F.when(F.col("lost").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("lost")))
    return documents.join(lost, own, "left").select(*documents.columns, clean.alias("clean_text"))


def _letter_words(text: Column) -> Column:
    return F.regexp_count(F.lower(text), F.lit(r"\p{L}+"))


def apply_rules(documents: DataFrame, max_documents: int = MAX_DOCUMENTS, min_left: float = MIN_LEFT) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text, source): counts, ``base_failed``, ``kept`` and ``clean_text``.

    ``base_failed`` marks texts under 50 words and texts with over half of
    their words in repeated windows. ``clean_text`` is the text that
    ``remove_frequent_lines`` leaves. ``kept`` is false for texts that failed, and
    for those with less than ``min_left`` of their letter words in ``clean_text``.
    A null or empty text fails. Other columns are ignored.
    """
    rows = remove_frequent_lines(documents.select("doc_id", "source", "text", measures(F.col("text")).alias("m")), max_documents)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    enough = (F.col("clean_text") == F.col("text")) | (_letter_words(F.col("clean_text")) >= min_left * _letter_words(F.col("text")))
    found = rows.select("doc_id", "m.words.*", "m.n_symbols", "m.n_dup_lines", "text", "clean_text").withColumn("base_failed", failed)
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & enough).alias("kept"), "clean_text")


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rule counts and verdict for every row of the ``documents`` table."""
    return apply_rules(spark.read.parquet(f"{base}/documents.parquet")).drop("clean_text")
