"""How document filters interact: what each one removes in every order they could run in.

All documents that fail the same filters go at the same step of an order: at the first
filter they fail. In the alphabetical list of all orders, those that start with the same
filters stand together, so the orders in which such documents go at a step are a few
intervals of that list. Their count is added at each interval's begin and taken off
at its end, and running totals over the list give every order's figures. A document
is thus touched once, however many orders there are.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.words import text_chunks, word_hashes

FILTERS = "ABCDE"  # too short, repetitive, many capitals, markup symbols, copy of an earlier text
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = b"#$%&*|"
COPY = 1 << FILTERS.index("E")
COUNTS = ["docs", "good", "toxic"]


def failed_rules(texts: pa.Array) -> pa.Array:
    """Which of the first four filters each whole text fails, as bits (bit 0: the first); a null text counts as empty."""
    found = [np.zeros(0, np.int64)]
    symbols = np.isin(np.arange(256), list(SYMBOLS))
    for _, _, data, offsets in text_chunks(texts):

        def count(marked: np.ndarray) -> np.ndarray:
            total = np.concatenate(([0], np.cumsum(marked)))
            return total[offsets[1:]] - total[offsets[:-1]]

        hashes, firsts = word_hashes(data, offsets, lower=False)
        words, text = np.diff(firsts), np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        order = np.lexsort((hashes, text))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[1:] != text[:-1])
        distinct = np.bincount(text[new], minlength=len(words))
        capitals, points = count((data >= 65) & (data <= 90)), count((data & 0xC0) != 0x80)
        fails = [words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * words, 100 * capitals > MAX_CAPITAL_PERCENT * points, count(symbols[data]) > 0]
        found.append(sum(f.astype(np.int64) << i for i, f in enumerate(fails)))
    return pa.array(np.concatenate(found))


def failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, docs, good, toxic): documents of each source by the filters they fail, as bits of ``mask``.

    A text is a copy if a row with a smaller doc_id has the same text; a row without an id
    counts as later than any with one. Null texts are empty ones, and null sources
    the empty source. Repeated rows all count. A document with several labels has the
    largest; one without has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("same"), F.arrow_udf(failed_rules, "long")("text").alias("mask"))
    labels = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    kind = ["same", "part", "mask", "good", "toxic"]
    rows = rows.join(labels, "doc_id", "left").select("doc_id", "same", "part", "mask", F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic"))
    # Equal texts meet only as counts, so that one text of very many copies stays small.
    once = rows.groupBy("doc_id", *kind).agg(F.count("*").alias("copies"))
    texts = once.groupBy(*kind).agg(F.sum("copies").alias("docs"), F.min("doc_id").alias("first"), F.min_by("copies", "doc_id").alias("originals"))
    least = F.min("first").over(Window.partitionBy("same"))
    texts = texts.withColumn("originals", F.when(least.isNull(), F.col("docs")).when(F.col("first") == least, F.col("originals")).otherwise(0))
    sides = F.explode(F.array(F.struct(F.col("mask"), F.col("originals").alias("docs")), F.struct((F.col("mask") + COPY).alias("mask"), (F.col("docs") - F.col("originals")).alias("docs"))))
    split = texts.select("part", "good", "toxic", sides.alias("side")).where("side.docs > 0")
    docs = F.col("side.docs")
    return split.groupBy("part", F.col("side.mask").alias("mask")).agg(F.sum(docs).alias("docs"), F.sum(F.when(F.col("good"), docs).otherwise(0)).alias("good"), F.sum(F.when(F.col("toxic"), docs).otherwise(0)).alias("toxic"))


def order_rank(chosen: tuple[int, ...], n: int) -> int:
    """Place of the first order of ``n`` filters that starts with ``chosen``, by its Lehmer code."""
    return sum((c - sum(b < c for b in chosen[:i])) * factorial(n - 1 - i) for i, c in enumerate(chosen))


def removal_intervals(n: int) -> list[tuple[int, int, int, int]]:
    """(mask, step, begin, end): the places of the orders in which documents that fail ``mask`` go at ``step``, the end excluded."""
    found = []
    for mask in range(1, 1 << n):
        fails = [i for i in range(n) if mask >> i & 1]
        for step in range(1, n - len(fails) + 2):
            for before in permutations([i for i in range(n) if i not in fails], step - 1):
                begins = [order_rank((*before, last), n) for last in fails]
                found += [(mask, step, begin, begin + factorial(n - step)) for begin in begins]
    return found


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of every order, from ``counts`` (part, mask, docs, good, toxic).

    One row per part, order and step, zeros included: documents kept after the step and
    removed by it, those that fail its filter but went earlier (``redundant``) or fail no
    other (``unique_fails``), good and toxic ones removed, and the filter's removals over
    all orders (``shapley``). The orders number n factorial for n filters, so use few.
    """
    spark, n = counts.sparkSession, len(filters)
    orders = spark.createDataFrame([(rank, "".join(order)) for rank, order in enumerate(permutations(filters))], "rank int, filter_order string")
    intervals = spark.createDataFrame(removal_intervals(n), "mask long, step int, begin int, end int")
    counts = counts.checkpoint()

    def change(rank: str, sign: int) -> Column:
        return F.struct(F.col(rank).alias("rank"), *[(F.col(c) * sign).alias(c) for c in COUNTS])

    changes = counts.join(F.broadcast(intervals), "mask").select("part", "step", F.explode(F.array(change("begin", 1), change("end", -1))).alias("x")).select("part", "step", "x.*")
    every = counts.select("part").distinct().withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n)))).withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))))
    listed = changes.where(F.col("rank") < factorial(n)).union(every.select("*", *[F.lit(0).cast("long").alias(c) for c in COUNTS]))
    listed = listed.groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in COUNTS])
    so_far = Window.partitionBy("part", "step").orderBy("rank")
    removed = listed.select("part", "step", "rank", *[F.sum(c).over(so_far).alias(c) for c in COUNTS])

    bits = [F.struct(F.lit(f).alias("filter"), F.lit(1 << i).cast("long").alias("bit")) for i, f in enumerate(filters)]
    failing = counts.select("part", "mask", "docs", F.inline(F.array(*bits)))
    failing = failing.groupBy("part", "filter").agg(
        F.sum("docs").alias("total"), F.sum(F.when(F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("docs")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("mask") == F.col("bit"), F.col("docs")).otherwise(0)).alias("unique_fails"))
    rows = removed.join(F.broadcast(orders), "rank").withColumn("filter", F.expr("substring(filter_order, step, 1)")).join(failing, ["part", "filter"])
    gone = F.sum("docs").over(Window.partitionBy("part", "filter_order").orderBy("step"))
    return rows.select(
        "part", "filter_order", "step", (F.col("total") - gone).alias("kept"), F.col("docs").alias("removed"), (F.col("fails") - F.col("docs")).alias("redundant"),
        "unique_fails", F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"), F.sum("docs").over(Window.partitionBy("part", "filter")).alias("shapley"))


def document_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """How the five filters interact on the ``documents`` table, by source."""
    return audit_orders(failures(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")))
