"""Bounded samples of labelled rows, to fit a classifier on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int) -> Column:
    """Whether the CRC32 of ``doc_id`` as text leaves ``fold`` modulo ``folds``; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, held_out: Column, max_rows: int) -> DataFrame:
    """(text, label): at most ``max_rows`` labelled texts outside the held-out fold, in hash order.

    Rows without a label, id or text are left out; a document with several labels
    has the largest.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out)
    known = known.groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return documents.where("text is not null").select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label")
