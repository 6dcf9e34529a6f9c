"""From raw documents to a training mix, in five stages.

Low-quality texts go, then texts without a clear language, then all but one of
each group of near duplicates, then texts that hold benchmark passages. What is
left is mixed by source. Each stage is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import decontamination, jaccard_join, language, mixing, quality
from courtside.session import new_workspace

MIN_LANGUAGE_SHARE = 0.4  # of a text's letters that its main language must have


def whole_rows(docs: DataFrame) -> DataFrame:
    """(text, document): each text next to its whole row, so that a finding cannot replace a column of the documents."""
    return docs.select("text", F.struct("*").alias("document"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from the labelled ones, takes for good."""
    model = quality.train(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(whole_rows(docs), model).where(F.col("quality_score") >= quality.CUTOFF).select("document.*")


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters and a main language."""
    model = language.train(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    found = language.label_languages(whole_rows(docs), model)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= MIN_LANGUAGE_SHARE)).select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = decontamination.with_passages(whole_rows(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("passages") == 0).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the spans of words that the mix takes of each."""
    return mixing.take_words(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_clear_language),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_passages),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``; their tables stay in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/stage{number}")
        docs = spark.read.parquet(f"{root}/stage{number}")
    return docs
