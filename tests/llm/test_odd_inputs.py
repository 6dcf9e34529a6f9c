"""Text jobs and pipeline stages on odd input: blank corpora, clashing columns, many languages, unusual page layouts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtside.llm import language, mixing
from courtside.llm.page_text import main_text

LONG = "The river runs under old stone bridges where people walk in the evening light, and children throw small pebbles into the slow green water. " * 3


def test_mix_keeps_documents_of_a_corpus_without_words(spark):
    blank = spark.createDataFrame([(1, None, "a"), (2, " \n", "a"), (3, "", None)], "doc_id long, text string, source string")
    assert sorted((r.doc_id, r.size, r.target, r.taken) for r in mixing.mix_documents(blank).collect()) == [(1, 0, 0.0, 0), (2, 0, 0.0, 0), (3, 0, 0.0, 0)]


def test_paths_through_more_languages_than_a_byte_counts():
    scores = np.zeros((4, 300), np.float32)
    scores[:2, 3], scores[2:, 290] = 100, 100
    assert language.best_paths(scores, np.array([0, 4])).tolist() == [3, 3, 290, 290]


def test_pages_keep_articles_and_lose_comments_and_notices():
    """Page layouts made up for the test."""
    p = f"<p>{LONG}</p>"
    text = LONG.strip()
    assert main_text(f"<article>{p}</article><div class='comments-section'>{p * 5}</div>") == text
    assert main_text(f"<body><div class='cookie-notice'>{p * 4}</div><div>{p * 2}</div></body>") == f"{text}\n{text}"
    assert main_text(f"<article>{p}<p class='social-history'>Old.</p><div class='share-price'>Up.</div></article>") == f"{text}\nOld.\nUp."
    assert main_text(f"<main><h1>Title</h1><article>{p * 3}</article><article><p>Short.</p></article></main>") == "\n".join(["Title", text, text, text, "Short."])
    assert main_text(f"<div class='has-sidebar'><article>{p}</article><div class='share-buttons'>Share</div></div>") == text


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made up: good prose, a copy, shouting, a benchmark passage and a blank row, with columns named like the stages' findings."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    words = LONG.split()
    texts = [" ".join(words[(7 * i + j * j) % len(words)] + (f" n{i}" if j % 9 == 0 else "") for j in range(150)) for i in range(40)]
    leak = " ".join(f"question{i}" for i in range(30))
    texts += [texts[0], texts[1] + " " + leak, "$$$ ### " * 60, None]
    rows = [(i, t, "en", f"s{i % 3}", 0, "kept", 1.5, ["own"]) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, lang_pred string, quality_score double, passages array<string>").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i != 42), 0) for i in range(43)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_keeps_whole_rows_and_drops_what_it_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, corpus)
        assert kept.columns == docs.columns
        assert kept.where((F.col("lang_pred") != "kept") | (F.col("quality_score") != 1.5) | (F.get("passages", 0) != "own")).isEmpty()
        gone[name] = set(range(44)) - {r.doc_id for r in kept.select("doc_id").collect()}
    assert gone["decontamination"] == {41}
    assert gone["near duplicates"] == {40}
    assert 43 in gone["language"] and not gone["language"] & set(range(42))


def test_the_pipeline_ends_in_a_mix(spark, corpus):
    mixed = corpus_pipeline.run(spark, corpus)
    assert {"doc_id", "text", "spans"} <= set(mixed.columns)
    assert not {40, 41} & {r.doc_id for r in mixed.collect()}
