"""Clustering, filter audit and MinHash on small made-up rows with odd ones among them, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest

from courtside.llm import clustering, filter_audit, minhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def test_clusters_equal_plain_rounds(spark):
    draw = np.random.default_rng(5)
    vectors = [(i, (draw.integers(-2, 3, 64) / 4 + draw.normal(0, 0.01, 64) * (i % 3 > 0)).tolist(), "x") for i in range(300)]
    odd = [(900, None, "x"), (901, [0.5] * 63, "x"), (902, [0.5] * 63 + [None], "x"), (903, [float("inf")] + [0.0] * 63, "x"), (904, [float("nan")] * 64, "x"), vectors[7], (905, [1e300] + [0.0] * 63, "x"), (None, [0.25] * 64, "x")]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, cluster string").repartition(4)
    kept = [(i, [int(max(min(np.floor(64 * x), 2**27), -(2**27))) for x in v]) for i, v, _ in vectors + odd if v and len(v) == 64 and None not in v and np.isfinite(v).all()]

    def near(p: list[int], centroids: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))

    first = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), p) for i, p in kept if i is not None)
    centroids = [p for _, p in first[:16]]
    for _ in range(3):
        parts: dict[int, list] = {}
        for _, p in kept:
            parts.setdefault(near(p, centroids)[1], []).append(p)
        centroids = [[sum(x) // len(x) for x in zip(*parts[k])] if k in parts else c for k, c in enumerate(centroids)]
    found, fitted = clustering.cluster_vectors(table)
    assert fitted.tolist() == centroids
    assert Counter(map(tuple, found.collect())) == Counter((i, near(p, centroids)[1], near(p, centroids)[0]) for i, p in kept)


def test_orchard_search_keeps_ties_with_the_smaller_number():
    centroids = np.array([[0, 0], [4, 0], [4, 0], [2, 2], [-4, 0], [0, 0]])
    points = np.array([[x, y] for x in range(-6, 7) for y in range(-3, 4)])
    here, best = clustering.nearest(points, centroids)
    apart = ((points[:, None] - centroids) ** 2).sum(2)
    assert here.tolist() == apart.argmin(1).tolist() and best.tolist() == apart.min(1).tolist()


def test_no_vectors_give_no_clusters(spark):
    found, centroids = clustering.cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert found.collect() == [] and len(centroids) == 0


def test_filter_audit_equals_running_every_order(spark):
    long = prose(1, 250)
    texts = [long, long, long, prose(2, 250) + " #", prose(3, 250).upper(), "a " * 300, "one two", "", None, None, "A|B", prose(4, 260), "é" * 40 + "AB", "é" * 150 + " ABC"]
    rows = [(i, t, f"s{i % 2}" if i % 5 else None, i) for i, t in enumerate(texts)]
    rows += [rows[0], rows[2], (None, long, "s1", 0), (None, "only here", "", 0), (None, "only here", "s1", 0), (50, prose(5, 300), "s1", 0)]
    labels = [(0, 1, 0), (0, 0, 0), (1, 1, 1), (2, None, 1), (6, 1, 0), (11, 0, 1), (None, 1, 1), (77, 1, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, part long").repartition(3)
    quality, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    smallest = {t: min((i for i, u, *_ in rows if (u or "") == t and i is not None), default=None) for t in {r[1] or "" for r in rows}}

    def fails(i: int | None, text: str) -> str:
        words = WORD.findall(text)
        copy = smallest[text] is not None and (i is None or i > smallest[text])
        flags = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search("[#$%&*|]", text)), copy]
        return "".join(f for f, bad in zip("ABCDE", flags) if bad)

    documents_of: dict[str, list] = {}
    for i, text, source, _ in rows:
        documents_of.setdefault(source or "", []).append((fails(i, text or ""), i in quality, i in toxic))
    want, totals = {}, Counter()
    for part, docs in documents_of.items():
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                failing = [d for d in docs if f in d[0]]
                want[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(d[0] == f for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone)]
                totals[part, f] += len(gone)
    found = filter_audit.audit_orders(filter_audit.failures(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:9]) for r in found} == want
    assert len(found) == len(want) and all(r.shapley == totals[r.part, r.filter_order[r.step - 1]] for r in found)


def shingles(text: str | None) -> frozenset:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def edited(text: str, seed: int, edits: int) -> str:
    words, draw = text.split(), random.Random(seed)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def copies(spark):
    """Made up: three texts with edited copies at many similarities, exact copies, short texts, nulls and repeated rows."""
    base = [prose(i, 220, 5000) for i in range(3)]
    texts = [edited(base[i % 3], i, i % 9) for i in range(120)] + base + [base[0].upper(), base[1] + "\n", None, "", " \t", "one two", "One  two", "one two three"] + [prose(i, 80, 5000) for i in range(50, 80)]
    rows = [(1000 - i, t, 0) for i, t in enumerate(texts)]
    rows += [rows[4], rows[4], (None, texts[0], 0), (None, "no id here", 0), (990, "another text under a used id", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id int").repartition(4).cache()


def test_near_duplicates_equal_all_pairs(copies):
    rows = [(r.doc_id, shingles(r.text)) for r in copies.collect()]
    root = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        a, b = rows[i][1], rows[j][1]
        if a and b and 100 * len(a & b) >= 85 * len(a | b):
            root = [min(root[i], root[j]) if x in (root[i], root[j]) else x for x in root]
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in set(root)}
    want = Counter((d, len(s), least[root[i]], d == least[root[i]]) for i, (d, s) in enumerate(rows))
    assert Counter(map(tuple, minhash.near_duplicates(copies).collect())) == want
    assert minhash.near_duplicates(copies.limit(0)).collect() == []


def test_signatures_agree_as_often_as_sets_are_similar():
    draw = np.random.default_rng(3)
    common, a, b = (draw.integers(0, 1 << 64, n, np.uint64) for n in (800, 100, 100))
    minima = minhash.signatures(np.concatenate((common, a, common, b)), np.array([0, 900]))
    assert (minima[0] == minima[1]).mean() == pytest.approx(0.8, abs=0.08)
