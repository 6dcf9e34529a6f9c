"""Near-duplicate documents by MinHash: banding, signature check, exact check, components.

1. Each text's set of word shingles gets a *signature*: its least value under each of
   many universal hash functions. Two sets agree in a minimum as often as they are
   similar. Texts with equal sets become one *node*.
2. Minima are put together in *bands*. Two sets at the wanted similarity share at least
   one whole band but for about one pair in 60,000, while sets of half that
   similarity rarely do.
3. Nodes that share a band are candidates. First each is compared with one node drawn
   for the band only, which connects a family of copies without all of its pairs.
   Then only candidates that this has not connected are compared.
   Candidates whose signatures agree too seldom are dropped within the join, and a pair
   comes from the first band it shares only.
4. The others are compared by their whole sets, and links are joined to components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.components import connected_components, short_lived_shuffles
from courtside.llm.words import mix, shingle_runs, shingle_sets
from courtside.operators.joins import small
from courtside.session import checkpoint_root

PERCENT = 85
BANDS = 50
BAND_ROWS = 10
MINIMA = BANDS * BAND_ROWS
LAST_BITS = 4  # of every minimum, for the signature check
RARE = 1e-5  # share of the pairs at the wanted similarity that the signature check may lose
BATCH_TEXTS = 2_000
BATCH_SHINGLES = 500_000

_draw = np.random.default_rng(13)
# Hash function i takes a 32-bit key x to the upper half of MULTIPLIERS[i] * x + OFFSETS[i] (modulo 2**64).
MULTIPLIERS = _draw.integers(0, 1 << 64, MINIMA, np.uint64)
OFFSETS = _draw.integers(0, 1 << 64, MINIMA, np.uint64)
_FACTORS = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def most_unequal(minima: int, similarity: float, rare: float = RARE) -> int:
    """How many of two sets' minima may differ in their last bits, so that more are ``rare`` at this similarity."""
    differ = (1 - similarity) * (1 - 0.5**LAST_BITS)  # other minima agree in these bits by chance
    chance = [comb(minima, k) * differ**k * (1 - differ) ** (minima - k) for k in range(minima + 1)]
    return next(k for k in range(minima + 1) if sum(chance[k + 1 :]) < rare)


MOST_UNEQUAL = most_unequal(MINIMA, PERCENT / 100)


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Least value of each set under every hash function; set i has the hashes from starts[i] to starts[i + 1]."""
    keys = hashes >> np.uint64(32)
    found = np.empty((len(starts), len(MULTIPLIERS)), np.uint32)
    for i, (a, b) in enumerate(zip(MULTIPLIERS, OFFSETS, strict=True)):
        found[:, i] = np.minimum.reduceat(keys * a + b, starts) >> np.uint64(32)
    return found


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature; equal bands of one number have equal keys."""
    bands = minima.reshape(len(minima), BANDS, BAND_ROWS).astype(np.uint64)
    return mix((bands * _FACTORS).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def last_bits(minima: np.ndarray) -> np.ndarray:
    """The last bits of each signature's minima: a word for each bit and row of the bands, with band k at bit k."""
    rows = minima.reshape(len(minima), BANDS, BAND_ROWS).transpose(0, 2, 1).astype(np.uint64)
    place = np.arange(BANDS, dtype=np.uint64)
    planes = [(((rows >> np.uint64(bit)) & np.uint64(1)) << place).sum(2, dtype=np.uint64) for bit in range(LAST_BITS)]
    return np.concatenate(planes, axis=1).view(np.int64)


def alike(x: str, y: str) -> str:
    """SQL: the signatures with the last bits ``x`` and ``y`` differ in few enough minima."""
    differ = [" | ".join(f"({x}[{i}] ^ {y}[{i}])" for i in range(row, LAST_BITS * BAND_ROWS, BAND_ROWS)) for row in range(BAND_ROWS)]
    return " + ".join(f"bit_count({word})" for word in differ) + f" <= {MOST_UNEQUAL}"


def signed(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, node, bands, bits) of every row; ``node`` is a digest of the shingle set, null without words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in shingle_runs(batch.column("text")):
                for at in range(0, len(bounds) - 1, BATCH_TEXTS):
                    cuts = bounds[at : at + BATCH_TEXTS + 1]
                    rows = np.flatnonzero(np.diff(cuts))
                    sizes, nodes = np.zeros(len(cuts) - 1, np.int64), [None] * (len(cuts) - 1)
                    bands, bits = [None] * len(nodes), [None] * len(nodes)
                    if len(rows):
                        minima = signatures(hashes[cuts[0] : cuts[-1]], cuts[rows] - cuts[0])
                        for i, *both in zip(rows, band_keys(minima), last_bits(minima), strict=True):
                            shingles = np.unique(hashes[cuts[i] : cuts[i + 1]])
                            sizes[i], nodes[i] = len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                            bands[i], bits[i] = both
                    part = batch.slice(first + at, len(nodes))
                    columns = [part.column("doc_id"), part.column("text_key"), pa.array(sizes), pa.array(nodes, pa.binary()), *[pa.array(x, pa.list_(pa.int64())) for x in (bands, bits)]]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "node", "bands", "bits"])

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(read, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, text_key long, n_shingles long, node binary, bands array<long>, bits array<long>")


def whole_sets(texts: DataFrame) -> DataFrame:
    """(id, shingles): the distinct shingle hashes of every text of ``texts`` (id, text)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sets, held = [], [], 0
            for row, found in shingle_sets(batch.column("text")):
                rows.append(row)
                sets.append(found.view(np.int64))
                held += len(found)
                if held > BATCH_SHINGLES or row == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])
                    rows, sets, held = [], [], 0

    return texts.select("id", "text").mapInArrow(read, "id long, shingles array<long>")


def _links(near: DataFrame, nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of the node pairs (a, b) whose whole sets are similar enough."""
    near = near.checkpoint()
    wanted = near.select(F.col("a").alias("id")).union(near.select("b")).distinct().join(nodes.select("id", "first"), "id")
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.xxhash64("text") == F.col("first.text_key"))
    sets = whole_sets(documents.select("doc_id", "text").join(small(wanted), same)).dropDuplicates(["id"]).checkpoint()
    left, right = (sets.select(F.col("id").alias(name), F.col("shingles").alias(f"of_{name}")) for name in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return near.join(left, "a").join(right, "b").where(100 * common >= PERCENT * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def _near_roots(links: DataFrame, steps: int = 3) -> DataFrame:
    """(id, root): the smallest node within ``steps`` links (a, b) of each linked one; equal roots are connected."""
    both = links.union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b")).distinct()
    roots = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"))
    for _ in range(steps - 1):
        roots = both.join(roots, F.col("b") == F.col("id")).groupBy(F.col("a").alias("id")).agg(F.min("root").alias("root"))
    return roots.checkpoint()


def _rows_and_nodes(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every row with its signature, and one node for each distinct shingle set."""
    rows = signed(documents).checkpoint()
    least = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key"))
    nodes = rows.where("node is not null").groupBy("node").agg(least.alias("first"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    return rows, nodes.withColumn("id", F.monotonically_increasing_id()).checkpoint()


def _all_links(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar nodes; those within a connected family may be left out."""
    index = nodes.select("id", "n", F.posexplode("bands").alias("at", "band"))
    hubs = index.groupBy("band").agg(F.min_by("id", F.xxhash64("id", "band")).alias("hub"), F.count("*").alias("held")).where("held > 1").drop("held")
    shared = index.join(hubs, "band").checkpoint()

    def fits(n: str, m: str) -> str:
        return f"100 * least({n}, {m}) >= {PERCENT} * greatest({n}, {m})"

    one, other = (nodes.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("bits").alias(f"bits_{name}")) for name in "ab")
    first = shared.where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    first = first.join(one, "a").join(other, "b").where(fits("n_a", "n_b")).where(alike("bits_a", "bits_b")).select("a", "b")
    links = _links(first, nodes, documents).checkpoint()

    roots = _near_roots(links)
    sides = shared.drop("hub").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed = sides.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    sides = sides.join(mixed, "band").join(nodes.select("id", "bands", "bits"), "id").checkpoint()
    x, y = sides.alias("x"), sides.alias("y")
    once = "array_position(zip_with(x.bands, y.bands, (p, q) -> p = q), true) = x.at + 1"  # this is the first band that they share
    apart = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.root") < F.col("y.root")) & F.expr(fits("x.n", "y.n")) & F.expr(alike("x.bits", "y.bits")) & F.expr(once))
    return links.union(_links(apart.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")), nodes, documents))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents`` (doc_id, text).

    Documents link at a Jaccard similarity of 85% of their distinct five-word shingles; a
    shorter text is one shingle. ``component_id`` is the smallest doc_id that links
    reach, and ``kept`` marks the rows that bear it. A null, empty or blank text
    has no shingles and links with nothing. Repeated rows link with each other. A
    null doc_id is kept only if no linked row has an id. Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    with short_lived_shuffles(documents.sparkSession):
        rows, nodes = _rows_and_nodes(documents)
        roots = connected_components(_all_links(nodes, documents)).checkpoint()

    named = nodes.select("id", "node", "first").join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    names = named.groupBy("root").agg(F.min("first").alias("named"))
    labels = named.join(names, "root").select("node", F.col("named.doc_id").alias("component"))
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component"))
    found = rows.select("doc_id", "n_shingles", "node").join(labels, "node", "left")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
