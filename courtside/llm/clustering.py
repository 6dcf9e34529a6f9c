"""Clusters of vectors around centroids, on whole numbers so that every run agrees.

Every vector finds its nearest centroid by Orchard's search: each centroid has a list
of the others, nearest first, and a vector that meets a closer centroid goes on in
that one's list. Once the next in the list is more than twice as far from the
centroid as the vector is, nothing closer can follow. Centroids are few and go to
every task; a task passes on only its sums for each cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.joins import small
from courtside.session import checkpoint_root

DIMENSIONS = 64
SCALE = 64  # grid steps in one unit of a component
CENTROIDS = 16
ROUNDS = 3
SEED = 1
LARGEST = 1 << 27  # components are kept within this, so that every squared distance fits into 64 bits


def grid_points(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """(vec_id, point): the usable rows of ``vectors`` (vec_id, embedding), each component x as the integer floor(scale * x).

    A null vector, one of another length, and one with a null or non-finite
    component is left out. ``point`` holds 32-bit integers in little-endian order.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            rows = np.flatnonzero(lengths == dimensions)
            values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            values = values[(np.cumsum(lengths) - lengths)[rows][:, None] + np.arange(dimensions)]
            finite = np.isfinite(values).all(1)
            points = np.clip(np.floor(values[finite] * scale), -LARGEST, LARGEST).astype("<i4")
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(rows[finite])), pa.array([p.tobytes() for p in points], pa.binary())], ["vec_id", "point"])

    return vectors.select("vec_id", "embedding").mapInArrow(read, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, point binary")


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of every point's nearest centroid (ties: the smaller number) and the squared distance, by Orchard's search.

    All points walk at once, each from centroid 0 through the list of the centroid it is at.
    """
    apart = np.stack([((centroids - c) ** 2).sum(1) for c in centroids])
    lists = np.argsort(apart, axis=1, kind="stable")
    bound = -(-np.take_along_axis(apart, lists, 1) // 4)  # squares: twice the distance is four times its square
    here, at = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    best = ((points - centroids[0]) ** 2).sum(1)
    seen = np.zeros((len(points), len(centroids)), bool)
    seen[:, 0] = True
    live = np.arange(len(points))
    while len(live):
        live = live[bound[here[live], at[live]] <= best[live]]
        following = lists[here[live], at[live]]
        at[live] += 1
        new = ~seen[live, following]
        rows, tried = live[new], following[new]
        seen[rows, tried] = True
        found = ((points[rows] - centroids[tried]) ** 2).sum(1)
        closer = (found < best[rows]) | ((found == best[rows]) & (tried < here[rows]))
        rows, tried = rows[closer], tried[closer]
        here[rows], best[rows], at[rows] = tried, found[closer], 0
        live = live[at[live] < len(centroids)]
    return here, best


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(len(column), -1).astype(np.int64)


def fit(points: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED) -> np.ndarray:
    """Centroids of ``points`` (vec_id, point) as rows of integers.

    They start as the ``k`` points whose ids come first by a seeded hash. Each round
    moves every centroid with points to their mean, rounded down. Fewer points
    give fewer centroids, and none give none.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = points.orderBy(order.asc_nulls_last(), "point").limit(k).select("point").collect()
    centroids = _matrix(pa.array([bytes(r["point"]) for r in first], pa.binary())) if first else np.zeros((0, 0), np.int64)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            if batch.num_rows:
                values = _matrix(batch.column("point"))
                here, _ = nearest(values, centroids)
                order = np.argsort(here, kind="stable")
                found, cuts = np.unique(here[order], return_index=True)
                counts += np.bincount(here, minlength=len(centroids))
                sums[found] += np.add.reduceat(values[order], cuts, axis=0)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held]), pa.array(list(sums[held]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    for _ in range(rounds if len(centroids) else 0):
        parts = points.select("point").mapInArrow(add, "cluster long, n long, sums array<long>")
        totals = parts.select("cluster", "n", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at").agg(F.sum("part").alias("total"), F.sum("n").alias("n"))
        centroids = centroids.copy()
        for row in totals.collect():  # one for each component of a centroid
            centroids[row["cluster"], row["at"]] = row["total"] // row["n"]
    return centroids


def assign(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance): the nearest centroid of every point and the squared distance to it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                here, best = nearest(_matrix(batch.column("point")), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(here.astype(np.int32)), pa.array(best)], ["vec_id", "cluster", "distance"])

    return points.mapInArrow(read, f"vec_id {points.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """The cluster of every usable row of ``vectors`` (vec_id, embedding), as (vec_id, cluster, distance), and the centroids.

    Unusable vectors (see ``grid_points``) are in no cluster. Repeated rows are
    points of their own, and so are rows without an id. Other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    points = grid_points(vectors).checkpoint()
    centroids = fit(points, k, rounds, seed)
    return assign(points, centroids), centroids


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Clusters of the ``embeddings`` table, with the spread of each cluster and of all, and a digest of each centroid."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
    found = found.checkpoint()
    spread = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.try_sum("distance").alias("total")).collect()}
    total = None if None in spread.values() or sum(spread.values()) >= 1 << 63 else sum(spread.values())  # null if too large for 64 bits
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    clusters = spark.createDataFrame([(i, n, total, digests[i]) for i, n in spread.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(small(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
