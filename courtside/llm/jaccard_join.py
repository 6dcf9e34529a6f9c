"""Exact Jaccard self-join of documents on word shingles, by grouped prefixes.

Two documents link when their sets of distinct five-word shingles have a
Jaccard similarity of at least 75%. All such links are found, and documents are
labelled with the component they form. The work is arranged so that each step
passes on little:

1. Texts with equal shingle sets become one *node*.
2. A node can only link if at most a quarter of its shingles occur in no other
   node. Shingle hashes up to a limit are dealt into ranges, each range counts
   which of its hashes repeat, and nodes with too many lone ones are done.
3. The others are ordered by how many nodes hold a shingle, rare ones first. Of
   two linked nodes the rarest common shingle lies in both *prefixes*, the first
   quarter of each order. Nodes with the same prefix and size form one group.
4. Groups meet on prefix shingles. Pairs that are ruled out by their sizes, or by
   how few shingles follow the first common one, are dropped, and the members of the rest are compared exactly. First each group is compared
   with one hub per shingle; what that connects need not be compared again, so a
   family of thousands of copies never becomes all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.components import connected_components
from courtside.llm.words import shingle_sets
from courtside.operators.joins import small
from courtside.session import checkpoint_root

PERCENT = 75
COUNTED = 0.4  # share of all hashes that is checked for repeats; above a quarter, to tell anything
COUNTED_BELOW = np.uint64(int(COUNTED * 2**64))
RANGE_SHINGLES = 2_000_000  # shingles in one hash range, which a task holds at once
PART_NODES = 50_000  # nodes whose counts a task adds up at once
BATCH_SHINGLES = 500_000
NOBODY = bytes(16)  # in a node's place: shingles that a batch has found to repeat
DEALT = pa.schema([("range", pa.int64()), ("nodes", pa.binary()), ("sent", pa.binary()), ("repeats", pa.binary()), ("hashes", pa.binary())])


def _node(found: np.ndarray) -> bytes | None:
    """Identity of a shingle set: 128 bits of its digest; None for an empty set."""
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None


def shingled(documents: DataFrame, keep_sets: bool = False) -> DataFrame:
    """(doc_id, text_key, n_shingles, n_counted, node) of every row, with the sorted shingle hashes if ``keep_sets``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, counted, nodes, sets = [], [], [], [], []

            def out() -> pa.RecordBatch:
                at = pa.array(rows, pa.int64())
                columns = {"doc_id": batch.column("doc_id").take(at), "text_key": batch.column("text_key").take(at), "n_shingles": pa.array(sizes, pa.int64()), "n_counted": pa.array(counted, pa.int64()), "node": pa.array(nodes, pa.binary())}
                if keep_sets:
                    flat = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
                    columns["shingles"] = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(flat))
                return pa.RecordBatch.from_pydict(columns)

            held = 0
            for row, found in shingle_sets(batch.column("text")):
                rows.append(row)
                sizes.append(len(found))
                counted.append(int(np.searchsorted(found, COUNTED_BELOW)))
                nodes.append(_node(found))
                if keep_sets:
                    sets.append(found)
                    held += len(found)
                    if held > BATCH_SHINGLES:
                        yield out()
                        rows, sizes, counted, nodes, sets, held = [], [], [], [], [], 0
            yield out()

    schema = "doc_id long, text_key long, n_shingles long, n_counted long, node binary" + ", shingles array<long>" * keep_sets
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(read, schema)


def _repeated(documents: DataFrame, ranges: int, parts: int) -> DataFrame:
    """(node, n_repeated): how many of a node's counted shingles other nodes have too.

    Of a shingle that repeats within one batch of texts the batch sends one
    entry without an owner, so a shingle that very many texts share stays small.
    Only 32 bits of a hash travel, next to its range. Two shingles that agree
    in them make a node look better connected than it is, never worse. The
    counts of all ranges meet in ``parts`` of the nodes.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, sets, seen, held = [], [], set(), 0

        def out() -> Iterator[pa.RecordBatch]:
            flat = np.concatenate(sets)
            to = (flat >> np.uint64(32)) * np.uint64(ranges) // (COUNTED_BELOW >> np.uint64(32))
            key = to << np.uint64(32) | flat & np.uint64(0xFFFFFFFF)
            by_key = np.argsort(key)
            same = key[by_key][1:] == key[by_key][:-1]
            known = np.zeros(len(flat), bool)
            known[by_key[1:][same]] = known[by_key[:-1][same]] = True
            common = np.unique(key[known])
            owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
            by_range = np.argsort(to, kind="stable")
            key, owner, known, to = key[by_range], owner[by_range], known[by_range], to[by_range].astype(np.int64)
            cuts, rows = np.flatnonzero(np.diff(to, prepend=-1)), []
            for a, b in zip(cuts, [*cuts[1:], len(to)], strict=True):
                first = np.flatnonzero(np.diff(owner[a:b], prepend=-1))
                repeats = np.add.reduceat(known[a:b].astype(np.int64), first)
                shared = common[np.searchsorted(common, to[a] << 32) : np.searchsorted(common, (to[a] + 1) << 32)]
                rows.append((
                    int(to[a]),
                    b"".join(nodes[i] for i in owner[a:b][first]) + NOBODY,
                    np.append(np.diff(first, append=b - a) - repeats, len(shared)).tobytes(),
                    np.append(repeats, 0).tobytes(),
                    np.concatenate((key[a:b][~known[a:b]], shared)).astype(np.uint32).tobytes(),
                ))
            for i in range(0, len(rows), 64):
                yield pa.RecordBatch.from_pylist([dict(zip(DEALT.names, row, strict=True)) for row in rows[i : i + 64]], DEALT)

        for batch in batches:
            for _, found in shingle_sets(batch.column("text")):
                node = _node(found)
                if node is None or node in seen:
                    continue
                seen.add(node)
                nodes.append(node)
                sets.append(found[: np.searchsorted(found, COUNTED_BELOW)])
                held += len(sets[-1])
                if held > BATCH_SHINGLES:
                    yield from out()
                    nodes, sets, seen, held = [], [], set(), 0
        if held:
            yield from out()

    def count(table: pa.Table) -> pa.Table:
        def joined(name: str, kind: object) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

        nodes, sent, repeats, hashes = joined("nodes", "u8,u8"), joined("sent", np.int64), joined("repeats", np.int64), joined("hashes", np.uint32)
        nobody = (nodes["f0"] == 0) & (nodes["f1"] == 0)
        once = nobody.copy()
        once[np.unique(nodes, return_index=True)[1]] = True  # a node that several batches met counts once
        hashes = hashes[np.repeat(once, sent)]
        nodes, sent, repeats, nobody = nodes[once], sent[once], repeats[once], nobody[once]
        order = np.argsort(hashes)
        same = hashes[order][1:] == hashes[order][:-1]
        repeated = np.zeros(len(hashes) + 1, np.int64)
        repeated[order[1:][same] + 1] = repeated[order[:-1][same] + 1] = 1
        ends = np.cumsum(sent)
        total = np.cumsum(repeated)
        repeats = repeats + total[ends] - total[ends - sent]
        found = (repeats > 0) & ~nobody
        nodes, repeats = nodes[found], repeats[found]
        part = (nodes["f0"] % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
        slices = np.split(order, cuts[1:]) if len(order) else []
        return pa.table({"part": pa.array(part[order][cuts]), "nodes": pa.array([nodes[x].tobytes() for x in slices], pa.binary()), "repeats": pa.array([repeats[x].tobytes() for x in slices], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        nodes = np.frombuffer(b"".join(table.column("nodes").to_pylist()), "V16")
        repeats = np.frombuffer(b"".join(table.column("repeats").to_pylist()), np.int64)
        found, at = np.unique(nodes.view("u8,u8"), return_inverse=True)
        return pa.table({"node": pa.array([x.tobytes() for x in found], pa.binary()), "n_repeated": pa.array(np.bincount(at, repeats).astype(np.int64))})

    dealt = documents.select(F.col("text").cast("string")).mapInArrow(deal, "range long, nodes binary, sent binary, repeats binary, hashes binary")
    counts = dealt.groupBy("range").applyInArrow(count, "part long, nodes binary, repeats binary")
    return counts.groupBy("part").applyInArrow(add, "node binary, n_repeated long")


def _can_link(n: str, other: str, common: str) -> str:
    """SQL: ``common`` shared shingles at most can still reach the similarity."""
    return f"100 * {common} >= {PERCENT} * ({n} + {other} - {common})"


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the node pairs (a, b) that are similar enough, by their whole sets."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", F.size("x").alias("n"), F.size("y").alias("m"), F.size(F.array_intersect("x", "y")).alias("common"))
    return both.where(_can_link("n", "m", "common")).select("a", "b")


def node_links(sets: DataFrame) -> DataFrame:
    """Enough links (a, b) among ``sets`` (node, n_shingles, shingles) to connect all that are linked.

    ``sets`` holds each set once. Pairs that earlier links already connect are left out.
    """
    held = sets.select("node", F.explode("shingles").alias("shingle"))
    shared = held.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    ranked = held.join(shared, "shingle").groupBy("node").agg(F.count("*").alias("n_shared"), F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("ranked"))
    own = F.col("n_shingles") - F.col("n_shared")
    prefix = F.floor(F.col("n_shingles") * (100 - PERCENT) / 100) + 1 - own
    nodes = sets.select("node", "n_shingles").join(ranked, "node").where(prefix > 0)
    nodes = nodes.select("node", "n_shingles", "n_shared", F.transform(F.slice("ranked", F.lit(1), prefix.cast("int")), lambda x: x["shingle"]).alias("prefix")).checkpoint()
    groups = nodes.groupBy("n_shingles", "n_shared", "prefix").agg(F.min("node").alias("group")).checkpoint()
    members = nodes.join(groups, ["n_shingles", "n_shared", "prefix"]).select("group", "node").checkpoint()
    index = groups.select("group", "n_shingles", "n_shared", F.posexplode("prefix").alias("at", "shingle"))
    index = index.withColumn("left", F.col("n_shared") - F.col("at")).drop("at", "n_shared").checkpoint()  # shingles from this one on

    hubs = index.groupBy("shingle").agg(F.min(F.struct(F.expr("n_shingles - left"), "group", "n_shingles", "left")).alias("hub"))
    near = index.join(hubs, "shingle").where(_can_link("n_shingles", "hub.n_shingles", "least(left, hub.left)"))
    near = near.select("group", F.col("hub.group").alias("b")).distinct().join(members, "group").select(F.col("node").alias("a"), "b").where("a <> b")
    links = _links(near, sets).checkpoint()

    both = links.union(links.select("b", "a")).union(links.select("b", "b").distinct())
    known = both.groupBy("b").agg(F.min("a").alias("root"))  # two steps reach across a hub
    known = both.join(known, "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("root"))
    labelled = members.join(known, "node", "left").select("group", "node", F.least("root", "node").alias("root")).checkpoint()  # equal roots are connected
    sides = index.join(labelled.select("group", "root").distinct(), "group")
    x, y = sides.alias("x"), sides.alias("y")
    apart = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") < F.col("y.root")) & F.expr(_can_link("x.n_shingles", "y.n_shingles", "least(x.left, y.left)")))
    apart = apart.select(F.col("x.group").alias("g"), F.col("x.root").alias("r"), F.col("y.group").alias("h"), F.col("y.root").alias("s")).distinct()
    left = labelled.select(F.col("group").alias("g"), F.col("root").alias("r"), F.col("node").alias("a"))
    right = labelled.select(F.col("group").alias("h"), F.col("root").alias("s"), F.col("node").alias("b"))
    rest = apart.join(left, ["g", "r"]).join(right, ["h", "s"]).select("a", "b")
    return links.union(_links(rest, sets))


def _labelled(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, node, root, first_id, first_key) for every row.

    ``text_key`` is a hash of the row's text; the first pair of id and key within a
    component names the document that stands for it.
    """
    checkpoint_root(documents.sparkSession)
    rows = shingled(documents).checkpoint()
    texts, total = rows.agg(F.count("*"), F.coalesce(F.sum("n_counted"), F.lit(0))).first()
    nodes = rows.where("node is not null").groupBy("node").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("n_counted").alias("n_counted"))
    lone = F.col("n_counted") - F.coalesce("n_repeated", F.lit(0))
    live = nodes.join(_repeated(documents, 1 + total // RANGE_SHINGLES, 1 + texts // PART_NODES), "node", "left").where(100 * lone <= (100 - PERCENT) * F.col("n_shingles")).select("node", F.col("first.text_key").alias("key")).checkpoint()
    texts = documents.join(small(live.select("key").distinct()), F.xxhash64("text") == F.col("key"), "left_semi")
    sets = shingled(texts, keep_sets=True).join(small(live.select("node")), "node", "left_semi").dropDuplicates(["node"]).checkpoint()

    roots = connected_components(node_links(sets))
    named = nodes.join(roots, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root"))
    least = named.groupBy("root").agg(F.min("first").alias("first"))
    labels = named.select("node", "root").join(least, "root").select("node", F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key"))
    return rows.drop("n_counted").join(labels, "node", "left")


def similar_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach from the row's
    text. A null, empty or blank text has no shingles and links with nothing.
    Repeated rows link with each other. Rows that share a doc_id but not a text
    count as documents of their own; a null doc_id stays null unless the row
    is linked to one that has an id. Other columns are ignored.
    """
    return _labelled(documents).select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("first_id")).alias("component_id"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` (doc_id, text, ...) with one for each component: that with the smallest doc_id.

    Texts without words link with nothing and all stay. Of repeated rows one stays.
    """
    rows = _labelled(documents).where("node is not null").checkpoint()
    stands = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("first_key"))
    key = [F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")]
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    repeated = rows.where(stands).groupBy("doc_id", "text_key").count().where("count > 1").select(*key)
    gone = rows.where(~stands).select(*key).distinct().union(repeated)
    once = documents.join(small(repeated), same, "left_semi").withColumn("_key", F.xxhash64("text")).dropDuplicates(["doc_id", "_key"]).drop("_key")
    return documents.join(small(gone), same, "left_anti").union(once)


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return similar_documents(spark.read.parquet(f"{base}/documents.parquet"))
