"""Mix sources to target weights by apportioning equal blocks of words.

1. Sources share the mix by weight, none above ``MAX_REPEATS`` times its size.
2. Sainte-Laguë apportionment turns each share into a whole number of blocks:
   a source's quotients are its share over 1, 3, 5, ..., and the highest
   quotients over all sources get a block each.
3. A source is dealt into shards of bounded size, and its blocks are apportioned
   to them the same way.
4. In a shard the documents stand in a seeded order, one behind the other as a
   ring of words, and the shard's blocks are taken from a seeded place on. A
   quota beyond the ring's length goes round it again.

Only one row per source or shard takes part in steps 1 to 3, and no task has to
hold a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.ranking import with_rank
from courtside.llm.words import WORD
from courtside.session import checkpoint_root

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 8
SHARD_WORDS = 1_000_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add to ``sizes`` (source, source_size) a ``source_id`` and ``target``, the words each source should give.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the sum of all sizes. Shares above ``max_repeats`` times a source's size stop
    there, and the excess is shared by weight among the others until none is above.
    """
    ranked = with_rank(sizes, [F.col("source").asc_nulls_last()], "source_id")
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("source_id") % len(weights)).cast("int"))
    ranked = ranked.withColumn("weight", weight.cast("double")).checkpoint()
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    most = F.col("source_size") * max_repeats
    rate, capped = 0.0, None
    while True:
        full = F.col("weight") * rate >= most if capped is not None else F.lit(False)
        now, fixed, weight = ranked.agg(F.count_if(full), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        if now == capped or not weight:
            break
        capped, rate = now, (total - (fixed or 0)) / weight
    return ranked.select("source_id", "source", "source_size", F.least(F.col("weight") * rate, most.cast("double")).alias("target"))


def apportion(claims: DataFrame) -> DataFrame:
    """(group, item, seats): each group's ``total`` seats go to the highest Sainte-Laguë quotients.

    ``claims`` has a row (group, item, share, total) for every item; a tie goes to
    the smaller item. Rounding the shares at a divisor a little too large, and at
    one a little too small, encloses the right seats, so that only about two
    quotients an item are left to rank. A group without any share gets no seats.
    """
    sums = claims.groupBy("group").agg(F.sum("share").alias("votes"), F.count("*").alias("n")).where("votes > 0")
    share = F.col("share") / F.col("votes")
    slack = F.col("n") / 2 + 1
    bounds = claims.join(sums, "group").select("group", "item", "total", "share", F.floor(share * F.greatest(F.col("total") - slack, F.lit(0)) + 0.5).alias("low"), F.floor(share * (F.col("total") + slack) + 0.5).alias("high")).checkpoint()
    seats = bounds.where("high > low").select("group", "item", "total", "share", F.explode(F.expr("sequence(low, high - 1)")).alias("seat"))
    quotients = seats.withColumn("quotient", F.col("share") / (2 * F.col("seat") + 1))
    ranked = with_rank(quotients, [F.col("group"), F.col("quotient").desc(), F.col("item"), F.col("seat")], "rank")
    starts = ranked.groupBy("group").agg(F.min("rank").alias("start"))
    given = bounds.groupBy("group").agg(F.sum("low").alias("given"))
    won = ranked.join(starts, "group").join(given, "group").where("rank - start < total - given")
    won = won.groupBy("group", "item").agg(F.count("*").alias("won"))
    return bounds.join(won, ["group", "item"], "left").select("group", "item", (F.col("low") + F.coalesce("won", F.lit(0))).alias("seats"))


def take_words(documents: DataFrame, seed: int = 7, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(doc_id, text, size, source_size, target, spans) for every row of ``documents`` (doc_id, text, source).

    ``spans`` holds the words that the mix takes of the text, as (start, end,
    repeats): word numbers from 0, without the end, and how often they are taken.
    Spans can overlap; their repeats then add up, to ``MAX_REPEATS`` at most. A
    null text has size 0 and gives nothing; a null source is a source of its own,
    last in order. Repeated rows each count. Reruns with one seed agree. Other
    columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    place = F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    texts = documents.select("doc_id", "source", "text", size.alias("size"), place.alias("place"))
    rows = texts.drop("text").checkpoint()

    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))).checkpoint()
    blocks = int((sources.agg(F.sum("target")).first()[0] or 0) / block_words + 0.5)
    claims = sources.select(F.lit(0).alias("group"), F.col("source_id").alias("item"), F.col("target").alias("share"), F.lit(blocks).alias("total"))
    quotas = sources.join(apportion(claims).withColumnRenamed("item", "source_id"), "source_id", "left")  # without any word there are no seats
    quotas = quotas.select("source_id", F.col("source").alias("name"), "source_size", "target", F.coalesce("seats", F.lit(0)).alias("seats")).checkpoint()

    shard = F.pmod(F.xxhash64("place"), F.floor(F.col("source_size") / shard_words) + 1)

    def placed(rows: DataFrame) -> DataFrame:
        return rows.join(quotas, F.col("source").eqNullSafe(F.col("name"))).withColumn("shard", shard).drop("source", "name")

    shards = placed(rows).groupBy("source_id", "shard").agg(F.sum("size").alias("shard_size"), F.first("seats").alias("seats")).checkpoint()
    shares = apportion(shards.select(F.col("source_id").alias("group"), F.col("shard").alias("item"), F.col("shard_size").alias("share"), F.col("seats").alias("total")))
    shares = shares.select(F.col("group").alias("source_id"), F.col("item").alias("shard"), "seats").join(shards.drop("seats"), ["source_id", "shard"])

    ring = Window.partitionBy("source_id", "shard").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ordered = placed(texts).drop("seats").withColumn("begin", F.coalesce(F.sum("size").over(ring), F.lit(0))).join(shares, ["source_id", "shard"], "left")
    length = F.greatest("shard_size", F.lit(1))
    words = F.least(F.col("seats") * block_words, F.col("shard_size") * MAX_REPEATS)
    first = F.floor(F.pmod(F.xxhash64(F.lit(seed), "source_id", "shard"), length) / block_words) * block_words
    ordered = ordered.select("*", F.floor(words / length).alias("rounds"), first.alias("first"), (first + words % length).alias("last"))

    def span(start: Column, end: Column, repeats: Column) -> Column:
        return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"), repeats.cast("long").alias("repeats"))

    def overlap(start: Column, end: Column) -> Column:
        return span(F.greatest("begin", start) - F.col("begin"), F.least(F.col("begin") + F.col("size"), end) - F.col("begin"), F.lit(1))

    spans = F.array(span(F.lit(0), F.col("size"), F.col("rounds")), overlap(F.col("first"), F.col("last")), overlap(F.lit(0), F.col("last") - F.col("shard_size")))
    spans = F.filter(spans, lambda x: (x["end"] > x["start"]) & (x["repeats"] > 0))
    return ordered.select("doc_id", "text", "size", "source_size", "target", spans.alias("spans"))


def mix_documents(documents: DataFrame, seed: int = 7, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``documents``: how many words ``take_words`` takes, repeats counted."""
    taken = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + (x["end"] - x["start"]) * x["repeats"])
    return take_words(documents, seed, block_words, shard_words).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How much of every row of the ``documents`` table the mix takes."""
    return mix_documents(spark.read.parquet(f"{base}/documents.parquet"))
