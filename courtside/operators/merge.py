"""Keyed merges: upsert into a stored table, or update it in place.

Written as joins so they run set-based on any number of keys: a full outer
join on the key with a presence flag per side, so a supplied NULL overwrites
a stored value (``coalesce`` could not tell "absent" from "NULL").
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.schemas import GAMES, PERIOD_COLUMNS, RESULT_COLUMNS


def dedupe_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per key (the greatest row), so a merge source never repeats a key."""
    rest = [c for c in df.columns if c not in key]
    if not rest:
        return df.dropDuplicates(key)
    return df.groupBy(*key).agg(F.max(F.struct(*rest)).alias("__r")).select(*key, "__r.*")


def upsert(existing: DataFrame | None, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Insert new keys; on a match overwrite the supplied columns, keep the others."""
    incoming = dedupe_by_key(incoming, key)
    if existing is None:
        return incoming
    cols = existing.columns
    supplied = [c for c in incoming.columns if c not in key]
    old = existing.select(*key, F.lit(True).alias("__old"), *[F.col(c).alias(f"__o_{c}") for c in cols if c not in key])
    new = incoming.select(*key, F.lit(True).alias("__new"), *[F.col(c).alias(f"__n_{c}") for c in supplied])
    j = old.join(new, key, "full_outer")
    hit = F.coalesce(F.col("__new"), F.lit(False))
    out: list[Column] = [F.col(k) for k in key]
    for c in cols:
        if c in key:
            continue
        if c in supplied:
            out.append(F.when(hit, F.col(f"__n_{c}")).otherwise(F.col(f"__o_{c}")).alias(c))
        else:
            out.append(F.col(f"__o_{c}").alias(c))
    return j.select(*out)


def merge_games(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge result rows into the games table on ``game_id`` (date and unordered pair).

    Result columns are overwritten. Stored period scores are kept, swapped to
    the new side order if a correction flipped the winner, and once a game has
    period scores its box overtime count is kept. ``ot`` always follows
    ``ot_count``.
    """
    incoming = dedupe_by_key(incoming.select(*RESULT_COLUMNS), ["game_id"])
    if existing is None:
        out = incoming
        for c in PERIOD_COLUMNS:
            out = out.withColumn(c, F.lit(None).cast("int"))
        return out.select(*[F.col(f.name).cast(f.dataType) for f in GAMES.fields])
    old = existing.select(
        "game_id", F.lit(True).alias("__old"),
        *[F.col(c).alias(f"__o_{c}") for c in RESULT_COLUMNS if c != "game_id"],
        *[F.col(c).alias(f"__o_{c}") for c in PERIOD_COLUMNS],
    )
    new = incoming.select("game_id", F.lit(True).alias("__new"),
                          *[F.col(c).alias(f"__n_{c}") for c in RESULT_COLUMNS if c != "game_id"])
    j = old.join(new, "game_id", "full_outer")
    hit = F.coalesce(F.col("__new"), F.lit(False))
    flipped = hit & F.coalesce(F.col("__old"), F.lit(False)) & (F.col("__o_team1_id") != F.col("__n_team1_id"))
    has_periods = F.lit(False)
    for c in PERIOD_COLUMNS:
        has_periods = has_periods | F.col(f"__o_{c}").isNotNull()
    cols: list[Column] = [F.col("game_id")]
    for c in RESULT_COLUMNS[1:]:
        if c in ("ot", "ot_count"):
            continue
        cols.append(F.when(hit, F.col(f"__n_{c}")).otherwise(F.col(f"__o_{c}")).alias(c))
    ot_count = F.when(hit & ~has_periods, F.col("__n_ot_count")).otherwise(F.col("__o_ot_count"))
    for c in PERIOD_COLUMNS:
        other = c.replace("_t1_", "_tX_").replace("_t2_", "_t1_").replace("_tX_", "_t2_")
        cols.append(F.when(flipped, F.col(f"__o_{other}")).otherwise(F.col(f"__o_{c}")).alias(c))
    out = j.select(*cols, ot_count.alias("ot_count")).withColumn("ot", F.col("ot_count") > 0)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in GAMES.fields])
