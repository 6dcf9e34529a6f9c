"""Join helpers: size-checked broadcast of dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task. A name
# lookup row is well under 100 bytes, so this bounds a broadcast near 200 MB.
BROADCAST_MAX_ROWS = 2_000_000


def small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it is proven to have at most ``max_rows``.

    The count runs on the (small, already aggregated) dimension, never on a
    fact table. Larger inputs are left to the optimizer, which then uses a
    shuffle join; adaptive execution may still broadcast at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
