"""Broadcast a join side only after counting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

DEFAULT_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    Used for the small side of a join whose other side may hold a key with
    a large share of all rows: broadcasting sends the small side to every
    task, so the large side is not shuffled by that key.  Counting runs a
    job, so ``df`` should be cheap to compute or already materialised; beyond
    the bound the join shuffles and adaptive execution splits skewed keys.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
