"""Top-k rows per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, with a gap-free ``rank`` column.

    ``order`` should break every tie so the ranking is deterministic.  The
    rank filter lets Spark insert a per-partition group limit before the
    shuffle, so each map task sends at most ``k`` rows per group.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= F.lit(int(k)))
