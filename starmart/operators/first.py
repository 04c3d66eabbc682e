"""First row per key by an explicit order, computed as an aggregate.

``groupBy(key).agg(min(struct(order..., values...)))`` keeps, per key, the
values of the row that sorts first.  Unlike ``row_number()`` over a window it
combines map-side, so a key holding a third of all rows is reduced inside
each map task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def first_by(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys`` with ``values`` taken from the row first in ``order``.

    Ties in ``order`` are broken by ``values`` themselves, so the result is
    deterministic.  Nulls in ``order`` sort first, as in an ascending sort.
    """
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(c) for c in values])
    firsts = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return firsts.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in values])
