"""Frequent itemsets of baskets, level by level (Apriori).

Level 1 counts baskets per item.  Level k extends each frequent
(k-1)-set found in a basket by a larger frequent item of the same basket,
keeps candidates whose other (k-1)-subset ending in that item is frequent
too, and counts baskets per candidate.  Infrequent items are dropped before
any pairing, and every count is a grouped count that combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starmart.operators.broadcast import broadcast_if_small
from starmart.session import checkpoint_root


def basket_items(baskets: DataFrame, basket: str, item: str) -> DataFrame:
    """Distinct ``(basket, item)`` pairs with non-null values."""
    return (baskets.select(F.col(basket).alias("basket"), F.col(item).alias("item"))
            .where(F.col("basket").isNotNull() & F.col("item").isNotNull()).distinct())


def frequent_itemsets(baskets: DataFrame, basket: str, item: str, min_support: int,
                      max_size: int = 3) -> DataFrame:
    """``(items, size, orders)``: sets of 1..max_size items found in at least ``min_support`` baskets.

    ``items`` is sorted ascending; ``orders`` counts the baskets holding all
    of them.
    """
    checkpoint_root(baskets.sparkSession)
    pairs = basket_items(baskets, basket, item).persist()
    f1 = (pairs.groupBy("item").agg(F.count(F.lit(1)).alias("orders"))
          .where(F.col("orders") >= F.lit(int(min_support)))).persist()
    frequent_pairs = pairs.join(broadcast_if_small(f1.select("item")), "item", "left_semi").persist()
    levels = [f1.select(F.array("item").alias("items"), "orders")]
    found = frequent_pairs.select("basket", F.array("item").alias("items"))
    current = levels[0]
    for size in range(2, max_size + 1):
        occurrences = found.join(broadcast_if_small(current.select("items")), "items", "left_semi")
        extended = (occurrences.join(frequent_pairs, "basket")
                    .where(F.col("item") > F.element_at("items", -1))
                    .select("basket", F.concat("items", F.array("item")).alias("items")))
        if size > 2:
            # The subset without the first item must be frequent as well.
            known = broadcast_if_small(current.select(F.col("items").alias("_tail")))
            extended = extended.join(known, F.slice("items", 2, size - 1) == F.col("_tail"), "left_semi")
        counted = (extended.groupBy("items").agg(F.count(F.lit(1)).alias("orders"))
                   .where(F.col("orders") >= F.lit(int(min_support))))
        counted = counted.persist()
        levels.append(counted)
        found, current = extended, counted
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    result = out.select("items", F.size("items").alias("size"), F.col("orders").cast("bigint"))
    # Materialise the (small) result so the cached inputs can be released.
    result = result.checkpoint(eager=True)
    for cached in [pairs, f1, frequent_pairs, *levels[1:]]:
        cached.unpersist()
    return result
