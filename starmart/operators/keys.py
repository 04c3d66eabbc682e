"""Unique ids and uniform key draws for generated tables.

Ids: row ``i`` of ``spark.range(n)`` maps to ``lo + (a*i + b) mod m`` with
``m = hi - lo + 1`` and ``gcd(a, m) = 1``, a permutation of the range, so ids
are distinct and scattered without any shuffle.

Draws: the distinct keys of a dimension are numbered ``0..k-1`` in key
order, and each generated row joins the key whose number is its seeded draw
``h mod k``.  Every distinct key is equally likely, however often it is stored.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.functions.draws import seeded_hash
from starmart.operators.numbering import global_row_index

_INT64_LIMIT = 1 << 63


def _seed_int(seed, tag: str) -> int:
    return int(hashlib.md5(f"{seed}|{tag}".encode()).hexdigest()[:15], 16)


def unique_ids(spark: SparkSession, n: int, lo: int, hi: int, seed, tag: str) -> DataFrame:
    """``n`` rows ``(row, value)`` with distinct values in ``lo..hi``, fixed by the seed."""
    m = hi - lo + 1
    if n < 0:
        raise ValueError("the number of rows must not be negative")
    if n > max(m, 0):
        raise ValueError(f"cannot draw {n} distinct ids from a range of {max(m, 0)}")
    if n == 0:
        return spark.range(0).select(F.col("id").alias("row"), F.col("id").alias("value"))
    a = 1 + _seed_int(seed, f"{tag}|a") % max(m - 1, 1)
    while math.gcd(a, m) != 1:
        a += 1
    b = _seed_int(seed, f"{tag}|b") % m
    # Keep a * row + b inside 64 bits, which ANSI arithmetic requires.
    while a > 1 and a * (n - 1) + b >= _INT64_LIMIT:
        a = a // 2 or 1
        while math.gcd(a, m) != 1:
            a += 1
    return spark.range(n).select(
        F.col("id").alias("row"),
        (F.lit(lo) + F.pmod(F.col("id") * F.lit(a) + F.lit(b), F.lit(m))).cast("bigint").alias("value"))


def numbered_keys(keys: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Distinct non-null ``key`` values numbered ``0..k-1`` in key order, and ``k``."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    numbered = global_row_index(distinct, [key], name="_key_index")
    k = numbered.count()
    return numbered.select(key, "_key_index"), k


def draw_keys(rows: DataFrame, row_col: str, dimension: DataFrame, key: str, seed, tag: str,
              alias: str | None = None) -> DataFrame:
    """Add ``alias`` (default ``key``): a key drawn uniformly, with replacement, from ``dimension``.

    Raises when the dimension holds no non-null key.
    """
    numbered, k = numbered_keys(dimension, key)
    if k == 0:
        raise ValueError(f"cannot draw {key} from an empty dimension")
    drawn = rows.withColumn("_key_index", F.pmod(seeded_hash(seed, tag, row_col), F.lit(k)))
    out = drawn.join(numbered.withColumnRenamed(key, alias or key), "_key_index").drop("_key_index")
    return out
