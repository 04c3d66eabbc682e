"""Reproducible stand-in warehouse tables of any size.

Each generator starts from ``spark.range`` and derives every value from the
seed and the row's key (``starmart.functions.draws``), so the same parameters
give the same rows at any partitioning and cluster size, with no rows built
on the driver.  Generators of facts draw their foreign keys from stored (or
freshly generated) dimensions, so every key resolves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.functions import draws
from starmart.functions.dates import calendar_columns
from starmart.operators.keys import draw_keys, unique_ids
from starmart.warehouse import Warehouse

DEFAULT_SEED = 42
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2022, 12, 31)


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def generate_customers(spark: SparkSession, n: int = 100, lo: int = 1, hi: int = 10_000,
                       seed=DEFAULT_SEED) -> DataFrame:
    """``n`` customers with distinct ids in ``lo..hi`` and stand-in contact details."""
    ids = unique_ids(spark, n, lo, hi, seed, "customer_id")
    key = "value"
    return ids.select(
        F.col(key).cast("string").alias("customer_id"),
        draws.person_name(seed, key).alias("customer_name"),
        draws.street_address(seed, key).alias("customer_address"),
        draws.email(seed, key).alias("customer_email"),
        draws.phone(seed, key).alias("customer_phone"),
    )


def generate_products(spark: SparkSession, n: int = 50, lo: int = 1, hi: int = 1_000,
                      seed=DEFAULT_SEED) -> DataFrame:
    """``n`` products: distinct ids, independent one-word name and categories, prices in cents."""
    ids = unique_ids(spark, n, lo, hi, seed, "product_id")
    key = "value"
    return ids.select(
        F.col(key).cast("string").alias("product_id"),
        draws.word(seed, "product_name", key).alias("product_name"),
        draws.word(seed, "product_category", key).alias("product_category"),
        draws.word(seed, "product_subcategory", key).alias("product_subcategory"),
        draws.uniform_cents(seed, "product_price", 1000, 50000, key).alias("product_price"),
        draws.sentence(seed, key).alias("product_description"),
    )


def generate_stores(spark: SparkSession, n: int = 10, lo: int = 1, hi: int = 100,
                    seed=DEFAULT_SEED) -> DataFrame:
    """``n`` stores with distinct ids in ``lo..hi``, company names and cities."""
    ids = unique_ids(spark, n, lo, hi, seed, "store_id")
    key = "value"
    return ids.select(
        F.col(key).alias("store_id"),
        draws.company(seed, key).alias("store_name"),
        draws.city(seed, key).alias("store_location"),
    )


def _days(spark: SparkSession, start, end) -> DataFrame:
    start, end = _as_date(start), _as_date(end)
    n_days = max((end - start).days + 1, 0)
    return spark.range(n_days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))


def generate_calendar(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """One calendar row per day from ``start`` to ``end`` inclusive; none when reversed."""
    return _days(spark, start, end).select(*calendar_columns(F.col("d")))


def sample_calendar_days(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END, n: int = 10,
                         seed=DEFAULT_SEED) -> DataFrame:
    """Exactly ``n`` distinct days of the range, every day equally likely.

    The days are ordered by a seeded hash and the first ``n`` kept, which is
    a uniform draw of an ``n``-subset at any partitioning.
    """
    n_days = max((_as_date(end) - _as_date(start)).days + 1, 0)
    if n < 0 or n > n_days:
        raise ValueError(f"cannot draw {n} distinct days from a range of {n_days}")
    days = _days(spark, start, end)
    ranked = days.withColumn("_h", draws.seeded_hash(seed, "sample_day", "d"))
    return ranked.orderBy("_h", "d").limit(n).select(F.col("d").alias("cal_date"))


def generate_sales(spark: SparkSession, customer: DataFrame, product: DataFrame, store: DataFrame,
                   time: DataFrame, n: int = 500, lo: int = 1, hi: int = 10_000,
                   seed=DEFAULT_SEED) -> DataFrame:
    """``n`` sales whose four keys are drawn uniformly from the distinct stored keys."""
    rows = unique_ids(spark, n, lo, hi, seed, "sale_id").withColumnRenamed("value", "sale_value")
    for dim, key in ((product, "product_id"), (store, "store_id"), (customer, "customer_id"), (time, "time_id")):
        rows = draw_keys(rows, "row", dim, key, seed, f"{key}_draw")
    row = "sale_value"
    return rows.select(
        F.col(row).cast("string").alias("sale_id"),
        "product_id", F.col("store_id").cast("bigint"), "customer_id", F.col("time_id").cast("int"),
        draws.uniform_int(seed, "quantity_sold", 1, 10, row).cast("int").alias("quantity_sold"),
        draws.uniform_cents(seed, "total_sale_amount", 1000, 50000, row, scale=4).alias("total_sale_amount"),
    )


def generate_inventory(spark: SparkSession, product: DataFrame, store: DataFrame, n: int = 100,
                       lo: int = 1, hi: int = 10_000, as_of=None, min_stock: int = 0,
                       seed=DEFAULT_SEED) -> DataFrame:
    """``n`` stock readings for drawn (product, store) pairs, dated this year up to ``as_of``."""
    as_of = _as_date(as_of) if as_of is not None else dt.date.today()
    year_start = dt.date(as_of.year, 1, 1)
    span = (as_of - year_start).days + 1
    rows = unique_ids(spark, n, lo, hi, seed, "inventory_id")
    for dim, key in ((product, "product_id"), (store, "store_id")):
        rows = draw_keys(rows, "row", dim, key, seed, f"inventory_{key}_draw")
    row = "value"
    return rows.select(
        F.col(row).alias("inventory_id"), "product_id", F.col("store_id").cast("bigint"),
        draws.uniform_int(seed, "stock_level", min_stock, 500, row).cast("int").alias("stock_level"),
        F.date_add(F.lit(year_start), draws.uniform_int(seed, "last_updated", 0, span - 1, row).cast("int"))
        .alias("last_updated"),
    )


DEFAULT_AS_OF = dt.date(2022, 12, 31)


def run_generate_customers(spark: SparkSession, root: str) -> DataFrame:
    return generate_customers(spark)


def run_generate_products(spark: SparkSession, root: str) -> DataFrame:
    return generate_products(spark)


def run_generate_stores(spark: SparkSession, root: str) -> DataFrame:
    return generate_stores(spark)


def run_generate_calendar(spark: SparkSession, root: str) -> DataFrame:
    return generate_calendar(spark)


def run_sample_calendar_days(spark: SparkSession, root: str) -> DataFrame:
    return sample_calendar_days(spark, n=10)


def run_generate_sales(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return generate_sales(spark, wh.read("dim_customer"), wh.read("dim_product"), wh.read("dim_store"),
                          wh.read("dim_time"))


def run_generate_inventory(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return generate_inventory(spark, wh.read("dim_product"), wh.read("dim_store"), as_of=DEFAULT_AS_OF)
