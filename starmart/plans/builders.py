"""Builders of the warehouse tables from one batch of landed order lines.

Dimensions and the sales fact are built from the batch's *valid* lines.  Each
id takes its attributes from its first line in source order (file, then
line); the contact details, prices and descriptions that order files do not
carry are stand-in values drawn from a seed, so a rebuild gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.functions import draws
from starmart.functions.dates import calendar_columns, date_key
from starmart.operators.first import first_by
from starmart.plans.landing import SOURCE_ORDER, _scan, valid_lines

DEFAULT_SEED = 42
N_FILE_STORES = 10
"""File loads number their stores 1..10."""


def build_dim_customer(valid: DataFrame, seed=DEFAULT_SEED) -> DataFrame:
    """One row per customer id, named as on its first line, with stand-in contacts."""
    firsts = first_by(valid, ["customer_id"], SOURCE_ORDER, ["customer_name"])
    key = "customer_id"
    return firsts.select(
        "customer_id", "customer_name",
        draws.street_address(seed, key).alias("customer_address"),
        draws.email(seed, key).alias("customer_email"),
        draws.phone(seed, key).alias("customer_phone"),
    )


def build_dim_product(valid: DataFrame, seed=DEFAULT_SEED) -> DataFrame:
    """One row per product id with name and categories of its first line, stand-in price and text."""
    firsts = first_by(valid.withColumnsRenamed({"category": "product_category",
                                                "sub_category": "product_subcategory"}),
                      ["product_id"], SOURCE_ORDER,
                      ["product_name", "product_category", "product_subcategory"])
    key = "product_id"
    return firsts.select(
        "product_id", "product_name", "product_category", "product_subcategory",
        draws.uniform_cents(seed, "product_price", 1000, 50000, key).alias("product_price"),
        draws.sentence(seed, key).alias("product_description"),
    )


def build_dim_store(spark: SparkSession, n_stores: int = N_FILE_STORES, seed=DEFAULT_SEED) -> DataFrame:
    """Stores numbered ``1..n_stores`` with stand-in company names and cities."""
    if n_stores < 0:
        raise ValueError("n_stores must not be negative")
    key = "store_id"
    return (spark.range(1, n_stores + 1, numPartitions=1).select(F.col("id").alias("store_id"))
            .select("store_id", draws.company(seed, key).alias("store_name"),
                    draws.city(seed, key).alias("store_location")))


def build_dim_time(valid: DataFrame) -> DataFrame:
    """One calendar row per distinct order day of the valid lines."""
    days = valid.select(F.col("order_day").alias("d")).distinct()
    return days.select(*calendar_columns(F.col("d")))


def batch_store_id(seed=DEFAULT_SEED, batch: str = "", n_stores: int = N_FILE_STORES) -> int:
    """The one store id a batch's sales are booked to, drawn from the seed and batch name."""
    import hashlib

    digest = hashlib.md5(f"{seed}|store_id|{batch}".encode()).hexdigest()
    return 1 + int(digest[:15], 16) % n_stores


def fact_columns(lines: DataFrame, store_id: int) -> DataFrame:
    """Sales fact columns of valid lines booked to ``store_id``."""
    return lines.select(
        F.col("order_id").alias("sale_id"),
        "product_id",
        F.lit(store_id).cast("bigint").alias("store_id"),
        "customer_id",
        date_key(F.col("order_day")).alias("time_id"),
        F.col("quantity_value").alias("quantity_sold"),
        F.col("sales_value").alias("total_sale_amount"),
    )


def first_lines_per_order(valid: DataFrame, order=None) -> DataFrame:
    """Each order's first valid line (by ``order``, default file then line)."""
    order = order or SOURCE_ORDER
    values = ["product_id", "customer_id", "order_day", "quantity_value", "sales_value"]
    return first_by(valid, ["order_id"], order, values)


def build_fact_sales(valid: DataFrame, store_id: int | None = None, seed=DEFAULT_SEED) -> DataFrame:
    """One sale per order id, taken from the order's first line; later lines are dropped."""
    store = batch_store_id(seed) if store_id is None else store_id
    return fact_columns(first_lines_per_order(valid), store)


def build_fact_sales_lines(valid: DataFrame, store_id: int | None = None, seed=DEFAULT_SEED) -> DataFrame:
    """One sale row per valid line, so every line's revenue is kept."""
    store = batch_store_id(seed) if store_id is None else store_id
    return fact_columns(valid, store)


def run_build_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_customer(valid_lines(_scan(spark, root)))


def run_build_dim_product(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_product(valid_lines(_scan(spark, root)))


def run_build_dim_store(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_store(spark)


def run_build_dim_time(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_time(valid_lines(_scan(spark, root)))


def run_build_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return build_fact_sales(valid_lines(_scan(spark, root)))


def run_build_fact_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    return build_fact_sales_lines(valid_lines(_scan(spark, root)))
