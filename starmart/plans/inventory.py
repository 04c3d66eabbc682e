"""Stock reports from inventory readings.

The latest reading of a (product, store) pair is the one with the latest
``last_updated``, ties going to the largest ``inventory_id``; readings without
a date are ignored.  It is found with a grouped maximum, which combines
map-side, so a pair with very many readings does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.functions.dates import day_from_key
from starmart.warehouse import Warehouse

COVER_WINDOW_DAYS = 90


def latest_stock(inventory: DataFrame) -> DataFrame:
    """The latest dated reading of every (product_id, store_id) pair."""
    latest = (inventory.where(F.col("last_updated").isNotNull())
              .groupBy("product_id", "store_id")
              .agg(F.max(F.struct("last_updated", "inventory_id", "stock_level")).alias("r")))
    return latest.select("product_id", "store_id", F.col("r.inventory_id").alias("inventory_id"),
                         F.col("r.stock_level").alias("stock_level"),
                         F.col("r.last_updated").alias("last_updated"))


def stock_value_by_store(inventory: DataFrame, product: DataFrame) -> DataFrame:
    """Pairs, units and list-price value of the latest readings per store."""
    latest = latest_stock(inventory)
    per_store = latest.groupBy("store_id").agg(F.count(F.lit(1)).alias("products"),
                                               F.sum("stock_level").cast("bigint").alias("units"))
    valued = (latest.join(product.select("product_id", "product_price"), "product_id")
              .groupBy("store_id")
              .agg(F.sum(F.col("stock_level") * F.col("product_price")).alias("value")))
    return (per_store.join(valued, "store_id", "left")
            .select("store_id", "products", "units",
                    F.coalesce(F.col("value"), F.lit(0)).cast("decimal(38,2)").alias("stock_value")))


def low_stock_products(inventory: DataFrame, threshold: int = 10) -> DataFrame:
    """Pairs whose latest reading shows at most ``threshold`` units."""
    return (latest_stock(inventory).where(F.col("stock_level") <= F.lit(int(threshold)))
            .select("product_id", "store_id", "stock_level", "last_updated"))


def inventory_sales_cover(inventory: DataFrame, fact: DataFrame, window_days: int = COVER_WINDOW_DAYS) -> DataFrame:
    """Days of stock cover: latest stock over the daily units sold in the window before it.

    Sales are first summed per (product, store, day), so the range join meets
    one row per pair and day rather than every sale.
    """
    latest = latest_stock(inventory)
    daily = (fact.where(F.col("quantity_sold").isNotNull())
             .groupBy("product_id", "store_id", "time_id").agg(F.sum("quantity_sold").alias("units"))
             .withColumn("sale_day", day_from_key(F.col("time_id")))
             .where(F.col("sale_day").isNotNull()))
    in_window = (latest.select("product_id", "store_id", "last_updated")
                 .join(daily, ["product_id", "store_id"])
                 .where((F.col("sale_day") <= F.col("last_updated"))
                        & (F.col("sale_day") > F.date_sub(F.col("last_updated"), window_days)))
                 .groupBy("product_id", "store_id").agg(F.sum("units").alias("units_sold")))
    out = latest.join(in_window, ["product_id", "store_id"], "left").withColumn(
        "units_sold", F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint"))
    rate = F.col("units_sold").cast("double") / F.lit(float(window_days))
    return out.select(
        "product_id", "store_id", "stock_level", "units_sold", rate.alias("daily_rate"),
        F.when(rate != 0, F.col("stock_level").cast("double") / rate).alias("days_of_cover"))


def run_latest_stock_by_product_store(spark: SparkSession, root: str) -> DataFrame:
    return latest_stock(Warehouse(spark, root).read("fact_inventory"))


def run_stock_value_by_store(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return stock_value_by_store(wh.read("fact_inventory"), wh.read("dim_product"))


def run_low_stock_products(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    return low_stock_products(Warehouse(spark, root).read("fact_inventory"), threshold)


def run_inventory_sales_cover(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return inventory_sales_cover(wh.read("fact_inventory"), wh.read("fact_sales"))
