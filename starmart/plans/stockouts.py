"""Periods in which a store had no stock of a product, and what it sold meanwhile.

Sales recorded while the stock says zero point to wrong stock readings; long
periods without any point to lost revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starmart.functions.dates import day_from_key
from starmart.warehouse import Warehouse

PAIR = ["product_id", "store_id"]


def stock_by_day(inventory: DataFrame) -> DataFrame:
    """The reading that counts for each pair and day: the one with the largest ``inventory_id``."""
    return (inventory.where("stock_level IS NOT NULL AND last_updated IS NOT NULL")
            .groupBy(*PAIR, F.col("last_updated").alias("day"))
            .agg(F.max(F.struct("inventory_id", "stock_level")).alias("last"))
            .select(*PAIR, "day", F.col("last.stock_level").alias("stock_level")))


def stockout_periods(inventory: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per period without stock of a (product, store) pair.

    A period starts at a reading of 0 or less that is the pair's first or
    follows one above 0, and ends on the day of the next reading above 0, null
    while there is none.  ``units_sold`` counts the sales from the start to the
    day before the end.

    Readings and sales are reduced to one row per pair and day before the
    window and the join, so neither holds more rows of a pair than there are days.
    """
    in_order = Window.partitionBy(*PAIR).orderBy("day")
    turns = (stock_by_day(inventory).withColumn("out", F.col("stock_level") <= 0)
             .withColumn("was_out", F.lag("out").over(in_order))
             .where("was_out IS NULL OR out <> was_out"))
    periods = (turns.withColumn("end_day", F.lead("day").over(in_order)).where("out")
               .select(*PAIR, F.col("day").alias("start_day"), "end_day"))
    sold = (fact.where("quantity_sold IS NOT NULL").groupBy(*PAIR, "time_id")
            .agg(F.sum("quantity_sold").alias("units"))
            .select(F.col("product_id").alias("sold_product"), F.col("store_id").alias("sold_store"), "units",
                    day_from_key(F.col("time_id")).alias("sale_day")))
    meanwhile = ((F.col("product_id") == F.col("sold_product")) & (F.col("store_id") == F.col("sold_store"))
                 & (F.col("sale_day") >= F.col("start_day"))
                 & (F.col("end_day").isNull() | (F.col("sale_day") < F.col("end_day"))))
    return (periods.join(sold, meanwhile, "left").groupBy(*PAIR, "start_day", "end_day")
            .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units_sold"))
            .select(*PAIR, "start_day", "end_day", F.date_diff("end_day", "start_day").alias("days"), "units_sold"))


def run_stockout_periods(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return stockout_periods(wh.read("fact_inventory"), wh.read("fact_sales"))
