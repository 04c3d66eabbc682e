"""What all landed files together say: about each order beside the stored sale, and about each product over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starmart.functions.parsing import parse_revenue
from starmart.operators.first import first_by
from starmart.plans.landing import SOURCE_ORDER, dedupe_lines, valid_lines
from starmart.sources.landed import scan_landed_lines
from starmart.warehouse import Warehouse

NAMES = ["product_name", "category", "sub_category"]


def reconcile_landed_orders(scanned: DataFrame, fact: DataFrame) -> DataFrame:
    """Each order id, landed or stored, with its rows and amounts on both sides.

    ``status`` is ``not_stored``, ``not_landed``, ``equal`` or ``different``,
    the last two by the totals.  Copies of a landed line count once, stored rows
    as often as they are stored.  Stored rows without an id form one row.

    Both sides go through one grouped sum, which combines map-side, rather
    than a join of two grouped tables.
    """
    landed = valid_lines(dedupe_lines(scanned)).select(
        "order_id", F.lit(1).alias("landed"), F.lit(0).alias("stored"), parse_revenue("sales").alias("landed_amount"),
        F.lit(None).cast("decimal(18,4)").alias("stored_amount"))
    stored = fact.select(
        F.col("sale_id").alias("order_id"), F.lit(0).alias("landed"), F.lit(1).alias("stored"),
        F.lit(None).cast("decimal(28,4)").alias("landed_amount"), F.col("total_sale_amount").alias("stored_amount"))

    def total(amount: str):
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,4)")

    orders = landed.unionByName(stored).groupBy("order_id").agg(
        F.sum("landed").alias("landed_lines"), F.sum("stored").alias("stored_rows"),
        total("landed_amount").alias("landed_total"), total("stored_amount").alias("stored_total"))
    status = F.expr("CASE WHEN stored_rows = 0 THEN 'not_stored' WHEN landed_lines = 0 THEN 'not_landed' "
                    "WHEN landed_total = stored_total THEN 'equal' ELSE 'different' END")
    return orders.select("order_id", status.alias("status"), "landed_lines", "stored_rows", "landed_total",
                         "stored_total")


def build_product_history(valid: DataFrame) -> DataFrame:
    """Every version of a product's name and categories with the time it was valid.

    At each landing time a product is described by its first line there (file,
    then line).  A version starts where the description differs from the one
    before; the last has no end.  The windows see one row per product and
    landing time.
    """
    seen = first_by(valid, ["product_id", "loaded_at"], SOURCE_ORDER, NAMES)
    in_order = Window.partitionBy("product_id").orderBy("loaded_at")
    described = F.struct(*NAMES)
    starts = (seen.withColumn("described", described)
              .withColumn("before", F.lag("described").over(in_order))
              .where("before IS NULL OR NOT described <=> before"))
    return starts.select("product_id", F.row_number().over(in_order).alias("version"), *NAMES,
                         F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(in_order).alias("valid_to"))


def _scan(spark: SparkSession, root: str) -> DataFrame:
    return scan_landed_lines(Warehouse(spark, root).read("order_lines"))


def run_reconcile_landed_orders(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_landed_orders(_scan(spark, root), Warehouse(spark, root).read("fact_sales"))


def run_build_product_history(spark: SparkSession, root: str) -> DataFrame:
    return build_product_history(valid_lines(_scan(spark, root)))
