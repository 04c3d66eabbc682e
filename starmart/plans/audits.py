"""Data-quality audits of the stored warehouse.

Append-only loads leave orphan keys, repeated dimension keys and names shared
by several ids behind.  Reports silently drop, multiply or merge such rows;
these audits list them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.functions.text import normalized_name
from starmart.warehouse import Warehouse

TOTAL_TYPE = "decimal(28,4)"

DIMENSION_KEYS = [
    ("product", "product_id", "dim_product"),
    ("customer", "customer_id", "dim_customer"),
    ("store", "store_id", "dim_store"),
    ("time", "time_id", "dim_time"),
]


def orphan_sales_audit(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Sales that a dimension join drops, per dimension and key value.

    A sale is orphaned in a dimension when its key is null or matches no
    stored key.  Each dimension takes one grouped sum over its key and the
    amounts, combined map-side, and only those per-key rows meet the dimension.
    """
    parts = []
    for dimension, key, table in DIMENSION_KEYS:
        rows = fact.groupBy(F.col(key).cast("string").alias("key_value")).agg(
            F.count(F.lit(1)).alias("sale_rows"), F.sum("total_sale_amount").alias("amount"))
        stored = dims[table].select(F.col(key).cast("string").alias("key_value")).where(F.col("key_value").isNotNull())
        orphans = rows.join(stored, "key_value", "left_anti")
        parts.append(orphans.select(F.lit(dimension).alias("dimension"), "key_value", "sale_rows",
                                    F.col("amount").cast(TOTAL_TYPE).alias("total_sales")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_audit(dims: dict[str, DataFrame]) -> DataFrame:
    """Dimension keys stored in two or more rows, with copies and distinct versions.

    Two grouped counts per table (by whole row, then by key) rather than a
    distinct count, so each step combines map-side.
    """
    parts = []
    for table in ("dim_customer", "dim_product", "dim_store", "dim_time"):
        df = dims[table]
        key = df.columns[0]
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = (whole.groupBy(key).agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
                   .where(F.col("copies") >= 2))
        parts.append(per_key.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                                    F.col("copies").cast("bigint"), F.col("versions").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def name_collision_audit(product: DataFrame, customer: DataFrame) -> DataFrame:
    """Names stored with two or more distinct ids, and how many spellings normalise alike."""
    parts = []
    for table, df, name, key in (("dim_product", product, "product_name", "product_id"),
                                 ("dim_customer", customer, "customer_name", "customer_id")):
        pairs = df.select(F.col(name).alias("name"), F.col(key).alias("id")).where(F.col("name").isNotNull())
        ids = pairs.groupBy("name").agg(F.countDistinct("id").alias("ids"))
        names = ids.select("name", normalized_name(F.col("name")).alias("norm"))
        variants = names.groupBy("norm").agg(F.count(F.lit(1)).alias("variants"))
        shared = (ids.where(F.col("ids") >= 2).join(names, "name").join(variants, "norm")
                  .select(F.lit(table).alias("table_name"), "name", F.col("ids").cast("bigint"),
                          F.col("variants").cast("bigint")))
        parts.append(shared)
    return parts[0].unionByName(parts[1])


def calendar_gap_report(time: DataFrame, fact: DataFrame) -> DataFrame:
    """Calendar days on which no sale is stored, in day order."""
    sold_days = fact.select("time_id").where(F.col("time_id").isNotNull()).distinct()
    days = time.groupBy("time_id").agg(F.min("cal_date").alias("cal_date"), F.min("day_name").alias("day_name"))
    return days.join(sold_days, "time_id", "left_anti").orderBy("time_id")


def _dims(wh: Warehouse) -> dict[str, DataFrame]:
    return {t: wh.read(t) for t in ("dim_customer", "dim_product", "dim_store", "dim_time")}


def run_orphan_sales_audit(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return orphan_sales_audit(wh.read("fact_sales"), _dims(wh))


def run_duplicate_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_key_audit(_dims(Warehouse(spark, root)))


def run_name_collision_audit(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return name_collision_audit(wh.read("dim_product"), wh.read("dim_customer"))


def run_calendar_gap_report(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return calendar_gap_report(wh.read("dim_time"), wh.read("fact_sales"))
