"""Checks and summaries of landed order lines, before anything is loaded.

All jobs start from ``scan_landed_lines`` (loadable files, null tokens as
nulls).  ``validate_lines`` adds the first failing check of each line; lines
that pass every check are the *valid lines* that the loads use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.functions.dates import parse_order_day
from starmart.functions.parsing import SALES_TEXT, parse_quantity, parse_revenue, parse_sales
from starmart.functions.sql import literal
from starmart.operators.first import first_by
from starmart.sources.landed import TEXT_COLUMNS, scan_landed_lines
from starmart.warehouse import read_table

SOURCE_ORDER = ["source_file", "source_line"]
"""The order in which a batch's lines count as first: file, then line."""

REASONS = ["missing_key", "bad_date", "bad_quantity", "bad_sales"]


def validate_lines(scanned: DataFrame) -> DataFrame:
    """Scanned lines with ``order_day``, ``quantity_value``, ``sales_value`` and ``reason``.

    Checks run in order, each after trimming spaces; ``reason`` names the
    first one failing, null when the line is valid:

    * ``missing_key``: order, customer or product id is null;
    * ``bad_date``: order date is null or no real day in a known layout;
    * ``bad_quantity``: quantity present but not a signed 32-bit whole number;
    * ``bad_sales``: sales present but not ``-digits[.1-4 digits]``.
    """
    with_values = scanned.withColumns({
        "order_day": parse_order_day("order_date"),
        "quantity_value": parse_quantity("quantity"),
        "sales_value": parse_sales("sales"),
    })
    reason = F.expr(
        "CASE WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL THEN 'missing_key' "
        "WHEN order_day IS NULL THEN 'bad_date' "
        "WHEN quantity IS NOT NULL AND quantity_value IS NULL THEN 'bad_quantity' "
        f"WHEN sales IS NOT NULL AND NOT trim(sales) RLIKE {literal(SALES_TEXT)} THEN 'bad_sales' END")
    return with_values.withColumn("reason", reason)


def valid_lines(scanned: DataFrame) -> DataFrame:
    """Lines passing every check, with their parsed day, quantity and amount."""
    return validate_lines(scanned).where(F.col("reason").isNull()).drop("reason")


def rejected_lines(scanned: DataFrame) -> DataFrame:
    """The quarantine: one row per failing line with its first failing reason."""
    return (validate_lines(scanned).where(F.col("reason").isNotNull())
            .select("source_file", "source_line", "loaded_at", "order_id", "order_date", "reason"))


def normalize_order_dates(scanned: DataFrame) -> DataFrame:
    """Each scanned line's position, raw order-date text and the day it names (or null)."""
    return scanned.select("source_file", "source_line", "order_date",
                          parse_order_day("order_date").alias("order_day"))


def dedupe_lines(scanned: DataFrame) -> DataFrame:
    """One row per distinct line: equal (nulls equal) on all eleven business columns.

    Each kept line carries the position and landing time of its earliest copy
    by ``loaded_at``, then ``source_file``, then ``source_line``.  A grouped
    minimum, so copies are combined map-side.
    """
    return first_by(scanned, TEXT_COLUMNS, ["loaded_at", "source_file", "source_line"],
                    ["source_file", "source_line", "loaded_at"])


def landed_sales_by_region(valid: DataFrame) -> DataFrame:
    """Revenue, lines and distinct orders per region and order month of valid lines."""
    return (valid
            .groupBy("region", F.year("order_day").alias("year"), F.month("order_day").alias("month"))
            .agg(F.sum(parse_revenue("sales")).cast("decimal(28,4)").alias("revenue"),
                 F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("order_id").alias("orders")))


def order_size_distribution(scanned: DataFrame) -> DataFrame:
    """Orders, revenue and first-line revenue per number of lines in an order.

    Works on distinct valid lines.  ``first_line_revenue`` is what a load that
    keeps only each order's first line (by file, then line) would store.
    """
    lines = valid_lines(dedupe_lines(scanned)).withColumn("sales_value", parse_revenue("sales"))
    per_order = (lines.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("n_lines"),
                      F.sum("sales_value").alias("revenue"),
                      F.min(F.struct("source_file", "source_line", "sales_value")).alias("first")))
    return (per_order
            .groupBy("n_lines")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(F.coalesce("revenue", F.lit(0))).cast("decimal(28,4)").alias("revenue"),
                 F.sum(F.coalesce("first.sales_value", F.lit(0))).cast("decimal(28,4)")
                 .alias("first_line_revenue")))


def landed_id_name_conflicts(valid: DataFrame) -> DataFrame:
    """Customer and product ids that valid lines spell with two or more names.

    ``kept_name`` is the name on the id's first line by file, then line: the
    one the dimension loads keep.
    """
    parts = []
    for kind, id_col, name_col in (("customer", "customer_id", "customer_name"),
                                   ("product", "product_id", "product_name")):
        named = valid.select(F.col(id_col).alias("id"), F.col(name_col).alias("name"), *SOURCE_ORDER)
        counts = (named.groupBy("id").agg(F.countDistinct("name").alias("names"))
                  .where(F.col("names") >= 2))
        # Both sides are one row per id, combined map-side; no line is joined back by id.
        kept = first_by(named, ["id"], SOURCE_ORDER, ["name"])
        parts.append(counts.join(kept, "id")
                     .select(F.lit(kind).alias("kind"), "id", "names", F.col("name").alias("kept_name")))
    return parts[0].unionByName(parts[1])


def rejected_lines_by_file(scanned: DataFrame) -> DataFrame:
    """Per loadable file: its lines, how many fail validation, and how many for each reason.

    A cheap quality report to read before loading a batch: one grouped
    count per file, combined map-side.
    """
    checked = validate_lines(scanned)
    return checked.groupBy("source_file").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count("reason").alias("rejected"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REASONS])


def _scan(spark: SparkSession, root: str, require_rows: bool = False) -> DataFrame:
    return scan_landed_lines(read_table(spark, root, "order_lines"), require_rows=require_rows)


def run_csv_directory_scan(spark: SparkSession, root: str) -> DataFrame:
    return _scan(spark, root, require_rows=True)


def run_normalize_order_dates(spark: SparkSession, root: str) -> DataFrame:
    return normalize_order_dates(_scan(spark, root))


def run_validate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return rejected_lines(_scan(spark, root))


def run_dedupe_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_lines(_scan(spark, root))


def run_landed_sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    return landed_sales_by_region(valid_lines(_scan(spark, root)))


def run_order_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return order_size_distribution(_scan(spark, root))


def run_rejected_lines_by_file(spark: SparkSession, root: str) -> DataFrame:
    return rejected_lines_by_file(_scan(spark, root))


def run_landed_id_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return landed_id_name_conflicts(valid_lines(_scan(spark, root)))
