"""Loads of raw order files that keep every line of an order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.plans import builders
from starmart.plans.landing import validate_lines
from starmart.plans.loads import (QUARANTINE_TABLE, STATUS_SCHEMA, new_dimension_rows, new_rejects, not_stored,
                                  write_counted)
from starmart.session import scratch_path, stage
from starmart.sources.order_files import order_file_lines
from starmart.warehouse import Warehouse


def load_order_files(spark: SparkSession, files: DataFrame, target: Warehouse, store_id: int | None = None,
                     seed=builders.DEFAULT_SEED) -> DataFrame:
    """Load ``(file_path, content, landed_at)`` rows into ``target``; returns a status per table.

    Every valid line of a new order becomes a sale.  An order that several files hold is
    loaded from the one that landed first, and not at all when its id is a stored sale.
    Customers, products and order days that aren't stored yet are appended, and lines that
    can't be loaded go to the quarantine with their reason.

    All tables grow at once, at the end.  When one of them can't be written, none does, and
    those already written are ``failed`` too.  A load that was stopped or is run again thus
    adds what is missing as a whole, or nothing.
    """
    lines = order_file_lines(files).withColumnsRenamed({"record_no": "source_line", "landed_at": "loaded_at"})
    lines = stage(validate_lines(lines), "order-lines")
    valid = lines.where("reason is null").drop("reason")
    place = F.struct("loaded_at", "source_file")
    orders = not_stored(valid.groupBy("order_id").agg(F.min(place).alias("first")), "order_id",
                        target.read_or_empty("fact_sales"), "sale_id")
    loaded = stage(valid.join(stage(orders, "new-orders"), "order_id").where(place == F.col("first")), "new-order-lines")
    load = uuid.uuid4().hex
    tables = {
        "dim_customer": new_dimension_rows(valid, target.read_or_empty("dim_customer"), "customer", seed),
        "dim_product": new_dimension_rows(valid, target.read_or_empty("dim_product"), "product", seed),
        "dim_time": not_stored(builders.build_dim_time(loaded), "time_id", target.read_or_empty("dim_time"), "time_id"),
        "fact_sales": builders.fact_columns(loaded, store_id or builders.batch_store_id(seed, load)),
        QUARANTINE_TABLE: new_rejects(lines, target.read_or_empty(QUARANTINE_TABLE)),
    }
    statuses = [write_counted(target, load, table, rows) for table, rows in tables.items()]
    if any(status == "failed" for _, status, _ in statuses):
        statuses = [(table, "failed" if rows or status == "failed" else "skipped", 0) for table, status, rows in statuses]
    else:
        statuses = [(table, "loaded" if rows else "skipped", rows) for table, _, rows in statuses]
        grown = [table for table, status, _ in statuses if status == "loaded"]
        if grown:
            target.publish(load, grown)
    return spark.createDataFrame(statuses, STATUS_SCHEMA)


def run_load_order_files(spark: SparkSession, root: str) -> DataFrame:
    """The sales that a load of all raw order files adds to the stored ones."""
    target = Warehouse(spark, scratch_path(spark, "order-files"), read_through=[root])
    load_order_files(spark, target.read("order_files"), target)
    return Warehouse(spark, target.root).read_or_empty("fact_sales")
