"""Folders of order CSV files, read into the landed-line layout.

Files are read in one scan without header parsing, so files whose columns
come in different orders (or carry extra columns) can share the scan: each
file's first record is its header, joined back to its rows, and every
business column is taken from the position where that file's header names it.

* Only top-level files whose name ends in lower-case ``.csv`` are read.
* Quoted fields may hold commas, doubled quotes and line breaks
  (``multiLine``; turn it off for faster, splittable reads of files
  without embedded line breaks).
* ``source_line`` numbers the records of a file with the header as 1 (equal
  to the physical line unless a quoted field spans lines); ``loaded_at`` is
  the file's modification time.
* Values stay raw text; null tokens are handled by ``scan_landed_lines``.

Record numbers come from each row's position within its file chunk plus the
sizes of the chunks before it; only the table of chunk sizes (one row per
file split) is combined, never the rows of a file.  The tagged rows are
checkpointed once so every step sees the same positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.session import checkpoint_root

HEADER_NAMES = {
    "Order ID": "order_id",
    "Order Date": "order_date",
    "Customer ID": "customer_id",
    "Customer Name": "customer_name",
    "Product ID": "product_id",
    "Product Name": "product_name",
    "Category": "category",
    "Sub-Category": "sub_category",
    "Quantity": "quantity",
    "Sales": "sales",
    "Region": "region",
}
"""Order-file header names and the landed-line columns they fill."""

REQUIRED = [h for h in HEADER_NAMES if h != "Region"]


class MissingColumns(ValueError):
    """Raised when no order file of a folder carries a required column."""


def _positions(spark: SparkSession, folder: str) -> list[str]:
    """A column name for each position that some file's header may use."""
    lines = spark.read.option("pathGlobFilter", "*.csv").text(folder).where(F.col("value").contains("Order ID"))
    widest = lines.agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    return [f"_c{i}" for i in range(widest)]


def read_order_files(spark: SparkSession, folder: str, multi_line: bool = True,
                     encoding: str = "UTF-8", broadcast_rows: int = 100_000) -> DataFrame:
    """The rows of the order files directly in ``folder``, as landed lines (14 columns)."""
    folder = folder.rstrip("/")
    positions = _positions(spark, folder)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in positions])
    raw = (spark.read.schema(schema)
           .options(header=False, multiLine=multi_line, escape='"', quote='"', encoding=encoding,
                    mode="PERMISSIVE", pathGlobFilter="*.csv", nullValue=None, emptyValue="")
           .csv(folder))
    tagged = raw.select(
        *positions,
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    # Files in subfolders are not loaded: keep files whose parent is the folder itself.
    parent = F.regexp_replace(F.col("_path"), "/[^/]*$", "")
    tagged = tagged.where(parent.endswith(folder.split(":", 1)[-1]))
    # Materialise the tagged rows once: the positions must come from one read of
    # the files (a read of fewer columns may split records differently), and a
    # checkpoint keeps them fixed if a task is retried.
    checkpoint_root(spark)
    tagged = tagged.checkpoint(eager=True)
    # Within a file chunk (one split, read by one task) rows keep their order, so a
    # row's record number is its offset in the chunk plus the rows of earlier chunks.
    chunks = tagged.groupBy("_path", "_block").agg(F.min("_pos").alias("_first"),
                                                  F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    chunks = chunks.drop("_rows").checkpoint(eager=True)
    # One row per file split and one header per file: broadcast them when their
    # counted size is small, so a file holding most rows is not joined in one task;
    # beyond the bound the joins shuffle and adaptive execution splits skewed files.
    small = chunks.count() <= broadcast_rows
    numbered = (tagged.join(F.broadcast(chunks) if small else chunks, ["_path", "_block"])
                .withColumn("_record", F.col("_offset") + F.col("_pos") - F.col("_first")))
    headers = numbered.where(F.col("_record") == 0).select(
        "_path", *[F.col(c).alias(f"h{c}") for c in positions])
    body = numbered.where(F.col("_record") > 0).join(F.broadcast(headers) if small else headers, "_path")

    def column_named(header: str):
        return F.coalesce(*[F.when(F.col(f"h{c}") == header, F.col(c)) for c in positions])

    return body.select(
        *[column_named(h).alias(col) for h, col in HEADER_NAMES.items()],
        "source_file", (F.col("_record") + 1).cast("bigint").alias("source_line"), "loaded_at")


def check_required_columns(spark: SparkSession, folder: str, multi_line: bool = True) -> None:
    """Raise unless every required header name appears in at least one file's header."""
    lines = read_order_files(spark, folder, multi_line)
    present = lines.select(*[F.max(F.col(c).isNotNull()).alias(c) for c in
                             (HEADER_NAMES[h] for h in REQUIRED)]).first()
    if present is None or not all(present):
        missing = [h for h in REQUIRED if present is None or not present[HEADER_NAMES[h]]]
        raise MissingColumns(f"no order file has the columns {missing}")


def landed_schema_columns() -> list[str]:
    return schemas.column_names(schemas.LANDED_LINES)
