"""Raw order files, one row per file, read into one table of order lines.

A file is comma-separated text with a header.  Its records are found by a pattern that
knows quotes, so line breaks, commas and doubled quotes inside a quoted field stay.  Each
file's own header tells where the ten business columns are, however many others there are
and in whatever order.  All of it is Spark expressions on the text of a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.functions.text import null_if_token
from starmart.sources.csv_files import HEADER_NAMES, REQUIRED
from starmart.sources.landed import eligible_file
from starmart.warehouse import Warehouse

_QUOTED = r'"(?:[^"]++|"")*+(?:"|\z)'
_FIELD = rf"(?:{_QUOTED}[^,\n]*+|[^,\n]*+)"
_RECORD = rf"(?<![^\n])(?!\r?(?:\n|\z)){_FIELD}(?:,{_FIELD})*+"
"""A line that isn't empty, with the line breaks in its quotes."""


def _fields(record: Column) -> Column:
    """The fields of a record as they stand there, with quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), F.regexp_replace(record, r"\r\z", "")), F.lit(f",({_FIELD})"), F.lit(1))


def _unquoted(field: Column) -> Column:
    pattern = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)\z'
    inside = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inside, F.regexp_extract(field, pattern, 2))).otherwise(field)


def order_file_lines(files: DataFrame) -> DataFrame:
    """``source_file, landed_at, record_no`` and ten text columns per record of ``(file_path, content, landed_at)``.

    Files that a load ignores are left out, see ``eligible_file``.  ``record_no`` counts
    the records behind the header from 1, without empty lines.  A column that the file
    lacks, a field missing at the end of a record and null tokens give null.  Of columns
    with the same name the first counts.  A file without content, or with a header only,
    gives no rows.
    """
    text = F.regexp_replace("content", "\\A\ufeff", "")
    records = (files.where(eligible_file(F.col("file_path")))
               .select("file_path", "landed_at", F.regexp_extract_all(text, F.lit(_RECORD), F.lit(0)).alias("records")))
    header = F.transform(_fields(F.get("records", F.lit(0))), _unquoted)
    placed = records.withColumn("header", header).select(
        "file_path", "landed_at", "records",
        F.struct(*[(F.array_position("header", name) - 1).cast("int").alias(HEADER_NAMES[name]) for name in REQUIRED]).alias("at"))
    lines = (placed.select("file_path", "landed_at", "at", F.posexplode("records").alias("record_no", "record"))
             .where("record_no > 0").withColumn("fields", _fields(F.col("record"))))
    columns = [HEADER_NAMES[name] for name in REQUIRED]
    found = lines.select(F.col("file_path").alias("source_file"), "landed_at", F.col("record_no").cast("bigint").alias("record_no"),
                         *[_unquoted(F.get("fields", F.col(f"at.{c}"))).alias(c) for c in columns])
    return found.select("source_file", "landed_at", "record_no", *[null_if_token(c).alias(c) for c in columns])


def files_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``file_path, content, landed_at`` of the files directly in ``folder`` that end in ``.csv``."""
    return spark.read.option("pathGlobFilter", "*.csv").text(folder, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_path"), F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"))


def run_read_order_files(spark: SparkSession, root: str) -> DataFrame:
    return order_file_lines(Warehouse(spark, root).read("order_files"))
