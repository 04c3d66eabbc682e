"""Small file-system helpers for table folders (Hadoop FileSystem API)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in the folder ``path``."""
    fs, p = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create the small file ``path``; an error when there is one already."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(text.encode())
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run (never a given path)."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
