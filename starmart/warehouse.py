"""A warehouse is a folder of Parquet tables, one ``<table>.parquet`` per table.

Loads only append.  A load of several tables writes its rows below ``loads/`` and then one
entry in ``load_log/``, whose name lists the tables.  Readers take the rows of entries only,
so they see the whole load or nothing of it, also after a crash.

A repair writes the whole table anew as the next version, ``<table>.v<number>.parquet``.
Readers take the newest complete version, and of the loads those that it doesn't hold yet.

A warehouse may also *read through* to other roots:
rows stored there count as stored rows, while appends go to this root only.
That lets a job extend a read-only snapshot without copying it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.sources.files import folder_names, path_exists, read_text, write_text


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, read_through: tuple[str, ...] | list[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.read_through = [r.rstrip("/") for r in read_through]

    def path(self, table: str) -> str:
        """The folder of the current version of ``table`` in this root."""
        return self._current(self.root, table)

    def _versions(self, root: str, table: str) -> list[int]:
        names = folder_names(self.spark, root) if path_exists(self.spark, root) else []
        found = [re.fullmatch(re.escape(table) + r"\.v(\d+)\.parquet", name) for name in names]
        return sorted(int(m[1]) for m in found if m)

    def _current(self, root: str, table: str) -> str:
        for number in reversed(self._versions(root, table)):
            if path_exists(self.spark, f"{root}/{table}.v{number}.parquet/_SUCCESS"):
                return f"{root}/{table}.v{number}.parquet"
        return f"{root}/{table}.parquet"

    def _loads(self, root: str, table: str) -> list[str]:
        """The loads that have added to ``table`` and aren't part of its current version."""
        if not path_exists(self.spark, f"{root}/load_log"):
            return []
        entries = [name.split(".") for name in folder_names(self.spark, f"{root}/load_log")]
        held = f"{self._current(root, table)}/_loads"
        known = read_text(self.spark, held).split() if path_exists(self.spark, held) else []
        return sorted(load for load, *tables in entries if table in tables and load not in known)

    def replace(self, table: str, content: DataFrame | Callable[[DataFrame], DataFrame]) -> None:
        """Make ``content`` the whole of ``table``; earlier versions stay on disk.

        Given a function, it gets the stored rows and is called again when others have
        appended to the table in the meantime, so none of their rows is lost.  A
        DataFrame is taken to hold all rows that are stored at the time of the call.
        """
        while True:
            number = max(self._versions(self.root, table), default=0) + 1
            path, before = f"{self.root}/{table}.v{number}.parquet", self._files(table)
            held = self._loads(self.root, table)
            earlier = f"{self.path(table)}/_loads"
            held += read_text(self.spark, earlier).split() if path_exists(self.spark, earlier) else []
            df = content(self.read(table)) if callable(content) else content
            (schemas.conform(df, schemas.TABLES[table]).write
             .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path))
            if not callable(content) or self._files(table) == before:
                write_text(self.spark, f"{path}/_loads", "\n".join(held))
                write_text(self.spark, f"{path}/_SUCCESS", "")
                return

    def _files(self, table: str) -> tuple[str, list[str]]:
        path = self.path(table)
        return path, sorted(folder_names(self.spark, path)) if path_exists(self.spark, path) else []

    def write_part(self, load: str, table: str, df: DataFrame) -> None:
        """Write rows that ``publish`` will add to ``table``; until then nobody sees them."""
        schemas.conform(df, schemas.TABLES[table]).write.parquet(f"{self.root}/loads/{load}/{table}.parquet")

    def read_part(self, load: str, table: str) -> DataFrame:
        schema = schemas.struct_type(schemas.TABLES[table])
        return self.spark.read.schema(schema).parquet(f"{self.root}/loads/{load}/{table}.parquet")

    def publish(self, load: str, tables: list[str]) -> None:
        """Add the parts of a load to all of ``tables`` at once."""
        write_text(self.spark, f"{self.root}/load_log/{'.'.join([load, *tables])}", "")

    def read_or_empty(self, table: str) -> DataFrame:
        """Like ``read``, but without rows when the table isn't stored yet."""
        try:
            return self.read(table)
        except FileNotFoundError:
            return self.spark.createDataFrame([], schemas.struct_type(schemas.TABLES[table]))

    def read(self, table: str) -> DataFrame:
        """All stored rows of ``table`` in its fixed schema; an error when there is no such table.

        Tables are read with their declared schema, so planning needs no
        footer reads and the scan keeps Parquet's column pruning and filter
        pushdown.
        """
        schema = schemas.struct_type(schemas.TABLES[table])
        roots = [*self.read_through, self.root]
        paths = [p for p in (self._current(root, table) for root in roots) if path_exists(self.spark, p)]
        paths += [f"{root}/loads/{load}/{table}.parquet" for root in roots for load in self._loads(root, table)]
        if not paths:
            raise FileNotFoundError(f"no table {table} in {self.root}")
        return self.spark.read.schema(schema).parquet(*paths)

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` (conformed to the table's schema) to this root."""
        schemas.conform(df, schemas.TABLES[table]).write.mode("append").parquet(self.path(table))


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one stored table of the warehouse at ``root``."""
    return Warehouse(spark, root).read(table)
