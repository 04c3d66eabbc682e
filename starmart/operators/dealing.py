"""Deal rows to as many tasks as their number needs.

Spark sizes the tasks after a shuffle by compressed bytes.  Rows of repeated values
compress well, so one task can get millions of groups, whose hash table then takes
gigabytes.  Here a task gets about the same number of rows whatever the input's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 100_000


def tasks_for(rows: int) -> int:
    """How many tasks ``rows`` rows are dealt to."""
    return max(1, -(-rows // ROWS_PER_TASK))


def deal_by(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``df`` with the rows of equal ``keys`` in one of ``tasks`` tasks; grouping by them and more needs no other shuffle.

    No key should hold a large share of the rows.
    """
    return df.repartition(tasks, *keys)
