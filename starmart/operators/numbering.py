"""Global row numbers without funnelling rows through one task.

``row_number()`` over a window without ``partitionBy`` moves every row into a
single partition.  Here the rows are range-partitioned and sorted by Spark,
the sorted result is checkpointed to the shared checkpoint folder (which pins
the partitioning and cuts lineage, so a lost executor cannot renumber rows),
and each row's number is its position inside its partition plus the sizes of
all earlier partitions.  Only the small table of partition sizes is combined
in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.session import checkpoint_root


def global_row_index(df: DataFrame, order: list[Column | str], name: str = "row_index") -> DataFrame:
    """``df`` with a 0-based ``name`` column numbering rows in ``order``.

    ``order`` should be a total order (break all ties) for the numbering to
    be reproducible.  The result also carries ``_rows``, the total row count.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_pos", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    # One row per partition: a table whose size is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_n").over(Window.partitionBy(F.lit(0))).alias("_rows"))
    numbered = sorted_rows.join(F.broadcast(offsets), "_part")
    return (numbered.withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("bigint"))
            .drop("_part", "_pos", "_first", "_offset"))


def ntile_from_index(index: Column, total: Column, buckets: int) -> Column:
    """The 1-based ``ntile(buckets)`` group of a 0-based row index among ``total`` rows.

    Groups differ in size by at most one and earlier groups are the larger,
    as SQL's ``ntile`` defines them.
    """
    q = F.floor(total / buckets)
    r = total - q * buckets
    big = r * (q + 1)
    group = F.when(index < big, F.floor(index / (q + 1))).otherwise(r + F.floor((index - big) / q))
    return (group + 1).cast("int")
