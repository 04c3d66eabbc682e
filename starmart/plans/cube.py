"""Sales totals at every level of category, store and month, in one table.

A front end that shows any of these totals reads this table instead of
scanning the sales again.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.operators.broadcast import broadcast_if_small
from starmart.operators.dealing import deal_by, tasks_for
from starmart.warehouse import Warehouse

DIMENSIONS = {"by_category": ["category"], "by_store": ["store_name"], "by_month": ["year", "month"]}
CELL = [column for columns in DIMENSIONS.values() for column in columns]


SUBSETS = [s for n in range(len(DIMENSIONS) + 1) for s in combinations(DIMENSIONS, n)]


def _totals(cells: DataFrame) -> DataFrame:
    """The amounts of ``cells`` grouped by each subset of the dimensions."""
    sets = [[c for name in s for c in DIMENSIONS[name]] for s in SUBSETS]
    grouped_by = [(F.grouping(columns[0]) == 0).alias(name) for name, columns in DIMENSIONS.items()]
    return cells.groupingSets(sets, *CELL).agg(*grouped_by, F.sum("amount").cast("decimal(28,4)").alias("total_sales"))


def _distinct(sales: DataFrame, key: str, name: str, tasks: int) -> DataFrame:
    """Distinct values of ``key`` at every level.

    Rows are distinct before they are repeated for the levels, so a key has one row per cell
    at most when all of its rows meet in one of the ``tasks``.
    """
    once = deal_by(sales.where(F.col(key).isNotNull()).select(*CELL, key), tasks, *CELL, key).distinct()
    levels = F.array(*[F.struct(*[F.lit(d in s).alias(d) for d in DIMENSIONS],
                                *[F.when(F.lit(d in s), F.col(c)).alias(c) for d, columns in DIMENSIONS.items() for c in columns])
                       for s in SUBSETS])
    return (deal_by(once, tasks, key).select(key, F.inline(levels)).distinct()
            .groupBy(*DIMENSIONS, *CELL).agg(F.count(F.lit(1)).alias(name)))


def sales_cube(fact: DataFrame, product: DataFrame, store: DataFrame, time: DataFrame) -> DataFrame:
    """Totals, distinct sales and distinct customers for the eight groupings.

    As in the reports, sales without a dimension row drop out and a dimension
    key stored twice counts its sales twice in the totals; it doesn't change
    the distinct counts.  Columns that a row isn't grouped by are null.
    """
    def versions(table: DataFrame, key: str, columns: dict[str, str], copies: str) -> DataFrame:
        named = table.where(F.col(key).isNotNull()).select(key, *[F.col(c).alias(a) for c, a in columns.items()])
        return broadcast_if_small(named.groupBy(named.columns).agg(F.count(F.lit(1)).alias(copies)))

    sales = (fact.join(versions(product, "product_id", {"product_category": "category"}, "products"), "product_id")
             .join(versions(store, "store_id", {"store_name": "store_name"}, "stores"), "store_id")
             .join(versions(time, "time_id", {"year": "year", "month": "month"}, "days"), "time_id"))
    amount = F.col("total_sale_amount") * (F.col("products") * F.col("stores") * F.col("days"))
    cells = sales.groupBy(*CELL).agg(F.sum(amount).cast("decimal(28,4)").alias("amount"))
    tasks = tasks_for(fact.count())
    parts = [_totals(cells), _distinct(sales, "sale_id", "sales", tasks), _distinct(sales, "customer_id", "customers", tasks)]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    return together.groupBy(*DIMENSIONS, *CELL).agg(
        F.max("total_sales").alias("total_sales"),
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in ("sales", "customers")])


def run_sales_cube(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return sales_cube(*[wh.read(t) for t in ("fact_sales", "dim_product", "dim_store", "dim_time")])
