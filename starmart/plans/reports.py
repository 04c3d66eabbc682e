"""Sales reports over the star schema.

"Total" is the sum of ``total_sale_amount`` over every pairing of a sale with
the dimension rows of equal key: joins are inner, so sales with null or
unknown keys drop out, and a dimension key stored twice counts its sales
twice.  Names are grouped exactly (case, spaces and Unicode form count).

Plan shape.  Every report first sums the fact table by the dimension keys it
needs (partial aggregation in each map task, then one shuffle of per-key
partial sums), and only then joins the much smaller per-key table to the
dimensions.  That gives the same totals as joining first -- a sum over pairs
equals the sum over dimension rows of each key's sum -- but the fact table is
never shuffled by a skewed key, and the joins see one row per key instead of
one row per sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from starmart.operators.broadcast import broadcast_if_small
from starmart.operators.topk import top_k_per_group
from starmart.warehouse import Warehouse

AMOUNT = "total_sale_amount"
TOTAL_TYPE = "decimal(28,4)"
DEFAULT_TOP_N = 10


def sales_by_keys(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Per-key partial sums of the fact table: amount, row count and quantity."""
    return fact.groupBy(*keys).agg(
        F.sum(AMOUNT).alias("_amount"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("quantity_sold").alias("_quantity"),
    )


def _total(col: str = "_amount") -> Column:
    return F.sum(col).cast(TOTAL_TYPE)


def _largest_first(total: str, *names: str) -> list[Column]:
    return [F.desc_nulls_last(total), *[F.asc_nulls_last(n) for n in names]]


def all_fact_sales(fact: DataFrame) -> DataFrame:
    """Every stored sales row and column, unchanged."""
    return fact.select("sale_id", "product_id", "store_id", "customer_id", "time_id",
                       "quantity_sold", "total_sale_amount")


def sales_by_product(fact: DataFrame, product: DataFrame) -> DataFrame:
    """``(product_name, total_sales)``, largest first; ids sharing a name merge."""
    per_id = sales_by_keys(fact, ["product_id"])
    return (per_id.join(product.select("product_id", "product_name"), "product_id")
            .groupBy("product_name").agg(_total().alias("total_sales"))
            .orderBy(*_largest_first("total_sales", "product_name")))


def sales_by_customer(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """``(customer_name, total_sales)``, largest first."""
    per_id = sales_by_keys(fact, ["customer_id"])
    return (per_id.join(customer.select("customer_id", "customer_name"), "customer_id")
            .groupBy("customer_name").agg(_total().alias("total_sales"))
            .orderBy(*_largest_first("total_sales", "customer_name")))


def _by_day(fact: DataFrame, time: DataFrame, *cols: str) -> DataFrame:
    per_day = sales_by_keys(fact, ["time_id"])
    return per_day.join(time.select("time_id", *cols), "time_id")


def sales_by_period(fact: DataFrame, time: DataFrame, key: str, *period: str) -> DataFrame:
    """Sums per ``key`` and calendar ``period``.

    Few sales share both a key and a day, so the small calendar is joined first
    and the sums are taken per period, which leaves far fewer rows to shuffle.
    """
    days = broadcast_if_small(time.select("time_id", *period))
    return sales_by_keys(fact.join(days, "time_id"), [key, *period])


def sales_by_year(fact: DataFrame, time: DataFrame) -> DataFrame:
    """``(year, total_sales)`` in year order."""
    return (_by_day(fact, time, "year").groupBy("year").agg(_total().alias("total_sales"))
            .orderBy("year"))


def sales_by_month(fact: DataFrame, time: DataFrame, year: int) -> DataFrame:
    """``(month, total_sales)`` of one year in month order; no rows for an unknown year."""
    days = time.where(F.col("year") == F.lit(int(year)))
    return (_by_day(fact, days, "month").groupBy("month").agg(_total().alias("total_sales"))
            .orderBy("month"))


def sales_by_month_from_year_folders(spark: SparkSession, path: str, time: DataFrame, year: int) -> DataFrame:
    """``sales_by_month`` over a fact stored by ``write_fact_sales_by_year``, reading one year's folder.

    Calendar keys are ``yyyymmdd`` and a calendar row's year is its key's
    year, so only sales in the ``sale_year`` folder of ``year`` can pair with
    that year's days; filtering on the folder column prunes every other year
    before any file is opened.
    """
    fact = spark.read.parquet(path).where(F.col("sale_year") == F.lit(int(year))).drop("sale_year")
    return sales_by_month(fact, time, year)


def sales_by_product_store(fact: DataFrame, product: DataFrame, store: DataFrame) -> DataFrame:
    """``(product_name, store_name, total_sales)``, largest first."""
    per_pair = sales_by_keys(fact, ["product_id", "store_id"])
    return (per_pair.join(product.select("product_id", "product_name"), "product_id")
            .join(store.select("store_id", "store_name"), "store_id")
            .groupBy("product_name", "store_name").agg(_total().alias("total_sales"))
            .orderBy(*_largest_first("total_sales", "product_name", "store_name")))


def report_limit(n: int | None) -> int:
    """A top-n report's row count: ``None`` or 0 mean 10, negative is an error."""
    if n is None or n == 0:
        return DEFAULT_TOP_N
    if n < 0:
        raise ValueError("the number of rows must not be negative")
    return int(n)


def top_products(fact: DataFrame, product: DataFrame, n: int | None = DEFAULT_TOP_N) -> DataFrame:
    """The first ``n`` rows of ``sales_by_product``."""
    return sales_by_product(fact, product).limit(report_limit(n))


class EmptyReport(LookupError):
    """Raised by a strict report that found no rows."""


def sales_by_category(fact: DataFrame, product: DataFrame, require_rows: bool = False) -> DataFrame:
    """``(category, totalSales)``, largest first, under the report's camel-case name."""
    per_id = sales_by_keys(fact, ["product_id"])
    out = (per_id.join(product.select("product_id", F.col("product_category").alias("category")),
                       "product_id")
           .groupBy("category").agg(_total().alias("totalSales"))
           .orderBy(*_largest_first("totalSales", "category")))
    if require_rows and out.isEmpty():
        raise EmptyReport("no sales match a stored product")
    return out


def sales_by_store(fact: DataFrame, store: DataFrame) -> DataFrame:
    """``(store_name, total_sales, sale_rows)``, largest first."""
    per_id = sales_by_keys(fact, ["store_id"])
    return (per_id.join(store.select("store_id", "store_name"), "store_id")
            .groupBy("store_name")
            .agg(_total().alias("total_sales"), F.sum("_rows").cast("bigint").alias("sale_rows"))
            .orderBy(*_largest_first("total_sales", "store_name")))


def sales_by_category_month(fact: DataFrame, product: DataFrame, time: DataFrame) -> DataFrame:
    """Totals and pairing counts per (category, year, month)."""
    per_month = sales_by_period(fact, time, "product_id", "year", "month")
    return (per_month.join(product.select("product_id", F.col("product_category").alias("category")),
                           "product_id")
            .groupBy("category", "year", "month")
            .agg(_total().alias("total_sales"), F.sum("_rows").cast("bigint").alias("sale_rows"))
            .orderBy("year", "month", F.asc_nulls_first("category")))


def sales_by_subcategory(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Totals and pairing counts per (category, subcategory), largest first."""
    per_id = sales_by_keys(fact, ["product_id"])
    return (per_id.join(product.select("product_id", F.col("product_category").alias("category"),
                                       F.col("product_subcategory").alias("subcategory")),
                        "product_id")
            .groupBy("category", "subcategory")
            .agg(_total().alias("total_sales"), F.sum("_rows").cast("bigint").alias("sale_rows"))
            .orderBy(*_largest_first("total_sales", "category", "subcategory")))


def sales_by_quarter(fact: DataFrame, time: DataFrame) -> DataFrame:
    """Totals, pairing counts and units per (year, quarter)."""
    return (_by_day(fact, time, "year", "quarter").groupBy("year", "quarter")
            .agg(_total().alias("total_sales"), F.sum("_rows").cast("bigint").alias("sale_rows"),
                 F.sum("_quantity").cast("bigint").alias("quantity"))
            .orderBy("year", "quarter"))


def sales_by_weekday(fact: DataFrame, time: DataFrame) -> DataFrame:
    """Totals, pairing counts and share of all sales per day of the week."""
    grouped = (_by_day(fact, time, "day_of_week", "day_name", "is_weekend")
               .groupBy("day_of_week", "day_name", "is_weekend")
               .agg(_total().alias("total_sales"), F.sum("_rows").cast("bigint").alias("sale_rows")))
    # At most seven rows (more only if stored names disagree), so one window partition is fine.
    grand = F.sum("total_sales").over(Window.partitionBy(F.lit(0)))
    share = F.when(grand != 0, F.col("total_sales").cast("double") / grand.cast("double"))
    return grouped.withColumn("share", share).orderBy("day_of_week", "day_name", "is_weekend")


def sales_by_product_id(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Totals per product id of the fact itself, with how often the id is stored."""
    per_id = sales_by_keys(fact.where(F.col("product_id").isNotNull()), ["product_id"])
    stored = product.groupBy("product_id").agg(F.count(F.lit(1)).alias("stored_rows"))
    return (per_id.join(stored, "product_id", "left")
            .select("product_id", F.col("_amount").cast(TOTAL_TYPE).alias("total_sales"),
                    F.col("_rows").alias("sale_rows"),
                    F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"))
            .orderBy(*_largest_first("total_sales", "product_id")))


def year_over_year_product_sales(fact: DataFrame, product: DataFrame, time: DataFrame) -> DataFrame:
    """Each product name's yearly total beside the year before and the growth rate."""
    per_year = sales_by_period(fact, time, "product_id", "year")
    yearly = (per_year.join(product.select("product_id", "product_name"), "product_id")
              .groupBy("product_name", "year").agg(_total().alias("total_sales")))
    prior = yearly.select(F.col("product_name").alias("p_name"), (F.col("year") + 1).alias("p_year"),
                          F.col("total_sales").alias("prior_sales"))
    joined = yearly.join(prior, F.col("product_name").eqNullSafe(F.col("p_name"))
                         & (F.col("year") == F.col("p_year")), "left")
    growth = F.when(F.col("prior_sales") != 0,
                    (F.col("total_sales") - F.col("prior_sales")).cast("double")
                    / F.col("prior_sales").cast("double"))
    return joined.select("product_name", "year", "total_sales", "prior_sales", growth.alias("growth"))


def customer_lifetime_totals(fact: DataFrame) -> DataFrame:
    """Per customer id of the fact: rows, distinct sales, total, units, first and last day key."""
    return (fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("sale_rows"), F.countDistinct("sale_id").alias("sales"),
                 F.sum(AMOUNT).cast(TOTAL_TYPE).alias("total_sales"),
                 F.sum("quantity_sold").cast("bigint").alias("quantity"),
                 F.min("time_id").alias("first_time_id"), F.max("time_id").alias("last_time_id")))


def top_customers_per_year(fact: DataFrame, customer: DataFrame, time: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customer names with the largest totals in each year."""
    per_year = sales_by_period(fact, time, "customer_id", "year")
    totals = (per_year.join(customer.select("customer_id", "customer_name"), "customer_id")
              .groupBy("year", "customer_name").agg(_total().alias("total_sales"))
              .where(F.col("total_sales").isNotNull()))
    ranked = top_k_per_group(totals, ["year"], _largest_first("total_sales", "customer_name"), k)
    return ranked.select("year", "rank", "customer_name", "total_sales")


def product_store_totals(fact: DataFrame, product: DataFrame, store: DataFrame) -> DataFrame:
    per_pair = sales_by_keys(fact, ["product_id", "store_id"])
    return (per_pair.join(product.select("product_id", "product_name"), "product_id")
            .join(store.select("store_id", "store_name"), "store_id")
            .groupBy("product_name", "store_name").agg(_total().alias("total_sales")))


def top_products_per_store(fact: DataFrame, product: DataFrame, store: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling product names in each store name."""
    totals = product_store_totals(fact, product, store).where(F.col("total_sales").isNotNull())
    ranked = top_k_per_group(totals, ["store_name"], _largest_first("total_sales", "product_name"), k)
    return ranked.select("store_name", "rank", "product_name", "total_sales")


def running_monthly_sales(fact: DataFrame, time: DataFrame) -> DataFrame:
    """Monthly totals with the running total since the start of each year."""
    monthly = (_by_day(fact, time, "year", "month").groupBy("year", "month")
               .agg(_total().alias("month_sales")))
    # One window partition per year: at most twelve rows each.
    ytd = F.sum("month_sales").over(Window.partitionBy("year").orderBy("month")
                                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("ytd_sales", ytd.cast(TOTAL_TYPE)).orderBy("year", "month")


def product_store_share(fact: DataFrame, product: DataFrame, store: DataFrame) -> DataFrame:
    """Each product name's sales split over store names, with the share of each."""
    totals = product_store_totals(fact, product, store)
    per_product = (totals.groupBy("product_name").agg(_total("total_sales").alias("product_sales"))
                   .withColumnRenamed("product_name", "p_name"))
    joined = totals.join(per_product, totals["product_name"].eqNullSafe(per_product["p_name"]))
    share = F.when(F.col("product_sales") != 0,
                   F.col("total_sales").cast("double") / F.col("product_sales").cast("double"))
    return joined.select("product_name", "store_name", "total_sales", "product_sales", share.alias("share"))


# Entry points over a warehouse folder.

def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    wh = Warehouse(spark, root)
    return [wh.read(n) for n in names]


def run_all_fact_sales(spark, root):
    return all_fact_sales(*_tables(spark, root, "fact_sales"))


def run_sales_by_product(spark, root):
    return sales_by_product(*_tables(spark, root, "fact_sales", "dim_product"))


def run_sales_by_customer(spark, root):
    return sales_by_customer(*_tables(spark, root, "fact_sales", "dim_customer"))


def run_sales_by_year(spark, root):
    return sales_by_year(*_tables(spark, root, "fact_sales", "dim_time"))


def run_sales_by_month(spark, root, year: int = 2021):
    return sales_by_month(*_tables(spark, root, "fact_sales", "dim_time"), year=year)


def run_sales_by_product_store(spark, root):
    return sales_by_product_store(*_tables(spark, root, "fact_sales", "dim_product", "dim_store"))


def run_top_products(spark, root, n: int | None = DEFAULT_TOP_N):
    return top_products(*_tables(spark, root, "fact_sales", "dim_product"), n=n)


def run_sales_by_category(spark, root):
    return sales_by_category(*_tables(spark, root, "fact_sales", "dim_product"))


def run_sales_by_store(spark, root):
    return sales_by_store(*_tables(spark, root, "fact_sales", "dim_store"))


def run_sales_by_category_month(spark, root):
    return sales_by_category_month(*_tables(spark, root, "fact_sales", "dim_product", "dim_time"))


def run_sales_by_subcategory(spark, root):
    return sales_by_subcategory(*_tables(spark, root, "fact_sales", "dim_product"))


def run_sales_by_quarter(spark, root):
    return sales_by_quarter(*_tables(spark, root, "fact_sales", "dim_time"))


def run_sales_by_weekday(spark, root):
    return sales_by_weekday(*_tables(spark, root, "fact_sales", "dim_time"))


def run_sales_by_product_id(spark, root):
    return sales_by_product_id(*_tables(spark, root, "fact_sales", "dim_product"))


def run_year_over_year_product_sales(spark, root):
    return year_over_year_product_sales(*_tables(spark, root, "fact_sales", "dim_product", "dim_time"))


def run_customer_lifetime_totals(spark, root):
    return customer_lifetime_totals(*_tables(spark, root, "fact_sales"))


def run_top_customers_per_year(spark, root, k: int = 5):
    return top_customers_per_year(*_tables(spark, root, "fact_sales", "dim_customer", "dim_time"), k=k)


def run_top_products_per_store(spark, root, k: int = 3):
    return top_products_per_store(*_tables(spark, root, "fact_sales", "dim_product", "dim_store"), k=k)


def run_running_monthly_sales(spark, root):
    return running_monthly_sales(*_tables(spark, root, "fact_sales", "dim_time"))


def run_product_store_share(spark, root):
    return product_store_share(*_tables(spark, root, "fact_sales", "dim_product", "dim_store"))
