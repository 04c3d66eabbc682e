"""Jobs on made-up data where one key holds a third of all rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.broadcast import broadcast_if_small
from starmart.operators.first import first_by
from starmart.plans import reports

from helpers import duck_over, multiset

N = 30_000


def skewed_fact(spark):
    hot = F.col("id") % 3 == 0
    return spark.range(N).select(
        F.concat(F.lit("S"), F.col("id").cast("string")).alias("sale_id"),
        F.when(hot, F.lit("HOT")).otherwise(F.concat(F.lit("P"), (F.col("id") % 97).cast("string"))).alias("product_id"),
        (F.col("id") % 7).alias("store_id"),
        F.when(hot, F.lit("C-HOT")).otherwise(F.concat(F.lit("C"), (F.col("id") % 501).cast("string"))).alias("customer_id"),
        F.lit(20210105).alias("time_id"),
        (F.col("id") % 5).cast("int").alias("quantity_sold"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise((F.col("id") % 1000 + F.lit(Decimal("0.25")))
                                                            .cast("decimal(18,4)")).alias("total_sale_amount"),
    ).repartition(6)


def products(spark):
    rows = [("HOT", "Hot item"), ("HOT", "Hot item again")] + [(f"P{i}", f"Item {i % 13}") for i in range(97)]
    return spark.createDataFrame([(p, n, "c", "s", Decimal("1.00"), "d") for p, n in rows],
                                 schemas.struct_type(schemas.DIM_PRODUCT))


def test_sales_by_product_with_a_hot_key(spark):
    fact, product = skewed_fact(spark), products(spark)
    got = reports.sales_by_product(fact, product)
    cols, want = duck_over({"fact_sales": fact.toPandas(), "dim_product": product.toPandas()},
                           "SELECT p.product_name, SUM(f.total_sale_amount) AS total_sales FROM fact_sales f "
                           "JOIN dim_product p ON f.product_id = p.product_id GROUP BY p.product_name")
    assert multiset(tuple(r) for r in got.collect()) == multiset(want)
    plan = got._jdf.queryExecution().executedPlan().toString()
    # The fact is summed per product before any join.
    assert plan.index("functions=[partial_sum(total_sale_amount") > plan.index("Join")


def test_first_line_with_a_hot_key(spark):
    fact = skewed_fact(spark).withColumn("source_line", F.col("quantity_sold").cast("bigint") * 1000 - F.length("sale_id"))
    got = {r.customer_id: r.sale_id for r in first_by(fact, ["customer_id"], ["source_line", "sale_id"], ["sale_id"]).collect()}
    pdf = fact.select("customer_id", "source_line", "sale_id").toPandas()
    want = pdf.sort_values(["source_line", "sale_id"]).groupby("customer_id").first()["sale_id"].to_dict()
    assert got == want


def test_broadcast_only_below_the_bound(spark):
    def analyzed(df):
        return df._jdf.queryExecution().analyzed().toString().lower()

    small = spark.range(10)
    assert "broadcast" in analyzed(broadcast_if_small(small, 10))
    assert "broadcast" not in analyzed(broadcast_if_small(small, 9))
