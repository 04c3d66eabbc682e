"""Products that customers may like, learned from what all customers have bought.

Customers and products get a short vector each, so that the product of two vectors is large
where a purchase is likely (matrix factorisation of implicit feedback).  Every customer's
vector is then compared with the products of one block after another, and only the best of
each block are kept, so no table of all customers and products ever exists.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starmart.operators.numbering import global_row_index
from starmart.session import checkpoint_root, stage
from starmart.warehouse import Warehouse

PRODUCTS_PER_BLOCK = 100_000
SCORES_AT_ONCE = 2_000_000
_BEST = "customer int, product int, score double"


def best_products(customers: pa.RecordBatch, numbers: np.ndarray, products: np.ndarray, best: int) -> Iterator[pa.RecordBatch]:
    """The ``best`` of ``products`` for each row of ``(customer, features, bought)``; ``numbers`` are the products' own.

    The more products there are, the fewer customers are compared with them at once.
    """
    at_once, n = max(1, SCORES_AT_ONCE // len(numbers)), min(best, len(numbers))
    for at in range(0, len(customers), at_once):
        part = customers.slice(at, at_once)
        scores = np.array(part.column(1).to_pylist(), dtype=np.float32) @ products.T
        for row, bought in zip(scores, part.column(2)):
            bought = bought.values.to_numpy()
            places = np.minimum(np.searchsorted(numbers, bought), len(numbers) - 1)
            row[places[numbers[places] == bought]] = -np.inf
        chosen = np.argpartition(-scores, n - 1, axis=1)[:, :n]
        found = np.take_along_axis(scores, chosen, axis=1)
        open_ = np.isfinite(found)
        yield pa.RecordBatch.from_pydict({
            "customer": np.repeat(part.column(0).to_numpy(), n)[open_.ravel()], "product": numbers[chosen[open_]],
            "score": found[open_].astype(np.float64)})


def _best_of_block(likely: DataFrame, vectors: DataFrame, low: int, high: int, best: int) -> DataFrame:
    """The best products numbered ``low`` to ``high - 1`` for each row of ``(customer, features, bought)``."""
    rows = vectors.where(F.col("id").between(low, high - 1)).orderBy("id").toArrow()
    ids = rows["id"].to_numpy()
    shared = likely.sparkSession.sparkContext.broadcast((ids, np.array(rows["features"].to_pylist(), dtype=np.float32)))

    def score(batches):
        for batch in batches:
            yield from best_products(batch, *shared.value, best)

    return likely.mapInArrow(score, _BEST)


def product_recommendations(fact: DataFrame, best: int = 10, size: int = 16, rounds: int = 8, seed: int = 42) -> DataFrame:
    """``customer_id, rank, product_id, score``: up to ``best`` products that each customer hasn't bought yet.

    A product counts once per sale, with less and less weight.  Customers who have bought
    every product that was ever sold get no row; sales without customer or product are left out.
    """
    spark = fact.sparkSession
    checkpoint_root(spark)
    bought = stage(fact.where("customer_id is not null and product_id is not null").groupBy("customer_id", "product_id")
                   .agg(F.log1p(F.count(F.lit(1))).alias("weight")), "purchases")
    if bought.isEmpty():
        return spark.createDataFrame([], "customer_id string, rank int, product_id string, score double")
    customers, products = (stage(global_row_index(bought.select(key).distinct(), [key], "number").select(
        key, F.col("number").cast("int").alias(name)), f"{name}-numbers") for key, name in
        (("customer_id", "customer"), ("product_id", "product")))
    numbered = stage(bought.join(customers, "customer_id").join(products, "product_id").select("customer", "product", "weight"),
                     "numbered-purchases")
    model = ALS(rank=size, maxIter=rounds, implicitPrefs=True, alpha=10.0, regParam=0.05, seed=seed,
                userCol="customer", itemCol="product", ratingCol="weight").fit(numbered)
    had = numbered.groupBy("customer").agg(F.collect_list("product").alias("bought"))
    likely = stage(model.userFactors.withColumnRenamed("id", "customer").join(had, "customer")
                   .select("customer", "features", "bought"), "customer-vectors")
    vectors, total = stage(model.itemFactors, "product-vectors"), products.count()
    found = reduce(DataFrame.unionByName, [stage(_best_of_block(likely, vectors, low, low + PRODUCTS_PER_BLOCK, best), "likely-products")
                                           for low in range(0, total, PRODUCTS_PER_BLOCK)])
    order = Window.partitionBy("customer").orderBy(F.desc("score"), "product")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .join(customers, "customer").join(products, "product").select("customer_id", "rank", "product_id", "score"))


def run_product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return product_recommendations(Warehouse(spark, root).read("fact_sales"))
