"""Sales by name, where spellings that differ only in case or accents count as one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.plans.reports import TOTAL_TYPE, sales_by_keys
from starmart.warehouse import Warehouse

COLLATION = "UNICODE_CI_AI"


def sales_by_similar_name(fact: DataFrame, product: DataFrame, customer: DataFrame, store: DataFrame,
                          collation: str = COLLATION) -> DataFrame:
    """``kind, name, spellings, total_sales`` for products, customers, stores and categories.

    Names are compared by ``collation``: ``Café``, ``cafe`` and ``CAFE`` are one, while
    spaces and punctuation count as characters.  ``name`` is the smallest spelling of a
    group by code point and ``spellings`` the number of different ones; null is a name of
    its own, without any.  Each kind's totals add up to those of the report by exact name.

    Sales are summed by exact name first.  Comparing by a collation takes a sort, which then
    has one row per spelling to look at.
    """
    kinds = (("product", product, "product_id", "product_name"), ("customer", customer, "customer_id", "customer_name"),
             ("store", store, "store_id", "store_name"), ("category", product, "product_id", "product_category"))
    exact = [sales_by_keys(fact, [key]).join(dimension.select(key, F.col(name).alias("name")), key)
             .groupBy("name").agg(F.sum("_amount").alias("amount")).select(F.lit(kind).alias("kind"), "name", "amount")
             for kind, dimension, key, name in kinds]
    return (reduce(DataFrame.unionByName, exact).groupBy("kind", F.collate("name", collation).alias("_same"))
            .agg(F.min("name").alias("name"), F.count("name").alias("spellings"),
                 F.sum("amount").cast(TOTAL_TYPE).alias("total_sales"))
            .select("kind", "name", "spellings", "total_sales")
            .orderBy("kind", F.desc_nulls_last("total_sales"), F.asc_nulls_last("name")))


def run_sales_by_similar_name(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return sales_by_similar_name(wh.read("fact_sales"), wh.read("dim_product"), wh.read("dim_customer"), wh.read("dim_store"))
