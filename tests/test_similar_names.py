"""Names that differ in case or accents only (made-up names)."""

import unicodedata
from collections import defaultdict
from decimal import Decimal

from starmart.plans import reports
from starmart.plans.similar_names import run_sales_by_similar_name, sales_by_similar_name
from starmart.warehouse import Warehouse


def test_names_are_compared_without_case_and_accents(spark):
    names = ["Café", "cafe", "CAFE", "Café", "cafe ", "ca fe", "ca-fe", None, "tea"]
    product = spark.createDataFrame([(str(i), n, None) for i, n in enumerate(names)] + [("0", "Café", "x")],
                                    "product_id string, product_name string, product_category string")
    fact = spark.createDataFrame([(str(i), 1, "c", None if i == 8 else Decimal(10 ** i), 1) for i in range(10)],
                                 "product_id string, store_id int, customer_id string, total_sale_amount decimal(18,4), quantity_sold int")
    customer = spark.createDataFrame([("c", "C")], "customer_id string, customer_name string")
    store = spark.createDataFrame([(1, "É"), (1, "e")], "store_id int, store_name string")
    got = {(r.kind, r.name): (r.spellings, r.total_sales) for r in sales_by_similar_name(fact, product, customer, store).collect()}
    everything = sum(10 ** i for i in range(10) if i != 8)
    assert got == {
        ("product", "CAFE"): (4, 1112), ("product", "cafe "): (1, 10 ** 4), ("product", "ca fe"): (1, 10 ** 5),
        ("product", "ca-fe"): (1, 10 ** 6), ("product", None): (0, 10 ** 7), ("product", "tea"): (1, None),
        ("customer", "C"): (1, everything), ("store", "e"): (2, 2 * everything),
        ("category", None): (0, 11_111_111), ("category", "x"): (1, 1)}


def test_totals_add_up_to_the_exact_reports(spark, data_dir):
    root = f"{data_dir}/odd"
    wh = Warehouse(spark, root)
    got = run_sales_by_similar_name(spark, root).collect()
    exact = reports.sales_by_customer(wh.read("fact_sales"), wh.read("dim_customer")).collect()
    totals = defaultdict(int)
    for row in exact:
        plain = None if row.customer_name is None else "".join(
            c for c in unicodedata.normalize("NFD", row.customer_name) if not unicodedata.combining(c)).casefold()
        totals[plain] += row.total_sales or 0
    assert sorted(totals.values()) == sorted(r.total_sales or 0 for r in got if r.kind == "customer")
