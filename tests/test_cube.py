"""The sales cube deals its rows by their number."""

import re

from starmart.operators import dealing
from starmart.plans.cube import sales_cube


def test_distinct_counts_are_dealt_by_rows(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 100)
    fact = spark.range(1000).selectExpr(
        "concat('S-', id % 500) AS sale_id", "concat('P-', id % 3) AS product_id", "id % 2 AS store_id", "20210331 AS time_id",
        "if(id % 4 = 0, NULL, concat('C-', id % 10)) AS customer_id", "cast(1 AS decimal(18,4)) AS total_sale_amount")
    product = spark.sql("SELECT concat('P-', id) AS product_id, if(id = 0, NULL, 'c') AS product_category FROM range(3)")
    store = spark.sql("SELECT id AS store_id, concat('Store ', id) AS store_name FROM range(2)")
    time = spark.sql("SELECT 20210331 AS time_id, 2021 AS year, 3 AS month")
    cube = sales_cube(fact, product, store, time)
    plan = cube._jdf.queryExecution().executedPlan().toString()
    for key in ("sale_id", "customer_id"):
        assert re.search(rf"hashpartitioning\({key}#\d+, 10\)", plan)
    rows = {(r.by_category, r.by_store, r.by_month, r.category, r.store_name): (r.total_sales, r.sales, r.customers)
            for r in cube.collect()}
    assert len(rows) == 2 * (1 + 2 + 2 + 4)
    assert rows[False, False, False, None, None] == (1000, 500, 10)
    # Sale S-n has the rows n and n + 500, of products that differ and of one store.
    assert rows[True, False, False, None, None] == (334, 334, 10) and rows[False, True, True, None, "Store 1"] == (500, 250, 5)
