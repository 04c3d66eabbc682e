"""The hand-made batch loaded end to end, then reported on."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.plans import loads, reports
from starmart.warehouse import Warehouse

from golden import golden_lines


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("golden")))
    status = loads.csv_to_warehouse(spark, golden_lines(spark), wh, store_id=3)
    return wh, {r.table_name: (r.status, r.rows_loaded) for r in status.collect()}


def totals(df):
    return [(r[0], None if r[-1] is None else float(r[-1])) for r in df.collect()]


def test_statuses(warehouse):
    _, status = warehouse
    assert status == {"dim_customer": ("loaded", 4), "dim_product": ("loaded", 5), "dim_store": ("loaded", 10),
                      "dim_time": ("loaded", 5), "fact_sales": ("loaded", 5)}


def test_dimensions(warehouse):
    wh, _ = warehouse
    customers = {r.customer_id: r.customer_name for r in wh.read("dim_customer").collect()}
    assert customers == {"C-1": "Ada Park", "C-2": "Ben Ruiz", "C-3": "Ada Park", "C-4": "Cy Okafor"}
    products = {r.product_id: r.product_name for r in wh.read("dim_product").collect()}
    assert products["P-2"] == "Stapler" and len(products) == 5
    assert sorted(r.store_id for r in wh.read("dim_store").collect()) == list(range(1, 11))
    days = sorted((r.time_id, r.quarter, r.day_of_week, r.day_name, r.is_weekend)
                  for r in wh.read("dim_time").collect())
    assert days == [(20200104, 1, 6, "Saturday", True), (20200105, 1, 7, "Sunday", True),
                    (20200229, 1, 6, "Saturday", True), (20210405, 2, 1, "Monday", False),
                    (20211231, 4, 5, "Friday", False)]


def test_fact_keeps_first_line_per_order(warehouse):
    wh, _ = warehouse
    fact = wh.read("fact_sales")
    assert fact.count() == 5
    assert fact.agg(F.sum("total_sale_amount")).first()[0] == Decimal("471.3734")
    assert {r.store_id for r in fact.collect()} == {3}
    # Every loadable line of the batch is valid, so no quarantine table is written.
    from starmart.sources.files import path_exists

    assert not path_exists(wh.spark, wh.path(loads.QUARANTINE_TABLE))


def test_reports(warehouse):
    wh, _ = warehouse
    fact, product, customer, store, time = (wh.read(t) for t in
                                            ("fact_sales", "dim_product", "dim_customer", "dim_store", "dim_time"))
    r2 = [("Monitor", 300.0), ('Frame, 8" oak', 100.5), ("Stapler", 70.8734), ("Cable", None)]
    assert totals(reports.sales_by_product(fact, product)) == r2
    assert totals(reports.sales_by_customer(fact, customer)) == [
        ("Ben Ruiz", 360.75), ("Ada Park", 110.6234), ("Cy Okafor", None)]
    assert totals(reports.sales_by_year(fact, time)) == [(2020, 171.3734), (2021, 300.0)]
    assert totals(reports.sales_by_month(fact, time, 2020)) == [(1, 161.25), (2, 10.1234)]
    assert totals(reports.sales_by_month(fact, time, 2021)) == [(4, None), (12, 300.0)]
    assert totals(reports.sales_by_month(fact, time, 1999)) == []
    r6 = reports.sales_by_product_store(fact, product, store).collect()
    assert [(r.product_name, None if r.total_sales is None else float(r.total_sales)) for r in r6] == r2
    assert len({r.store_name for r in r6}) == 1
    assert totals(reports.top_products(fact, product, 2)) == r2[:2]
    assert totals(reports.sales_by_category(fact, product)) == [
        ("Technology", 300.0), ("Furniture", 100.5), ("Office", 70.8734)]


def test_top_n_limits(spark, warehouse):
    wh, _ = warehouse
    fact, product = wh.read("fact_sales"), wh.read("dim_product")
    assert reports.top_products(fact, product, None).count() == 4
    assert reports.top_products(fact, product, 0).count() == 4
    with pytest.raises(ValueError):
        reports.top_products(fact, product, -1)


def test_unknown_product_drops_from_product_reports(spark, warehouse):
    wh, _ = warehouse
    extra = spark.createDataFrame([("O-7", "P-404", 3, "C-1", 20200104, 1, Decimal("5.0000"))],
                                  wh.read("fact_sales").schema)
    fact = wh.read("fact_sales").unionByName(extra)
    names = {r.product_name for r in reports.sales_by_product(fact, wh.read("dim_product")).collect()}
    assert "P-404" not in names and len(names) == 4
    customers = dict(totals(reports.sales_by_customer(fact, wh.read("dim_customer"))))
    assert customers["Ada Park"] == pytest.approx(115.6234)


def test_reload_doubles_and_strict_empty_report(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        loads.csv_to_warehouse(spark, golden_lines(spark), wh, store_id=3)
    got = dict(totals(reports.sales_by_product(wh.read("fact_sales"), wh.read("dim_product"))))
    # Facts and dimension rows both repeat, so each pairing counts four times.
    assert got["Monitor"] == pytest.approx(1200.0)
    empty = wh.read("fact_sales").where("false")
    assert reports.sales_by_category(empty, wh.read("dim_product")).count() == 0
    with pytest.raises(reports.EmptyReport):
        reports.sales_by_category(empty, wh.read("dim_product"), require_rows=True)


def test_no_loadable_file_is_an_error_before_any_write(spark, tmp_path):
    from starmart.sources.landed import NoEligibleFiles

    lines = golden_lines(spark).where("source_file = 'notes.txt'")
    with pytest.raises(NoEligibleFiles):
        loads.csv_to_warehouse(spark, lines, Warehouse(spark, str(tmp_path)))
    assert not any(tmp_path.iterdir())
