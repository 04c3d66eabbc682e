"""Generated tables: counts, ranges, unique keys, resolving keys, reproducibility."""

import datetime as dt

import pytest

from starmart.plans import generators as g
from starmart.warehouse import Warehouse


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_customers(spark):
    df = g.generate_customers(spark, 100, 1, 10_000, seed=7)
    got = df.collect()
    assert len(got) == 100 and len({r.customer_id for r in got}) == 100
    for r in got:
        assert 1 <= int(r.customer_id) <= 10_000 and str(int(r.customer_id)) == r.customer_id
        assert all(v for v in r)
        local, _, domain = r.customer_email.partition("@")
        assert local and domain and r.customer_email.count("@") == 1


def test_products_and_stores(spark):
    products = g.generate_products(spark, 50, seed=1).collect()
    assert len({r.product_id for r in products}) == 50
    assert all(10 <= float(r.product_price) <= 500 and r.product_price == round(r.product_price, 2) for r in products)
    stores = g.generate_stores(spark, 10, 1, 1000, seed=1).collect()
    assert len({r.store_id for r in stores}) == 10 and all(1 <= r.store_id <= 1000 for r in stores)


def test_ranges_are_checked(spark):
    with pytest.raises(ValueError):
        g.generate_stores(spark, 11, 1, 10)
    assert g.generate_stores(spark, 10, 1, 10).count() == 10
    assert g.generate_customers(spark, 0).count() == 0


def test_calendar(spark):
    cal = g.generate_calendar(spark).collect()
    assert len(cal) == 1096 and sum(r.is_weekend for r in cal) == 313
    assert g.generate_calendar(spark, "2021-01-02", "2021-01-01").count() == 0
    first = [r for r in cal if r.time_id == 20200101][0]
    assert (first.day_of_week, first.day_name, first.quarter) == (3, "Wednesday", 1)


def test_sample_days(spark):
    days = [r.cal_date for r in g.sample_calendar_days(spark, "2020-01-01", "2020-01-31", 31, seed=3).collect()]
    assert sorted(days) == [dt.date(2020, 1, d) for d in range(1, 32)]
    few = g.sample_calendar_days(spark, "2020-01-01", "2020-12-31", 10, seed=3).collect()
    assert len({r.cal_date for r in few}) == 10
    with pytest.raises(ValueError):
        g.sample_calendar_days(spark, "2020-01-01", "2020-01-31", 32)


def test_sales_keys_resolve_and_are_reproducible(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/odd")
    dims = [wh.read(t) for t in ("dim_customer", "dim_product", "dim_store", "dim_time")]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = g.generate_sales(spark, *dims, n=300, seed=5)
    first = rows(a)
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    assert rows(g.generate_sales(spark, *dims, n=300, seed=5)) == first
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert len({r[0] for r in first}) == 300
    for col, dim, key in (("product_id", dims[1], "product_id"), ("store_id", dims[2], "store_id"),
                          ("customer_id", dims[0], "customer_id"), ("time_id", dims[3], "time_id")):
        assert a.join(dim.select(key).distinct(), a[col] == dim[key], "left_anti").count() == 0
    assert all(1 <= r[5] <= 10 and 10 <= float(r[6]) <= 500 for r in first)


def test_empty_dimension_is_an_error(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    empty = wh.read("dim_store").where("false")
    with pytest.raises(ValueError):
        g.generate_inventory(spark, wh.read("dim_product"), empty, n=5, as_of="2022-06-30")


def test_inventory(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    inv = g.generate_inventory(spark, wh.read("dim_product"), wh.read("dim_store"), n=100,
                               as_of="2022-06-30", seed=2).collect()
    assert len({r.inventory_id for r in inv}) == 100
    assert all(0 <= r.stock_level <= 500 and dt.date(2022, 1, 1) <= r.last_updated <= dt.date(2022, 6, 30) for r in inv)
