"""Loads, repairs and sinks: restart safety, idempotence, layouts and round trips."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans import builders, landing, loads
from starmart.sources.landed import scan_landed_lines
from starmart.warehouse import Warehouse



def facts(df):
    return Counter((r.sale_id, r.product_id, r.customer_id, r.time_id, r.quantity_sold, r.total_sale_amount)
                   for r in df.collect())


def expected_incremental(spark, base: Warehouse):
    valid = landing.valid_lines(scan_landed_lines(base.read("order_lines")))
    firsts = builders.first_lines_per_order(valid, ["loaded_at", "source_file", "source_line"])
    new = builders.fact_columns(firsts, 1).join(base.read("fact_sales").select("sale_id"), "sale_id", "left_anti")
    return facts(new)


def test_incremental_load_survives_restarts(spark, data_dir, tmp_path):
    base = Warehouse(spark, f"{data_dir}/odd")
    wh = Warehouse(spark, str(tmp_path), read_through=[base.root])
    lines = base.read("order_lines")
    loads.incremental_load(spark, lines, wh, "run-a", max_files=2)
    # A run that stops after appending its sales but before its ledger rows is redone.
    ledger_before = wh.read(loads.LEDGER_TABLE).count()
    loads.incremental_load(spark, lines, wh, "run-b", max_files=3)
    redo = Warehouse(spark, str(tmp_path), read_through=[base.root])
    ledger_files = wh.read(loads.LEDGER_TABLE)
    total_files = scan_landed_lines(lines).select("source_file").distinct().count()
    assert ledger_before == min(2, total_files)
    assert ledger_files.count() == min(ledger_before + 3, total_files)
    runs = loads.load_all_pending(spark, lines, redo, max_files=4)
    assert runs >= 1
    assert loads.load_all_pending(spark, lines, redo, max_files=4) == 0
    appended = Warehouse(spark, str(tmp_path)).read("fact_sales")
    assert facts(appended) == expected_incremental(spark, base)
    stores = {r.store_id for r in appended.collect()}
    assert stores <= set(range(1, 11))


def test_runs_do_not_grow_with_landed_files(spark, tmp_path, monkeypatch):
    names, t = schemas.column_names(schemas.LANDED_LINES), dt.datetime(2021, 2, 1)
    rows = [{**dict.fromkeys(names, "x"), "order_id": f"O-{n}", "order_date": "2021-01-30", "quantity": "1", "sales": "2",
             "source_file": f"{n}.csv", "source_line": 2, "loaded_at": t + dt.timedelta(hours=n)} for n in range(100)]
    spark.createDataFrame([tuple(r[c] for c in names) for r in rows], schemas.struct_type(schemas.LANDED_LINES)).write.parquet(
        f"{tmp_path}/order_lines.parquet")
    runs, load = [], loads.incremental_load
    monkeypatch.setattr(loads, "incremental_load", lambda *a, **k: runs.append(k["run_id"]) or load(*a, **k))
    assert loads.run_incremental_csv_load(spark, str(tmp_path)).count() == 100 and len(runs) == 2


def test_redo_after_a_crash_appends_nothing_twice(spark, data_dir, tmp_path, monkeypatch):
    base = Warehouse(spark, f"{data_dir}/sf0.001")
    lines = base.read("order_lines")
    wh = Warehouse(spark, str(tmp_path), read_through=[base.root])

    def crash(*_):
        raise RuntimeError("stopped by the test")

    # The run dies after its last write, before anything is published.
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "publish", crash)
        with pytest.raises(RuntimeError, match="by the test"):
            loads.incremental_load(spark, lines, wh, "r0")
    own = Warehouse(spark, str(tmp_path))
    tables = ["fact_sales", "dim_customer", "dim_product", loads.QUARANTINE_TABLE]
    assert all(own.read_or_empty(t).isEmpty() for t in [*tables, loads.LEDGER_TABLE])
    assert loads.incremental_load(spark, lines, wh, "r1").count() == sum(expected_incremental(spark, base).values())
    counts = {t: own.read(t).count() for t in tables}
    assert counts[loads.QUARANTINE_TABLE] == landing.rejected_lines(scan_landed_lines(lines)).count()
    # Even when the ledger is lost, everything else is known.
    wh.replace(loads.LEDGER_TABLE, wh.read(loads.LEDGER_TABLE).limit(0))
    assert loads.incremental_load(spark, lines, wh, "r2").count() == 0
    assert {t: own.read(t).count() for t in tables} == counts


def test_tables_grow_in_order(spark, data_dir, tmp_path, monkeypatch):
    seen, publish = [], Warehouse.publish
    monkeypatch.setattr(Warehouse, "publish", lambda self, load, tables: (seen.extend(tables), publish(self, load, tables)))
    write = Warehouse.write_part

    def write_all_but_days(self, load, table, df):
        if table == "dim_time":
            raise OSError("no space, says the test")
        write(self, load, table, df)

    monkeypatch.setattr(Warehouse, "write_part", write_all_but_days)
    wh = Warehouse(spark, str(tmp_path))
    status = {r.table_name: r.status for r in
              loads.csv_to_warehouse(spark, Warehouse(spark, f"{data_dir}/sf0.001").read("order_lines"), wh).collect()}
    assert seen == ["dim_customer", "dim_product", "dim_store", "fact_sales"]
    assert status == {t: "loaded" for t in seen} | {"dim_time": "failed"}
    assert wh.read("fact_sales").count() > 0 and wh.read_or_empty("dim_time").isEmpty()


@pytest.mark.parametrize("through_log", [True, False])
def test_rows_that_land_during_a_repair_stay(spark, data_dir, tmp_path, through_log):
    stores = Warehouse(spark, f"{data_dir}/sf0.001").read("dim_store").limit(4)
    wh = Warehouse(spark, str(tmp_path))
    wh.append("dim_store", stores.limit(2))
    wh.write_part("a", "dim_store", stores.limit(2))
    wh.publish("a", ["dim_store"])
    calls = []

    def repair(stored):
        if not calls:
            # Another job adds a store that nobody has seen yet.
            late = stores.limit(1).withColumn("store_id", F.lit(7777))
            if through_log:
                wh.write_part("b", "dim_store", late)
                wh.publish("b", ["dim_store"])
            else:
                wh.append("dim_store", late)
        calls.append(1)
        return stored.distinct()

    assert loads.repair_table(wh, "dim_store", repair).count() == 3
    assert wh.read("dim_store").where("store_id = 7777").count() == 1
    wh.replace("dim_store", lambda stored: stored)
    assert wh.read("dim_store").count() == 3


def test_upserts_are_idempotent(spark, data_dir, tmp_path):
    base = Warehouse(spark, f"{data_dir}/odd")
    wh = Warehouse(spark, str(tmp_path), read_through=[base.root])
    lines = base.read("order_lines")
    first = loads.upsert_dimension(spark, lines, wh, "customer").count()
    assert loads.upsert_dimension(spark, lines, wh, "customer").count() == 0
    added = Warehouse(spark, str(tmp_path)).read("dim_customer")
    assert added.count() == first
    assert added.join(base.read("dim_customer"), "customer_id", "left_semi").count() == 0
    assert added.where("customer_address is null or customer_email is null or customer_phone is null").count() == 0


def test_repairs_replace_and_are_idempotent(spark, data_dir, tmp_path):
    src = Warehouse(spark, f"{data_dir}/odd")
    wh = Warehouse(spark, str(tmp_path))
    wh.append("fact_sales", src.read("fact_sales"))
    once = Counter(tuple(r) for r in loads.repair_table(wh, "fact_sales", loads.remove_duplicate_fact_rows).collect())
    twice = Counter(tuple(r) for r in loads.repair_table(wh, "fact_sales", loads.remove_duplicate_fact_rows).collect())
    assert once == twice == Counter(set(tuple(r) for r in src.read("fact_sales").collect()))
    wh.append("dim_time", src.read("dim_time"))
    days = loads.repair_table(wh, "dim_time", loads.dedupe_dim_time)
    assert days.count() == days.select("time_id").distinct().count() == src.read("dim_time").select("time_id").distinct().count()


def test_year_folders_prune_and_round_trip(spark, data_dir, tmp_path):
    fact = Warehouse(spark, f"{data_dir}/odd").read("fact_sales")
    out = str(tmp_path / "by_year")
    counts = {r.sale_year: r.rows for r in loads.write_fact_sales_by_year(fact, out).collect()}
    assert sum(counts.values()) == fact.count() and None in counts
    stored = spark.read.parquet(out)
    assert Counter(tuple(r) for r in stored.drop("sale_year").collect()) == Counter(tuple(r) for r in fact.collect())
    plan = stored.where(F.col("sale_year") == 2021)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_year" in plan
    assert sorted(os.listdir(out))[:1] and "sale_year" not in spark.read.parquet(f"{out}/sale_year=2021").columns


def test_json_export_keeps_null_fields(spark, data_dir, tmp_path):
    wh = Warehouse(spark, f"{data_dir}/odd")
    out = str(tmp_path / "json")
    written = {r.report: r.rows_written for r in loads.export_reports_json(wh, out).collect()}
    assert written["all_fact_sales"] == wh.read("fact_sales").count()
    records = [json.loads(line) for f in os.listdir(f"{out}/all_fact_sales") if f.endswith(".json")
               for line in open(f"{out}/all_fact_sales/{f}")]
    assert len(records) == written["all_fact_sales"]
    assert all(len(r) == 7 for r in records) and any(r["time_id"] is None for r in records)


def test_seed_warehouse_keys_resolve(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    written = {r.table_name: r.rows_written for r in
               loads.seed_warehouse(spark, wh, as_of="2022-12-31", seed=11).collect()}
    assert written == {"dim_customer": 100, "dim_product": 50, "dim_store": 10, "dim_time": 1096,
                       "fact_sales": 500, "fact_inventory": 100}
    fact = wh.read("fact_sales")
    for dim, key in (("dim_customer", "customer_id"), ("dim_product", "product_id"),
                     ("dim_store", "store_id"), ("dim_time", "time_id")):
        assert fact.join(wh.read(dim), key, "left_anti").count() == 0
    with pytest.raises(ValueError):
        loads.seed_warehouse(spark, Warehouse(spark, str(tmp_path / "other")), stores=101)
    assert not (tmp_path / "other").exists()


def test_extend_inventory(spark, data_dir, tmp_path):
    base = Warehouse(spark, f"{data_dir}/sf0.001")
    wh = Warehouse(spark, str(tmp_path), read_through=[base.root])
    top_store = base.read("dim_store").agg(F.max("store_id")).first()[0]
    top_reading = base.read("fact_inventory").agg(F.max("inventory_id")).first()[0]
    added = loads.extend_inventory(spark, wh, 10, 100, as_of="2022-12-31", seed=4).collect()
    new_stores = Warehouse(spark, str(tmp_path)).read("dim_store").collect()
    assert len(new_stores) == 10 and all(r.store_id > top_store for r in new_stores)
    assert len({r.inventory_id for r in added}) == 100 and all(r.inventory_id > top_reading for r in added)
    assert all(1 <= r.stock_level <= 500 for r in added)
    known = {r.store_id for r in base.read("dim_store").collect()} | {r.store_id for r in new_stores}
    assert all(r.store_id in known for r in added)


def test_inventory_grows_by_any_number_of_readings(spark, data_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), read_through=[f"{data_dir}/sf0.001"])
    stock = loads.extend_inventory(spark, wh, new_stores=1, readings=10_500)
    assert stock.select("inventory_id").distinct().count() == 10_500


def test_year_folders_of_an_empty_fact(spark, tmp_path):
    fact = Warehouse(spark, str(tmp_path / "none")).read_or_empty("fact_sales")
    assert loads.write_fact_sales_by_year(fact, str(tmp_path / "years")).collect() == []


def test_repaired_dimensions_match_every_sale_once(spark, data_dir, tmp_path):
    stored, wh = Warehouse(spark, f"{data_dir}/odd"), Warehouse(spark, str(tmp_path))
    for table in ("dim_customer", "dim_product", "dim_store", "dim_time"):
        wh.append(table, stored.read(table))
    sales, stock = stored.read("fact_sales"), stored.read("fact_inventory")
    first = loads.repair_dimensions(wh, sales, stock).collect()
    assert all(r.rows_after == r.rows_before - r.rows_removed + r.rows_added for r in first)
    for row in first:
        keys = [r[0] for r in wh.read(row.table_name).collect()]
        assert len(keys) == len(set(keys)) == row.rows_after
    product = wh.read("dim_product").select("product_id")
    filled = sales.where("product_id IS NOT NULL")
    assert filled.join(product, "product_id").count() == filled.count()
    assert all(r.rows_removed == r.rows_added == 0 for r in loads.repair_dimensions(wh, sales, stock).collect())


def test_a_half_written_version_is_not_read(spark, data_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    stores = Warehouse(spark, f"{data_dir}/sf0.001").read("dim_store")
    wh.append("dim_store", stores)
    (tmp_path / "dim_store.v1.parquet").mkdir()
    assert wh.read("dim_store").count() == stores.count()
    wh.replace("dim_store", wh.read("dim_store").limit(1))
    assert wh.read("dim_store").count() == 1


def test_a_mistyped_path_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path / "typo")).read("fact_sales")
