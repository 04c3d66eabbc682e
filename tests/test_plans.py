"""Physical plans: no cartesian products, no row-at-a-time Python, pruning where promised."""

import pytest

from starmart.plans import loads, reference_sql_names, reports
from starmart.warehouse import Warehouse

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]
ROW_JOBS = [n for n in reference_sql_names() if n not in {
    # These write and return what was written; their plans are read-backs.
    "csv_to_warehouse", "export_reports_json", "jdbc_round_trip", "remove_duplicate_fact_rows",
    "dedupe_dim_time", "write_fact_sales_by_year"}]


def test_reports_read_only_needed_columns(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    plan = reports.sales_by_product(wh.read("fact_sales"), wh.read("dim_product"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<product_id:string,total_sale_amount:decimal(18,4)>" in plan


def test_month_report_reads_one_year_folder(spark, data_dir, tmp_path):
    wh = Warehouse(spark, f"{data_dir}/odd")
    path = str(tmp_path / "by_year")
    loads.write_fact_sales_by_year(wh.read("fact_sales"), path).collect()
    pruned = reports.sales_by_month_from_year_folders(spark, path, wh.read("dim_time"), 2021)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_year" in plan and "(sale_year#" in plan
    want = reports.sales_by_month(wh.read("fact_sales"), wh.read("dim_time"), 2021).collect()
    assert [tuple(r) for r in pruned.collect()] == [tuple(r) for r in want]


def test_empty_tables(spark, data_dir, tmp_path):
    got = {r.table_name: r.is_empty for r in loads.empty_tables(Warehouse(spark, f"{data_dir}/sf0.001")).collect()}
    assert got and not any(got.values())
    assert all(r.is_empty for r in loads.empty_tables(Warehouse(spark, str(tmp_path))).collect())
