"""Reading order CSV folders: names, quoting, column order, ignored files (made-up files)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.plans import loads, reports
from starmart.sources.csv_files import MissingColumns, read_order_files
from starmart.warehouse import Warehouse

HEADER = "Order ID,Order Date,Customer ID,Customer Name,Product ID,Product Name,Category,Sub-Category,Quantity,Sales\n"
A = HEADER + (
    'O-1,1/4/2020,C-1,Ada Park,P-1,"Frame, 8"" oak",Furniture,Decor,2,100.50\n'
    "O-1,1/4/2020,C-1,Ada Park,P-2,Stapler,Office,Tools,1,20.25\n"
    "O-2,1/5/2020,C-2,Ben Ruiz,P-2,Stapler XL,Office,Tools,3,60.75\n"
    "O-3,2/29/2020,C-3,Ada Park,P-3,Stapler,Office,Tools,1,10.1234\n")
B = ("Sales,Quantity,Order ID,Order Date,Customer ID,Customer Name,Product ID,Product Name,Category,Sub-Category,Region\n"
     "300.00,1,O-4,12/31/2021,C-2,Benjamin Ruiz,P-4,Monitor,Technology,Screens,West\n"
     "NA,2,O-5,4/5/2021,C-4,Cy Okafor,P-5,Cable,Technology,Wires,East\n"
     "999.00,9,O-2,1/5/2020,C-2,Ben Ruiz,P-2,Stapler,Office,Tools,East\n")


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "a.csv").write_text(A)
    (tmp_path / "b.csv").write_text(B)
    (tmp_path / "C.CSV").write_text(A)
    (tmp_path / "notes.txt").write_text("not an order file\n")
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "d.csv").write_text(A)
    return tmp_path


def test_reads_only_top_level_lower_case_csv(spark, folder):
    rows = read_order_files(spark, str(folder)).orderBy("source_file", "source_line").collect()
    assert [(r.source_file, r.source_line) for r in rows] == [
        ("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("a.csv", 5), ("b.csv", 2), ("b.csv", 3), ("b.csv", 4)]
    assert rows[0].product_name == 'Frame, 8" oak'
    assert (rows[4].order_id, rows[4].sales, rows[4].region) == ("O-4", "300.00", "West")
    assert rows[5].sales == "NA" and rows[0].region is None


def test_quoted_line_break_and_extra_columns(spark, tmp_path):
    (tmp_path / "x.csv").write_text(
        "Extra,Order ID,Order Date,Customer ID,Customer Name,Product ID,Product Name,Category,Sub-Category,Quantity,Sales\n"
        'e,O-1,1/4/2020,C-1,"Park,\nAda",P-1,Lamp,Home,Light,1,5\n'
        "e,O-2,1/4/2020,C-1,Ada,P-1,Lamp,Home,Light,1,6\n")
    rows = read_order_files(spark, str(tmp_path)).orderBy("source_line").collect()
    assert [r.customer_name for r in rows] == ["Park,\nAda", "Ada"]
    assert [r.sales for r in rows] == ["5", "6"]


def test_folder_load_matches_golden_totals(spark, folder, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    status = {r.table_name: r.rows_loaded for r in loads.load_order_folder(spark, str(folder), wh, store_id=2).collect()}
    assert status == {"dim_customer": 4, "dim_product": 5, "dim_store": 10, "dim_time": 5, "fact_sales": 5}
    assert wh.read("fact_sales").agg(F.sum("total_sale_amount")).first()[0] == Decimal("471.3734")
    got = [(r.category, float(r.totalSales)) for r in
           reports.sales_by_category(wh.read("fact_sales"), wh.read("dim_product")).collect()]
    assert got == [("Technology", 300.0), ("Furniture", 100.5), ("Office", 70.8734)]


def test_missing_required_column_fails_before_writing(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(A.replace("Sales", "Revenue"))
    target = tmp_path / "wh"
    with pytest.raises(MissingColumns):
        loads.load_order_folder(spark, str(tmp_path / "in"), Warehouse(spark, str(target)))
    assert not target.exists()


def test_reads_a_column_in_position_40(spark, tmp_path):
    names = ["Order ID", *[f"Extra {i}" for i in range(38)], "Sales"]
    (tmp_path / "wide.csv").write_text(",".join(names) + "\n" + ",".join(["O-1", *["x"] * 38, "12.5"]) + "\n")
    assert [(r.order_id, r.sales) for r in read_order_files(spark, str(tmp_path)).collect()] == [("O-1", "12.5")]
