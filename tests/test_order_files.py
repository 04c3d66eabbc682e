"""Raw order files: records and columns, and loads that keep every line (all files are made up)."""

import csv
import datetime
import io
from collections import Counter

import pytest
from hypothesis import given, settings, strategies as st

from starmart.functions.text import NULL_TOKENS
from starmart.plans import order_loads
from starmart.sources.csv_files import REQUIRED
from starmart.sources.order_files import files_of_folder, order_file_lines
from starmart.warehouse import Warehouse

FILES = "file_path string, content string, landed_at timestamp_ntz"
HEADER = ",".join(REQUIRED)


def at(day):
    return datetime.datetime(2022, 1, day)


def expected(files):
    """The same rows by Python's own reader."""
    out = Counter()
    for path, content, landed in files:
        if not path.endswith(".csv") or "/" in path:
            continue
        records = [r for r in csv.reader(io.StringIO(content.removeprefix("﻿"), newline="")) if r]
        for number, record in enumerate(records[1:], 1):
            cells = dict(reversed(list(zip(records[0], record))))
            out[path, landed, number, *(None if cells.get(c) in NULL_TOKENS else cells.get(c) for c in REQUIRED)] += 1
    return out


def read(spark, files):
    return Counter(tuple(r) for r in order_file_lines(spark.createDataFrame(files, FILES)).collect())


def test_order_file_lines(spark):
    wide = [*(f"Extra {i}" for i in range(25)), *reversed(REQUIRED), *(f"More {i}" for i in range(20)), "Order ID"]
    files = [
        ("plain.csv", f"{HEADER}\nO-1,1/4/2020,C-1,Ada,P-1,Lamp,Home,Light,1,5\nO-2,,NA,n/a,null,,,,,", at(1)),
        ("quotes.csv", f'﻿{HEADER}\r\n\r\nO-1,1/4/2020,C-1,"Park,\r\nAda ""A""",P-1,"""",Home,"",1,"5"\r\n\r\n\r\n'
                       'O-2,1/4/2020,C-1,5" pipe,P-1,"a"b,"x\n\ny",,1,6\r\n', at(2)),
        ("wide.csv", ",".join(wide) + "\n" + ",".join(f'"v,{i}"' for i in range(len(wide))) + "\n" + "a,b,c\n", at(3)),
        ("lacking.csv", "Sales,Order ID\n1,O-1\n,\n2", at(4)), ("header.csv", HEADER, at(5)), ("empty.csv", "", at(6)),
        ("blank.csv", "\n\r\n\n", at(6)), ("X.CSV", f"{HEADER}\nO-1", at(7)), ("archive/a.csv", f"{HEADER}\nO-1", at(7)),
        ("a.csv.bak", f"{HEADER}\nO-1", at(7)), ("long.csv", f'{HEADER}\nO-1,"{"line" + chr(10)}' + "x\n" * 50_000 + '",C', at(8)),
    ]
    got = read(spark, files)
    assert got == expected(files) and len({r[0] for r in got}) == 5


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.text('a ",\n\'é', max_size=5), min_size=10, max_size=12), min_size=1, max_size=30),
       st.sampled_from(["\n", "\r\n"]))
def test_written_records_come_back(spark, rows, end):
    text = io.StringIO()
    csv.writer(text, lineterminator=end).writerows([REQUIRED + ["x", "y"], *rows])
    assert read(spark, [("a.csv", text.getvalue(), at(1))]) == expected([("a.csv", text.getvalue(), at(1))])


def test_given_order_files(spark, data_dir):
    files = Warehouse(spark, f"{data_dir}/sf0.001").read("order_files")
    assert Counter(tuple(r) for r in order_file_lines(files).collect()) == expected([tuple(r) for r in files.collect()])


def orders(*lines):
    return "\n".join([HEADER, *lines])


LANDED = [
    ("b.csv", orders("O-1,1/4/2020,C-1,Ada,P-1,Lamp,Home,Light,1,5", "O-1,1/4/2020,C-1,Ada,P-2,Desk,Home,Wood,2,7.25",
                     "O-1,1/4/2020,C-1,Ada,P-2,Desk,Home,Wood,2,7.25", "O-2,1/5/2020,C-2,Ben,P-1,Lamp,Home,Light, 3,NA"), at(1)),
    ("a.csv", orders("O-2,1/5/2020,C-2,Ben,P-1,Lamp,Home,Light,9,9", "O-3,TBD,C-3,Cy,P-3,Pen,Office,Ink,1,1",
                     "OLD,1/6/2020,C-4,Di,P-4,Cup,Home,Clay,1,1"), at(2)),
    ("c.csv", orders("O-3,1/7/2020,C-3,Cy,P-3,Pen,Office,Ink,1,1", ",1/7/2020,C-3,Cy,P-3,Pen,Office,Ink,1,1"), at(3)),
]
SALES = Counter({("O-1", "P-1", "C-1", 20200104, 1, 5.0): 1, ("O-1", "P-2", "C-1", 20200104, 2, 7.25): 2,
                 ("O-2", "P-1", "C-2", 20200105, 3, None): 1, ("O-3", "P-3", "C-3", 20200107, 1, 1.0): 1})
TABLES = ["dim_customer", "dim_product", "dim_time", "fact_sales", "order_lines_rejected"]


@pytest.fixture
def target(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.append("fact_sales", spark.createDataFrame(
        [("OLD", "P-4", 1, "C-4", 20200106, 1, None)], "sale_id string, product_id string, store_id int, customer_id string, "
                                                       "time_id int, quantity_sold int, total_sale_amount double"))
    return wh


def contents(wh):
    return {t: Counter(tuple(r) for r in wh.read_or_empty(t).collect()) for t in TABLES}


def test_load_keeps_every_line_and_a_second_one_adds_nothing(spark, target):
    files = spark.createDataFrame(LANDED, FILES)
    status = {r.table_name: (r.status, r.rows_loaded) for r in order_loads.load_order_files(spark, files, target).collect()}
    assert status == {"dim_customer": ("loaded", 4), "dim_product": ("loaded", 4), "dim_time": ("loaded", 3),
                      "fact_sales": ("loaded", 5), "order_lines_rejected": ("loaded", 2)}
    new = [r for r in target.read("fact_sales").collect() if r.sale_id != "OLD"]
    amount = [None if r.total_sale_amount is None else float(r.total_sale_amount) for r in new]
    assert Counter((r.sale_id, r.product_id, r.customer_id, r.time_id, r.quantity_sold, a) for r, a in zip(new, amount)) == SALES
    assert len({r.store_id for r in new}) == 1 and 1 <= new[0].store_id <= 10
    assert Counter(r.reason for r in target.read("order_lines_rejected").collect()) == {"bad_date": 1, "missing_key": 1}
    before = contents(target)
    assert {r.status for r in order_loads.load_order_files(spark, files, target).collect()} == {"skipped"}
    assert contents(target) == before


@pytest.mark.parametrize("broken", TABLES)
def test_a_load_that_fails_changes_nothing(spark, target, broken, monkeypatch):
    files, before, write = spark.createDataFrame(LANDED, FILES), contents(target), Warehouse.write_part

    def fail(self, load, table, df):
        if table == broken:
            raise OSError("no space, says the test")
        write(self, load, table, df)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "write_part", fail)
        assert {r.status for r in order_loads.load_order_files(spark, files, target).collect()} == {"failed"}
    assert contents(target) == before
    if broken == "fact_sales":
        order_loads.load_order_files(spark, files, target)
        assert sum(contents(target)["fact_sales"].values()) == 6


def test_load_does_not_shuffle_the_stored_sales(spark, target):
    from starmart.plans.loads import not_stored

    new = spark.createDataFrame([("O-1",), ("OLD",)], "order_id string")
    found = not_stored(new, "order_id", target.read("fact_sales"), "sale_id")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert [r.order_id for r in found.collect()] == ["O-1"] and "rightHint=(strategy=broadcast)" in plan.replace(" ", "")


def test_files_of_a_folder(spark, tmp_path):
    for name, content, _ in LANDED:
        (tmp_path / name).write_text(content)
    (tmp_path / "d.CSV").write_text(LANDED[0][1])
    rows = order_file_lines(files_of_folder(spark, str(tmp_path))).collect()
    assert Counter(r.source_file for r in rows) == {"b.csv": 4, "a.csv": 3, "c.csv": 2}
