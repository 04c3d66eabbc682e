"""Parsing and validation of landed text, on made-up lines including odd ones."""

import datetime as dt

import pytest

from starmart import schemas
from starmart.plans import landing
from starmart.sources.landed import scan_landed_lines

from golden import A

DATES = [
    ("1/4/2020", dt.date(2020, 1, 4)),
    ("2020-01-04", dt.date(2020, 1, 4)),
    ("2021-2-3", dt.date(2021, 2, 3)),
    (" 12/31/2021 ", dt.date(2021, 12, 31)),
    ("3/7/2021 9:05", dt.date(2021, 3, 7)),
    ("2022-06-03 07:41:00", dt.date(2022, 6, 3)),
    ("2/29/2020", dt.date(2020, 2, 29)),
    ("2021-02-30", None),
    ("13/45/2021", None),
    ("31/12/2021", None),
    ("2/29/2021", None),
    ("TBD", None),
    ("2021-02-03T07:41", None),
    ("2021-02-03  07:41", None),
    (None, None),
]


def lines(spark, rows):
    full = [r + (None,) * (11 - len(r)) + ("x.csv", i + 2, A) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, schemas.struct_type(schemas.LANDED_LINES))


def test_order_day_parsing(spark):
    df = lines(spark, [("O", d) for d, _ in DATES])
    got = [r.order_day for r in landing.normalize_order_dates(scan_landed_lines(df)).orderBy("source_line").collect()]
    assert got == [want for _, want in DATES]


def test_null_tokens_are_exact(spark):
    df = lines(spark, [("O", "1/1/2020", "C", v) for v in ["NA", " NA", "na", "", "#N/A N/A", "None", "x"]])
    got = [r.customer_name for r in scan_landed_lines(df).orderBy("source_line").collect()]
    assert got == [None, " NA", "na", None, None, None, "x"]


def test_file_eligibility(spark):
    rows = [("O", "1/1/2020", "C", "n", "P") + (None,) * 6 + (f, 2, A)
            for f in ["a.csv", "A.CSV", "a.csv.bak", "archive/a.csv", "b.Csv", "_c.csv"]]
    df = spark.createDataFrame(rows, schemas.struct_type(schemas.LANDED_LINES))
    assert sorted(r.source_file for r in scan_landed_lines(df).collect()) == ["_c.csv", "a.csv"]


@pytest.mark.parametrize("row, reason", [
    (("O", "1/1/2020", "C", "n", "P", "p", "c", "s", "1", "1.5"), None),
    ((None, "1/1/2020", "C", "n", "P"), "missing_key"),
    (("O", "TBD", None, "n", "P"), "missing_key"),
    (("O", "TBD", "C", "n", "P"), "bad_date"),
    (("O", None, "C", "n", "P", None, None, None, "x", "y"), "bad_date"),
    (("O", "1/1/2020", "C", "n", "P", "p", "c", "s", " 13", " 2.25 "), None),
    (("O", "1/1/2020", "C", "n", "P", "p", "c", "s", "+5", "-3.1234"), None),
    (("O", "1/1/2020", "C", "n", "P", "p", "c", "s", "3.0", "1"), "bad_quantity"),
    (("O", "1/1/2020", "C", "n", "P", "p", "c", "s", "99999999999", "1"), "bad_quantity"),
    (("O", "1/1/2020", "C", "n", "P", "p", "c", "s", "1", "1,204.50"), "bad_sales"),
    (("O", "1/1/2020", "C", "n", "P", "p", "c", "s", "1", "-3.12345"), "bad_sales"),
    (("O", "1/1/2020", "C", "n", "P", "p", "c", "s", "1", "+3.1"), "bad_sales"),
    (("O", "1/1/2020", "C", "n", "P", "p", "c", "s", "NA", "nan"), None),
])
def test_first_failing_reason(spark, row, reason):
    checked = landing.validate_lines(scan_landed_lines(lines(spark, [row]))).first()
    assert checked.reason == reason


def test_parsed_values(spark):
    row = landing.valid_lines(scan_landed_lines(lines(spark, [
        ("O", "1/1/2020", "C", "n", "P", "p", "c", "s", " 13", " -2.5 ")]))).first()
    assert row.quantity_value == 13 and float(row.sales_value) == -2.5


def test_dedupe_keeps_earliest_copy(spark):
    base = ("O", "1/1/2020", "C", "n", "P", "p", "c", "s", "1", "2", None)
    rows = [base + ("b.csv", 5, A), base + ("a.csv", 9, A.replace(day=2)), base + ("c.csv", 1, A),
            base[:9] + ("3",) + base[10:] + ("c.csv", 2, A)]
    df = spark.createDataFrame(rows, schemas.struct_type(schemas.LANDED_LINES))
    got = sorted((r.sales, r.source_file, r.source_line) for r in landing.dedupe_lines(scan_landed_lines(df)).collect())
    assert got == [("2", "b.csv", 5), ("3", "c.csv", 2)]


def test_text_ending_in_a_line_break_is_not_a_value(spark):
    from starmart.functions.parsing import parse_quantity, parse_sales

    row = spark.createDataFrame([("13\n", "2.5\n")], "q string, s string").select(parse_quantity("q"), parse_sales("s"))
    assert tuple(row.first()) == (None, None)


def test_wide_amounts_count_as_revenue(spark):
    # Made-up line with an amount of sixteen whole digits.
    row = ("O-1", "1/4/2020", "C-1", "A", "P-1", "B", "C", "D", "1", "1234567890123456.5", "West", "a.csv", 2, None)
    scanned = spark.createDataFrame([row], schemas.struct_type(schemas.LANDED_LINES))
    assert str(landing.landed_sales_by_region(landing.valid_lines(scanned)).first().revenue) == "1234567890123456.5000"
