"""Shared helpers: run a job by name, run its reference SQL in DuckDB, compare multisets."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

from starmart.plans import ( loads,
                            )
TABLES = ["order_lines", "fact_sales", "dim_customer", "dim_product", "dim_store", "dim_time", "fact_inventory"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def multiset(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def duck_over(frames: dict, sql: str):
    """Run ``sql`` in DuckDB over pandas frames registered under their names."""
    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(name, pdf)
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()
