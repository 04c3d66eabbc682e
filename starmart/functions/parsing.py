"""Validation and parsing of the numeric text of landed lines."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from starmart.functions.sql import TEXT_END, ident, literal

QUANTITY_TEXT = r"^[+-]?[0-9]+" + TEXT_END
"""A whole number with an optional sign."""

SALES_TEXT = r"^-?[0-9]+([.][0-9]{1,4})?" + TEXT_END
"""An amount: optional minus, digits and at most four decimals."""


def quantity_sql(column: str) -> str:
    """SQL: trimmed quantity text as an int; null when absent or not a 32-bit whole number."""
    t = f"trim({ident(column)})"
    return f"CASE WHEN {t} RLIKE {literal(QUANTITY_TEXT)} THEN try_cast({t} AS INT) END"


def sales_sql(column: str, type_name: str = "DECIMAL(18,4)") -> str:
    """SQL: trimmed sales text as a decimal; null when absent, malformed or too wide for the type."""
    t = f"trim({ident(column)})"
    return f"CASE WHEN {t} RLIKE {literal(SALES_TEXT)} THEN try_cast({t} AS {type_name}) END"


def parse_quantity(column: str) -> Column:
    return F.expr(quantity_sql(column))


def parse_sales(column: str) -> Column:
    return F.expr(sales_sql(column))


def parse_revenue(column: str) -> Column:
    """Like ``parse_sales``, for sums: also amounts that are wider than a stored sale's."""
    return F.expr(sales_sql(column, "DECIMAL(28,4)"))
