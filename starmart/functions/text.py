"""Text cleaning of landed file values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from starmart.functions.sql import ident, literal

# Cell values that a CSV reader with pandas' defaults turns into a missing
# value.  Matching is exact: case-sensitive and without trimming.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]


def null_if_token(column: str, tokens: list[str] | None = None) -> Column:
    """Column ``column`` with every exact null token replaced by a real null."""
    listed = ", ".join(literal(t) for t in (tokens if tokens is not None else NULL_TOKENS))
    c = ident(column)
    return F.expr(f"CASE WHEN {c} IN ({listed}) THEN CAST(NULL AS STRING) ELSE {c} END")


def normalized_name(col: Column) -> Column:
    """Trimmed, inner runs of spaces collapsed to one, lower-cased."""
    return F.lower(F.regexp_replace(F.trim(col), " +", " "))
