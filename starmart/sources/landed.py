"""Landed order lines: the rows of order files as they arrive.

A landed line carries the raw text of the eleven business columns plus
``source_file`` (path relative to the landing folder), ``source_line`` (line in
that file, the header being line 1) and ``loaded_at`` (when the file landed).

Only top-level files whose name ends in lower-case ``.csv`` are loaded:
``x.CSV``, ``x.csv.bak`` and ``archive/x.csv`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from starmart import schemas
from starmart.functions.text import NULL_TOKENS, null_if_token

TEXT_COLUMNS = list(schemas.LANDED_LINE_COLUMNS)


class NoEligibleFiles(ValueError):
    """Raised when a landing folder holds no file that may be loaded."""


def eligible_file(source_file: Column) -> Column:
    """True for a top-level file whose name ends in lower-case ``.csv``."""
    return source_file.endswith(".csv") & ~source_file.contains("/")


def scan_landed_lines(lines: DataFrame, require_rows: bool = False,
                      null_tokens: list[str] | None = None, only_eligible: bool = True) -> DataFrame:
    """The loadable rows of landed lines, with null tokens turned into nulls.

    Rows of ignored files are dropped; repeated rows stay.  Every text column
    except ``source_file`` has exact null tokens (see ``NULL_TOKENS``) replaced
    by null; nothing else is trimmed or parsed.  With ``require_rows`` an
    empty result raises ``NoEligibleFiles`` (this runs a small job).
    ``only_eligible=False`` keeps rows of ignored files too (for monitoring).
    """
    tokens = NULL_TOKENS if null_tokens is None else null_tokens
    scanned = schemas.conform(lines, schemas.LANDED_LINES)
    if only_eligible:
        scanned = scanned.where(eligible_file(F.col("source_file")))
    scanned = scanned.select(
        *[null_if_token(c, tokens).alias(c) for c in TEXT_COLUMNS],
        "source_file", "source_line", "loaded_at",
    )
    if require_rows and scanned.isEmpty():
        raise NoEligibleFiles("no landed line comes from a loadable .csv file")
    return scanned
