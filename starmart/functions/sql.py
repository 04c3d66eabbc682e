"""Helpers for writing column expressions as Spark SQL text.

Wide expressions (a token list, a date layout, a vocabulary) built from
``pyspark.sql.functions`` cost one call into the JVM per node; written as
SQL text they cost one call in total and plan to the same expressions.
"""

from __future__ import annotations

TEXT_END = "(?![^x]|x)"
"""Regular expression for the very end of a text; ``$`` would also match before a final line break."""


def literal(value: str) -> str:
    """A Spark SQL string literal of ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted column reference."""
    return "`" + name.replace("`", "``") + "`"


def string_array(values: list[str]) -> str:
    return "array(" + ", ".join(literal(v) for v in values) + ")"
