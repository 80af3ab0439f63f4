"""Helpers for building SQL expression strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods such as ``agg`` that do not accept SQL strings."""
    return [expr(expression) for expression in expressions]


def string_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def to_sql_literals(values: Iterable[str]) -> str:
    """Format values as comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(string_literal, values))


def change_case(function: str, text: str) -> str:
    """Return SQL applying ``upper`` or ``lower`` with Unicode collation, so the executor's locale has no effect."""
    return f"collate({function}(collate({text}, 'UNICODE')), 'UTF8_BINARY')"
