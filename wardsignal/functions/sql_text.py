"""Render Python values as Spark SQL literals.

Wide expressions are built as SQL strings, which take one Py4J call instead of hundreds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_sql(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def double_sql(value: float | None) -> str:
    """Render a value as a SQL double without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def is_in(column: str, values: Iterable[str]) -> Column:
    """Return whether the column equals one of ``values``."""
    in_list = ", ".join(map(text_sql, values))
    return F.expr(f"{column} IN ({in_list})" if in_list else "false")
