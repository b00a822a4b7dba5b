"""Convert Python values to Spark SQL literals."""

from __future__ import annotations

from datetime import date
from decimal import Decimal


def sql_literal(value: str | int | float | Decimal | date | None) -> str:
    """Render ``value`` as a SQL literal. Strings are hex-encoded, so they need no escaping."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, date):
        return f"DATE '{value}'"
    return f"({value!r}D)" if isinstance(value, float) else f"({value})"
