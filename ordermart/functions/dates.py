"""Date and time expressions. All operate on wall-clock values and ignore the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def date_key(date_col: str) -> Column:
    """Convert a date column to an integer key in yyyyMMdd format."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def quarter_label(year_col: str = "year", quarter_col: str = "quarter") -> Column:
    """Format a year and quarter as a label such as ``2017-Q3``."""
    return F.format_string("%d-Q%d", year_col, quarter_col)


def seconds_between(start: str, end: str) -> Column:
    """Return exact wall-clock seconds from ``start`` to ``end``, unaffected by daylight saving."""
    return F.expr(f"CAST({end} - {start} AS DECIMAL(18, 6))")


def purchase_month(date_col: str) -> dict[str, Column]:
    """Derive the year and month partition columns from a date or timestamp column."""
    return {"order_year": F.year(date_col), "order_month": F.month(date_col)}
