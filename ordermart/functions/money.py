"""Exact aggregates for monetary amounts stored as doubles in the star schema.

Floating-point sums depend on row order. These functions sum integer cents instead, so totals are
deterministic on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount_col: str) -> Column:
    """Convert a double or decimal amount to integer cents."""
    return F.expr(f"CAST(rint(CAST({amount_col} AS DOUBLE) * 100) AS BIGINT)")


def money_sum(amount_col: str) -> Column:
    """Return the sum of the non-null amounts as a double, or null if there are none."""
    return F.sum(to_cents(amount_col)) / 100


def money_mean(amount_col: str) -> Column:
    """Return the mean of the non-null amounts as a double, or null if there are none."""
    return F.try_divide(money_sum(amount_col), F.count(amount_col))


def money_sum_from_cents(cents_col: str) -> Column:
    """Sum a cents column into a double in currency units, or 0 if there are no values."""
    return F.expr(f"coalesce(sum({cents_col}), 0) / 100")
