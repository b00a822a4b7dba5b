"""The date dimension."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import date_key


class Period(NamedTuple):
    """An inclusive date range."""

    first_day: date
    last_day: date

    @classmethod
    def of_years(cls, first_year: int, last_year: int) -> Period:
        """Create a period covering the calendar years ``first_year`` through ``last_year``."""
        return cls(date(first_year, 1, 1), date(last_year, 12, 31))


# Default date range for daily and quarterly reports.
REPORTING_PERIOD = Period.of_years(2016, 2018)

_DAYS_PER_TASK = 100_000


def date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Generate one ``full_date`` row for each day in the period."""
    num_days = (period.last_day - period.first_day).days + 1
    if num_days < 1:
        raise ValueError(
            f"The period starts on {period.first_day}, after its last day."
        )
    offsets = spark.range(0, num_days, numPartitions=num_days // _DAYS_PER_TASK + 1)
    return offsets.selectExpr(
        f"DATE '{period.first_day}' + CAST(id AS INT) AS full_date"
    )


def dim_date(spark: SparkSession, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Build the date dimension for the period, with date key, year, quarter, month and day."""
    date_parts = [
        F.expr(f"{part}(full_date) AS {part}")
        for part in ("year", "quarter", "month", "day")
    ]
    key = date_key("full_date").alias("date_key")
    return date_spine(spark, period).select(key, "full_date", *date_parts)


def purchase_years(orders: DataFrame) -> Period:
    """Return the calendar years spanned by ``orders``, or the reporting period if there are none."""
    year = F.year("order_purchase_timestamp")
    first_year, last_year = orders.agg(F.min(year), F.max(year)).first()
    return (
        REPORTING_PERIOD
        if first_year is None
        else Period.of_years(first_year, last_year)
    )
