"""Trend and customer analyses that supplement the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import quarter_label
from ordermart.functions.money import to_cents, money_sum_from_cents
from ordermart.operators import prices
from ordermart.operators.calendar import REPORTING_PERIOD, Period
from ordermart.operators.frames import skew_aware_join
from ordermart.operators.rfm import CUSTOMER_ID_COLUMN
from ordermart.reports.standard import DEFAULT_TOP_N
from ordermart.reports.views import Sales
from ordermart.sources.scratch import materialize

NOT_YET_CUSTOMER = "Not Yet Customer"


def daily_revenue_trend(sales: Sales) -> DataFrame:
    """Return orders and revenue per calendar day, with rolling 7-day and year-to-date revenue."""
    daily_totals = (
        sales.in_calendar(sales.orders())
        .groupBy("date_key")
        .agg(F.expr("count(*) AS orders"), F.expr("sum(revenue) AS revenue"))
    )
    revenue_exprs = {
        "total_revenue": "revenue",
        "revenue_7d": "sum(revenue) OVER (ORDER BY full_date ROWS 6 PRECEDING)",
        "revenue_ytd": "sum(revenue) OVER (PARTITION BY year ORDER BY full_date)",
    }
    return (
        sales.calendar()
        .join(daily_totals, "date_key", "left")
        .selectExpr(
            "full_date",
            "coalesce(orders, 0) AS total_orders",
            *(
                f"CAST(coalesce({expr}, 0) AS DECIMAL(20, 2)) AS {name}"
                for name, expr in revenue_exprs.items()
            ),
        )
    )


def payment_mix(sales: Sales) -> DataFrame:
    """Return quarterly revenue by payment type, ignoring case and surrounding spaces.

    Includes all payments; the fact table's ``payment_type`` reflects only an order's first payment.
    """
    orders = sales.in_calendar(sales.orders()).select("order_id", "year", "quarter")
    quarter_total = "DOUBLE(sum(total_revenue) OVER (PARTITION BY quarter_year))"
    return (
        skew_aware_join(sales.payments(), orders, "order_id")
        .groupBy("year", "quarter", F.expr("trim(lower(payment_type)) AS payment_type"))
        .agg(
            F.expr("count(*) AS total_payments"),
            F.expr("avg(payment_installments) AS avg_installments"),
            F.expr("sum(payment_value) AS total_revenue"),
        )
        .select(quarter_label().alias("quarter_year"), "*")
        .drop("year", "quarter")
        .selectExpr(
            "*",
            f"try_divide(100 * DOUBLE(total_revenue), {quarter_total}) AS share_pct",
        )
    )


def category_price_trend(sales: Sales, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Summarize the prices in effect at each month end of the period, by category.

    Versions spanning the same month ends are pre-aggregated before being exploded into months.
    """
    first_month_end = f"last_day(greatest(dw_start_date, DATE '{period.first_day}'))"
    last_month_end = (
        f"trunc(least(dw_end_date, DATE '{period.last_day}') + 1, 'month') - 1"
    )
    return (
        sales.versions()
        .selectExpr(
            "*", f"{first_month_end} AS first_end", f"{last_month_end} AS last_end"
        )
        .filter("first_end <= last_end")
        .groupBy("product_category_name", "first_end", "last_end")
        .agg(
            F.expr("count(*) AS products"),
            F.sum(to_cents("product_price")).alias("price_cents"),
            F.expr("min(product_price) AS lowest"),
            F.expr("max(product_price) AS highest"),
        )
        .selectExpr(
            "*",
            "explode(sequence(0, CAST(months_between(last_end, first_end) AS INT))) AS months_on",
        )
        .groupBy(
            F.expr("last_day(add_months(first_end, months_on)) AS month_end"),
            "product_category_name",
        )
        .agg(
            F.expr("sum(products) AS product_count"),
            (money_sum_from_cents("price_cents") / F.sum("products")).alias(
                "avg_price"
            ),
            F.expr("min(lowest) AS min_price"),
            F.expr("max(highest) AS max_price"),
        )
    )


def price_change_response(dated_sales: DataFrame) -> DataFrame:
    """Compare units sold per day for each price version that took effect with the previous one.

    Open-ended versions are capped at the latest sale date across all products.
    """
    version_sales = (
        prices.aggregate_daily_sales(dated_sales, F.expr("count(*) AS units"))
        .groupBy("product_id", "dw_start_date", "dw_end_date", "version_price")
        .agg(F.expr("sum(units) AS units"), F.expr("max(purchase_date) AS last_sale"))
    )
    version_sales = materialize(version_sales, "version-sales")
    end_date = F.least("dw_end_date", version_sales.agg(F.max("last_sale")).scalar())
    product_window = "OVER (PARTITION BY product_id ORDER BY dw_start_date)"
    return (
        version_sales.withColumn(
            "active_days", F.datediff(end_date, "dw_start_date") + 1
        )
        .selectExpr(
            "product_id",
            "dw_start_date",
            "CAST(version_price AS DOUBLE) AS product_price",
            "active_days",
            "units",
            "units / active_days AS units_per_day",
        )
        .selectExpr(
            "*",
            f"lag(product_price) {product_window} AS previous_price",
            f"lag(units_per_day) {product_window} AS previous_units_per_day",
        )
    )


def segment_top_categories(sales: Sales, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each segment's top categories by units sold, with ``lift`` over the overall mix."""
    category_totals = (
        sales.lines(profiled=True)
        .groupBy("segment", "product")
        .agg(
            F.expr("sum(copies) AS units"),
            F.sum(to_cents("price") * F.col("copies")).alias("price_cents"),
        )
        .join(sales.categories(), "product")
        .groupBy("segment", "product_category_name")
        .agg(
            F.expr("sum(units) AS units"),
            money_sum_from_cents("price_cents").alias("price_total"),
        )
    )
    rank = "row_number() OVER (PARTITION BY segment ORDER BY units DESC, product_category_name)"
    share_in_segment = "units / sum(units) OVER (PARTITION BY segment)"
    share_overall = (
        "sum(units) OVER (PARTITION BY product_category_name) / sum(units) OVER ()"
    )
    return category_totals.selectExpr(
        "segment",
        f"{rank} AS place",
        "product_category_name",
        "units",
        "price_total",
        f"({share_in_segment}) / ({share_overall}) AS lift",
    ).filter(f"place <= {top_n}")


def segment_migration(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return customer counts and added spend per segment transition between two RFM snapshots."""
    old_segments = old_snapshot.selectExpr(
        CUSTOMER_ID_COLUMN, "segment AS from_segment", "monetary AS spent_before"
    )
    return (
        new_snapshot.filter(f"{CUSTOMER_ID_COLUMN} IS NOT NULL")
        .join(old_segments, CUSTOMER_ID_COLUMN, "left")
        .fillna(NOT_YET_CUSTOMER, ["from_segment"])
        .groupBy("from_segment", F.col("segment").alias("to_segment"))
        .agg(
            F.expr("count(*) AS total_customers"),
            F.expr("sum(monetary - coalesce(spent_before, 0))")
            .cast("decimal(30,2)")
            .alias("monetary_gain"),
        )
    )


def cohort_retention(order_spend: DataFrame) -> DataFrame:
    """Return monthly retention and spend for customer cohorts defined by first purchase month.

    Orders are pre-aggregated by customer and month, limiting window partitions to a row per month.
    """
    month = F.expr("trunc(CAST(order_purchase_timestamp AS DATE), 'month') AS month")
    return (
        order_spend.filter(f"{CUSTOMER_ID_COLUMN} IS NOT NULL")
        .groupBy(CUSTOMER_ID_COLUMN, month)
        .agg(F.expr("sum(order_total_spend) AS spend"))
        .selectExpr(
            "*", f"min(month) OVER (PARTITION BY {CUSTOMER_ID_COLUMN}) AS cohort_month"
        )
        .groupBy(
            "cohort_month",
            F.expr("CAST(months_between(month, cohort_month) AS INT) AS months_since"),
        )
        .agg(F.expr("count(*) AS active_customers"), F.expr("sum(spend) AS spend"))
        .selectExpr(
            "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "CAST(spend AS DECIMAL(30, 2)) AS total_spend",
        )
    )
