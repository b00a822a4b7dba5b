"""The standard warehouse reports.

Reports cover all orders in the fact table: orders of any status, as long as the customer has
positive spend on valid orders. Ranking ties are broken by label in ascending order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import quarter_label
from ordermart.operators.frames import combine_single_row_dfs
from ordermart.operators.ranking import rank_totals
from ordermart.reports.views import Sales

DEFAULT_TOP_N = 5
REPORT_NAMES = (
    "total_customers",
    "total_orders",
    "avg_orders_per_customer",
    "top_states",
    "quarterly_orders",
    "top_categories",
    "busiest_hours",
    "status_breakdown",
)


def build_report(sales: Sales, name: str) -> DataFrame:
    """Build a report from ``REPORT_NAMES`` with columns ``place``, ``label`` and ``figure``."""
    if name not in REPORT_NAMES:
        raise ValueError(
            f"Unknown report {name!r}; the reports are {', '.join(REPORT_NAMES)}."
        )
    ranking_reports = (top_states, top_categories, busiest_hours, status_breakdown)
    if report_fn := next(
        (report for report in ranking_reports if report.__name__ == name), None
    ):
        report_df = report_fn(sales)
    elif name == "quarterly_orders":
        rank_col = F.row_number().over(Window.orderBy("quarter_year"))
        report_df = quarterly_orders(sales).select(rank_col, "*")
    else:
        counts_df = (
            total_customers(sales) if name == "total_customers" else order_counts(sales)
        )
        report_df = counts_df.selectExpr("1", "NULL", name)
    report_df = report_df.toDF("place", "label", "figure")
    return report_df.selectExpr(
        "place", "STRING(label) AS label", "DOUBLE(figure) AS figure"
    )


def total_customers(sales: Sales) -> DataFrame:
    """Return a single row with the number of customers in the customer dimension."""
    return sales.customers().selectExpr("count(*) AS total_customers")


def headline_counts(sales: Sales) -> DataFrame:
    """Return a single row with total customers, total orders and average orders per customer.

    The average excludes customers without orders and is rounded to two decimal places.
    """
    return combine_single_row_dfs([total_customers(sales), order_counts(sales)])


def order_counts(sales: Sales) -> DataFrame:
    """Return a single row with total orders and average orders per customer with an order."""
    average_sql = "round(try_divide(CAST(sum(`count`) AS DECIMAL(20, 0)), count(*)), 2)"
    return (
        sales.orders()
        .groupBy("buyer")
        .count()
        .selectExpr(
            "coalesce(sum(`count`), 0) AS total_orders",
            f"CAST({average_sql} AS DOUBLE) AS avg_orders_per_customer",
        )
    )


def customers_by_state(sales: Sales) -> DataFrame:
    """Count customers per state. Each customer belongs to one state."""
    return (
        sales.customers()
        .groupBy("customer_state")
        .agg(F.expr("count(*) AS total_customers"))
    )


def top_states(sales: Sales, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the states with the most customers."""
    return rank_totals(
        customers_by_state(sales), "total_customers", "customer_state", top
    )


def quarterly_orders(sales: Sales) -> DataFrame:
    """Count orders per quarter of the date dimension, omitting quarters without orders."""
    by_quarter_df = sales.in_calendar(sales.orders()).groupBy("year", "quarter").count()
    return by_quarter_df.select(
        quarter_label().alias("quarter_year"), F.col("count").alias("total_orders")
    )


def top_categories(sales: Sales, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the categories with the most fact rows, excluding products not in the catalog."""
    units_df = (
        sales.lines()
        .groupBy("product")
        .agg(F.expr("sum(copies) AS units"))
        .join(sales.categories(), "product")
        .groupBy("product_category_name")
        .agg(F.expr("sum(units) AS total_products_sold"))
    )
    return rank_totals(units_df, "total_products_sold", "product_category_name", top)


def busiest_hours(sales: Sales, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the wall-clock hours with the most orders within the date dimension's range."""
    by_hour_df = (
        sales.in_calendar(sales.purchase_times())
        .groupBy(F.hour("order_purchase_timestamp").alias("purchase_hour"))
        .agg(F.expr("count(*) AS total_orders"))
    )
    return rank_totals(by_hour_df, "total_orders", "purchase_hour", top)


def status_breakdown(sales: Sales) -> DataFrame:
    """Count orders per status, most frequent first. Status values are not normalized."""
    by_status_df = (
        sales.orders().groupBy("order_status").agg(F.expr("count(*) AS total_orders"))
    )
    return rank_totals(by_status_df, "total_orders", "order_status")
