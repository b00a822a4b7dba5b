"""Reporting jobs.

If ``root`` points to a fully built warehouse, jobs read its star schema without modifying any
tables. Otherwise, single-report jobs query the raw tables directly, while multi-report jobs build
the star schema once and read from it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import baskets
from ordermart.operators.frames import union_with_label
from ordermart.plans.warehouse import get_or_build_warehouse
from ordermart.reports import analyses, dashboard, standard, suite
from ordermart.reports.dashboard import DashboardFilter
from ordermart.reports.views import WarehouseSalesViews, open_sales_views

SAVED_SLICES = {
    "period": DashboardFilter(years=[2018], months=[4, 5, 6]),
    "segment": DashboardFilter(segments=["Hibernating"]),
    "state": DashboardFilter(states=["VK", "ZU"]),
    "combined": DashboardFilter(
        years=[2017, 2018],
        months=[10, 11, 12],
        segments=["Champions", "Loyal Customers"],
        states=["VK"],
    ),
}


def run_report_suite(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Register the star schema tables and run the eight standard reports against them.

    The reports cover the three headline counts, top states, orders per quarter, top categories,
    busiest hours and orders per status.
    """
    warehouse = get_or_build_warehouse(spark, data_dir, root)
    catalog = warehouse.register(database)
    purchases_df = warehouse.clean_tables().purchases
    return suite.build_report_suite(
        catalog, purchases_df, buckets=warehouse.order_buckets()
    )


def refresh_dashboard(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Compute all dashboard metrics from a single snapshot of the star schema.

    This keeps the visuals consistent: segment and state counts both sum to the total customer
    count.
    """
    return dashboard.dashboard(
        WarehouseSalesViews(get_or_build_warehouse(spark, data_dir, root))
    )


def report_stored_star(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    reports: Sequence[str] = standard.REPORT_NAMES,
) -> DataFrame:
    """Run each requested standard report independently, using only stored warehouse tables.

    Each report reads only the tables it needs. If the warehouse does not exist, it is built first,
    with the change feed applied to its orders.
    """
    views = WarehouseSalesViews(
        get_or_build_warehouse(spark, data_dir, root, with_feed=True)
    )
    return union_with_label(
        "report", {name: standard.build_report(views, name) for name in reports}
    )


def sliced_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    slices: Mapping[str, DashboardFilter] = SAVED_SLICES,
) -> DataFrame:
    """Compute all dashboard visuals from the stored star schema for each named set of filters.

    A slice includes customers and price versions with at least one matching sale. Within each
    slice, segment and state counts both sum to its customer count.
    """
    views = WarehouseSalesViews(get_or_build_warehouse(spark, data_dir, root))
    return dashboard.sliced_dashboard(views, slices)


def headline_counts(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Return total customers, total orders and average orders per customer.

    The average covers customers with an order in the fact table and is rounded to two decimals.
    """
    return standard.headline_counts(open_sales_views(spark, data_dir, root))


def top_states(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Return the top five states by customer count.

    A customer's state comes from their account with the lowest ID. Customers without a state form a
    separate group.
    """
    return standard.top_states(open_sales_views(spark, data_dir, root))


def customers_by_state(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Return the distribution of customers across all states.

    Each customer has one state, so the counts sum to the total customer count.
    """
    return standard.customers_by_state(open_sales_views(spark, data_dir, root))


def quarterly_orders(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Count orders per calendar quarter.

    Each order is counted once, regardless of status or item count. Quarters without orders are
    omitted.
    """
    return standard.quarterly_orders(open_sales_views(spark, data_dir, root))


def top_categories(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Return the top five product categories by units sold.

    Each fact table row is one unit. Products missing from the catalog are excluded, but ``unknown``
    counts as a category.
    """
    return standard.top_categories(open_sales_views(spark, data_dir, root))


def busiest_hours(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Return the top five hours of the day by order count.

    Hours are in the shop's local time. Useful for scheduling support and campaigns.
    """
    return standard.busiest_hours(open_sales_views(spark, data_dir, root))


def status_breakdown(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Count the orders in the fact table by status.

    Canceled orders are undercounted: the fact table includes them only for customers who also have
    a valid, paid order.
    """
    return standard.status_breakdown(open_sales_views(spark, data_dir, root))


def dashboard_kpis(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Compute revenue, customer count, average product price and average freight.

    Revenue counts each payment once for orders in the fact table. Price is averaged over price
    versions, not sales.
    """
    return dashboard.dashboard_kpis(open_sales_views(spark, data_dir, root))


def avg_price_by_category(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Compute the average price per product category.

    Price versions are weighted equally, so the average reflects the product range rather than the
    sales mix.
    """
    return dashboard.avg_price_by_category(open_sales_views(spark, data_dir, root))


def segment_share(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Return the count and percentage of customers in each segment.

    Useful for sizing campaign audiences. The percentages sum to 100.
    """
    return dashboard.segment_share(open_sales_views(spark, data_dir, root))


def quarterly_revenue(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Compute revenue per calendar quarter, counting each payment once.

    Payments have no date, so they are attributed to the order's purchase quarter.
    """
    return dashboard.quarterly_revenue(open_sales_views(spark, data_dir, root))


def sliced_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    slices: Mapping[str, DashboardFilter] = SAVED_SLICES,
) -> DataFrame:
    """Compute dashboard KPIs for each named set of year, month, segment and state filters.

    A slice contains the orders that match all of its filters. Empty slices still produce a row.
    """
    return dashboard.sliced_kpis(open_sales_views(spark, data_dir, root), slices)


def slicer_cube(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Aggregate orders, customers, revenue and freight for every combination of the four slicers.

    Distinct customer counts are not additive across months, so dashboards look up these precomputed
    metrics instead of scanning the fact table on every interaction.
    """
    return dashboard.slicer_cube(open_sales_views(spark, data_dir, root))


def daily_revenue_trend(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Return daily orders and revenue, with rolling 7-day and year-to-date totals.

    Days without sales are zero-filled, so charts and rolling sums need no further gap filling.
    """
    return analyses.daily_revenue_trend(open_sales_views(spark, data_dir, root))


def payment_mix(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Compute revenue, revenue share and average installments by quarter and payment type."""
    return analyses.payment_mix(open_sales_views(spark, data_dir, root))


def category_price_trend(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Summarize the prices effective at each month end by category.

    A product's last price is carried forward until it sells at a different price, so the trend is
    not biased by the monthly sales mix.
    """
    return analyses.category_price_trend(open_sales_views(spark, data_dir, root))


def segment_top_categories(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Return each segment's five most purchased categories and their lift over the overall mix.

    A lift above 1 means the segment favors the category, making it a candidate for campaigns.
    """
    return analyses.segment_top_categories(open_sales_views(spark, data_dir, root))


def bought_together(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Return the top five co-purchased products for each product, for cross-selling.

    A pair must appear in at least two orders. Confidence is the fraction of a product's orders that
    also contain the paired product; a lift above 1 means the two co-occur more often than expected
    by chance.
    """
    return baskets.top_partners(open_sales_views(spark, data_dir, root).baskets())
