"""Metrics for the sales and customer dashboard and its four slicers.

Revenue is the sum of distinct payments for the orders in the fact table, each counted once.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import quarter_label
from ordermart.functions.literals import sql_literal
from ordermart.functions.money import to_cents, money_mean, money_sum_from_cents
from ordermart.operators.facts import summarize_payments
from ordermart.operators.frames import (
    combine_single_row_dfs,
    skew_aware_join,
    union_all,
    union_with_label,
)
from ordermart.reports.standard import customers_by_state, total_customers
from ordermart.reports.views import Sales, WarehouseSalesViews
from ordermart.sources.scratch import materialize

_TOTAL_REVENUE_SQL = "CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS total_revenue"

# Default KPI values for a slice with no sales.
_EMPTY_KPIS = {
    "total_revenue": 0.0,
    "total_customers": 0.0,
    "avg_product_price": None,
    "avg_freight_per_line": None,
    "avg_freight_per_order": None,
}


@dataclass(frozen=True)
class DashboardFilter:
    """Selected slicer values. A slicer set to None matches all values, including nulls."""

    years: Sequence[int] | None = None
    months: Sequence[int] | None = None
    segments: Sequence[str] | None = None
    states: Sequence[str] | None = None

    def condition(self) -> Column:
        """Return a predicate that matches the rows in this slice."""
        selections = {
            "order_year": self.years,
            "order_month": self.months,
            "segment": self.segments,
            "customer_state": self.states,
        }
        predicates = [
            F.col(name).isin(*values)
            for name, values in selections.items()
            if values is not None
        ]
        return reduce(operator.and_, predicates, F.lit(True))


def dashboard_kpis(sales: Sales) -> DataFrame:
    """Return the dashboard KPIs as a single row.

    ``fact_payment_sum`` is the naive sum of the fact table's payment column, included to show
    how much it differs from revenue. Freight is averaged both per line and per order.
    """
    return _compute_kpis(sales, sales.orders().withColumn("orders", F.lit(1)))


def avg_price_by_category(sales: Sales) -> DataFrame:
    """Return the mean product version price per category, unweighted by duration or sales."""
    return (
        sales.versions()
        .groupBy("product_category_name")
        .agg(
            F.count("*").alias("version_count"),
            money_mean("product_price").alias("avg_product_price"),
        )
    )


def segment_share(sales: Sales) -> DataFrame:
    """Return the count and percentage of customers in each segment (at most seven rows)."""
    return (
        sales.customers(profiled=True)
        .groupBy("segment")
        .agg(F.expr("count(*) AS total_customers"))
        .selectExpr(
            "*", "100 * total_customers / sum(total_customers) OVER () AS share_pct"
        )
    )


def quarterly_revenue(sales: Sales) -> DataFrame:
    """Return revenue for each quarter in the reporting calendar that has orders."""
    return _compute_quarterly_revenue(sales, sales.orders())


def dashboard(sales: Sales) -> DataFrame:
    """Return all unfiltered dashboard metrics, one row per ``visual`` and ``label``.

    Daily order and payment totals are materialized once and reused across visuals.
    """
    sum_exprs = _sum_columns(
        "revenue", "payment_cents", "freight_cents", "freight_lines"
    )
    daily_totals = (
        sales.orders().groupBy("date_key").agg(F.expr("count(*) AS orders"), *sum_exprs)
    )
    daily_totals = materialize(daily_totals, "daily-totals")
    kpis = _compute_kpis(sales, daily_totals).drop("fact_payment_sum")
    visuals = {
        "kpi": kpis.unpivot([], kpis.columns, "label", "figure"),
        "avg_price_by_category": avg_price_by_category(sales).drop("version_count"),
        "segment_share": segment_share(sales),
        "quarterly_revenue": _compute_quarterly_revenue(sales, daily_totals),
        "customers_by_state": customers_by_state(sales),
    }
    aligned_visuals = {
        name: df.toDF("label", "figure", *df.columns[2:])
        for name, df in visuals.items()
    }
    return union_with_label("visual", aligned_visuals)


def sliced_kpis(sales: Sales, slices: Mapping[str, DashboardFilter]) -> DataFrame:
    """Return the KPIs for each named slice. All slices share the same scans."""
    if not slices:
        raise ValueError("Name at least one slice.")
    flags = {
        f"slice_{index}": slice_filter.condition()
        for index, slice_filter in enumerate(slices.values())
    }
    slice_names_sql = ", ".join(
        f"IF({flag}, {sql_literal(name)}, NULL)" for flag, name in zip(flags, slices)
    )

    def explode_slices(flagged_df: DataFrame) -> DataFrame:
        exploded_df = flagged_df.selectExpr(
            "*", f"explode(array({slice_names_sql})) AS slice_name"
        )
        return exploded_df.filter("slice_name IS NOT NULL")

    order_metrics = (
        explode_slices(
            sales.orders(profiled=True).withColumns(flags).filter(" OR ".join(flags))
        )
        .groupBy("slice_name", "buyer")
        .agg(
            F.expr("count(*) AS orders"),
            *_sum_columns("revenue", "freight_cents", "freight_lines"),
        )
        .groupBy("slice_name")
        .agg(
            F.expr("sum(orders) AS total_orders"),
            F.expr("count(*) AS total_customers"),
            F.expr(_TOTAL_REVENUE_SQL),
            *_freight_averages(),
        )
    )
    avg_prices = (
        explode_slices(sales.sold_versions(flags))
        .groupBy("slice_name")
        .agg(money_mean("product_price").alias("avg_product_price"))
    )
    return (
        order_metrics.sparkSession.tvf.explode(F.lit(list(slices)))
        .toDF("slice_name")
        .join(order_metrics, "slice_name", "left")
        .join(avg_prices, "slice_name", "left")
        .fillna(0, ["total_orders", "total_customers", "total_revenue"])
        .select(
            "slice_name",
            "total_orders",
            "total_customers",
            "total_revenue",
            "avg_product_price",
            "avg_freight_per_line",
            "avg_freight_per_order",
        )
    )


def sliced_dashboard(
    sales: WarehouseSalesViews, slices: Mapping[str, DashboardFilter]
) -> DataFrame:
    """Compute each slice's visuals from the orders, customers and versions in its fact rows.

    All slices share the same fact table scans, pruned to the partitions that match the year and
    month filters of at least one slice.
    """
    if not slices:
        raise ValueError("Name at least one slice.")
    conditions = {
        name: slice_filter.condition() for name, slice_filter in slices.items()
    }
    matching_slices = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    fact_df = sales.profiled_fact().filter(reduce(operator.or_, conditions.values()))
    fact_df = fact_df.withColumn("slice_name", F.explode(matching_slices)).filter(
        "slice_name IS NOT NULL"
    )
    slice_names_df = fact_df.sparkSession.tvf.explode(F.lit(list(slices))).toDF(
        "slice_name"
    )
    default_specs = [
        ("true", "kpi", f"'{kpi}'", sql_literal(default))
        for kpi, default in _EMPTY_KPIS.items()
    ]
    default_kpis = _unpivot_metrics(slice_names_df, default_specs)
    share_expr = (
        "try_divide(100 * figure, sum(figure) OVER (PARTITION BY slice_name, visual))"
    )
    return (
        union_all(
            [
                default_kpis,
                _compute_order_metrics(sales, fact_df),
                _compute_version_metrics(sales, fact_df),
            ]
        )
        .groupBy("slice_name", "visual", "label")
        .agg(F.max("figure").alias("figure"))
        .selectExpr(
            "*", f"IF(visual = 'segment_share', {share_expr}, NULL) AS share_pct"
        )
    )


def slicer_cube(sales: Sales) -> DataFrame:
    """Aggregate orders, customers, revenue and freight for every combination of the four slicers.

    ``rolled_up`` is a bitmask of rolled-up columns: year (8), month (4), segment (2) and state (1).
    Each customer has one segment and one state, so distinct counts are additive across both. Only
    the four time grouping sets are therefore computed per customer, rather than all sixteen.
    """
    customer_cols = ["buyer", "segment", "customer_state"]
    time_sets = [["order_year", "order_month"], ["order_year"], ["order_month"], []]
    time_cols = ["time_level", "order_year", "order_month"]
    profile_sets = [["segment", "customer_state"], ["segment"], ["customer_state"], []]
    return (
        sales.orders(profiled=True)
        .groupingSets(
            [[*customer_cols, *cols] for cols in time_sets],
            *customer_cols,
            *time_sets[0],
        )
        .agg(
            F.grouping_id().alias("time_level"),
            F.expr("count(*) AS orders"),
            *_sum_columns("revenue", "freight_cents"),
        )
        .groupBy(*time_cols, *profile_sets[0])
        .agg(
            F.expr("count(*) AS people"),
            *_sum_columns("orders", "revenue", "freight_cents"),
        )
        .groupingSets(
            [[*time_cols, *cols] for cols in profile_sets], *time_cols, *profile_sets[0]
        )
        .agg(
            F.grouping_id().alias("profile_level"),
            F.expr("sum(orders) AS total_orders"),
            F.expr("sum(people) AS total_customers"),
            F.expr(_TOTAL_REVENUE_SQL),
            money_sum_from_cents("freight_cents").alias("total_freight"),
        )
        .selectExpr("CAST(4 * time_level + profile_level AS INT) AS rolled_up", "*")
        .drop("time_level", "profile_level")
    )


def _compute_order_metrics(sales: Sales, fact_df: DataFrame) -> DataFrame:
    """Compute each slice's order and customer metrics in a single pass over its orders."""
    order_cols = [
        "slice_name",
        "order_id",
        "buyer",
        "segment",
        "customer_state",
        "date_key",
    ]
    orders = fact_df.groupBy(order_cols).agg(
        F.sum(to_cents("freight_value")).alias("freight_cents"),
        F.count("freight_value").alias("freight_lines"),
    )
    order_revenue = summarize_payments(sales.payments()).selectExpr(
        "order_id", "paid AS revenue"
    )
    quarters = sales.calendar().select(
        "date_key", quarter_label().alias("quarter_year")
    )
    orders = orders.join(order_revenue, "order_id", "left").join(
        quarters, "date_key", "left"
    )
    dimensions = ["segment", "customer_state", "quarter_year"]
    grouping_sets = [["slice_name"], *(["slice_name", dim] for dim in dimensions)]
    totals = (
        orders.withColumn("orders", F.lit(1))
        .groupingSets(grouping_sets, "slice_name", *dimensions)
        .agg(
            F.expr("grouping_id() = 7 AS overall"),
            *(F.expr(f"grouping({dim}) = 0 AS by_{dim}") for dim in dimensions),
            F.expr("count(DISTINCT buyer) AS total_customers"),
            F.expr(_TOTAL_REVENUE_SQL),
            *_freight_averages(),
        )
    )
    kpi_specs = [
        ("overall", "kpi", f"'{name}'", name)
        for name in _EMPTY_KPIS
        if name in totals.columns
    ]
    chart_specs = [
        ("by_segment", "segment_share", "segment", "total_customers"),
        (
            "by_customer_state",
            "customers_by_state",
            "customer_state",
            "total_customers",
        ),
        (
            "quarter_year IS NOT NULL",
            "quarterly_revenue",
            "quarter_year",
            "total_revenue",
        ),
    ]
    return _unpivot_metrics(totals, kpi_specs + chart_specs)


def _compute_version_metrics(sales: Sales, fact_df: DataFrame) -> DataFrame:
    """Compute the mean price of the product versions sold in each slice, overall and by category."""
    category_col = "product_category_name"
    sold_versions = fact_df.select("slice_name", "product_key").distinct()
    avg_prices = (
        skew_aware_join(sold_versions, sales.versions(), "product_key")
        .groupingSets(
            [["slice_name"], ["slice_name", category_col]], "slice_name", category_col
        )
        .agg(
            F.expr("grouping_id() = 1 AS overall"),
            money_mean("product_price").alias("price"),
        )
    )
    kpi_spec = ("overall", "kpi", "'avg_product_price'", "price")
    return _unpivot_metrics(
        avg_prices,
        [kpi_spec, ("NOT overall", "avg_price_by_category", category_col, "price")],
    )


def _unpivot_metrics(
    totals: DataFrame, metric_specs: Sequence[tuple[str, str, str, str]]
) -> DataFrame:
    """Unpivot each row into one row per matching ``(condition, visual, label, value)`` spec."""
    stack_args = ", ".join(
        f"{condition}, '{visual}', {label}, DOUBLE({value})"
        for condition, visual, label, value in metric_specs
    )
    stack_expr = (
        f"stack({len(metric_specs)}, {stack_args}) AS (applies, visual, label, figure)"
    )
    return totals.selectExpr("slice_name", stack_expr).filter("applies").drop("applies")


def _compute_kpis(sales: Sales, order_totals: DataFrame) -> DataFrame:
    """Compute the KPIs from pre-aggregated rows that each include an ``orders`` count."""
    order_metrics = order_totals.agg(
        F.expr(_TOTAL_REVENUE_SQL),
        money_sum_from_cents("payment_cents").alias("fact_payment_sum"),
        *_freight_averages(),
    )
    avg_price = sales.versions().agg(
        money_mean("product_price").alias("avg_product_price")
    )
    return combine_single_row_dfs(
        [order_metrics, total_customers(sales), avg_price]
    ).select(
        "total_revenue",
        "fact_payment_sum",
        "total_customers",
        "avg_product_price",
        "avg_freight_per_line",
        "avg_freight_per_order",
    )


def _compute_quarterly_revenue(sales: Sales, order_totals: DataFrame) -> DataFrame:
    quarterly_totals = (
        sales.in_calendar(order_totals)
        .groupBy("year", "quarter")
        .agg(F.expr(_TOTAL_REVENUE_SQL))
    )
    return quarterly_totals.select(
        quarter_label().alias("quarter_year"), "total_revenue"
    )


def _sum_columns(*col_names: str) -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in col_names]


def _freight_averages() -> list[Column]:
    total_freight = money_sum_from_cents("freight_cents")
    return [
        F.try_divide(total_freight, F.sum("freight_lines")).alias(
            "avg_freight_per_line"
        ),
        F.try_divide(total_freight, F.sum("orders")).alias("avg_freight_per_order"),
    ]
