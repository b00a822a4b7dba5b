"""Approximate aggregations that use bounded-size sketches instead of an exact sort or distinct."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ordermart.functions.dates import SECONDS_PER_DAY, seconds_between
from ordermart.operators.frames import skew_aware_join
from ordermart.operators.rfm import MEASURES, CUSTOMER_ID_COLUMN
from ordermart.schemas import DATE, LONG, STRING, schema

BUYER_SKETCHES_SCHEMA = schema(
    month=DATE, customer_state=STRING, total_orders=LONG, buyers=BinaryType()
)

# 2^14 registers give a standard error of 0.8% in about 8 KB.
_BUYER_SKETCH_BITS = 14
# The percentile rank error is at most 1 / accuracy of the row count.
_PERCENTILE_ACCURACY = 2_000


def build_monthly_buyer_sketches(valid_orders: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of customers per purchase month and state."""
    # Hash the IDs because the sketch ignores empty strings.
    customer_hash = F.when(
        F.isnotnull(CUSTOMER_ID_COLUMN), F.xxhash64(CUSTOMER_ID_COLUMN)
    )
    month = F.expr("trunc(CAST(order_purchase_timestamp AS DATE), 'month') AS month")
    return valid_orders.groupBy(month, "customer_state").agg(
        F.count("*").alias("total_orders"),
        F.hll_sketch_agg(customer_hash, _BUYER_SKETCH_BITS).alias("buyers"),
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up orders and approximate distinct customers per state by month, year and ``all``."""
    period = "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all'))"
    return (
        sketches.selectExpr("*", f"{period} AS period")
        .groupBy("period", "customer_state")
        .agg(
            F.expr("sum(total_orders) AS total_orders"),
            F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS approx_customers"),
        )
    )


def estimate_rfm_cutpoints(
    metrics: DataFrame, percentiles: Sequence[int] = (20, 40, 60, 80)
) -> DataFrame:
    """Estimate percentiles of the RFM measures, with one row per measure and ``share_pct``."""
    summary = metrics.selectExpr(
        "count(*) AS total_customers",
        *(
            f"{_approx_percentile_sql(f'CAST({name} AS DOUBLE)', percentiles)} AS {name}"
            for name in MEASURES
        ),
    )
    return (
        summary.unpivot("total_customers", MEASURES, "measure", "cutpoints")
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("position", "share_pct")
        )
        .selectExpr(
            "measure", "share_pct", "total_customers", "cutpoints[position] AS cutpoint"
        )
    )


def estimate_delivery_percentiles(
    orders: DataFrame, customers: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of days from purchase to delivery, by the ordering account's state."""
    seconds = seconds_between(
        "order_purchase_timestamp", "order_delivered_customer_date"
    )
    deliveries = orders.filter("order_delivered_customer_date IS NOT NULL").select(
        "customer_id", (seconds.cast("double") / SECONDS_PER_DAY).alias("days")
    )
    return (
        skew_aware_join(deliveries, customers, "customer_id", "left")
        .groupBy("customer_state")
        .agg(
            F.expr("count(*) AS total_orders"),
            F.expr(f"{_approx_percentile_sql('days', percentiles)} AS days"),
        )
        .selectExpr(
            "customer_state",
            "total_orders",
            *(
                f"days[{position}] AS p{percentile}_days"
                for position, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_bestsellers(items: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find products whose estimated share of units sold is at least ``min_share``, in one pass.

    The estimation error is below ``min_share / 5`` of the total units.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    return (
        items.filter("product_id IS NOT NULL")
        .selectExpr(
            f"approx_top_k(product_id, {top_k}, {max_items_tracked}) AS top",
            "count(*) AS total",
        )
        .selectExpr("inline(top) AS (product_id, approx_units)", "total AS total_units")
        .filter(f"approx_units >= {min_share} * total_units")
    )


def _approx_percentile_sql(value_expr: str, percentiles: Sequence[int]) -> str:
    fractions = ", ".join(str(percentile / 100) for percentile in percentiles)
    return (
        f"approx_percentile({value_expr}, array({fractions}), {_PERCENTILE_ACCURACY})"
    )
