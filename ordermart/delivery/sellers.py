"""Seller-level shipping deadline and late-delivery metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.delivery.features import LABEL
from ordermart.operators.frames import skew_aware_join


def seller_handover(items: DataFrame, labelled_orders: DataFrame) -> DataFrame:
    """Count each seller's orders, missed shipping deadlines, late deliveries, and their overlap.

    A seller's deadline is the earliest among their items in the order. Multi-seller orders count
    once per seller. A null deadline or carrier handover time does not count as a missed deadline.
    """
    deadlines = items.groupBy("seller_id", "order_id").agg(
        F.expr("min(shipping_limit_date) AS deadline")
    )
    return (
        skew_aware_join(deadlines, labelled_orders, "order_id")
        .selectExpr(
            "seller_id", LABEL, "order_delivered_carrier_date > deadline AS missed"
        )
        .groupBy("seller_id")
        .agg(
            F.expr("count(*) AS total_orders"),
            F.expr("count_if(missed) AS missed_deadlines"),
            F.expr(f"count_if({LABEL} = 1) AS late_orders"),
            F.expr(f"count_if(missed AND {LABEL} = 1) AS late_after_missed_deadline"),
        )
    )
