"""Build the late-delivery label and the five order features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.frames import skew_aware_join
from ordermart.plans.clean_tables import CleanTables
from ordermart.schemas import INT, LONG, MONEY_TOTAL, STRING, schema

LABEL = "is_late"
FEATURE_SCHEMA = schema(
    customer_state=STRING,
    total_freight=MONEY_TOTAL,
    total_weight_g=LONG,
    approval_delay_days=INT,
    purchase_day_of_week=INT,
)
FEATURES = FEATURE_SCHEMA.names
STATE, *NUMERIC_FEATURES = FEATURES

# Bin widths for reporting continuous features.
_BIN_WIDTHS = {"total_freight": 10, "total_weight_g": 1000}


def order_logistics(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute ``total_freight`` and ``total_weight_g`` per order; null if no item has a value."""
    weights = products.select("product_id", "product_weight_g")
    return (
        skew_aware_join(items, weights, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.expr("sum(freight_value) AS total_freight"),
            F.expr("sum(product_weight_g) AS total_weight_g"),
        )
    )


def order_logistics_from_tables(tables: CleanTables) -> DataFrame:
    """Compute ``order_logistics`` from the clean tables."""
    return order_logistics(
        tables.items, tables.table("products", through="product_weight_g")
    )


def label_late_orders(orders: DataFrame) -> DataFrame:
    """Add the late label, dropping orders that lack an actual or estimated delivery time.

    Full timestamps are compared, so a morning delivery is late if the estimate is 00:00 that day.
    """
    is_late = F.expr(
        "INT(order_delivered_customer_date > order_estimated_delivery_date)"
    )
    return orders.withColumn(LABEL, is_late).filter(f"{LABEL} IS NOT NULL")


def filter_open_orders(orders: DataFrame) -> DataFrame:
    """Return orders that are neither delivered nor canceled."""
    return orders.filter(
        "order_delivered_customer_date IS NULL AND NOT order_status <=> 'canceled'"
    )


def enrich_orders(
    orders: DataFrame, customers: DataFrame, logistics: DataFrame
) -> DataFrame:
    """Left-join the logistics totals and customer state to each order.

    ``orders`` may be a change feed with any number of rows per order.
    """
    with_totals = skew_aware_join(orders, logistics, "order_id", "left")
    states = customers.select("customer_id", STATE)
    return skew_aware_join(with_totals, states, "customer_id", "left")


def add_time_features(orders: DataFrame) -> DataFrame:
    """Add the approval delay in calendar days (0 if missing) and purchase weekday (Sunday = 1)."""
    purchase_date = "CAST(order_purchase_timestamp AS DATE)"
    return orders.selectExpr(
        "*",
        f"coalesce(datediff(CAST(order_approved_at AS DATE), {purchase_date}), 0) AS approval_delay_days",
        f"dayofweek({purchase_date}) AS purchase_day_of_week",
    )


def add_features(
    orders: DataFrame, customers: DataFrame, logistics: DataFrame
) -> DataFrame:
    """Add the five features to orders. Only the state can be null."""
    totals = {
        "total_freight": F.expr("coalesce(total_freight, 0)"),
        "total_weight_g": F.expr("coalesce(total_weight_g, 0)"),
    }
    return enrich_orders(add_time_features(orders), customers, logistics).withColumns(
        totals
    )


def build_order_features(tables: CleanTables) -> DataFrame:
    """Return all clean orders with their features, regardless of delivery status."""
    return add_features(
        tables.orders, tables.customers, order_logistics_from_tables(tables)
    )


def examples(order_features: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the ID, features, label and any ``extra_cols`` for orders that can be labelled."""
    return label_late_orders(order_features).select(
        "order_id", *FEATURES, LABEL, *extra_cols
    )


def delivery_features(tables: CleanTables, *extra_cols: str) -> DataFrame:
    """Build labelled ``examples`` from the clean orders."""
    return examples(build_order_features(tables), *extra_cols)


def late_rate_by_band(features: DataFrame) -> DataFrame:
    """Compute the late-delivery rate per feature and bin (``band``) in a single pass."""
    bin_exprs = {name: name for name in FEATURES} | {
        name: f"floor({name} / {width}) * {width}"
        for name, width in _BIN_WIDTHS.items()
    }
    return (
        features.selectExpr(
            LABEL, *(f"STRING({expr}) AS {name}" for name, expr in bin_exprs.items())
        )
        .unpivot(LABEL, FEATURES, "driver", "band")
        .groupBy("driver", "band")
        .agg(F.count("*").alias("total_orders"), F.sum(LABEL).alias("late_orders"))
        .selectExpr("*", "late_orders / total_orders AS late_rate")
    )
