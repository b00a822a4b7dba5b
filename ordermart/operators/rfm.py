"""Recency, frequency and monetary (RFM) metrics per customer, and the customer dimension.

Orders reference accounts (``customer_id``). A customer (``customer_unique_id``) may have many.
Accounts with a null ``customer_unique_id`` are grouped as one anonymous customer, which is included
in scoring but excluded from the dimension.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.literals import sql_literal
from ordermart.operators.cleaning import dedupe_by_key
from ordermart.operators.frames import skew_aware_join
from ordermart.operators.ranking import with_global_row_number
from ordermart.operators.tiles import build_ntile_columns
from ordermart.schemas import DIM_CUSTOMER
from ordermart.session import run_concurrently
from ordermart.sources.scratch import materialize

CUSTOMER_ID_COLUMN = "customer_unique_id"
MEASURES = ["recency", "frequency", "monetary"]
SCORE_COLUMNS = [f"{measure}_score" for measure in MEASURES]
QUINTILES = 5

# Marketing segment -> (recency scores, frequency scores).
SEGMENTS = {
    "Champions": ([5], [4, 5]),
    "Loyal Customers": ([3, 4], [4, 5]),
    "Potential Loyalists": ([4, 5], [2, 3]),
    "At Risk": ([1, 2], [3, 4]),
    "New Customers": ([5], [1]),
    "Hibernating": ([1, 2], [1, 2]),
}
OTHER_SEGMENT = "Others"

_NOT_CANCELED = "order_status <> 'canceled'"


def valid_orders(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join orders to their accounts, excluding orders whose status is null or ``canceled``."""
    return skew_aware_join(orders.filter(_NOT_CANCELED), accounts, "customer_id")


def sum_payments_by_order(payments: DataFrame) -> DataFrame:
    """Sum each order's payments as ``order_total_spend``."""
    return payments.groupBy("order_id").agg(
        F.expr("sum(payment_value) AS order_total_spend")
    )


def compute_order_spend(
    orders: DataFrame, accounts: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return valid orders that have a payment, with their customer and total spend."""
    paid_orders = valid_orders(
        orders.join(sum_payments_by_order(payments), "order_id"), accounts
    )
    return paid_orders.select(
        CUSTOMER_ID_COLUMN, "order_id", "order_purchase_timestamp", "order_total_spend"
    )


def paying_people(
    orders: DataFrame, accounts: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the customer IDs that belong in the customer dimension, without computing scores.

    Clean payments are never negative, so one positive payment implies positive total spend.
    """
    paid_order_ids = payments.filter("payment_value > 0").select("order_id").distinct()
    paying_accounts = (
        orders.filter(_NOT_CANCELED)
        .join(paid_order_ids, "order_id")
        .select("customer_id")
    )
    buyers = paying_accounts.distinct().join(accounts, "customer_id")
    return (
        buyers.select(CUSTOMER_ID_COLUMN)
        .filter(f"{CUSTOMER_ID_COLUMN} IS NOT NULL")
        .distinct()
    )


def rfm_metrics(
    orders: DataFrame, accounts: DataFrame, payments: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Compute recency, frequency and monetary value for each customer with positive spend.

    Recency is relative to the latest valid purchase overall, paid or not, so results do not depend
    on the run date. The aggregates are materialized, so scoring can scan the result cheaply.
    """
    purchases = (
        orders.filter(_NOT_CANCELED)
        .join(sum_payments_by_order(payments), "order_id", "left")
        .selectExpr(
            "customer_id",
            "DATE(order_purchase_timestamp) AS last_order",
            "IF(order_total_spend IS NULL, NULL, DATE(order_purchase_timestamp)) AS last_purchase",
            "BIGINT(order_total_spend IS NOT NULL) AS frequency",
            "order_total_spend AS monetary",
        )
    )
    agg_exprs = [
        F.expr("max(last_order) AS last_order"),
        F.expr("max(last_purchase) AS last_purchase"),
        F.expr("sum(frequency) AS frequency"),
        F.expr("CAST(sum(monetary) AS DECIMAL(30, 2)) AS monetary"),
    ]
    if not bucketed:
        # Pre-aggregate to one row per account so that high-volume accounts do not skew the join.
        purchases = purchases.groupBy("customer_id").agg(*agg_exprs)
    customer_purchases = purchases.join(accounts, "customer_id")
    activity = materialize(
        customer_purchases.groupBy(CUSTOMER_ID_COLUMN).agg(*agg_exprs), "activity"
    )
    return compute_metrics_as_of(
        activity, activity.selectExpr("max(last_order)").first()[0]
    )


def compute_metrics_as_of(activity: DataFrame, as_of_date: date | None) -> DataFrame:
    """Return RFM metrics for customers with positive spend, with recency as of ``as_of_date``."""
    recency = F.expr(f"datediff({sql_literal(as_of_date)}, last_purchase) AS recency")
    return activity.filter("monetary > 0").select(
        CUSTOMER_ID_COLUMN, recency, "frequency", "monetary"
    )


def compute_rfm_scores(metrics: DataFrame, num_tiles: int = QUINTILES) -> DataFrame:
    """Score each measure from 1 to ``num_tiles`` using an exact ``ntile`` over all customers.

    Ties are broken by customer ID, so equal values may score differently. Higher is always better.
    """
    scored = metrics.withColumns(_build_score_columns(metrics, MEASURES, num_tiles))
    return scored.select(
        *metrics.columns, *SCORE_COLUMNS, rfm_code().alias("rfm_score")
    )


def segments(metrics: DataFrame) -> DataFrame:
    """Add only the ``segment`` column, skipping the monetary score, which it does not depend on."""
    scored = metrics.withColumns(
        _build_score_columns(metrics, ["recency", "frequency"], QUINTILES)
    )
    return scored.select(*metrics.columns, segment_label().alias("segment"))


def rfm_code() -> Column:
    """Concatenate the three scores into a code such as ``543``."""
    return F.concat_ws("", *SCORE_COLUMNS)


def segment_label() -> Column:
    """Map a row's recency and frequency scores to a segment name."""
    cases = " ".join(
        f"WHEN recency_score BETWEEN {min(recency)} AND {max(recency)}"
        f" AND frequency_score BETWEEN {min(frequency)} AND {max(frequency)} THEN '{name}'"
        for name, (recency, frequency) in SEGMENTS.items()
    )
    return F.expr(f"CASE {cases} ELSE '{OTHER_SEGMENT}' END")


def customer_location(customers: DataFrame) -> DataFrame:
    """Return each customer's city and state from their account with the lowest ``customer_id``."""
    addresses = customers.select(
        CUSTOMER_ID_COLUMN, "customer_id", "customer_city", "customer_state"
    )
    return dedupe_by_key(addresses, [CUSTOMER_ID_COLUMN]).drop("customer_id")


def dim_customer(metrics: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the customer dimension, assigning surrogate keys from 1 in customer ID order."""
    identified_customers = metrics.filter(f"{CUSTOMER_ID_COLUMN} IS NOT NULL")
    keyed_customers, score_columns = run_concurrently(
        metrics.sparkSession,
        lambda: with_global_row_number(
            identified_customers, [CUSTOMER_ID_COLUMN], "cust_key"
        ),
        lambda: _build_score_columns(metrics, MEASURES, QUINTILES),
    )
    derived_columns = {
        "cust_key": F.expr("CAST(cust_key AS INT)"),
        "monetary": F.expr("CAST(monetary AS DOUBLE)"),
        "rfm_score": rfm_code(),
        "segment": segment_label(),
    }
    return (
        keyed_customers.join(customer_location(customers), CUSTOMER_ID_COLUMN, "left")
        .withColumns(score_columns)
        .withColumns(derived_columns)
        .select(DIM_CUSTOMER.names)
    )


def _build_score_columns(
    metrics: DataFrame, measures: Sequence[str], num_tiles: int
) -> dict[str, Column]:
    """Build an ``ntile`` score column per measure, inverted for recency, where lower is better."""
    return {
        f"{measure}_score": num_tiles + 1 - tile if measure == "recency" else tile
        for measure, tile in build_ntile_columns(
            metrics, CUSTOMER_ID_COLUMN, measures, num_tiles
        ).items()
    }
