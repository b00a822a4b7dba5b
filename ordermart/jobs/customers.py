"""Jobs for customer spend, RFM scores, segments and cohorts."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import clustering, quality, rfm, sketches
from ordermart.operators.rfm import CUSTOMER_ID_COLUMN
from ordermart.plans import incremental
from ordermart.plans.clean_tables import CleanTables
from ordermart.plans.warehouse import Warehouse
from ordermart.reports import analyses
from ordermart.session import map_concurrently, run_concurrently
from ordermart.sources.operational import create_parquet_source
from ordermart.sources.scratch import create_scratch_folder
from ordermart.sources.tables import ParquetTable

log = logging.getLogger(__name__)

EARLIER_SNAPSHOT = date(2018, 1, 1)

_CUSTOMER_INPUTS = ["customers", "orders", "distinct_payments"]


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders eligible for RFM scoring: matched to an account and not canceled.

    The status must be non-null and differ from the exact string ``canceled``.
    """
    tables = CleanTables.from_folder(spark, data_dir)
    valid_df = rfm.valid_orders(tables.purchases, tables.accounts)
    return valid_df.select(
        CUSTOMER_ID_COLUMN, "order_id", "order_status", "order_purchase_timestamp"
    )


def order_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid, paid order with its customer and payment total.

    The total includes all distinct payments, not just the first. It feeds customer scoring and
    cohort analysis.
    """
    tables = CleanTables.from_folder(spark, data_dir)
    return rfm.compute_order_spend(tables.purchases, tables.accounts, tables.payments)


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value per customer, across all their accounts.

    Recency is the number of days from the customer's last purchase to the shop's latest order,
    frequency is the paid order count, and monetary value is total spend. Customers with no spend
    are excluded.
    """
    return CleanTables.from_folder(spark, data_dir).rfm_metrics


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's RFM metrics from 1 to 5 using exact quintiles.

    Five is best: most recent, most frequent, highest spend. Quintiles are equal in size, so tied
    customers may receive different scores.
    """
    return rfm.compute_rfm_scores(rfm_metrics(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a marketing segment to each scored customer.

    Recency and frequency scores map to one of seven segments used for campaign targeting, from
    ``Champions`` to ``Hibernating``.
    """
    segment = rfm.segment_label().alias("segment")
    scores_df = rfm_scores(spark, data_dir)
    return scores_df.select(
        CUSTOMER_ID_COLUMN, "recency_score", "frequency_score", "rfm_score", segment
    )


def customer_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one city and state per customer, taken from their account with the lowest ID.

    A customer's accounts can have different addresses, but reports by state must count each
    customer once.
    """
    return rfm.customer_location(CleanTables.from_folder(spark, data_dir).customers)


def build_dim_customer(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Write the distinct payments and the customer dimension, and return the stored dimension.

    Logs the number of duplicated payments before and after deduplication.
    """
    warehouse = Warehouse(spark, root)
    inputs = [*_CUSTOMER_INPUTS, "order_payments"]
    warehouse.write_clean_zone(create_parquet_source(spark, data_dir), inputs)

    def log_duplicate_count(table_name: str) -> None:
        duplicate_count = quality.find_duplicates(
            warehouse.clean[table_name].read()
        ).count()
        log.info("%d payments occur more than once in %s", duplicate_count, table_name)

    run_concurrently(
        spark,
        lambda: log_duplicate_count("order_payments"),
        lambda: log_duplicate_count("distinct_payments"),
        lambda: warehouse.write_dim_customer(warehouse.clean_tables()),
    )
    return warehouse.dim_customer.read()


def upsert_dim_customer(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    cutoff: date = EARLIER_SNAPSHOT,
) -> DataFrame:
    """Rescore existing customers and insert new ones, preserving existing surrogate keys.

    If the warehouse has no customer dimension, it is initialized from a snapshot as of ``cutoff``.
    """
    warehouse = Warehouse(spark, root)
    warehouse.write_clean_zone(create_parquet_source(spark, data_dir), _CUSTOMER_INPUTS)
    tables = warehouse.clean_tables()
    if not warehouse.dim_customer.is_revisable():
        warehouse.write_dim_customer(tables.purchased_before(cutoff))
    return incremental.upsert_customers(warehouse, tables)


def segment_migration(
    spark: SparkSession, data_dir: str, *, cutoff: date = EARLIER_SNAPSHOT
) -> DataFrame:
    """Summarize customer segment transitions and spend since ``cutoff``.

    Each snapshot is scored independently. Transitions to ``At Risk`` or ``Hibernating`` indicate
    churn.
    """
    tables = CleanTables.from_folder(spark, data_dir)
    previous_df, current_df = map_concurrently(
        spark,
        lambda snapshot: rfm.segments(snapshot.rfm_metrics),
        [tables.purchased_before(cutoff), tables],
    )
    return analyses.segment_migration(previous_df, current_df)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spend for each acquisition cohort.

    Customers are grouped into cohorts by the month of their first paid order. Months in which a
    cohort made no purchases are omitted.
    """
    return analyses.cohort_retention(order_spend(spark, data_dir))


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the rule-based segments by clustering on recency, frequency and spend.

    Segments ignore spend and can separate tied customers. K-means, initialized from the segment
    means, finds each customer's nearest cluster and how typical they are of it.
    """
    segments_df = rfm.segments(rfm_metrics(spark, data_dir))
    return clustering.rfm_clusters(
        segments_df.filter(f"{CUSTOMER_ID_COLUMN} IS NOT NULL")
    )


def approx_rfm_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quintile boundaries for scoring customers between full refreshes.

    Each boundary is an observed value with a rank error of at most 0.05% of the customer count.
    """
    return sketches.estimate_rfm_cutpoints(rfm_metrics(spark, data_dir))


def approx_buyers(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Write a compact buyer sketch per month and state, and estimate distinct buyers per period.

    Monthly distinct counts cannot be summed into yearly counts, but sketches can be merged. Order
    counts are exact; buyer counts have a standard error below 1%.
    """
    tables = CleanTables.from_folder(spark, data_dir)
    path = f"{root or create_scratch_folder(spark, 'sketches')}/buyer_sketches"
    sketch_table = ParquetTable(spark, path, sketches.BUYER_SKETCHES_SCHEMA)
    orders_df = rfm.valid_orders(tables.purchases, tables.customers)
    sketch_table.overwrite(sketches.build_monthly_buyer_sketches(orders_df))
    return sketches.estimate_buyers_by_period(sketch_table.read())
