"""Streaming jobs.

Each job reads an input table as a file stream, processes all available data and returns its output
table. Rerunning with the same ``root`` processes only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import quality
from ordermart.operators.frames import union_with_label
from ordermart.plans.clean_tables import CleanTables
from ordermart.plans.warehouse import Warehouse
from ordermart.reports import controls
from ordermart.schemas import SOURCE_TABLES
from ordermart.sources.operational import create_parquet_source, stream_input
from ordermart.streaming.items import FactLoadPipeline, PriceVersionsPipeline
from ordermart.streaming.landing import CsvIngestionPipeline
from ordermart.streaming.order_feed import (
    CurrentOrdersPipeline,
    LateDeliveryRiskPipeline,
    StatusCountsPipeline,
)
from ordermart.streaming.payments import (
    DistinctPaymentsPipeline,
    PaidOrdersPipeline,
    RfmPipeline,
)


def stream_source_files(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Ingest CSV lines into the five typed raw tables and profile each table.

    Parsing matches the batch load. Each line is ingested exactly once, even across restarts;
    identical records on different lines are not deduplicated.
    """
    pipeline = CsvIngestionPipeline(spark, root).catch_up(
        stream_input(spark, data_dir, "source_csv_lines")
    )
    profiles = {
        name: quality.profile_ids(pipeline.read(name)) for name in SOURCE_TABLES
    }
    return union_with_label("source_table", profiles)


def stream_distinct_payments(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Validate and deduplicate a stream of payments, emitting each exactly once.

    Payments have no event time, so duplicates are detected no matter how late they arrive.
    """
    payments = stream_input(spark, data_dir, "raw_order_payments")
    return DistinctPaymentsPipeline(spark, root).catch_up(payments).read()


def stream_paid_orders(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Join the payment and order streams to add the purchase date to each payment.

    Either side may arrive first, with no limit on the delay. A payment is emitted as soon as both
    sides have arrived.
    """
    orders = stream_input(spark, data_dir, "raw_orders")
    payments = stream_input(spark, data_dir, "raw_order_payments")
    return PaidOrdersPipeline(spark, root).catch_up(orders, payments).read()


def stream_rfm_metrics(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Update each customer's recency, frequency and monetary (RFM) metrics as payments arrive.

    Orders and accounts are read once at startup. After all available payments are processed, the
    table matches ``rfm_metrics``.
    """
    pipeline = RfmPipeline(spark, CleanTables.from_folder(spark, data_dir), root)
    return pipeline.catch_up(stream_input(spark, data_dir, "raw_order_payments")).read()


def stream_order_upserts(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Upsert the current state of each order from a stream of out-of-order changes.

    The change with the latest event time is kept, regardless of arrival order.
    """
    updates = stream_input(spark, data_dir, "raw_order_updates")
    return CurrentOrdersPipeline(spark, root).catch_up(updates).read()


def stream_status_counts(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Count total and late-arriving order changes by day and status.

    A change is late if it arrives more than 24 hours after its event time. It still counts toward
    its event date, so counts for past days are updated.
    """
    updates = stream_input(spark, data_dir, "raw_order_updates")
    return StatusCountsPipeline(spark, root).catch_up(updates).read()


def stream_late_risk(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Score orders for late-delivery risk as soon as they are reported approved or shipped.

    The first run trains and saves the random forest model. Later runs with the same root reuse it
    to keep scores comparable.
    """
    pipeline = LateDeliveryRiskPipeline(
        spark, CleanTables.from_folder(spark, data_dir), root
    )
    return pipeline.catch_up(stream_input(spark, data_dir, "raw_order_updates")).read()


def stream_price_versions(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Maintain the SCD Type 2 price history from a stream of order items, including late arrivals.

    After all available items are processed, the versions match those of ``build_dim_product``,
    regardless of arrival order.
    """
    pipeline = PriceVersionsPipeline(
        spark, CleanTables.from_folder(spark, data_dir).purchases, root
    )
    return pipeline.catch_up(stream_input(spark, data_dir, "raw_order_items")).read()


def stream_fact_sales(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Stream order items into the sales fact table and return totals by purchase date.

    Dimensions are built only on the first run, because existing fact rows reference their surrogate
    keys. The output is a regular warehouse that supports reports, checks and catalog registration.
    """
    warehouse = Warehouse(spark, root)
    if not (
        warehouse.dim_product.is_complete() and warehouse.dim_customer.is_complete()
    ):
        warehouse.build_dimensions(create_parquet_source(spark, data_dir))
    pipeline = FactLoadPipeline(warehouse, f"{warehouse.root}/stream")
    fact = pipeline.catch_up(stream_input(spark, data_dir, "raw_order_items")).read()
    return controls.compute_fact_totals(
        fact, warehouse.dim_product.read(), ["order_purchase_date_key"]
    )
