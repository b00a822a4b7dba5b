"""Jobs that clean the raw tables and report on data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import cleaning, quality
from ordermart.operators.frames import union_all, union_with_label
from ordermart.plans.clean_tables import CleanTables
from ordermart.plans.warehouse import Warehouse
from ordermart.schemas import FACT_PARTITION_COLUMNS, SOURCE_KEYS, SOURCE_TABLES
from ordermart.sources.operational import create_parquet_source, read_input


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account, with a trimmed lowercase city and a trimmed uppercase state.

    Addresses are free text, so without normalization reports would list the same state several
    times. Only spaces are trimmed, and accents are preserved.
    """
    return CleanTables.from_folder(spark, data_dir).customers


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product, with a normalized category and only positive measurements.

    A missing category defaults to ``unknown``. Non-positive weights and sizes are set to null so
    they do not reduce an order's total weight.
    """
    return CleanTables.from_folder(spark, data_dir).products


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders, then drop rows missing an account or a purchase timestamp.

    Both fields are required to join an order to a customer and a date. All statuses are retained,
    since canceled orders still provide product prices.
    """
    return CleanTables.from_folder(spark, data_dir).orders


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with an order ID, a product ID and a positive price, one row per order line.

    Validation runs before deduplication, so an invalid row never displaces a valid row with the
    same key. Freight is not validated.
    """
    return CleanTables.from_folder(spark, data_dir).items


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with an order ID and a non-negative amount, including duplicates.

    Zero-value payments are retained because they still mark an order as paid.
    """
    return cleaning.PAYMENTS.clean(read_input(spark, data_dir, "raw_order_payments"))


def distinct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated clean payments used for spend, revenue and the fact table.

    Only exact duplicates are removed. Payments that share an order ID and sequence number but
    differ in any other column are all retained.
    """
    return CleanTables.from_folder(spark, data_dir).payments


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates in the clean payments that would inflate spend.

    Each row includes its occurrence count so the source system's owners can investigate.
    """
    return quality.find_duplicates(clean_payments(spark, data_dir))


def build_clean_zone(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Write the five clean tables and return their row counts before and after cleaning.

    A spike in removed rows indicates an upstream issue; ``quarantine_rejected_rows`` reports the
    rejection reasons.
    """
    source = create_parquet_source(spark, data_dir)
    warehouse = Warehouse(spark, root)
    warehouse.write_clean_zone(source, SOURCE_TABLES)
    return quality.audit_row_counts(
        {name: source(name) for name in SOURCE_TABLES},
        {name: warehouse.clean[name].read() for name in SOURCE_TABLES},
    )


def upsert_orders(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Upsert the change feed into the clean orders table and return the outcome for each order.

    If the warehouse has no clean orders, they are first loaded from the raw table. Incremental
    loads on the same ``root`` rewrite only the affected monthly partitions and produce the same
    result as applying the whole feed in one batch.
    """
    warehouse = Warehouse(spark, root)
    if not warehouse.clean["orders"].is_complete():
        warehouse.write_clean_zone(create_parquet_source(spark, data_dir), ["orders"])
    warehouse.apply_order_updates(read_input(spark, data_dir, "raw_order_updates"))
    return warehouse.order_changes.current.read().drop(
        "changed_at", *FACT_PARTITION_COLUMNS
    )


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Quarantine all raw rows rejected during cleaning and count them by table and reason.

    Rows are stored unchanged so they can be fixed and reprocessed. When rows share a key, all but
    the retained row count as duplicates.
    """
    warehouse = Warehouse(spark, root)
    warehouse.write_quarantine(create_parquet_source(spark, data_dir))
    reasons = {
        name: table.read().select("reason")
        for name, table in warehouse.quarantine.items()
    }
    by_reason = union_with_label("table_name", reasons).groupBy("table_name", "reason")
    return by_reason.agg(F.count("*").alias("rejected_rows"))


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in the raw tables that have multiple rows with conflicting values.

    Conflicts cause either data loss during deduplication or double counting. Exact duplicates are
    harmless and are not reported.
    """
    source = create_parquet_source(spark, data_dir)
    conflicts = {
        name: quality.conflicting_keys(source(name), key)
        for name, key in SOURCE_KEYS.items()
    }
    return union_with_label("table_name", conflicts)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan rows that joins would drop, for each relationship between clean tables.

    Distinct missing keys are also counted, to distinguish one missing record from many.
    """
    tables = CleanTables.from_folder(spark, data_dir)
    dfs = {
        "customers": tables.table("customers", through="customer_id"),
        "products": tables.table("products", through="product_id"),
        "orders": tables.purchases,
        "items": tables.table("order_items", through="product_id"),
        "payments": tables.payments,
    }
    relationships = {
        "customer_id": [("orders", "customers")],
        "product_id": [("items", "products")],
        "order_id": [
            ("items", "orders"),
            ("payments", "orders"),
            ("orders", "items"),
            ("orders", "payments"),
        ],
    }
    return union_all(
        quality.count_orphans(dfs, key, pairs) for key, pairs in relationships.items()
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payment total differs from their item prices plus freight.

    Differences of one cent or more are reported. Each order is classified as ``no_items``,
    ``no_payments``, ``overpaid`` or ``underpaid``.
    """
    tables = CleanTables.from_folder(spark, data_dir)
    return quality.payment_reconciliation(
        tables.purchases, tables.items, tables.payments
    )


def order_timeline_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean orders whose timestamps are inconsistent with each other or with the status.

    These rows pass cleaning, but the late label and approval delay are derived from their
    timestamps.
    """
    return quality.find_timeline_violations(
        CleanTables.from_folder(spark, data_dir).orders
    )
