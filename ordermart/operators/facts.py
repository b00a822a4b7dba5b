"""The sales fact table, at a grain of one row per order item and first payment of its order.

The first payment is repeated on every item and later payments are excluded, so ``payment_value``
does not sum to revenue. Reports aggregate payments per order instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import date_key, purchase_month
from ordermart.operators.day_ranges import partition_by_bounds
from ordermart.operators.frames import bucket_aware_join, skew_aware_join, union_all
from ordermart.operators.rfm import CUSTOMER_ID_COLUMN
from ordermart.schemas import FACT_PARTITION_COLUMNS, FACT_SALES

# A sales key packs a scope, a task ID and a row number into a non-negative 63-bit integer.
_KEY_BITS = 63
_ROW_BITS = 26
_MONTH_BITS = 17
_LOAD_BITS = 22

_ROW_SORT_COLUMNS = [
    "order_purchase_date_key",
    "order_id",
    "order_item_id",
    "payment_value",
    "payment_type",
]


def get_primary_payments(payments: DataFrame) -> DataFrame:
    """Return payments with sequence number 1. An order may have none or several distinct ones."""
    return payments.filter("payment_sequential = 1")


def summarize_payments(payments: DataFrame) -> DataFrame:
    """Return each order's total ``paid`` and the count and sum of its first payments."""
    return payments.groupBy("order_id").agg(
        F.expr("sum(payment_value) AS paid"),
        F.expr("count_if(payment_sequential = 1) AS first_payments"),
        F.expr("sum(IF(payment_sequential = 1, payment_value, NULL)) AS paid_first"),
    )


def join_customer_keys(
    orders: DataFrame,
    accounts: DataFrame,
    dim_customer: DataFrame,
    bucketed: bool = False,
) -> DataFrame:
    """Add ``cust_key`` to orders of any status, dropping those without a matching customer."""
    dated_orders = orders.withColumn(
        "purchase_date", F.expr("CAST(order_purchase_timestamp AS DATE)")
    )
    customer_orders = bucket_aware_join(
        dated_orders,
        accounts.select("customer_id", CUSTOMER_ID_COLUMN),
        "customer_id",
        bucketed,
    )
    keyed_orders = skew_aware_join(
        customer_orders,
        dim_customer.select(CUSTOMER_ID_COLUMN, "cust_key"),
        CUSTOMER_ID_COLUMN,
    )
    return keyed_orders.select("order_id", "cust_key", "order_status", "purchase_date")


def order_headers(
    orders: DataFrame,
    accounts: DataFrame,
    payments: DataFrame,
    dim_customer: DataFrame,
    bucketed: bool = False,
) -> DataFrame:
    """Return one row per keyed order and first payment, or a single row if the order has none."""
    primary_payments = get_primary_payments(payments).select(
        "order_id", "payment_value", "payment_type"
    )
    keyed_orders = join_customer_keys(orders, accounts, dim_customer, bucketed)
    if bucketed:
        return keyed_orders.join(primary_payments, "order_id", "left")
    # Emulate a left join, because only an inner join can split skew on the payments side.
    unmatched_orders = orders.select("order_id").join(
        primary_payments.select("order_id").distinct(), "order_id", "anti"
    )
    return skew_aware_join(
        keyed_orders, union_all([primary_payments, unmatched_orders]), "order_id"
    )


def build_order_lines(
    items: DataFrame, headers: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Join items to their order headers, producing one row per item and header."""
    return bucket_aware_join(items, headers, "order_id", bucketed)


def fact_rows(
    order_lines: DataFrame, product_keys: DataFrame, bounds: Sequence[float] = ()
) -> DataFrame:
    """Add all fact columns except ``sales_key`` to order lines; extra columns pass through.

    ``product_keys`` holds the key for each product and purchase date. If the dimension is stale,
    unmatched sales are kept with a null key for the integrity checks to detect. With ``bounds``,
    both sides are co-partitioned by date range, and the result keeps that partitioning.
    """
    join_keys = ["product_id", "purchase_date"]
    if bounds:
        order_lines = partition_by_bounds(order_lines, bounds)
        product_keys = partition_by_bounds(product_keys, bounds)
        keyed_lines = order_lines.join(
            product_keys, [*join_keys, "_range"], "left"
        ).drop("_range")
    else:
        keyed_lines = skew_aware_join(order_lines, product_keys, join_keys, "left")
    amount_columns = ("price", "freight_value", "payment_value")
    return keyed_lines.withColumns(
        {
            **{name: F.expr(f"CAST({name} AS DOUBLE)") for name in amount_columns},
            "order_purchase_date_key": date_key("purchase_date"),
            **purchase_month("purchase_date"),
        }
    )


def assign_sales_keys_by_month(df: DataFrame, in_ranges: bool = False) -> DataFrame:
    """Partition and sort complete months for writing, and add ``sales_key``.

    Each month has its own key range, so it can be overwritten without reading the others. Set
    ``in_ranges`` to skip the shuffle when ``df`` is already partitioned by date range.
    """
    return _assign_sales_keys(
        df, "order_year * 12 + order_month", _MONTH_BITS, in_ranges
    )


def assign_sales_keys_by_load(df: DataFrame, load_number: int) -> DataFrame:
    """Partition and sort one load for writing, and add ``sales_key`` from the load's key range.

    These keys are negative, so they never collide with keys assigned by month.
    """
    keyed = _assign_sales_keys(df, str(load_number), _LOAD_BITS)
    return keyed.withColumn("sales_key", F.bitwise_not("sales_key"))


def compute_month_checksums(df: DataFrame) -> dict[tuple[int, int], tuple]:
    """Return each month's row count and content checksum, ignoring row order and sales keys."""
    content_columns = FACT_SALES.names[1:]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*content_columns, *map(F.isnull, content_columns)).cast(
        "decimal(38, 0)"
    )
    checksums = (
        df.groupBy(*FACT_PARTITION_COLUMNS).agg(F.count("*"), F.sum(row_hash)).collect()
    )
    return {row[:2]: row[2:] for row in checksums}


def _assign_sales_keys(
    df: DataFrame, scope_sql: str, scope_bits: int, in_ranges: bool = False
) -> DataFrame:
    """Generate surrogate keys within the write tasks, avoiding an extra pass over the data.

    Rebalancing spreads a large month across several tasks. The sort defines a total order, so a
    retried task generates the same keys.
    """
    task_bits = _KEY_BITS - scope_bits - _ROW_BITS
    key_parts = {
        "_scope": F.expr(f"CAST({scope_sql} AS BIGINT)"),
        "_task": F.expr("CAST(spark_partition_id() AS BIGINT)"),
        "_row": F.expr(f"monotonically_increasing_id() & {2**33 - 1}"),
    }
    sales_key = F.expr(
        f"""IF((_scope >> {scope_bits}) | (_task >> {task_bits}) | (_row >> {_ROW_BITS}) = 0,
               (_scope << {task_bits + _ROW_BITS}) | (_task << {_ROW_BITS}) | _row,
               raise_error('Too many tasks, or rows in one task, for the range of sales keys.'))"""
    )
    partitioned = df if in_ranges else df.hint("rebalance", *FACT_PARTITION_COLUMNS)
    sorted_df = partitioned.sortWithinPartitions(
        *FACT_PARTITION_COLUMNS, *_ROW_SORT_COLUMNS
    )
    return (
        sorted_df.withColumns(key_parts)
        .withColumn("sales_key", sales_key)
        .drop(*key_parts)
    )


def fact_exclusions(
    items: DataFrame,
    orders: DataFrame,
    accounts: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Count clean items by their outcome in the fact table: excluded, loaded or duplicated.

    ``customers`` lists the members of the customer dimension. All items of an order have the same
    outcome, so they are aggregated per order before any join.
    """
    dimension_members = customers.selectExpr(CUSTOMER_ID_COLUMN, "true AS has_spend")
    account_flags = skew_aware_join(
        accounts, dimension_members, CUSTOMER_ID_COLUMN, "left"
    ).selectExpr(
        "customer_id", f"{CUSTOMER_ID_COLUMN} IS NOT NULL AS has_person", "has_spend"
    )
    flagged_orders = skew_aware_join(orders, account_flags, "customer_id", "left")
    outcome = F.expr("""CASE WHEN customer_id IS NULL THEN 'no_order'
                WHEN has_person IS NULL THEN 'no_account'
                WHEN NOT has_person THEN 'no_person'
                WHEN has_spend IS NULL THEN 'no_spend'
                WHEN first_payments > 1 THEN 'repeated'
                WHEN first_payments = 1 THEN 'loaded'
                ELSE 'no_first_payment' END""")
    return (
        items.groupBy("order_id")
        .agg(F.expr("count(*) AS items"), F.expr("sum(price) AS price"))
        .join(flagged_orders, "order_id", "left")
        .join(summarize_payments(payments), "order_id", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.expr("sum(items) AS item_count"),
            F.expr("count(*) AS order_count"),
            F.expr("CAST(sum(price) AS DECIMAL(20, 2)) AS price_total"),
            F.expr(
                "sum(IF(has_spend, items * greatest(first_payments, 1), 0)) AS fact_rows"
            ),
        )
    )
