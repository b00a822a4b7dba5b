"""Merges and upserts into stored tables that preserve the keys already referenced by facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import purchase_month
from ordermart.operators.frames import skew_aware_join, union_all
from ordermart.operators.prices import (
    VERSION_KEY,
    build_price_versions,
    with_product_attributes,
)
from ordermart.operators.ranking import with_global_row_number
from ordermart.operators.rfm import CUSTOMER_ID_COLUMN
from ordermart.schemas import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    INT,
    LONG,
    ORDERS,
    STRING,
    TIMESTAMP_NTZ,
    schema,
)
from ordermart.sources.scratch import materialize

# An order plus the ID and time of its source update; both are null if it was never updated.
TRACKED_ORDERS_SCHEMA = schema(ORDERS, update_id=LONG, changed_at=TIMESTAMP_NTZ)
CURRENT_ORDERS_SCHEMA = schema(
    TRACKED_ORDERS_SCHEMA, change_type=STRING, order_year=INT, order_month=INT
)


def merge_price_versions(
    stored: DataFrame,
    history: DataFrame,
    new_sales: DataFrame,
    products: DataFrame,
    max_key: int,
) -> DataFrame:
    """Rebuild the versions of the products in ``new_sales`` from their full price ``history``.

    A late-arriving sale can therefore split or remove a stored version. Other products pass through
    unchanged. The output schema matches ``assign_product_keys``.
    """
    affected_products = materialize(
        new_sales.select("product_id").distinct(), "touched-products"
    )

    def join_affected_products(df: DataFrame, how: str) -> DataFrame:
        return skew_aware_join(df, affected_products, "product_id", how)

    versions = build_price_versions(join_affected_products(history, "semi"))
    rebuilt = assign_product_keys(
        join_affected_products(stored, "semi"), versions, products, max_key
    )
    unchanged = join_affected_products(stored, "anti").selectExpr(
        "*", "product_key AS previous_key", "'unchanged' AS change_type"
    )
    return union_all([rebuilt, unchanged])


def assign_product_keys(
    stored: DataFrame, versions: DataFrame, products: DataFrame, max_key: int
) -> DataFrame:
    """Return dimension rows for ``versions``, with their ``previous_key`` and ``change_type``.

    Versions already in ``stored`` keep their surrogate key; new keys start at ``max_key + 1``.
    """
    existing_versions = stored.selectExpr(
        *VERSION_KEY, "product_key AS previous_key", "dw_end_date AS previous_end"
    )
    joined = materialize(
        versions.join(existing_versions, VERSION_KEY, "left"), "versions"
    )
    new_versions = with_global_row_number(
        joined.filter("previous_key IS NULL"), VERSION_KEY, "new_key", max_key + 1
    )
    keyed_versions = union_all(
        [new_versions, joined.filter("previous_key IS NOT NULL")]
    )
    return with_product_attributes(keyed_versions, products).selectExpr(
        "coalesce(previous_key, new_key) AS product_key",
        *DIM_PRODUCT.names[1:],
        "previous_key",
        """CASE WHEN previous_key IS NULL THEN 'inserted'
                WHEN dw_end_date <> previous_end THEN 'updated'
                ELSE 'unchanged' END AS change_type""",
    )


def upsert_customers(stored: DataFrame, incoming: DataFrame, max_key: int) -> DataFrame:
    """Upsert ``incoming`` customers, keeping existing keys; new keys start at ``max_key + 1``.

    Customers missing from ``incoming`` are kept unchanged, since facts may reference them. The
    stored segment is added as ``previous_segment``.
    """
    attributes_sql = f"struct({', '.join(DIM_CUSTOMER.names[2:])})"
    new_customers = incoming.select(CUSTOMER_ID_COLUMN).join(
        stored, CUSTOMER_ID_COLUMN, "anti"
    )
    customer_dfs = [
        stored.selectExpr(CUSTOMER_ID_COLUMN, "cust_key", f"{attributes_sql} AS old"),
        with_global_row_number(
            new_customers, [CUSTOMER_ID_COLUMN], "cust_key", first=max_key + 1
        ),
    ]
    return (
        union_all(customer_dfs)
        .join(
            incoming.selectExpr(CUSTOMER_ID_COLUMN, f"{attributes_sql} AS new"),
            CUSTOMER_ID_COLUMN,
            "left",
        )
        .selectExpr("*", "coalesce(new, old) AS now")
        .selectExpr(
            "INT(cust_key) AS cust_key",
            CUSTOMER_ID_COLUMN,
            "now.*",
            "old.segment AS previous_segment",
        )
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return each order's latest valid update by ``changed_at``, then by highest ``update_id``.

    Updates with a null order ID, customer ID or purchase timestamp are ignored.
    """
    ordering_columns = ["changed_at", "update_id", *ORDERS.names[1:]]
    return (
        updates.dropna(subset=["order_id", "customer_id", "order_purchase_timestamp"])
        .groupBy("order_id")
        .agg(F.max(F.struct(*ordering_columns)).alias("latest"))
        .select("order_id", "latest.*")
        .select(TRACKED_ORDERS_SCHEMA.names)
    )


def upsert_orders(extracted: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert ``winners``, the latest update per order, into the ``extracted`` orders.

    The result follows ``CURRENT_ORDERS_SCHEMA``. ``change_type`` compares each order with its
    extracted row, ignoring intermediate updates. The extract is only probed for the updated IDs,
    so a small change feed never shuffles it.
    """
    attributes_sql = f"struct({', '.join(ORDERS.names[1:])})"
    updated_ids = winners.select("order_id")
    previous_values = extracted.join(updated_ids, "order_id", "semi").selectExpr(
        "order_id", f"{attributes_sql} old"
    )
    upserted = winners.join(previous_values, "order_id", "left").selectExpr(
        *TRACKED_ORDERS_SCHEMA.names,
        f"""CASE WHEN old IS NULL THEN 'inserted'
                 WHEN {attributes_sql} = old THEN 'unchanged'
                 ELSE 'updated' END AS change_type""",
    )
    unchanged = extracted.join(updated_ids, "order_id", "anti")
    orders = union_all(
        [upserted, unchanged.withColumn("change_type", F.lit("unchanged"))]
    )
    return orders.withColumns(purchase_month("order_purchase_timestamp"))
