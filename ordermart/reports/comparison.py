"""Compare the sales data in two stored star schemas, ignoring surrogate key values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.frames import skew_aware_join, union_all
from ordermart.plans.warehouse import Warehouse
from ordermart.schemas import MONEY, MONEY_TOTAL

_COMPARED_COLUMNS = [
    "order_id",
    "order_purchase_date_key",
    "order_status",
    "price",
    "freight_value",
    "payment_value",
    "payment_type",
    "customer_unique_id",
    "product_id",
    "product_price",
]


def find_changed_orders(old: Warehouse, new: Warehouse) -> DataFrame:
    """Return one row per order whose fact rows differ between two complete star schemas.

    Surrogate keys are resolved to customer, product and price first. The comparison is read-only,
    null-safe and counts duplicates: going from three identical rows to one counts as two removals.
    """
    row_counts = (
        union_all(
            [
                _select_comparison_rows(old, is_new=False),
                _select_comparison_rows(new, is_new=True),
            ]
        )
        .repartition("order_id")
        .groupBy(_COMPARED_COLUMNS)
        .agg(
            F.expr("count_if(NOT is_new) AS before"),
            F.expr("count_if(is_new) AS after"),
        )
    )
    price_delta = F.col("price").cast(MONEY) * F.expr("after - before")
    order_diffs = row_counts.groupBy("order_id").agg(
        F.expr("sum(before) AS old_rows"),
        F.expr("sum(after) AS new_rows"),
        F.expr("sum(greatest(before - after, 0)) AS removed_rows"),
        F.expr("sum(greatest(after - before, 0)) AS added_rows"),
        F.sum(price_delta).cast(MONEY_TOTAL).alias("price_change"),
    )
    change_type = "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END"
    changed_orders = order_diffs.filter("removed_rows + added_rows > 0")
    return changed_orders.selectExpr(
        "order_id", f"{change_type} AS change_type", "* EXCEPT (order_id)"
    )


def _select_comparison_rows(warehouse: Warehouse, is_new: bool) -> DataFrame:
    warehouse.require_star()
    df = warehouse.fact_sales.read()
    df = skew_aware_join(df, warehouse.dim_product.read(), "product_key", "left")
    # Join customers last to keep each order's rows adjacent, so their IDs compress well.
    df = skew_aware_join(df, warehouse.dim_customer.read(), "cust_key", "left")
    return df.select(*_COMPARED_COLUMNS, F.lit(is_new).alias("is_new"))
