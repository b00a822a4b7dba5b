"""Control reports, by which a load or a registration is signed off."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import to_cents, money_sum, money_sum_from_cents
from ordermart.operators.frames import skew_aware_join, union_all, union_with_label
from ordermart.plans.warehouse import Warehouse
from ordermart.schemas import FACT_PARTITION_COLUMNS
from ordermart.sources.catalog import CatalogDatabase
from ordermart.sources.scratch import materialize

_QUARTERLY_SUMMARY_SQL = """
SELECT format_string('%d-Q%d', days.year, days.quarter) AS quarter_year,
       count(*) AS fact_rows,
       count(DISTINCT sales.order_id) AS total_orders,
       count(DISTINCT sales.cust_key) AS total_customers,
       count(DISTINCT versions.product_id) AS total_products,
       sum(CAST(rint(sales.price * 100) AS BIGINT)) / 100 AS price_total
FROM fact_sales AS sales
JOIN dim_date AS days ON days.date_key = sales.order_purchase_date_key
LEFT JOIN dim_product AS versions USING (product_key)
GROUP BY days.year, days.quarter
"""


def summarize_quarters(catalog: CatalogDatabase) -> DataFrame:
    """Fact rows, orders, people, products and price total per quarter of the calendar."""
    return catalog.sql(_QUARTERLY_SUMMARY_SQL)


def describe_tables(catalog: CatalogDatabase) -> DataFrame:
    """The columns and rows of each table of the database; for the fact, of each month."""

    def sizes(rows: DataFrame) -> DataFrame:
        partitions = [name for name in FACT_PARTITION_COLUMNS if name in rows.columns]
        return rows.groupBy(partitions).agg(
            F.lit(len(rows.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )

    by_table = {name: sizes(catalog.table(name)) for name in catalog.table_names()}
    listing = union_with_label("table_name", by_table)
    return listing.select(
        "table_name", *FACT_PARTITION_COLUMNS, "column_count", "row_count"
    )


def compute_fact_totals(
    fact: DataFrame, dim_product: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Per group of fact rows: rows, orders, people, and the totals of item and version prices."""
    orders = (
        fact.select(*by, "cust_key", "order_id")
        .distinct()
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("count(DISTINCT cust_key) AS customers"),
        )
    )
    return (
        union_all([_aggregate_by_version(fact, dim_product, by), orders])
        .groupBy(*by)
        .agg(
            F.sum("lines").alias("fact_rows"),
            F.sum("orders").alias("total_orders"),
            F.sum("customers").alias("total_customers"),
            money_sum_from_cents("price_cents").alias("price_total"),
            money_sum_from_cents("version_cents").alias("version_price_total"),
        )
    )


def compute_reload_totals(fact: DataFrame, since: date) -> DataFrame:
    """Per month: whether it was reloaded, its totals, and its rows with unique keys."""
    shared_keys = (
        fact.groupBy("sales_key").agg(F.count("*").alias("uses")).filter("uses > 1")
    )
    # Stored, they are known to be few, so the fact is not shuffled to meet them.
    shared_keys = materialize(shared_keys, "shared-keys")
    return (
        skew_aware_join(fact, shared_keys, "sales_key", "left")
        .groupBy(*FACT_PARTITION_COLUMNS)
        .agg(
            F.expr(f"order_year * 100 + order_month >= {since:%Y%m} AS reloaded"),
            F.count("*").alias("fact_rows"),
            F.count_distinct("order_id").alias("total_orders"),
            money_sum("price").alias("price_total"),
            F.expr("count_if(sales_key IS NOT NULL AND uses IS NULL) AS unique_keys"),
        )
    )


def compute_update_totals(warehouse: Warehouse, last_product_key: int) -> DataFrame:
    """The fact's totals by month, status and segment, with the sums of the keys that it uses.

    New versions are numbered after ``last_product_key``, so rows up to it kept their version.
    """
    warehouse.require_star()
    fact = warehouse.fact_sales.read()
    people = warehouse.dim_customer.read()
    by = [*FACT_PARTITION_COLUMNS, "order_status", "segment"]
    per_order = fact.groupBy(
        *FACT_PARTITION_COLUMNS, "order_status", "cust_key", "order_id"
    ).count()
    orders = (
        skew_aware_join(per_order, people, "cust_key")
        .groupBy(by)
        .agg(
            F.expr("count(DISTINCT order_id) AS orders"),
            F.expr("sum(cust_key * count) AS keys"),
        )
    )
    sales = skew_aware_join(fact, people, "cust_key")
    return (
        union_all(
            [_aggregate_by_version(sales, warehouse.dim_product.read(), by), orders]
        )
        .groupBy(by)
        .agg(
            F.sum("lines").alias("fact_rows"),
            F.sum("orders").alias("total_orders"),
            money_sum_from_cents("price_cents").alias("price_total"),
            money_sum_from_cents("version_cents").alias("version_price_total"),
            F.sum("keys").alias("cust_key_total"),
            F.expr(
                f"sum(IF(product_key <= {last_product_key}, lines, 0)) AS kept_version_rows"
            ),
        )
    )


def _aggregate_by_version(
    fact: DataFrame, dim_product: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Lines and cents per group and version. Order ids, the fact's widest column, stay behind."""
    sold = fact.groupBy(*by, "product_key").agg(
        F.count("*").alias("lines"), F.sum(to_cents("price")).alias("price_cents")
    )
    prices = dim_product.select("product_key", "product_price")
    priced = skew_aware_join(sold, prices, "product_key", "left")
    return priced.withColumn(
        "version_cents", to_cents("product_price") * F.col("lines")
    )
