"""Jobs for product prices and price history."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import prices, sketches
from ordermart.plans import incremental
from ordermart.plans.clean_tables import CleanTables
from ordermart.plans.warehouse import Warehouse
from ordermart.reports import analyses
from ordermart.sources.operational import read_input

log = logging.getLogger(__name__)

FIRST_LOAD_END = date(2018, 1, 1)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct selling prices per product and day, regardless of order status.

    The catalog has no prices, so sales are the only source of price data.
    """
    return prices.price_history(CleanTables.from_folder(spark, data_dir).sales)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price changes in each product's price history.

    Same-day prices are processed in ascending order. Each change starts a new version in the
    product dimension.
    """
    return prices.price_changes(price_history(spark, data_dir))


def dim_product_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report version and product counts, and how much same-day pricing inflates the dimension.

    An empty version is one superseded on its start date. A high count means the dimension's size is
    driven by competing sellers rather than price changes.
    """
    return prices.profile_versions(
        prices.build_price_versions(price_history(spark, data_dir))
    )


def item_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the price version effective on each sold item's purchase date.

    The version holds that day's highest price, so the difference from the item price is the
    customer's saving relative to the most expensive seller.
    """
    sales_df = CleanTables.from_folder(spark, data_dir).sales
    return prices.with_effective_version(sales_df).select(
        "order_id",
        "order_item_id",
        "product_id",
        "purchase_date",
        "price",
        "version_price",
        "dw_start_date",
        "dw_end_date",
    )


def price_change_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product version's price and sales velocity with the previous version's.

    This gives a rough indication of price elasticity. Versions that never took effect are excluded.
    """
    return analyses.price_change_response(
        CleanTables.from_folder(spark, data_dir).sales
    )


def approx_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent products in the raw items, to identify bestsellers and skewed keys.

    A single pass with a fixed-size sketch finds products that account for about 0.2% of rows or
    more. Counts are approximate.
    """
    return sketches.estimate_bestsellers(read_input(spark, data_dir, "raw_order_items"))


def build_dim_product(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Write the product dimension, log its size, and return the stored table.

    One row per price version (SCD Type 2) lets each sale be reported at the price effective on its
    date. Unsold products are excluded, and products missing from the catalog have null attributes.
    """
    tables = CleanTables.from_folder(spark, data_dir)
    warehouse = Warehouse(spark, root)
    warehouse.write_dim_product(tables.sales, tables.products)
    dim_product_df = warehouse.dim_product.read()
    stats = prices.profile_versions(dim_product_df).first()
    log.info(
        "Wrote %d versions of %d products", stats.version_count, stats.product_count
    )
    return dim_product_df


def merge_dim_product(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    cutoff: date = FIRST_LOAD_END,
) -> DataFrame:
    """Merge a batch of sales into the product dimension and return each version's change type.

    The batch excludes items due to ship before ``cutoff``. If the warehouse has no product
    dimension, those items are used for the initial load.
    """
    tables = CleanTables.from_folder(spark, data_dir)
    warehouse = Warehouse(spark, root)
    return incremental.merge_sales_due_from(warehouse, tables, cutoff).select(
        "product_key",
        "previous_key",
        "product_id",
        "product_category_name",
        "product_price",
        "dw_start_date",
        "dw_end_date",
        "change_type",
    )
