"""SCD Type 2 price history inferred from sales, and the product dimension built from it.

A product's prices are ordered by date, then by amount. A version starts whenever the price differs
from the previous one, and ends the day before the next version starts. When a day has multiple
prices, all but the highest therefore end before they start; these empty versions never match a
sale.

Each window partition holds either the distinct prices of one product on one day, or a few rows per
day for one product, so a high-volume product's sales are never shuffled into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.cleaning import PRODUCT_SIZES
from ordermart.operators.frames import (
    repartition_by_key,
    bucket_aware_join,
    skew_aware_join,
    union_all,
)
from ordermart.operators.ranking import with_global_row_number
from ordermart.schemas import DIM_PRODUCT

OPEN_END_DATE = "DATE '9999-12-31'"
VERSION_KEY = ["product_id", "dw_start_date", "product_price"]

_WITHIN_DAY_WINDOW = "(PARTITION BY product_id, price_date ORDER BY price)"
_ACROSS_DAYS_WINDOW = "(PARTITION BY product_id, _inner_day ORDER BY price_date, price)"


def join_purchase_dates(
    items: DataFrame, orders: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Add ``purchase_date`` from orders of any status, dropping items without a matching order."""
    order_dates = orders.selectExpr(
        "order_id", "CAST(order_purchase_timestamp AS DATE) AS purchase_date"
    )
    return bucket_aware_join(items, order_dates, "order_id", bucketed)


def price_history(sales: DataFrame) -> DataFrame:
    """Return the distinct sale prices for each product and date."""
    return sales.selectExpr(
        "product_id", "purchase_date AS price_date", "price"
    ).distinct()


def price_changes(history: DataFrame) -> DataFrame:
    """Return each product's first price and every later change, with its ``previous_price``."""
    return _detect_price_changes(history).select(
        "product_id", "price_date", "price", "previous_price"
    )


def build_price_versions(history: DataFrame) -> DataFrame:
    """Build one version per price change, valid from ``dw_start_date`` through ``dw_end_date``."""
    return _with_end_date(_detect_price_changes(history)).selectExpr(
        "product_id",
        "CAST(price AS DOUBLE) AS product_price",
        "price_date AS dw_start_date",
        "end_date AS dw_end_date",
    )


def with_expected_end_date(versions: DataFrame) -> DataFrame:
    """Add ``expected_end_date``, the end date that makes each version contiguous with the next."""
    prices = versions.selectExpr(
        "*", "dw_start_date AS price_date", "product_price AS price"
    )
    end_dated = _with_end_date(_with_intraday_neighbors(prices))
    return end_dated.selectExpr(*versions.columns, "end_date AS expected_end_date")


def with_product_attributes(versions: DataFrame, products: DataFrame) -> DataFrame:
    """Add category, weight and size, all null for products missing from the catalog."""
    attributes = products.select("product_id", "product_category_name", *PRODUCT_SIZES)
    return skew_aware_join(versions, attributes, "product_id", "left")


def dim_product(
    history: DataFrame, products: DataFrame, drop_empty: bool = False
) -> DataFrame:
    """Build the product dimension, numbering keys from 1 by product, start date and price."""
    versions = build_price_versions(history)
    if drop_empty:
        versions = versions.filter("dw_start_date <= dw_end_date")
    keyed_versions = with_global_row_number(versions, VERSION_KEY, "product_key")
    return with_product_attributes(keyed_versions, products).select(DIM_PRODUCT.names)


def profile_versions(versions: DataFrame) -> DataFrame:
    """Return one row with version, product and empty version counts, and max versions per product."""
    product_stats = versions.groupBy("product_id").agg(
        F.expr("count(*) AS versions"),
        F.expr("count_if(dw_end_date < dw_start_date) AS empty"),
    )
    return product_stats.selectExpr(
        "coalesce(sum(versions), 0) AS version_count",
        "count(*) AS product_count",
        "coalesce(sum(empty), 0) AS empty_versions",
        "coalesce(max(versions), 0) AS most_versions",
    )


def lookup_effective_product_keys(
    sales: DataFrame, dimension: DataFrame, num_buckets: int = 0
) -> DataFrame:
    """Look up the effective ``product_key`` for each distinct product and ``purchase_date``.

    Sale dates and version start dates are merged into one timeline per product, and the latest
    version is forward-filled. Sales can then use an equi-join with one match each instead of a
    range join against every version of their product. Dates that no version covers are omitted. If
    ``sales`` is bucketed by product into ``num_buckets``, only the versions are shuffled.
    """
    version_starts = dimension.filter("dw_start_date <= dw_end_date").selectExpr(
        "product_id", "dw_start_date AS purchase_date", "product_key", "dw_end_date"
    )
    sale_dates = sales.selectExpr("product_id", "purchase_date", "true AS sold")
    # Collect events per product so the following aggregation and window reuse the same shuffle.
    event = F.struct("purchase_date", "product_key", "dw_end_date", "sold")
    timeline = (
        union_all(
            [repartition_by_key(version_starts, "product_id", num_buckets), sale_dates]
        )
        .groupBy("product_id")
        .agg(F.collect_set(event).alias("events"))
        .select("product_id", F.inline("events"))
        .groupBy("product_id", "purchase_date")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("product_key", "dw_end_date", "sold")
            )
        )
    )
    forward_fill_sql = (
        "IGNORE NULLS OVER (PARTITION BY product_id ORDER BY purchase_date)"
    )
    return (
        timeline.selectExpr(
            "product_id",
            "purchase_date",
            "sold",
            f"last(product_key) {forward_fill_sql} AS product_key",
            f"last(dw_end_date) {forward_fill_sql} AS dw_end_date",
        )
        .filter("sold AND purchase_date <= dw_end_date")
        .select("product_id", "purchase_date", "product_key")
    )


def aggregate_daily_sales(sales: DataFrame, *aggregations: Column) -> DataFrame:
    """Return the effective version and any ``aggregations`` per product and ``purchase_date``.

    No stored dimension is needed. The day's highest price is effective, and its version starts that
    day unless the day's only price equals the effective price of the previous sale date.
    """
    product_window = "PARTITION BY product_id ORDER BY purchase_date"
    daily_sales = sales.groupBy("product_id", "purchase_date").agg(
        F.expr("min(price) AS lowest"),
        F.expr("max(price) AS version_price"),
        *aggregations,
    )
    price_unchanged_sql = f"lowest = version_price AND lowest <=> lag(version_price) OVER ({product_window})"
    return daily_sales.selectExpr(
        "*", f"IF({price_unchanged_sql}, NULL, purchase_date) AS start"
    ).selectExpr(
        "* EXCEPT (lowest, start)",
        f"max(start) OVER ({product_window}) AS dw_start_date",
        f"coalesce(lead(start) IGNORE NULLS OVER ({product_window}) - 1, {OPEN_END_DATE}) AS dw_end_date",
    )


def with_effective_version(sales: DataFrame) -> DataFrame:
    """Add the price and validity dates of the version effective on each sale's purchase date."""
    return skew_aware_join(
        sales, aggregate_daily_sales(sales), ["product_id", "purchase_date"]
    )


def _with_intraday_neighbors(prices: DataFrame) -> DataFrame:
    """Add the next lower price on the same day, and flag the day's highest price.

    Only a day's lowest and highest prices have a neighbor on another day. ``_inner_day`` is null
    for these two, so they share one window partition per product that excludes intermediate prices.
    """
    return prices.selectExpr(
        "*",
        f"lag(price) OVER {_WITHIN_DAY_WINDOW} AS _cheaper",
        f"lead(false, 1, true) OVER {_WITHIN_DAY_WINDOW} AS _closes_day",
    ).selectExpr(
        "*", "IF(_cheaper IS NULL OR _closes_day, NULL, price_date) AS _inner_day"
    )


def _detect_price_changes(history: DataFrame) -> DataFrame:
    return (
        _with_intraday_neighbors(history)
        .selectExpr(
            "*",
            f"coalesce(_cheaper, lag(price) OVER {_ACROSS_DAYS_WINDOW}) AS previous_price",
        )
        .filter("NOT price <=> previous_price")
    )


def _with_end_date(prices: DataFrame) -> DataFrame:
    next_start_sql = (
        f"IF(_closes_day, lead(price_date) OVER {_ACROSS_DAYS_WINDOW}, price_date)"
    )
    return prices.selectExpr(
        "*", f"coalesce({next_start_sql} - 1, {OPEN_END_DATE}) AS end_date"
    )
