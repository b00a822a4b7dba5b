"""Star schema integrity checks. Each reports the number of rows checked and rows failed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import date_key
from ordermart.operators.frames import repartition_by_key, skew_aware_join, union_all
from ordermart.operators.prices import with_expected_end_date
from ordermart.sources.scratch import materialize

# These checks reflect the source data and may fail on a correctly built star schema: days with
# multiple prices, products missing from the catalog, and purchases outside the date dimension.
ADVISORY_CHECKS = ("version_not_empty", "version_in_catalog", "date_key_resolves")


def star_integrity(
    dim_product: DataFrame,
    dim_customer: DataFrame,
    dim_date: DataFrame,
    fact_sales: DataFrame,
    product_buckets: int = 0,
) -> DataFrame:
    """Check key uniqueness, foreign keys and validity ranges, returning one row per ``check_name``.

    If products are evenly distributed over ``product_buckets``, checking that their versions are
    contiguous takes a single shuffle.
    """
    versions = with_expected_end_date(
        repartition_by_key(dim_product, "product_id", product_buckets)
    )
    version_checks = {
        "version_chain": "dw_end_date IS NULL OR dw_end_date <> expected_end_date",
        "version_not_empty": "dw_end_date < dw_start_date",
        "version_in_catalog": "product_category_name IS NULL",
    }
    return union_all(
        [
            _check_unique_key(dim_product, "product_key"),
            _count_failures(versions, version_checks, weight="1"),
            _check_unique_key(dim_customer, "cust_key"),
            _check_unique_key(fact_sales, "sales_key"),
            _check_foreign_key(fact_sales, "cust_key", dim_customer, "cust_key"),
            _check_foreign_key(
                fact_sales, "order_purchase_date_key", dim_date, "date_key"
            ),
            _check_sales_match_versions(fact_sales, dim_product),
        ]
    )


def _count_failures(
    df: DataFrame, failure_predicates: Mapping[str, str], weight: str = "`count`"
) -> DataFrame:
    """Evaluate several checks in one pass, counting each row as ``weight`` source rows."""
    results_sql = ", ".join(
        f"""named_struct('check_name', '{name}',
                         'rows_checked', coalesce(sum({weight}), 0),
                         'rows_failed', coalesce(sum(IF({predicate}, {weight}, 0)), 0))"""
        for name, predicate in failure_predicates.items()
    )
    return df.selectExpr(f"array({results_sql}) AS results").select(F.inline("results"))


def _check_unique_key(df: DataFrame, key: str) -> DataFrame:
    return _count_failures(
        df.groupBy(key).count(), {f"{key}_unique": f"{key} IS NULL OR `count` > 1"}
    )


def _check_foreign_key(
    fact: DataFrame, foreign_key: str, dimension: DataFrame, primary_key: str
) -> DataFrame:
    fact_key_counts = fact.groupBy(F.col(foreign_key).alias(primary_key)).count()
    dimension_keys = (
        dimension.select(primary_key).distinct().withColumn("known", F.lit(True))
    )
    return _count_failures(
        fact_key_counts.join(dimension_keys, primary_key, "left"),
        {f"{primary_key}_resolves": "known IS NULL"},
    )


def _check_sales_match_versions(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Check that each sale references a product version that is valid on its purchase date.

    A version that covers its first and last sale covers them all, so only the keys that fail this
    test are joined back to the fact table.
    """
    sales = fact.selectExpr("product_key", "order_purchase_date_key AS day")
    sale_date_ranges = sales.groupBy("product_key").agg(
        F.expr("min(day) AS first_sale"), F.expr("max(day) AS last_sale")
    )
    # If a key is duplicated, a sale must fall within every version with that key.
    validity_ranges = dim_product.groupBy("product_key").agg(
        F.lit(True).alias("known"),
        F.max(date_key("dw_start_date")).alias("first_day"),
        F.min(date_key("dw_end_date")).alias("last_day"),
    )
    invalid_keys = (
        sale_date_ranges.join(validity_ranges, "product_key", "left")
        .filter("known IS NULL OR first_sale < first_day OR last_sale > last_day")
        .selectExpr("product_key", "known IS NULL AS missing", "first_day", "last_day")
    )
    checks = {
        "product_key_resolves": "product_key IS NULL OR missing",
        "sale_within_version": "day NOT BETWEEN first_day AND last_day",
    }
    flagged_sales = skew_aware_join(
        sales, materialize(invalid_keys, "faulty-keys"), "product_key", "left"
    )
    return _count_failures(flagged_sales, checks, weight="1")
