"""Tests for the price history and the SCD Type 2 product dimension."""

from ordermart import schemas
from ordermart.operators import prices
from tests.support.compare import to_multiset
from tests.support.shop import OPEN_END_DATE, day, make_df, to_money, product


def january(day_of_month):
    return day(f"2017-01-{day_of_month:02}")


def make_price_history(spark, *prices_by_day):
    rows = [
        ("p1", january(day_of_month), to_money(price))
        for day_of_month, price in prices_by_day
    ]
    return make_df(spark, schemas.PRICE_HISTORY, rows)


def test_reverting_to_previous_price_creates_new_version(spark):
    versions_df = prices.build_price_versions(
        make_price_history(spark, (1, 10), (5, 10), (9, 12), (20, 10))
    )
    assert to_multiset(versions_df.drop("product_id")) == to_multiset(
        [
            (10, january(1), january(8)),
            (12, january(9), january(19)),
            (10, january(20), OPEN_END_DATE),
        ]
    )


def test_only_highest_same_day_price_takes_effect(spark):
    history_df = make_price_history(
        spark, (2, 10), (5, 10), (5, 11), (5, 12), (5, 13), (6, 13), (7, 9)
    )
    assert to_multiset(
        prices.build_price_versions(history_df).drop("product_id")
    ) == to_multiset(
        [
            (10, january(2), january(4)),
            (11, january(5), january(4)),
            (12, january(5), january(4)),
            (13, january(5), january(6)),
            (9, january(7), OPEN_END_DATE),
        ]
    )


def test_dim_product_includes_only_sold_products_even_if_not_in_catalog(spark):
    catalog_df = make_df(spark, schemas.PRODUCTS, [product("never_sold")])
    dimension_df = prices.dim_product(
        make_price_history(spark, (2, 10), (2, 12)), catalog_df, drop_empty=True
    )
    assert to_multiset(dimension_df) == to_multiset(
        [(1, "p1", *[None] * 5, 12, january(2), OPEN_END_DATE)]
    )


def test_key_lookup_returns_effective_version_and_omits_unmatched_sales(spark):
    dimension_df = make_df(
        spark,
        "product_key BIGINT, product_id STRING, dw_start_date DATE, dw_end_date DATE",
        [
            (7, "p1", january(5), january(4)),
            (8, "p1", january(5), january(9)),
            (3, "p1", january(20), OPEN_END_DATE),
        ],
    )
    rows = [("p1", january(day_of_month)) for day_of_month in (4, 5, 5, 9, 10, 25)] + [
        ("p2", january(5))
    ]
    sales_df = make_df(spark, "product_id STRING, purchase_date DATE", rows)
    assert to_multiset(
        prices.lookup_effective_product_keys(sales_df, dimension_df)
    ) == to_multiset(
        [("p1", january(5), 8), ("p1", january(9), 8), ("p1", january(25), 3)]
    )
