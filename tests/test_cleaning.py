"""Tests for the cleaning rules, using hand-computed expected rows."""

import pytest

from ordermart import schemas
from ordermart.jobs.cleaning import quarantine_rejected_rows
from ordermart.operators import cleaning, quality
from ordermart.plans.clean_tables import CleanTables
from ordermart.plans.warehouse import Warehouse
from ordermart.sources.operational import create_parquet_source
from tests.support.compare import to_multiset
from tests.support.shop import (
    make_customer,
    clean_tables,
    make_df,
    make_item,
    to_money,
    make_order,
    make_payment,
    product,
)


def test_dedupe_keeps_smallest_row_per_key_with_nulls_first(spark):
    raw = [(1, "b"), (1, None), (1, "a"), (None, "z"), (None, "y")]
    df = make_df(spark, "k INT, v STRING", raw)
    assert to_multiset(cleaning.dedupe_by_key(df, ["k"])) == to_multiset(
        [(1, None), (None, "y")]
    )


def test_address_cleaning_normalizes_case_and_trims_only_spaces(spark):
    raw = [
        make_customer("a", "u", " ÉLAN ", "vk "),
        make_customer("b", "u", "\tx", None),
        make_customer(None, "u"),
    ]
    expected = [
        make_customer("a", "u", "élan", "VK"),
        make_customer("b", "u", "\tx", None),
    ]
    assert to_multiset(clean_tables(spark, customers=raw).customers) == to_multiset(
        expected
    )


def test_product_cleaning_fills_only_null_categories_and_nulls_non_positive_weights(
    spark,
):
    raw = [product("a", None, 0), product("b", " ", -1), product("c", " Toys ", 5)]
    expected = [
        product("a", "unknown", None),
        product("b", "", None),
        product("c", "toys", 5),
    ]
    assert to_multiset(clean_tables(spark, products=raw).products) == to_multiset(
        expected
    )


def test_orders_are_deduplicated_before_validation(spark):
    raw = [
        make_order("o1"),
        make_order("o1", None),
        make_order("o2", bought=None),
        make_order("o3", status=None),
    ]
    assert to_multiset(clean_tables(spark, orders=raw).orders) == to_multiset(
        [make_order("o3", status=None)]
    )


def test_items_are_validated_before_deduplication(spark):
    raw = [
        make_item("o1", price=0),
        make_item("o1"),
        make_item("o1", None, price=7),
        make_item("o1", None, price=8),
    ]
    expected = [make_item("o1"), make_item("o1", None, price=7)]
    assert to_multiset(clean_tables(spark, order_items=raw).items) == to_multiset(
        expected
    )


def test_duplicate_payments_are_reported_and_deduplicated(spark):
    raw = [make_payment("o1", 0)] * 3 + [
        make_payment("o1", -1),
        make_payment("o1", None),
        make_payment(None, 5),
    ]
    valid_df = cleaning.PAYMENTS.clean(make_df(spark, schemas.ORDER_PAYMENTS, raw))
    assert to_multiset(quality.find_duplicates(valid_df)) == to_multiset(
        [("o1", 1, "credit_card", 1, to_money(0), 3)]
    )
    assert to_multiset(clean_tables(spark, order_payments=raw).payments) == to_multiset(
        [make_payment("o1", 0)]
    )


@pytest.mark.parametrize("name", schemas.SOURCE_TABLES)
def test_cleaning_is_order_independent_and_idempotent(spark, odd_shop, name):
    rule = cleaning.ANALYSIS_RULES[name]
    raw_df = create_parquet_source(spark, odd_shop)(name)
    assert to_multiset(rule.clean(rule.clean(raw_df.repartition(5)))) == to_multiset(
        rule.clean(raw_df)
    )


@pytest.mark.parametrize(
    ("name", "through"),
    [
        ("customers", "customer_unique_id"),
        ("products", "product_weight_g"),
        ("orders", "order_purchase_timestamp"),
        ("order_items", "product_id"),
    ],
)
def test_pruning_trailing_columns_does_not_affect_cleaning(
    spark, odd_shop, name, through
):
    tables = CleanTables.from_folder(spark, odd_shop)
    pruned_df = tables.table(name, through)
    assert to_multiset(pruned_df) == to_multiset(
        tables.table(name).select(pruned_df.columns)
    )


def test_clean_and_quarantined_rows_reconcile_with_raw_tables(
    spark, odd_shop, tmp_path
):
    quarantine_rejected_rows(spark, odd_shop, root=str(tmp_path))
    tables = CleanTables.from_folder(spark, odd_shop)
    for name, quarantine_table in Warehouse(spark, str(tmp_path)).quarantine.items():
        raw_df = create_parquet_source(spark, odd_shop)(name)
        quarantined_rows = to_multiset(quarantine_table.read().drop("reason"))
        assert quarantined_rows <= to_multiset(raw_df)
        accepted_df = make_df(
            spark,
            raw_df.schema,
            list((to_multiset(raw_df) - quarantined_rows).elements()),
        )
        clean_rows = to_multiset(tables.table(name))
        assert accepted_df.count() == clean_rows.total()
        assert (
            to_multiset(cleaning.ANALYSIS_RULES[name].clean(accepted_df)) == clean_rows
        )
