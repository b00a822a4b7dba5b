"""Tests for the date dimension, the sales fact table and star schema integrity checks."""

import pytest
from pyspark.sql import functions as F

from ordermart.jobs import star
from ordermart.operators import calendar, integrity
from ordermart.plans.warehouse import build_warehouse
from ordermart.reports import dashboard
from ordermart.reports.views import WarehouseSalesViews
from tests.support.compare import to_multiset, run_reference_query
from tests.support.shop import (
    make_customer,
    day,
    make_item,
    make_order,
    make_payment,
    write_input_tables,
)

FACT_WITHOUT_SALES_KEY = """
    order_id, cust_key, product_key, order_purchase_date_key, order_status,
    price::DOUBLE, freight_value::DOUBLE, payment_value::DOUBLE, payment_type,
    order_year, order_month, product_id, dw_start_date, product_price
"""


def test_dim_date_has_one_row_per_day(spark):
    rows_by_date_key = {
        row.date_key: tuple(row) for row in calendar.dim_date(spark).collect()
    }
    assert len(rows_by_date_key) == 366 + 365 + 365
    assert rows_by_date_key[20160229] == (20160229, day("2016-02-29"), 2016, 1, 2, 29)
    with pytest.raises(ValueError, match="after its last day"):
        calendar.dim_date(spark, calendar.Period.of_years(2018, 2017))


@pytest.mark.parametrize("shop", ["small_shop", "odd_shop", "empty_shop"])
def test_fact_sales_matches_reference_interval_join(request, spark, shop):
    input_dir = request.getfixturevalue(shop)
    rows = star.build_fact_sales(spark, input_dir).collect()
    assert to_multiset(row[1:] for row in rows) == to_multiset(
        run_reference_query("fact_lines", input_dir, FACT_WITHOUT_SALES_KEY)
    )
    assert len({row.sales_key for row in rows} - {None}) == len(rows)


def test_fact_repeats_first_payment_but_revenue_counts_each_payment_once(
    spark, tmp_path
):
    input_dir = write_input_tables(
        tmp_path,
        raw_customers=[make_customer("c1", "ann")],
        raw_orders=[make_order("o1", bought="2017-03-05")],
        raw_order_items=[make_item("o1", 1), make_item("o1", 2)],
        raw_order_payments=[
            make_payment("o1", 100),
            make_payment("o1", 20, position=2),
        ],
    )
    warehouse = build_warehouse(spark, input_dir)
    kpis = dashboard.dashboard_kpis(WarehouseSalesViews(warehouse)).first()
    assert (kpis.total_revenue, kpis.fact_payment_sum) == (120, 200)
    assert list(warehouse.fact_sales.partitions()) == [(2017, 3)]


@pytest.mark.parametrize(
    ("table", "column", "spoiled", "check"),
    [
        (
            "dim_product",
            "product_key",
            "greatest(product_key, 2)",
            "product_key_unique",
        ),
        (
            "dim_product",
            "dw_end_date",
            "dw_end_date - INT(product_key = 1)",
            "version_chain",
        ),
        ("dim_customer", "cust_key", "nullif(cust_key, 1)", "cust_key_unique"),
        ("fact_sales", "sales_key", "sales_key DIV 2", "sales_key_unique"),
        ("fact_sales", "cust_key", "-cust_key", "cust_key_resolves"),
        ("fact_sales", "product_key", "BIGINT(NULL)", "product_key_resolves"),
        ("fact_sales", "order_purchase_date_key", "20160101", "sale_within_version"),
    ],
)
def test_integrity_checks_detect_corrupted_column(
    odd_warehouse, table, column, spoiled, check
):
    tables = {
        name: stored_table.read() for name, stored_table in odd_warehouse.star.items()
    }
    tables[table] = tables[table].withColumn(column, F.expr(spoiled))
    results = (
        integrity.star_integrity(**tables)
        .filter(F.col("check_name") == check)
        .collect()
    )
    assert results[0].rows_failed > 0
