"""Tests that merges and reloads are idempotent and preserve keys and unaffected partitions."""

import pytest

from ordermart import schemas
from ordermart.jobs import cleaning, reporting
from ordermart.operators.integrity import ADVISORY_CHECKS
from ordermart.plans import incremental
from ordermart.plans.refresh import refresh
from ordermart.plans.warehouse import IncompleteStarSchemaError, Warehouse
from ordermart.reports.comparison import find_changed_orders
from ordermart.sources.tables import ParquetTable, IncompleteTableError
from tests.support.compare import to_multiset, get_file_mtimes
from tests.support.shop import (
    OPEN_END_DATE,
    make_customer,
    clean_tables,
    day,
    make_df,
    make_item,
    to_money,
    make_order,
    make_payment,
    make_source,
    update,
    write_input_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def sales(spark, *prices_by_day):
    rows = [
        ("p1", day(f"2017-01-{day_of_month:02}"), to_money(price))
        for day_of_month, price in prices_by_day
    ]
    return make_df(
        spark, "product_id STRING, purchase_date DATE, price DECIMAL(10, 2)", rows
    )


def merged(warehouse, *prices_by_day):
    """Merge January 2017 sales and return (key, start day, end day, change type) per version."""
    spark = warehouse.spark
    products_df = make_df(spark, schemas.PRODUCTS, [])
    rows = incremental.merge_sales(
        warehouse, sales(spark, *prices_by_day), products_df
    ).collect()
    assert to_multiset(warehouse.dim_product.read()) == to_multiset(
        row[:-2] for row in rows
    )
    return {
        (r.product_key, r.dw_start_date.day, r.dw_end_date.day, r.change_type)
        for r in rows
    }


def test_late_arriving_sale_splits_version_and_merge_is_idempotent(spark, warehouse):
    warehouse.write_dim_product(
        sales(spark, (1, 10), (20, 10)), make_df(spark, schemas.PRODUCTS, [])
    )
    versions = {
        (1, 1, 9, "updated"),
        (2, 10, 19, "inserted"),
        (3, 20, OPEN_END_DATE.day, "inserted"),
    }
    assert merged(warehouse, (10, 12)) == versions
    assert merged(warehouse, (10, 12)) == {
        (*version[:3], "unchanged") for version in versions
    }
    assert warehouse.price_history.read().count() == 3


def test_surrogate_key_of_deleted_version_is_not_reused(spark, warehouse):
    warehouse.write_dim_product(
        sales(spark, (1, 9), (20, 10)), make_df(spark, schemas.PRODUCTS, [])
    )
    assert merged(warehouse, (15, 10)) == {
        (1, 1, 14, "updated"),
        (3, 15, 31, "inserted"),
    }
    assert merged(warehouse, (17, 11)) == {
        (1, 1, 14, "unchanged"),
        (3, 15, 16, "updated"),
        (4, 17, 19, "inserted"),
        (5, 20, 31, "inserted"),
    }


def buyers(spark, *customer_ids):
    return clean_tables(
        spark,
        customers=[
            make_customer(customer_id, customer_id) for customer_id in customer_ids
        ],
        orders=[make_order(customer_id, customer_id) for customer_id in customer_ids],
        order_payments=[make_payment(customer_id, 5) for customer_id in customer_ids],
    )


def test_upsert_preserves_keys_of_customers_missing_from_source(spark, warehouse):
    warehouse.write_dim_customer(buyers(spark, "m", "x"))
    changes = incremental.upsert_customers(
        warehouse, buyers(spark, "z", "m", "a")
    ).collect()
    assert {row.customer_unique_id: row.cust_key for row in changes} == dict(
        m=1, x=2, a=3, z=4
    )
    assert {row.customer_unique_id for row in changes if not row.previous_segment} == {
        "a",
        "z",
    }
    incremental.upsert_customers(warehouse, buyers(spark, "z", "m", "a"))
    assert to_multiset(warehouse.dim_customer.read()) == to_multiset(
        row[:-1] for row in changes
    )


def test_stale_update_in_later_batch_is_ignored(spark, warehouse):
    warehouse.write_clean_zone(
        make_source(spark, orders=[make_order("o1", status="created")]), ["orders"]
    )
    batches = [
        [
            update(5, "2017-01-09", make_order("o1")),
            update(6, "2017-01-09", make_order("o2", status="a")),
        ],
        [
            update(9, "2017-01-02", make_order("o1", status="shipped")),
            update(7, "2017-01-09", make_order("o2", status="b")),
            update(8, "2017-01-20", make_order("o2", customer_id=None)),
        ],
    ]
    for batch in batches:
        warehouse.apply_order_updates(make_df(spark, schemas.ORDER_UPDATES, batch))
    assert to_multiset(warehouse.clean_tables().orders) == to_multiset(
        [make_order("o1"), make_order("o2", status="b")]
    )


def feed(spark, *updates):
    return make_df(spark, schemas.ORDER_UPDATES, updates)


def test_change_types_are_independent_of_batching(spark, tmp_path):
    orders = [make_order("back"), make_order("changed"), make_order("same")]
    first_batch = [
        make_order("new"),
        make_order("back", status="lost"),
        make_order("changed", status="lost"),
    ]
    updates = [
        update(n, "2017-01-05", row)
        for n, row in enumerate([*first_batch, make_order("back")])
    ]
    for name, batch in {"a": updates[:3], "b": updates[3:]}.items():
        folder = write_input_tables(
            tmp_path / name, raw_orders=orders, raw_order_updates=batch
        )
        batched_result = cleaning.upsert_orders(
            spark, folder, root=str(tmp_path / "root")
        ).collect()
    folder = write_input_tables(
        tmp_path / "whole", raw_orders=orders, raw_order_updates=updates
    )
    assert to_multiset(batched_result) == to_multiset(
        cleaning.upsert_orders(spark, folder)
    )
    change_types = [row.change_type for row in sorted(batched_result)]
    assert change_types == ["unchanged", "updated", "inserted", "unchanged"]


def test_small_update_batch_rewrites_only_affected_partitions(spark, warehouse):
    orders = [
        make_order(f"o{month}", bought=f"2017-0{month}-01") for month in (1, 2, 3)
    ]
    warehouse.write_clean_zone(make_source(spark, orders=orders), ["orders"])
    warehouse.apply_order_updates(feed(spark))
    january_mtimes = get_file_mtimes(
        warehouse.order_changes.current.partitions()[2017, 1]
    )
    moved_order = make_order("o2", bought="2017-03-09")
    warehouse.apply_order_updates(feed(spark, update(1, "2017-04-01", moved_order)))
    assert to_multiset(warehouse.clean_tables().orders) == to_multiset(
        [orders[0], moved_order, orders[2]]
    )
    assert january_mtimes.items() <= get_file_mtimes(warehouse.root).items()


def crash(*arguments, **options):
    raise OSError("The machine is gone.")


def test_next_batch_recovers_logged_but_unapplied_updates(
    spark, warehouse, monkeypatch
):
    warehouse.write_clean_zone(
        make_source(spark, orders=[make_order("o1")]), ["orders"]
    )
    warehouse.apply_order_updates(feed(spark))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "overwrite_partitions", crash)
        warehouse.apply_order_updates(
            feed(spark, update(1, "2017-04-01", make_order("o2")))
        )
    with pytest.raises(IncompleteTableError, match="current_orders"):
        warehouse.clean_tables()
    warehouse.apply_order_updates(feed(spark))
    assert to_multiset(warehouse.clean_tables().orders) == to_multiset(
        [make_order("o1"), make_order("o2")]
    )


def test_reload_does_not_rewrite_earlier_partitions(own_warehouse):
    fact_table = own_warehouse.fact_sales
    expected = to_multiset(fact_table.read().drop("sales_key"))
    mtimes_before = {
        month: get_file_mtimes(folder)
        for month, folder in fact_table.partitions().items()
    }
    incremental.reload_months(
        own_warehouse, own_warehouse.clean_tables(), day("2018-06-16")
    )
    for month, folder in fact_table.partitions().items():
        assert (get_file_mtimes(folder) == mtimes_before[month]) == (month < (2018, 6))
    assert to_multiset(fact_table.read().drop("sales_key")) == expected
    assert fact_table.read().select("sales_key").distinct().count() == expected.total()


def test_reload_fails_without_writing_when_source_lacks_stored_month(own_warehouse):
    mtimes_before = get_file_mtimes(own_warehouse.fact_sales.path)
    tables = own_warehouse.clean_tables().purchased_before(day("2019-01-01"))
    with pytest.raises(ValueError, match=r"\(2019, 1\)"):
        incremental.reload_months(own_warehouse, tables, day("2018-12-01"))
    assert get_file_mtimes(own_warehouse.fact_sales.path) == mtimes_before


def test_update_adds_customers_prices_and_partitions_without_changing_keys(
    spark, warehouse
):
    tables = {
        "customers": [make_customer("c1", "zoe"), make_customer("c2", "ann")],
        "orders": [
            make_order("o1", "c1", "2017-01-05"),
            make_order("o2", "c2", "2017-02-05"),
        ],
        "order_items": [make_item("o1", price=10), make_item("o2", price=12)],
        "order_payments": [make_payment("o1", 10), make_payment("o2", 12)],
    }
    refresh(
        warehouse,
        make_source(spark, **{name: rows[:1] for name, rows in tables.items()}),
    )
    january_mtimes = get_file_mtimes(warehouse.fact_sales.path)
    updates_df = feed(
        spark, update(1, "2017-02-06", make_order("o2", "c2", "2017-02-05", "shipped"))
    )
    incremental.update(warehouse, make_source(spark, **tables), updates_df)

    fact_df = warehouse.fact_sales.read().select(
        "order_id", "cust_key", "product_key", "order_status"
    )
    assert to_multiset(fact_df) == to_multiset(
        [("o1", 1, 1, "delivered"), ("o2", 2, 2, "shipped")]
    )
    assert january_mtimes.items() <= get_file_mtimes(warehouse.fact_sales.path).items()
    failed_checks = {
        check.check_name for check in warehouse.check().collect() if check.rows_failed
    }
    assert failed_checks <= set(ADVISORY_CHECKS)


def make_source_with_order_per_customer(spark, **month_by_customer):
    """Return a source where each customer orders a distinct product in the given month of 2017."""
    return make_source(
        spark,
        customers=[make_customer(name, name) for name in month_by_customer],
        orders=[
            make_order(name, name, f"2017-0{month}-01")
            for name, month in month_by_customer.items()
        ],
        order_items=[make_item(name, product_id=name) for name in month_by_customer],
        order_payments=[make_payment(name, 10) for name in month_by_customer],
    )


def test_updates_drop_partitions_never_reuse_keys_and_ignore_stale_changes(
    spark, warehouse
):
    refresh(warehouse, make_source_with_order_per_customer(spark, ann=1, zoe=2))
    cancellation = update(
        2, "2017-02-28", make_order("zoe", "zoe", "2017-02-01", "canceled")
    )
    incremental.update(
        warehouse,
        make_source_with_order_per_customer(spark, ann=1),
        feed(spark, cancellation),
    )
    stale_update = update(
        3, "2017-02-20", make_order("zoe", "zoe", "2017-02-01", "shipped")
    )
    incremental.update(
        warehouse,
        make_source_with_order_per_customer(spark, ann=1, zoe=2, kim=3),
        feed(spark, stale_update),
    )
    fact_df = warehouse.register().sql(
        "SELECT order_id, cust_key, product_key FROM fact_sales"
    )
    assert to_multiset(fact_df) == to_multiset([("ann", 1, 1), ("kim", 3, 3)])
    assert {row.cust_key for row in warehouse.dim_customer.read().collect()} == {1, 3}
    assert {row.product_key for row in warehouse.dim_product.read().collect()} == {
        1,
        3,
        4,
    }


def test_rejected_update_leaves_warehouse_unchanged(spark, own_warehouse):
    mtimes_before = get_file_mtimes(own_warehouse.root)
    full_source = own_warehouse.clean_tables().table
    for source, updates_df in [
        (make_source(spark, orders=[make_order("o1")]), None),
        (lambda name: full_source(name).drop("price"), None),
        (full_source, feed(spark).drop("changed_at")),
    ]:
        with pytest.raises(ValueError, match="has no|lack the columns"):
            incremental.update(own_warehouse, source, updates_df)
    assert get_file_mtimes(own_warehouse.root) == mtimes_before
    own_warehouse.require_star()


def test_reports_fail_after_interrupted_update_until_rerun(
    spark, warehouse, monkeypatch
):
    refresh(warehouse, make_source_with_order_per_customer(spark, zoe=1))
    source = make_source_with_order_per_customer(spark, zoe=2, ann=3)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "overwrite_partitions", crash)
        incremental.update(warehouse, source)
    with pytest.raises(IncompleteStarSchemaError):
        reporting.top_categories(spark, "no source", root=warehouse.root)
    incremental.update(warehouse, source)
    rebuilt = Warehouse(spark)
    refresh(rebuilt, source)
    assert to_multiset(rebuilt.dim_customer.read()) != to_multiset(
        warehouse.dim_customer.read()
    )
    assert find_changed_orders(warehouse, rebuilt).collect() == []
