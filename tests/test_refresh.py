"""Tests for running a full refresh and resuming it after an interruption."""

import pytest

from ordermart.plans.refresh import STAGE_NAMES, refresh
from ordermart.plans.warehouse import IncompleteStarSchemaError, Warehouse
from ordermart.reports.views import WarehouseSalesViews
from tests.support.compare import to_multiset, get_file_mtimes
from tests.support.shop import (
    make_customer,
    make_item,
    make_order,
    make_payment,
    make_source,
)


def make_single_order_source(spark, order_id, purchased_at):
    return make_source(
        spark,
        customers=[make_customer("c1", "ann")],
        orders=[make_order(order_id, bought=purchased_at)],
        order_items=[make_item(order_id)],
        order_payments=[make_payment(order_id, 11)],
    )


def unreachable(name):
    raise ConnectionError(f"Cannot read {name}.")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_resume_skips_completed_stages_and_replaces_stale_output(spark, warehouse):
    assert refresh(
        warehouse, make_single_order_source(spark, "old", "2016-05-01")
    ) == list(STAGE_NAMES)
    catalog = warehouse.register()
    refresh(
        warehouse,
        make_single_order_source(spark, "new", "2017-08-01"),
        stop_after="dimensions",
    )
    completed_mtimes = (
        get_file_mtimes(warehouse.root).items()
        - get_file_mtimes(warehouse.fact_sales.path).items()
    )
    with pytest.raises(IncompleteStarSchemaError):
        WarehouseSalesViews(warehouse)

    assert refresh(warehouse, unreachable, resume=True) == ["fact"]
    assert refresh(warehouse, unreachable, resume=True) == []
    assert completed_mtimes <= get_file_mtimes(warehouse.root).items()
    warehouse.register(catalog.name)
    assert to_multiset(catalog.sql("SELECT order_id FROM fact_sales")) == to_multiset(
        [("new",)]
    )
    partitions_df = catalog.sql("SHOW PARTITIONS fact_sales")
    assert to_multiset(partitions_df) == to_multiset(
        [("order_year=2017/order_month=8",)]
    )


def test_resume_reruns_stage_that_failed_midway(spark, warehouse):
    source = make_single_order_source(spark, "o1", "2017-08-01")
    with pytest.raises(ConnectionError):
        refresh(
            warehouse,
            lambda name: unreachable(name) if name == "orders" else source(name),
        )
    assert refresh(warehouse, source, resume=True, stop_after="raw_zone") == [
        "raw_zone"
    ]
    assert warehouse.raw["customers"].read().count() == 1


def test_resume_reruns_completed_stage_with_missing_success_marker(
    spark, warehouse, tmp_path
):
    source = make_single_order_source(spark, "o1", "2017-08-01")
    refresh(warehouse, source, stop_after="clean_zone")
    (tmp_path / "clean" / "orders" / "_SUCCESS").unlink()
    assert refresh(warehouse, source, resume=True, stop_after="clean_zone") == [
        "clean_zone"
    ]


def test_refresh_rejects_unknown_stage_before_running(warehouse):
    with pytest.raises(ValueError, match="Unknown stage"):
        refresh(warehouse, unreachable, stop_after="lunch")
