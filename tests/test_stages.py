"""Tests for running individual stages against a persisted warehouse."""

from pathlib import Path

import pytest

from ordermart.jobs.star import run_stored_stages
from ordermart.plans.stages import run_stage
from ordermart.sources.tables import IncompleteTableError
from tests.support.compare import to_multiset, get_file_mtimes, run_reference_query


def test_stage_metrics_match_reference_queries(spark, small_shop):
    rows = run_stored_stages(spark, small_shop).collect()
    metrics = {row[:2]: row.figure for row in rows}
    cust_keys = dict(
        run_reference_query(
            "upsert_dim_customer", small_shop, "customer_unique_id, cust_key"
        )
    )
    fact_cust_keys = [
        cust_keys[unique_id]
        for (unique_id,) in run_reference_query(
            "fact_content", small_shop, "customer_unique_id"
        )
    ]
    assert len(rows) == len(metrics) == 19
    assert (
        metrics["fact", "fact_rows"]
        == metrics["register", "fact_sales"]
        == len(fact_cust_keys)
    )
    assert metrics["fact", "cust_key_total"] == sum(fact_cust_keys)
    checks = run_reference_query(
        "star_integrity", small_shop, "check_name, rows_failed"
    )
    assert to_multiset(row[1:3] for row in rows if row.stage == "check") == to_multiset(
        checks
    )
    training_metrics = tuple(
        metrics["train", name] for name in ("late_count", "on_time_count", "tree_count")
    )
    assert [training_metrics] == run_reference_query(
        "class_balance", small_shop, "late_count, on_time_count, 150"
    )
    assert all((row.auc is not None) == (row.stage == "train") for row in rows)


def test_fact_stage_does_not_modify_input_files(own_warehouse):
    def get_input_mtimes():
        mtimes = get_file_mtimes(own_warehouse.root)
        return {
            file: mtime
            for file, mtime in mtimes.items()
            if "fact_sales" not in file.parts
        }

    mtimes_before = get_input_mtimes()
    fact_before = to_multiset(own_warehouse.fact_sales.read().drop("sales_key"))
    run_stage(own_warehouse, "fact")
    assert get_input_mtimes() == mtimes_before
    assert to_multiset(own_warehouse.fact_sales.read().drop("sales_key")) == fact_before


@pytest.mark.parametrize(
    ("stage", "table"),
    [
        ("fact", "star/dim_customer"),
        ("fact", "clean/order_items"),
        ("register", "star/dim_date"),
        ("check", "star/fact_sales"),
        ("train", "clean/products"),
    ],
)
def test_stage_error_identifies_incomplete_input_table(own_warehouse, stage, table):
    Path(own_warehouse.root, table, "_SUCCESS").unlink()
    with pytest.raises(IncompleteTableError, match=Path(table).name):
        run_stage(own_warehouse, stage)
