"""Tests for the query plan properties that let jobs scale to large and skewed tables."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ordermart.delivery.features import enrich_orders
from ordermart.jobs.registry import JOBS
from ordermart.operators import facts
from ordermart.operators.frames import skew_aware_join
from ordermart.plans import incremental
from ordermart.reports.dashboard import DashboardFilter
from ordermart.reports.suite import build_report_suite
from ordermart.sources.batch_table import BatchTable
from ordermart.sources.operational import stream_input
from ordermart.streaming.items import FactLoadPipeline, PriceVersionsPipeline
from ordermart.streaming.payments import PaidOrdersPipeline
from tests.support.shop import (
    add_input_file,
    clean_tables,
    day,
    make_item,
    make_order,
    make_payment,
)

ROW_COUNT = 120_000

# Simulate large tables: disable automatic broadcast joins and shrink AQE partitions to kilobytes.
LARGE_TABLE_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture(scope="module")
def cluster(spark):
    session = spark.newSession()
    for name, value in LARGE_TABLE_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def make_skewed_df(session):
    """Build a DataFrame in which a third of the rows share one hot key."""
    df = session.range(0, ROW_COUNT, numPartitions=16)
    return df.selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha2(STRING(id), 512) AS payload"
    )


def test_skew_aware_join_splits_hot_key_when_other_side_is_grouped_by_join_key(cluster):
    def get_max_partition_size(joined_df):
        sizes = (
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("payload")).collect()
        )
        assert sum(size for _, size in sizes) == ROW_COUNT
        return max(size for _, size in sizes)

    keys_df = make_skewed_df(cluster).select("key").distinct()
    assert (
        get_max_partition_size(make_skewed_df(cluster).join(keys_df, "key"))
        >= ROW_COUNT / 3
    )
    assert (
        get_max_partition_size(skew_aware_join(make_skewed_df(cluster), keys_df, "key"))
        < ROW_COUNT / 10
    )


@pytest.fixture
def keyed_sales(cluster):
    """Return fact rows with surrogate keys, with a third of the rows in one month."""
    lines_df = make_skewed_df(cluster).selectExpr(
        "2018 AS order_year",
        "INT(key % 12 + 1) AS order_month",
        "payload AS order_id",
        *(f"1 AS {name}" for name in ("order_purchase_date_key", "order_item_id")),
        *(f"NULL AS {name}" for name in ("payment_value", "payment_type")),
    )
    return facts.assign_sales_keys_by_month(lines_df).select("sales_key", "order_id")


def test_skewed_month_is_split_across_tasks_with_unique_keys(keyed_sales):
    sales_pdf = keyed_sales.withColumn("task", F.spark_partition_id()).toPandas()
    assert sales_pdf.sales_key.nunique() == ROW_COUNT
    assert sales_pdf.task.value_counts().max() < ROW_COUNT / 10


def test_sales_keys_are_deterministic_across_task_retries(keyed_sales):
    def collect_keys(failing_attempt):
        def fail_after_last_batch(batches):
            yield from batches
            task = TaskContext.get()
            if task.attemptNumber() == failing_attempt and task.partitionId() % 8 == 0:
                raise OSError("The executor is gone.")

        return keyed_sales.mapInArrow(
            fail_after_last_batch, keyed_sales.schema
        ).toArrow()

    assert collect_keys(0).sort_by("sales_key") == collect_keys(None).sort_by(
        "sales_key"
    )


@pytest.mark.parametrize(
    "job",
    [
        "clean_order_items",
        "conflicting_keys",
        "payment_reconciliation",
        "price_changes",
        "item_price_lookup",
        "rfm_segments",
        "customer_location",
        "delivery_features",
        "seller_handover",
    ],
)
def test_jobs_with_large_outputs_stay_distributed(cluster, small_shop, plan_of, job):
    plan = plan_of(JOBS[job](cluster, small_shop))
    assert not re.search("SinglePartition|Broadcast|Cartesian|Python", plan)


def test_deduplication_uses_partial_aggregation_before_shuffle(
    cluster, small_shop, plan_of
):
    assert "partial_min" in plan_of(JOBS["clean_order_items"](cluster, small_shop))


def test_report_pushes_down_filters_and_prunes_unused_tables_and_columns(
    cluster, small_shop, plan_of
):
    plan = plan_of(JOBS["quarterly_orders"](cluster, small_shop))
    assert "GreaterThan(price,0.00)" in plan
    assert not re.search(
        "raw_products|customer_city|seller_id|freight|order_approved_at", plan
    )


@pytest.mark.parametrize("job", ["sliced_kpis", "sliced_dashboard"])
def test_dashboard_filter_prunes_month_partitions(spark, odd_warehouse, plan_of, job):
    slices = {"summer": DashboardFilter(years=[2018], months=[6, 7], states=["VK"])}
    plan = plan_of(
        JOBS[job](spark, "no source", root=odd_warehouse.root, slices=slices)
    )
    assert plan.count("fact_sales]") == len(
        re.findall(r"PartitionFilters: .* = 2018", plan)
    )
    assert re.search(
        r"PartitionFilters: .*order_year.* = 2018.*order_month.* IN \(6,7\)", plan
    )


def test_report_suite_reuses_order_level_exchange(odd_warehouse, plan_of):
    reports_df = build_report_suite(
        odd_warehouse.register(), odd_warehouse.clean_tables().purchases
    )
    reports_df.collect()
    assert re.search(r"ReusedExchange.*\nOutput \[4\]: \[order_id", plan_of(reports_df))


def test_enrich_orders_splits_skewed_order_updates_across_tasks(cluster):
    updates_df = make_skewed_df(cluster).selectExpr(
        "STRING(key) AS order_id", "payload AS customer_id"
    )
    logistics_df = updates_df.groupBy("order_id").agg(
        F.count("*").alias("total_freight")
    )
    empty_customers_df = cluster.sql(
        "SELECT '' AS customer_id, '' AS customer_state WHERE false"
    )
    by_partition = enrich_orders(updates_df, empty_customers_df, logistics_df).groupBy(
        F.spark_partition_id()
    )
    sizes = [
        row[1]
        for row in by_partition.agg(
            F.count("total_freight"), F.max("customer_id")
        ).collect()
    ]
    assert sum(sizes) == ROW_COUNT and max(sizes) < ROW_COUNT / 10


def test_incremental_reload_prunes_month_partitions(own_warehouse, plan_of):
    lines_df = incremental.recent_lines(
        own_warehouse, own_warehouse.clean_tables(), day("2018-06-16")
    )
    plan = plan_of(lines_df)
    assert re.search(r"monthly_sales\]\nPartitionFilters: .* >= 201806", plan)
    assert "order_items" not in plan


def test_micro_batch_joins_only_affected_months_and_products(own_warehouse, plan_of):
    fact_df = FactLoadPipeline(own_warehouse).fact_rows(
        own_warehouse.monthly_sales(), {(2018, 6)}, 1
    )
    plan = plan_of(fact_df)
    assert re.search(r"headers\]\nPartitionFilters: .*2018/6", plan)
    assert re.search(r"Window \(.*LeftSemi", plan.partition("\n\n")[0], re.DOTALL)


@pytest.fixture
def committed_plans(monkeypatch, plan_of):
    """Capture the query plan of each batch table's latest commit, keyed by table name."""
    plans, original_commit = {}, BatchTable.commit

    def record_plan_and_commit(table, batch_id, rows):
        plans[table.path.rpartition("/")[2]] = plan_of(rows)
        return original_commit(table, batch_id, rows)

    monkeypatch.setattr(BatchTable, "commit", record_plan_and_commit)
    return plans


def test_price_batch_pushes_down_date_filters(spark, tmp_path, committed_plans):
    orders = [
        make_order("o1", bought="2017-01-01"),
        make_order("o2", bought="2017-03-05"),
    ]
    pipeline = PriceVersionsPipeline(
        spark, clean_tables(spark, orders=orders).purchases
    )
    for order_id, price in (("o1", 10), ("o2", 12)):
        add_input_file(tmp_path, "raw_order_items", [make_item(order_id, price=price)])
        pipeline.catch_up(stream_input(spark, str(tmp_path), "raw_order_items"))
    assert "GreaterThanOrEqual(price_date,2017-03-05)" in committed_plans["versions"]
    assert "GreaterThanOrEqual(dw_end_date,2017-03-04)" in committed_plans["versions"]
    assert sorted(row.dw_end_date for row in pipeline.read().collect())[0] == day(
        "2017-03-04"
    )


def test_batch_of_new_orders_does_not_scan_earlier_batches(
    spark, tmp_path, committed_plans
):
    pipeline = PaidOrdersPipeline(spark)
    for order_id in ("o1", "o2"):
        tables = {
            "raw_orders": make_order(order_id),
            "raw_order_payments": make_payment(order_id, 5),
        }
        for name, row in tables.items():
            add_input_file(tmp_path, name, [row])
        pipeline.catch_up(
            *(stream_input(spark, str(tmp_path), name) for name in tables)
        )
    assert set(re.findall(r"batch=\d+", committed_plans["paid_orders"])) == {"batch=1"}
    assert pipeline.read().count() == 2
