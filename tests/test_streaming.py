"""Test that streaming pipelines match batch results across micro-batches, failures and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from ordermart import schemas
from ordermart.delivery import features
from ordermart.delivery.forest import ForestSettings
from ordermart.jobs import reporting, star
from ordermart.sources import files
from ordermart.sources.batch_table import BatchTable
from ordermart.sources.csv_files import parse_lines
from ordermart.sources.operational import read_input, stream_input
from ordermart.streaming import items
from ordermart.streaming.items import FactLoadPipeline, PriceVersionsPipeline
from ordermart.streaming.landing import CsvIngestionPipeline
from ordermart.streaming.order_feed import (
    CurrentOrdersPipeline,
    LateDeliveryRiskPipeline,
    StatusCountsPipeline,
)
from ordermart.streaming.payments import (
    DistinctPaymentsPipeline,
    PaidOrdersPipeline,
    RfmPipeline,
)
from tests.support.compare import to_multiset, get_file_mtimes, run_reference_query
from tests.support.odd_shop import generate_edge_case_tables
from tests.support.shop import (
    OPEN_END_DATE,
    add_input_file,
    day,
    make_df,
    make_item,
    make_order,
    make_payment,
)

NUM_BATCHES = 3


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "flow")


@pytest.fixture
def run_roughly(spark, tmp_path):
    """Return a runner that streams the edge-case tables through a pipeline in three micro-batches.

    A failure is injected after the second batch is written but before it is committed to the
    checkpoint, so a new pipeline instance has to replay that batch on restart.
    """

    def run(make_pipeline, *table_names):
        for batch_index in range(NUM_BATCHES):
            for name in table_names:
                add_input_file(
                    tmp_path,
                    name,
                    generate_edge_case_tables()[name][batch_index::NUM_BATCHES],
                )
        streams = [
            stream_input(spark, str(tmp_path), name, batch_bytes=1)
            for name in table_names
        ]
        failing_pipeline = make_pipeline()
        original_apply = failing_pipeline.apply

        def apply_and_crash(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("The machine is gone.")

        failing_pipeline.apply = apply_and_crash
        with pytest.raises(StreamingQueryException, match="The machine is gone"):
            failing_pipeline.catch_up(*streams)
        return make_pipeline().catch_up(*streams)

    return run


def test_payments_are_deduplicated(spark, root, run_roughly, odd_shop):
    pipeline = run_roughly(
        lambda: DistinctPaymentsPipeline(spark, root), "raw_order_payments"
    )
    assert to_multiset(pipeline.read()) == to_multiset(
        run_reference_query("distinct_payments", odd_shop)
    )


def test_payments_join_orders_regardless_of_arrival_order(
    spark, root, run_roughly, odd_shop
):
    pipeline = run_roughly(
        lambda: PaidOrdersPipeline(spark, root), "raw_orders", "raw_order_payments"
    )
    assert to_multiset(pipeline.read()) == to_multiset(
        run_reference_query("stream_paid_orders", odd_shop)
    )


def test_rfm_counts_order_once_when_payments_span_batches(
    spark, root, run_roughly, odd_warehouse, odd_shop
):
    tables = odd_warehouse.clean_tables()
    pipeline = run_roughly(
        lambda: RfmPipeline(spark, tables, root), "raw_order_payments"
    )
    assert to_multiset(pipeline.read()) == to_multiset(
        run_reference_query("rfm_metrics", odd_shop)
    )


def test_upsert_keeps_latest_update_per_order(spark, root, run_roughly, odd_shop):
    pipeline = run_roughly(
        lambda: CurrentOrdersPipeline(spark, root), "raw_order_updates"
    )
    assert to_multiset(pipeline.read()) == to_multiset(
        run_reference_query("stream_order_upserts", odd_shop)
    )


def test_late_arriving_updates_correct_daily_status_counts(
    spark, root, run_roughly, odd_shop
):
    pipeline = run_roughly(
        lambda: StatusCountsPipeline(spark, root), "raw_order_updates"
    )
    assert to_multiset(pipeline.read()) == to_multiset(
        run_reference_query("stream_status_counts", odd_shop)
    )


def test_late_arriving_items_update_price_history(
    spark, root, run_roughly, odd_warehouse, odd_shop
):
    orders_df = odd_warehouse.clean_tables().purchases
    pipeline = run_roughly(
        lambda: PriceVersionsPipeline(spark, orders_df, root), "raw_order_items"
    )
    assert to_multiset(pipeline.read()) == to_multiset(
        run_reference_query("stream_price_versions", odd_shop)
    )


def test_item_correction_retracts_old_price_on_placeholder_date(spark, root, tmp_path):
    pipeline = PriceVersionsPipeline(
        spark,
        make_df(spark, schemas.ORDERS, [make_order("o", "c", "0001-01-01")]),
        root,
    )
    for price in (12, 10):
        add_input_file(tmp_path, "raw_order_items", [make_item("o", price=price)])
        pipeline.catch_up(stream_input(spark, str(tmp_path), "raw_order_items"))
    assert to_multiset(pipeline.read()) == to_multiset(
        [("p1", 10, day("0001-01-01"), OPEN_END_DATE)]
    )


def test_streaming_fact_load_matches_batch_load(
    spark, root, run_roughly, own_warehouse, odd_warehouse, odd_shop
):
    run_roughly(lambda: FactLoadPipeline(own_warehouse, root), "raw_order_items")
    fact_df = spark.read.parquet(own_warehouse.fact_sales.path)
    assert fact_df.columns == schemas.FACT_SALES.names
    assert to_multiset(fact_df.drop("sales_key")) == to_multiset(
        odd_warehouse.fact_sales.read().drop("sales_key")
    )
    assert fact_df.select("sales_key").distinct().count() == fact_df.count()
    for job in (star.star_integrity, star.register_warehouse, reporting.top_categories):
        actual_df = job(spark, "no source", root=own_warehouse.root)
        assert to_multiset(actual_df) == to_multiset(
            run_reference_query(job.__name__, odd_shop)
        )


def test_new_items_are_appended_to_month_partition_until_compaction(
    spark, root, tmp_path, own_warehouse, odd_shop, monkeypatch
):
    monkeypatch.setattr(items, "_APPENDS_PER_MONTH", 2)
    order_id, product_id, *partition_key = min(
        run_reference_query(
            "fact_lines", odd_shop, "order_id, product_id, order_year, order_month"
        )
    )
    pipeline = FactLoadPipeline(own_warehouse, root)
    write_counts = []
    for item_number in (1, 2, 3):
        add_input_file(
            tmp_path,
            "raw_order_items",
            [make_item(order_id, item_number, product_id, item_number)],
        )
        pipeline.catch_up(stream_input(spark, str(tmp_path), "raw_order_items"))
        write_counts.append(
            files.count_writes(
                spark, own_warehouse.fact_sales.partitions()[*partition_key]
            )
        )
    assert write_counts == [1, 2, 1]
    price_counts = to_multiset(pipeline.read().select("price"))
    assert price_counts == dict.fromkeys([(1,), (2,), (3,)], price_counts[(1,)])


def test_reuses_saved_model_and_scores_each_update_once(
    spark, root, run_roughly, odd_warehouse, odd_shop
):
    tables = odd_warehouse.clean_tables()
    model_mtimes = []

    def make_pipeline():
        pipeline = LateDeliveryRiskPipeline(
            spark, tables, root, ForestSettings(trees=5, depth=3)
        )
        model_mtimes.append(get_file_mtimes(f"{root}/model"))
        return pipeline

    pipeline = run_roughly(make_pipeline, "raw_order_updates")
    assert model_mtimes[0] and model_mtimes[0] == model_mtimes[1]
    updates_df = read_input(spark, odd_shop, "raw_order_updates").distinct()
    updates_df = updates_df.filter("order_status IN ('approved', 'shipped')")
    updates_df = updates_df.dropna(subset=["order_id", "order_purchase_timestamp"])
    features_df = features.add_features(
        updates_df, tables.customers, features.order_logistics_from_tables(tables)
    )
    assert to_multiset(pipeline.read()) == to_multiset(
        pipeline.model.score(features_df).select(pipeline.read().columns)
    )


def test_csv_lines_are_ingested_exactly_once_across_restarts(
    spark, root, tmp_path, odd_shop
):
    lines = generate_edge_case_tables()["source_csv_lines"]
    for batch_lines in (lines[::2], lines[1::2]):
        add_input_file(tmp_path, "source_csv_lines", batch_lines)
        stream_df = stream_input(spark, str(tmp_path), "source_csv_lines")
        pipeline = CsvIngestionPipeline(spark, root).catch_up(stream_df)
    for name in schemas.SOURCE_TABLES:
        expected_df = parse_lines(read_input(spark, odd_shop, "source_csv_lines"), name)
        assert to_multiset(pipeline.read(name)) == to_multiset(expected_df)


def test_running_pipeline_processes_new_files(spark, root, tmp_path):
    add_input_file(tmp_path, "raw_order_payments", [make_payment("o1", 5)])
    pipeline = DistinctPaymentsPipeline(spark, root)
    [query] = pipeline.start(
        stream_input(spark, str(tmp_path), "raw_order_payments"), every="1 second"
    )
    try:
        query.processAllAvailable()
        add_input_file(
            tmp_path,
            "raw_order_payments",
            [make_payment("o1", 5), make_payment("o2", 5)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(pipeline.read()) == to_multiset(
        [make_payment("o1", 5), make_payment("o2", 5)]
    )


def test_batch_table_reads_compacted_batches_and_skips_incomplete_writes(
    spark, tmp_path
):
    def sum_values(df):
        return df.selectExpr("sum(n) AS n")

    def read_values(before=None):
        return sorted(row.n for row in table.entries(before).collect())

    table = BatchTable(
        spark, str(tmp_path), schemas.schema(n=schemas.LONG), sum_values, merge_every=2
    )
    assert read_values() == []
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.commit(batch_id, make_df(spark, "n BIGINT", [(10**batch_id,)]))
    assert read_values() == [1111, 10000]
    assert read_values(before=3) == [11, 100]
    for incomplete_dir in ("batches/batch=4", "merged/0-3"):
        (tmp_path / incomplete_dir / "_SUCCESS").unlink()
    assert read_values() == [11, 1100]
