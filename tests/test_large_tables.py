"""Tests that large, bucketed warehouses minimize shuffles and match unbucketed results."""

import re
import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from ordermart.jobs.registry import JOBS
from ordermart.operators import cleaning, day_ranges, integrity, merges, prices
from ordermart.plans import incremental
from ordermart.plans.warehouse import Warehouse, build_warehouse
from ordermart.reports import comparison, controls
from ordermart.reports.views import WarehouseSalesViews
from ordermart.sources.buckets import BucketedTable, even_buckets
from ordermart.sources.operational import read_input
from ordermart.sources.scratch import materialize
from ordermart.sources.tables import ParquetTable
from ordermart.streaming.items import PriceVersionsPipeline
from tests.support.compare import to_multiset
from tests.support.shop import clean_tables, make_item, make_order, make_source


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a Spark session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="module")
def large(cluster, odd_shop):
    """Build a warehouse from the edge-case dataset, forcing the bucketed large-table path."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("ordermart.plans.warehouse.LARGE_TABLE_ROWS", 1)
        patch.setattr("ordermart.plans.warehouse.even_buckets", lambda *_: 3)
        return build_warehouse(cluster, odd_shop)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def run_job_on_warehouse(job, warehouse):
    return JOBS[job](warehouse.spark, "no source", root=warehouse.root)


def find_bucketed_scans(plan):
    return set(re.findall(r"Bucketed: true\nLocation: .*/clean/(\w+)", plan))


def test_bucketed_warehouse_matches_unbucketed(large, odd_warehouse):
    assert large.clean_tables().bucketed
    for name in large.clean.keys() - {"order_payments"}:
        assert to_multiset(large.clean[name].read()) == to_multiset(
            odd_warehouse.clean[name].read()
        )
    for name, table in large.star.items():
        expected = odd_warehouse.star[name].read().drop("sales_key")
        assert to_multiset(table.read().drop("sales_key")) == to_multiset(expected)


def test_warehouse_comparison_uses_one_shuffle(large, plan_of):
    changes_df = comparison.find_changed_orders(large, large)
    assert plan_of(changes_df).count("hashpartitioning(order_id") == 1
    assert changes_df.isEmpty()


@pytest.mark.parametrize("words", [1, 2**19])
def test_saturated_duplicate_key_filter_loses_no_rows(spark, monkeypatch, words):
    monkeypatch.setattr(cleaning, "_FILTER_WORDS", words)
    df = materialize(
        spark.range(3000).selectExpr("nullif(id % 2000, 7) AS key", "id"), "rows"
    )
    expected = [(None if n == 7 else n, n) for n in range(2000)]
    assert to_multiset(cleaning.dedupe_stored(df, ["key"])) == to_multiset(expected)


def test_skewed_key_disables_bucketing(spark):
    df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS hot")
    assert even_buckets([df], ["id"], 9000) == 8
    assert even_buckets([df], ["id", "hot"], 9000) == 0


def test_overwrite_updates_bucket_count_and_leaves_no_catalog_table(spark, tmp_path):
    df = spark.range(20)
    table = BucketedTable(spark, str(tmp_path / "ann's shop"), df.schema, key="id")
    for num_buckets in (3, 2, 0):
        table.overwrite(df, num_buckets)
        assert table.buckets() == num_buckets and to_multiset(
            table.read()
        ) == to_multiset(df)
    assert spark.sql("SHOW TABLES LIKE 'ordermart_buckets*'").isEmpty()


def test_update_totals_join_versions_without_shuffling_order_ids(large, plan_of):
    plan = plan_of(controls.compute_update_totals(large, 0))
    shuffle_inputs = re.findall(
        r"Input .*\nArguments: hashpartitioning\(product_key", plan
    )
    assert len(shuffle_inputs) == 2 and "order_id" not in "".join(shuffle_inputs)


def test_stored_stages_clean_items_once(spark, odd_shop, monkeypatch):
    applied_rules = []
    original_clean = cleaning.CleaningRule.clean

    def spy_clean(rule, *args, **kwargs):
        applied_rules.append(rule)
        return original_clean(rule, *args, **kwargs)

    monkeypatch.setattr(cleaning.CleaningRule, "clean", spy_clean)
    monkeypatch.setattr("ordermart.plans.stages.run_stage", lambda *_: spark.range(1))
    JOBS["run_stored_stages"](spark, odd_shop)
    assert applied_rules.count(cleaning.ORDER_ITEMS) == 1


def test_reload_totals_detect_duplicate_keys_without_shuffling_fact_table(
    odd_warehouse, plan_of
):
    fact_df = odd_warehouse.fact_sales.read()
    totals_df = controls.compute_reload_totals(
        fact_df.union(fact_df.orderBy("sales_key").limit(1)), date.min
    )
    assert "hashpartitioning(sales_key" not in plan_of(totals_df)
    assert sum(row.unique_keys for row in totals_df.collect()) == fact_df.count() - 1


def test_item_micro_batch_is_staged_once(spark, tmp_path, monkeypatch):
    pipeline = PriceVersionsPipeline(
        spark, clean_tables(spark, orders=[make_order("o1")]).purchases
    )
    staged_dfs, original_staged = [], pipeline.staged
    monkeypatch.setattr(
        pipeline,
        "staged",
        lambda df, name: staged_dfs.append(df) or original_staged(df, name),
    )
    source = make_source(
        spark, order_items=[make_item("o1", price=12), make_item("o1", price=10)]
    )
    assert [
        row.price for row in pipeline.admit(source("order_items"), 0).collect()
    ] == [10]
    assert sum("seller_id" in df.columns for df in staged_dfs) == 1


def test_fact_totals_join_versions_without_shuffling_order_ids(large, plan_of):
    totals_df = controls.compute_fact_totals(
        large.fact_sales.read(), large.dim_product.read(), ["order_year"]
    )
    shuffle_inputs = re.findall(
        r"Input .*\nArguments: hashpartitioning\(product_key", plan_of(totals_df)
    )
    assert len(shuffle_inputs) == 2 and "order_id" not in "".join(shuffle_inputs)


def test_order_upsert_uses_bucketed_orders_scan(
    cluster, odd_shop, monkeypatch, plan_of
):
    warehouse, plans = Warehouse(cluster), []
    warehouse.order_changes.write_extract(
        read_input(cluster, odd_shop, "raw_orders"), buckets=2
    )
    original_upsert = merges.upsert_orders

    def spy_upsert(*args):
        plans.append(plan_of(original_upsert(*args)))
        return original_upsert(*args)

    monkeypatch.setattr(merges, "upsert_orders", spy_upsert)
    warehouse.apply_order_updates(read_input(cluster, odd_shop, "raw_order_updates"))
    assert (
        find_bucketed_scans(plans[0]) == {"orders"}
        and "Bucketed: false" not in plans[0]
    )


def test_dashboard_slices_share_two_fact_table_scans(large, plan_of):
    assert (
        plan_of(run_job_on_warehouse("sliced_dashboard", large)).count("fact_sales]")
        == 2
    )


def test_product_key_lookup_uses_one_shuffle(large, plan_of):
    plan = plan_of(
        prices.lookup_effective_product_keys(
            large.clean_tables().sales, large.dim_product.read()
        )
    )
    assert find_bucketed_scans(plan) == {"orders", "order_items"}
    assert plan.count("hashpartitioning") == 1


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, large):
    assert all(".zstd." in file for file in large.fact_sales.read().inputFiles())
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    assert ".snappy." in materialize(session.range(3), "rows").inputFiles()[0]


def test_bucketed_integrity_checks_match_unbucketed(large, odd_warehouse):
    assert to_multiset(run_job_on_warehouse("star_integrity", large)) == to_multiset(
        odd_warehouse.check()
    )


def test_dashboard_aggregates_payments_with_bucketed_scan(large, plan_of):
    assert find_bucketed_scans(plan_of(WarehouseSalesViews(large).orders())) == {
        "distinct_payments"
    }


def test_report_suite_reads_purchase_hours_with_bucketed_scan(
    large, odd_warehouse, plan_of
):
    reports_df = run_job_on_warehouse("run_report_suite", large)
    assert find_bucketed_scans(plan_of(reports_df)) == {"orders"}
    assert to_multiset(reports_df) == to_multiset(
        run_job_on_warehouse("run_report_suite", odd_warehouse)
    )


def test_bucketed_warehouse_registers_same_tables_as_unbucketed(large, odd_warehouse):
    registered_df = run_job_on_warehouse("register_warehouse", large)
    assert to_multiset(registered_df) == to_multiset(
        run_job_on_warehouse("register_warehouse", odd_warehouse)
    )


def test_price_versions_are_built_from_bucketed_history_without_shuffle(
    large, odd_warehouse, plan_of
):
    assert "Exchange" not in plan_of(
        prices.build_price_versions(large.price_history.read())
    )
    assert to_multiset(large.price_history.read()) == to_multiset(
        odd_warehouse.price_history.read()
    )


def test_bucketed_product_key_lookup_shuffles_only_versions(large, plan_of):
    sale_dates_df = large.price_history.read().withColumnRenamed(
        "price_date", "purchase_date"
    )
    keys_df = prices.lookup_effective_product_keys(
        sale_dates_df, large.dim_product.read(), large.price_history.buckets()
    )
    assert plan_of(keys_df).count(
        "hashpartitioning"
    ) == 1 and "Bucketed: true" in plan_of(keys_df)
    assert to_multiset(keys_df) == to_multiset(
        prices.lookup_effective_product_keys(sale_dates_df, large.dim_product.read())
    )


def test_product_skew_disables_price_history_bucketing(spark):
    orders = [make_order(f"o{n}") for n in range(40)]
    tables = clean_tables(
        spark, orders=orders, order_items=[make_item(f"o{n}") for n in range(40)]
    )
    tables.bucketed = True
    warehouse = Warehouse(spark)
    warehouse.write_dimensions(tables)
    assert (
        warehouse.price_history.buckets() == 0
        and warehouse.dim_product.read().count() == 1
    )


def test_merges_sales_into_bucketed_price_history(cluster):
    orders = [make_order(f"o{n}", bought=f"2017-01-0{n}") for n in (1, 2, 3)]
    items = [make_item(f"o{n}", price=n) for n in (1, 2, 3)]
    tables = clean_tables(cluster, orders=orders, order_items=items)
    warehouse = Warehouse(cluster)
    warehouse.write_dim_product(
        tables.sales.filter("price < 3"), tables.products, buckets=3
    )
    incremental.merge_sales(
        warehouse, tables.sales.filter("price > 1"), tables.products
    )
    assert sorted(row.price for row in warehouse.price_history.read().collect()) == [
        1,
        2,
        3,
    ]
    assert sorted(
        row.product_price for row in warehouse.dim_product.read().collect()
    ) == [1, 2, 3]


def test_version_continuity_check_uses_one_shuffle(large, plan_of):
    assert plan_of(large.check()).count("hashpartitioning(product_id") == 1


def test_counts_sales_outside_effective_range_without_shuffling_by_date(
    spark, odd_warehouse, plan_of
):
    dim_product = spark.sql(
        """SELECT id AS product_key, STRING(id) AS product_id, 'toys' AS product_category_name,
                  5D AS product_price, DATE '2017-02-01' AS dw_start_date,
                  DATE '2017-02-28' AS dw_end_date
           FROM range(1, 4)"""
    )
    sale_dates_by_key = {
        1: [131, 131, 201],
        2: [228, 301],
        3: [201, 228],
        4: [210, 211],
        None: [210],
    }
    fact_df = spark.createDataFrame(
        [
            (0, 0, key, 20170000 + mmdd)
            for key, dates in sale_dates_by_key.items()
            for mmdd in dates
        ],
        "sales_key long, cust_key int, product_key long, order_purchase_date_key int",
    )
    dim_customer = odd_warehouse.dim_customer.read()
    dim_date = odd_warehouse.dim_date.read()
    checks_df = integrity.star_integrity(dim_product, dim_customer, dim_date, fact_df)
    assert not re.search(r"hashpartitioning\(product_key#\d+L, \D", plan_of(checks_df))
    actual = {name: (checked, failed) for name, checked, failed in checks_df.collect()}
    assert actual["sale_within_version"] == actual["product_key_resolves"] == (10, 3)


def test_dashboard_joins_fact_table_to_payments_in_one_shuffle(
    large, odd_warehouse, plan_of
):
    assert plan_of(WarehouseSalesViews(large).orders()).count("hashpartitioning") == 1
    expected = run_job_on_warehouse("refresh_dashboard", odd_warehouse)
    assert to_multiset(run_job_on_warehouse("refresh_dashboard", large)) == to_multiset(
        expected
    )


def test_report_suite_shuffles_by_order_id_once(large, plan_of):
    reports_df = run_job_on_warehouse("run_report_suite", large)
    reports_df.collect()
    plan = plan_of(reports_df)
    exchange_ids = re.findall(
        r"\((\d+)\) Exchange\n.*\nArguments: hashpartitioning\(order_id", plan
    )
    final_plan = plan.partition("== Initial Plan ==")[0]
    assert sum(f" Exchange ({node_id})" in final_plan for node_id in exchange_ids) == 1


def test_fact_key_assignment_and_write_use_one_shuffle(
    large, tmp_path, monkeypatch, plan_of
):
    root = shutil.copytree(large.root.removeprefix("file:"), tmp_path / "warehouse")
    warehouse = Warehouse(large.spark, str(root))
    plans = []
    original_overwrite = ParquetTable.overwrite

    def spy_overwrite(table, df):
        plans.append(plan_of(df))
        original_overwrite(table, df)

    monkeypatch.setattr(ParquetTable, "overwrite", spy_overwrite)
    warehouse.write_fact(warehouse.clean_tables())
    assert len(re.findall(r"\) Exchange\nInput .*freight_value", plans[0])) == 1
    fact_df = warehouse.fact_sales.read()
    assert (
        fact_df.select("sales_key").distinct().count()
        == large.fact_sales.read().count()
    )


def make_date_skewed_sales(spark, product_id_expr):
    """Return sales spanning 300 days, with half of the rows on a single date."""
    date_expr = (
        "DATE '2017-01-01' + INT(IF(id % 2 = 0, 100, id % 300)) AS purchase_date"
    )
    return spark.range(8000).selectExpr(
        f"STRING({product_id_expr}) AS product_id", date_expr
    )


@pytest.mark.parametrize("fitted_on", ["true", "purchase_date < DATE '2017-02-01'"])
def test_range_partitioning_balances_skewed_and_out_of_bounds_dates(spark, fitted_on):
    sales_df = make_date_skewed_sales(spark, "id")
    partitioned_df = day_ranges.partition_by_bounds(
        sales_df, day_ranges.compute_range_bounds(sales_df.filter(fitted_on), 8)
    )
    partition_sizes = [
        size
        for _, size in partitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 1200


def test_skewed_product_date_key_disables_range_partitioning(spark):
    sales_df = make_date_skewed_sales(spark, "id % 2")
    assert (
        day_ranges.compute_range_bounds(sales_df, 8)
        == day_ranges.compute_range_bounds(sales_df.limit(0), 8)
        == []
    )
