"""Test that reports return the same results from the persisted star schema and the raw tables."""

import pytest

from ordermart.jobs import reporting
from ordermart.jobs.registry import JOBS
from ordermart.jobs.reporting import SAVED_SLICES, run_report_suite
from ordermart.reports import dashboard
from ordermart.reports.dashboard import DashboardFilter
from ordermart.reports.views import WarehouseSalesViews
from tests.support.compare import to_multiset, get_file_mtimes, run_reference_query
from tests.support.shop import (
    make_customer,
    make_item,
    make_order,
    make_payment,
    product,
    write_input_tables,
)

REPORTS = [
    "headline_counts",
    "top_states",
    "customers_by_state",
    "quarterly_orders",
    "top_categories",
    "busiest_hours",
    "status_breakdown",
    "dashboard_kpis",
    "avg_price_by_category",
    "segment_share",
    "quarterly_revenue",
    "slicer_cube",
    "daily_revenue_trend",
    "category_price_trend",
    "segment_top_categories",
    "payment_mix",
    "bought_together",
    "run_report_suite",
    "refresh_dashboard",
    "sliced_dashboard",
    "star_integrity",
    "register_warehouse",
]


@pytest.fixture(scope="module")
def sales(odd_warehouse):
    return WarehouseSalesViews(odd_warehouse)


@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_reference_query_and_is_read_only(
    spark, odd_warehouse, odd_shop, report
):
    mtimes_before = get_file_mtimes(odd_warehouse.root)
    assert to_multiset(
        JOBS[report](spark, "no source", root=odd_warehouse.root)
    ) == to_multiset(run_reference_query(report, odd_shop))
    assert get_file_mtimes(odd_warehouse.root) == mtimes_before


def test_single_report_reads_only_required_tables(spark, odd_warehouse):
    report_df = reporting.report_stored_star(
        spark, "no source", root=odd_warehouse.root, reports=["top_states"]
    )
    assert {file.split("/")[-2] for file in report_df.inputFiles()} == {"dim_customer"}


def test_sliced_kpis_match_reference_query(sales, odd_shop):
    assert to_multiset(dashboard.sliced_kpis(sales, SAVED_SLICES)) == to_multiset(
        run_reference_query("sliced_kpis", odd_shop)
    )


def test_unset_filter_matches_all_rows_and_empty_filter_matches_none(sales, odd_shop):
    kpis_df = dashboard.sliced_kpis(
        sales, {"all": DashboardFilter(), "none": DashboardFilter(states=[])}
    )
    kpis_by_slice = {row.slice_name: row[1:] for row in kpis_df.collect()}
    totals_sql = "count(*), count(DISTINCT cust_key), sum(revenue)::DOUBLE"
    assert [kpis_by_slice["all"][:3]] == run_reference_query(
        "fact_orders", odd_shop, totals_sql
    )
    assert kpis_by_slice["none"] == (0, 0, 0, None, None, None)


def test_state_filter_distinguishes_empty_string_from_null(sales, odd_shop):
    dashboard_df = dashboard.sliced_dashboard(
        sales, {"it's": DashboardFilter(years=[2018], states=["VK", ""])}
    )
    count_template = (
        "count(DISTINCT cust_key) FILTER (order_year = 2018 AND customer_state = '{}')"
    )
    [customer_counts] = run_reference_query(
        "fact_lines", odd_shop, ", ".join(map(count_template.format, ["VK", ""]))
    )
    by_state_df = dashboard_df.filter("visual = 'customers_by_state'").select(
        "label", "figure"
    )
    assert dict(by_state_df.collect()) == dict(zip(["VK", ""], customer_counts))


def test_report_suite_breaks_ties_by_ascending_hour_and_label(spark, tmp_path):
    labels_by_hour = {2: "b", 9: "B", 10: "a", 11: "", 20: "é", 21: None, 23: "c"}
    labels_by_id = {str(hour): label for hour, label in labels_by_hour.items()}
    input_dir = write_input_tables(
        tmp_path,
        raw_customers=[
            make_customer(key, key, state=label) for key, label in labels_by_id.items()
        ],
        raw_products=[product(key, label) for key, label in labels_by_id.items()],
        raw_orders=[
            make_order(key, key, f"2017-01-01 {key:0>2}", label)
            for key, label in labels_by_id.items()
        ],
        raw_order_items=[make_item(key, product_id=key) for key in labels_by_id],
        raw_order_payments=[make_payment(key, 5) for key in labels_by_id],
    )
    rows = run_report_suite(spark, input_dir).collect()
    ranked_hours = sorted(
        (row.place, row.label) for row in rows if row.report == "busiest_hours"
    )
    assert [hour for _, hour in ranked_hours] == ["2", "9", "10", "11", "20"]
    assert to_multiset(rows) == to_multiset(
        run_reference_query("run_report_suite", input_dir)
    )
