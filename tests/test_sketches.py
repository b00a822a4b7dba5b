"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

from collections import Counter, defaultdict

import pytest

from ordermart.jobs import customers, late_delivery, products
from ordermart.operators import rfm, sketches
from tests.support.compare import run_sql, run_reference_query


@pytest.fixture(params=["sample_shop", "odd_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def assert_is_percentile(value, percentile, values):
    rank_tolerance = 0.005 * len(values) + 1
    assert value in values
    assert (
        sum(other < value for other in values)
        <= percentile / 100 * len(values) + rank_tolerance
    )
    assert (
        sum(other <= value for other in values)
        >= percentile / 100 * len(values) - rank_tolerance
    )


def test_approx_buyers_counts_distinct_buyers_per_period(spark, shop):
    accounts = run_reference_query(
        "clean_customers", shop, "customer_id, customer_unique_id, customer_state"
    )
    accounts = {customer_id: details for customer_id, *details in accounts}
    buyers = defaultdict(list)
    for _, customer_id, status, purchased_at, *_ in run_reference_query(
        "clean_orders", shop
    ):
        if status not in (None, "canceled") and customer_id in accounts:
            unique_id, state = accounts[customer_id]
            for period in (f"{purchased_at:%Y-%m}", f"{purchased_at:%Y}", "all"):
                buyers[period, state].append(unique_id)

    actual = {
        row[:2]: row[2:] for row in customers.approx_buyers(spark, shop).collect()
    }
    assert actual == {
        group: (len(buyer_ids), pytest.approx(len(set(buyer_ids) - {None}), rel=0.05))
        for group, buyer_ids in buyers.items()
    }


def test_rfm_cutpoints_approximate_quintiles(spark, shop):
    actual = customers.approx_rfm_cutpoints(spark, shop).collect()
    assert len(actual) == 12
    for name in rfm.MEASURES:
        values = [
            value
            for (value,) in run_reference_query("rfm_metrics", shop, f"{name}::DOUBLE")
        ]
        for _, percentile, total, cutpoint in (
            row for row in actual if row.measure == name
        ):
            assert total == len(values)
            if values:
                assert_is_percentile(cutpoint, percentile, values)
            else:
                assert cutpoint is None


def test_delivery_percentiles_are_observed_values_within_tolerance(spark, shop):
    states = dict(
        run_reference_query("clean_customers", shop, "customer_id, customer_state")
    )
    delivery_days = defaultdict(list)
    for _, customer_id, _, purchased_at, _, _, delivered_at, _ in run_reference_query(
        "clean_orders", shop
    ):
        if delivered_at:
            delivery_days[states.get(customer_id)].append(
                (delivered_at - purchased_at).total_seconds() / 86_400
            )

    actual = late_delivery.approx_delivery_percentiles(spark, shop).collect()
    assert {row[0]: row[1] for row in actual} == {
        state: len(delivery_days[state]) for state in delivery_days
    }
    for state, _, *estimates in actual:
        for percentile, value in zip((50, 90, 99), estimates):
            assert_is_percentile(value, percentile, delivery_days[state])


def assert_are_bestsellers(actual, exact_units):
    total = exact_units.total()
    estimates = {product: estimate for product, estimate, _ in actual}
    assert all(row.total_units == total for row in actual)
    assert {
        product for product in exact_units if exact_units[product] >= 0.0025 * total
    } <= set(estimates)
    for product, estimate in estimates.items():
        assert exact_units[product] >= 0.0015 * total
        assert abs(estimate - exact_units[product]) <= 0.001 * total


def test_bestseller_estimates_are_within_error_bounds(spark, shop):
    sold_items = run_sql(
        "SELECT product_id FROM raw_order_items WHERE product_id IS NOT NULL", shop
    )
    exact_units = Counter(product for (product,) in sold_items.fetchall())
    assert_are_bestsellers(
        products.approx_bestsellers(spark, shop).collect(), exact_units
    )


def test_finds_bestsellers_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 3 = 0 THEN 'hit' WHEN id % 250 = 1 THEN 'fair' ELSE STRING(id) END"
    items_df = spark.range(0, 150_000, numPartitions=4).selectExpr(
        f"{product_expr} AS product_id"
    )
    exact_units = Counter(items_df.toArrow()["product_id"].to_pylist())
    assert_are_bestsellers(
        sketches.estimate_bestsellers(items_df).collect(), exact_units
    )
