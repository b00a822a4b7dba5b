"""Test analytics jobs against manually calculated results for a small dataset."""

import pytest

from ordermart.jobs.registry import JOBS
from tests.support.compare import to_multiset
from tests.support.shop import (
    make_customer,
    at,
    day,
    make_item,
    to_money,
    make_order,
    make_payment,
    product,
    write_input_tables,
)

LATE_ORDER_TIMESTAMPS = map(
    at, ["2017-01-01", "2017-01-03", "2017-01-06", "2017-01-12", "2017-01-10"]
)
TABLES = {
    "raw_customers": [
        make_customer("c1", "ann"),
        make_customer("c2", "bob", state="ZU"),
    ],
    "raw_products": [product("p1", weight=1500)],
    "raw_orders": [
        ("late", "c1", "delivered", *LATE_ORDER_TIMESTAMPS),
        make_order(
            "early", "c1", "2017-01-11", delivered="2017-01-10", promised="2017-01-20"
        ),
        make_order("paid_twice", "c2", "2018-02-01"),
        make_order("empty", "c1", "2017-03-01", "shipped"),
        make_order("stranger", "c9", "2017-01-01", "shipped"),
    ],
    "raw_order_items": [
        *[
            ("late", n, "p1", "s1", at("2017-01-05"), to_money(10), to_money(6))
            for n in (1, 2)
        ],
        make_item("early", price=12),
        make_item("paid_twice", product_id="p9", price=5),
        make_item("stranger", price=10),
        make_item("unknown", price=3),
    ],
    "raw_order_payments": [
        make_payment("late", 30),
        make_payment("late", 10, 2, " Voucher"),
        make_payment("early", 10, 2),
        make_payment("paid_twice", 5),
        make_payment("paid_twice", 15, 1, "voucher"),
        make_payment("empty", 7),
    ],
}

EXPECTED = {
    "payment_mix": [
        ("2017-Q1", "credit_card", 2, 1, 40, 80),
        ("2017-Q1", "voucher", 1, 1, 10, 20),
        ("2018-Q1", "credit_card", 1, 1, 5, 25),
        ("2018-Q1", "voucher", 1, 1, 15, 75),
    ],
    "seller_handover": [("s1", 2, 1, 1, 1)],
    "order_timeline_faults": [
        ("early", "delivered", "delivered_before_purchase"),
        ("paid_twice", "delivered", "delivered_without_time"),
    ],
    "cohort_retention": [
        (day("2017-01-01"), 0, 1, 1, 1, 50),
        (day("2017-01-01"), 2, 1, 1, 1, 7),
        (day("2018-02-01"), 0, 1, 1, 1, 20),
    ],
    "segment_migration": [
        ("New Customers", "Potential Loyalists", 1, 0),
        ("Not Yet Customer", "New Customers", 1, 20),
    ],
    "price_change_response": [
        ("p1", day("2017-01-01"), 10, 10, 3, 0.3, None, None),
        ("p1", day("2017-01-11"), 12, 387, 1, 1 / 387, 10, 0.3),
        ("p9", day("2018-02-01"), 5, 1, 1, 1, None, None),
    ],
    "fact_exclusions": [
        ("loaded", 2, 1, 20, 2),
        ("no_first_payment", 1, 1, 12, 1),
        ("repeated", 1, 1, 5, 2),
        ("no_account", 1, 1, 10, 0),
        ("no_order", 1, 1, 3, 0),
    ],
    "orphan_references": [
        ("orders_to_customers", 5, 1, 1),
        ("items_to_products", 6, 1, 1),
        ("items_to_orders", 6, 1, 1),
        ("payments_to_orders", 6, 0, 0),
        ("orders_to_items", 5, 1, 1),
        ("orders_to_payments", 5, 1, 1),
    ],
    "late_rate_by_driver": [
        ("customer_state", "VK", 2, 1, 0.5),
        ("total_freight", "10", 1, 1, 1),
        ("total_freight", "0", 1, 0, 0),
        ("total_weight_g", "3000", 1, 1, 1),
        ("total_weight_g", "1000", 1, 0, 0),
        ("approval_delay_days", "2", 1, 1, 1),
        ("approval_delay_days", "0", 1, 0, 0),
        ("purchase_day_of_week", "1", 1, 1, 1),
        ("purchase_day_of_week", "4", 1, 0, 0),
    ],
    "dim_product_profile": [(3, 2, 0, 2)],
    "assemble_features": [
        ("late", [0, 12, 3000, 2, 1], 1),
        ("early", [0, 1, 1500, 0, 4], 0),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("tiny"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, shop, job):
    assert to_multiset(JOBS[job](spark, shop)) == to_multiset(EXPECTED[job])


def test_order_calendar_covers_full_years_with_orders(spark, shop):
    calendar_rows = sorted(JOBS["order_calendar"](spark, shop).collect())
    assert len(calendar_rows) == 730
    assert calendar_rows[0] == (20170101, day("2017-01-01"), 2017, 1, 1, 1)
    assert calendar_rows[-1] == (20181231, day("2018-12-31"), 2018, 4, 12, 31)
