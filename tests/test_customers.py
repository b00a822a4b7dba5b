"""Tests for customer RFM metrics, segmentation and clustering."""

from itertools import product

import numpy as np
import pytest

from ordermart.jobs import customers
from ordermart.operators import clustering, rfm
from tests.support.compare import to_multiset, run_reference_query
from tests.support.shop import (
    make_customer,
    clean_tables,
    make_df,
    to_money,
    make_order,
    make_payment,
)


def test_valid_orders_excludes_only_null_and_exact_canceled_status(spark):
    statuses = ["canceled", None, "Canceled", "canceled ", "unavailable"]
    orders = [make_order(f"o{i}", status=status) for i, status in enumerate(statuses)]
    tables = clean_tables(spark, customers=[make_customer("c1", "ann")], orders=orders)
    valid_df = rfm.valid_orders(tables.purchases, tables.accounts)
    assert sorted(row.order_id for row in valid_df.collect()) == ["o2", "o3", "o4"]


def test_recency_is_relative_to_latest_valid_order_even_if_unpaid(spark):
    tables = clean_tables(
        spark,
        customers=[
            make_customer("a1", "a"),
            make_customer("a2", "a"),
            make_customer("b1", "b"),
            make_customer("c1", "c"),
        ],
        orders=[
            make_order("o1", "a1", "2017-01-01"),
            make_order("o2", "a2", "2017-01-10 23:59"),
            make_order("unpaid", "b1", "2017-01-15 00:01"),
            make_order("free", "c1", "2017-01-02"),
            make_order("void", "b1", "2017-03-01", "canceled"),
        ],
        order_payments=[
            *[make_payment("o1", 10)] * 2,
            make_payment("o1", 5, position=2),
            make_payment("o2", 20),
            make_payment("free", 0),
            make_payment("void", 99),
        ],
    )
    assert to_multiset(tables.rfm_metrics) == to_multiset([("a", 5, 2, to_money(35))])
    assert to_multiset(tables.paying_people) == to_multiset([("a",)])


def test_segment_label_covers_all_score_combinations(spark):
    segments_by_recency = {
        5: ["New Customers", *["Potential Loyalists"] * 2, *["Champions"] * 2],
        4: ["Others", *["Potential Loyalists"] * 2, *["Loyal Customers"] * 2],
        3: [*["Others"] * 3, *["Loyal Customers"] * 2],
        2: [*["Hibernating"] * 2, *["At Risk"] * 2, "Others"],
        1: [*["Hibernating"] * 2, *["At Risk"] * 2, "Others"],
    }
    score_pairs = list(product(range(1, 6), repeat=2))
    scores_df = make_df(spark, "recency_score INT, frequency_score INT", score_pairs)
    expected = [(r, f, segments_by_recency[r][f - 1]) for r, f in score_pairs]
    assert to_multiset(
        scores_df.withColumn("segment", rfm.segment_label())
    ) == to_multiset(expected)


def test_location_comes_from_smallest_customer_id_even_if_state_is_null(spark):
    accounts = [
        make_customer("c2", "ann", "north", "VK"),
        make_customer("c10", "ann", "south", None),
    ]
    locations_df = rfm.customer_location(
        clean_tables(spark, customers=accounts).customers
    )
    assert to_multiset(locations_df) == to_multiset([("ann", "south", None)])


@pytest.mark.parametrize("shop", ["small_shop", "odd_shop"])
def test_clusters_match_reference_kmeans(request, spark, shop):
    folder = request.getfixturevalue(shop)
    columns = "customer_unique_id, segment, recency, ln(frequency), ln(monetary)"
    ids, segments, *features = zip(
        *run_reference_query("build_dim_customer", folder, columns)
    )
    points = np.array(features, dtype=float).T
    points = (points - points.mean(0)) / points.std(0)
    cluster_names = sorted(set(segments))
    centroids = np.array(
        [points[np.array(segments) == name].mean(0) for name in cluster_names]
    )
    for _ in range(10):
        assignments = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(1)
        for cluster_id in set(assignments):
            centroids[cluster_id] = points[assignments == cluster_id].mean(0)
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    actual = {row[0]: row for row in customers.rfm_clusters(spark, folder).collect()}
    assert sorted(actual) == sorted(ids)
    assert [actual[i].segment for i in ids] == list(segments)
    assert [actual[i].cluster_name for i in ids] == [
        cluster_names[i] for i in distances.argmin(1)
    ]
    assert [actual[i].distance for i in ids] == pytest.approx(distances.min(1))


def test_clustering_breaks_ties_by_cluster_name(spark):
    schema = f"{rfm.CUSTOMER_ID_COLUMN} STRING, segment STRING, recency INT, frequency INT, monetary DOUBLE"
    customers_df = make_df(
        spark, schema, [("a", "Others", 3, 1, 0.1), ("b", "At Risk", 3, 1, 0.1)]
    )
    expected = [("a", "Others", "At Risk", 0), ("b", "At Risk", "At Risk", 0)]
    assert to_multiset(clustering.rfm_clusters(customers_df)) == to_multiset(expected)
    assert clustering.rfm_clusters(customers_df.limit(0)).collect() == []
