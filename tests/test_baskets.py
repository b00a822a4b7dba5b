"""Tests for market basket analysis, with and without bulk orders."""

from collections import Counter
from itertools import groupby, permutations
from random import Random

import pytest

from ordermart.operators.baskets import top_partners
from tests.support.compare import to_multiset
from tests.support.shop import make_df


@pytest.mark.parametrize("bulk_from", [2, 10, 1000])
def test_top_partners_match_brute_force_pair_counts(spark, bulk_from):
    rng = Random(1)
    products = [f"p{i}" for i in range(120)]
    baskets = [
        rng.sample(products, size) for size in [1, 2, 3, 5, 9] * 30 + [60, 90, 110]
    ]
    freq = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    ranked = sorted(
        (a, -count, b) for (a, b), count in pair_counts.items() if count >= 2
    )
    expected = [
        (
            a,
            rank,
            b,
            -neg_count,
            -neg_count / freq[a],
            -neg_count * len(baskets) / (freq[a] * freq[b]),
        )
        for _, group in groupby(ranked, lambda pair: pair[0])
        for rank, (a, neg_count, b) in enumerate(list(group)[:5], 1)
    ]
    rows = [(str(i), product) for i, basket in enumerate(baskets) for product in basket]
    actual = top_partners(
        make_df(spark, "order_id STRING, product_id STRING", rows), bulk_from=bulk_from
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_bulk_orders_avoid_pair_explosion(spark):
    df = spark.range(100_000).selectExpr(
        "STRING(id % 2) order_id", "STRING(id div 2) product_id"
    )
    actual = top_partners(df, top=2).groupBy("partner_id", "pair_orders").count()
    assert to_multiset(actual) == to_multiset(
        [("0", 2, 49_999), ("1", 2, 49_999), ("10", 2, 2)]
    )
