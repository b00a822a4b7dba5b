"""Tests comparing distributed row numbering and ntiles with a global sort of the same rows."""

from random import Random

import pytest

from ordermart.operators.ranking import rank_totals, with_global_row_number
from ordermart.operators.tiles import build_ntile_columns
from tests.support.compare import to_multiset
from tests.support.shop import make_df, to_money

MEASURES = ["tied", "spread", "amount"]


def make_customer_metrics(spark, count):
    """Build a DataFrame with edge-case keys and one measure on which most rows tie."""
    rng = Random(count)
    keys = [
        None,
        "",
        "it's",
        "a\\b",
        "${x}",
        "～",
        "\U0001f600",
        *map(str, range(count)),
    ]
    rows = [
        (
            key,
            rng.choice([1] * 8 + [2, 3]),
            rng.uniform(-1, 1),
            to_money(rng.randint(-50, 50) / 4),
        )
        for key in keys[:count]
    ]
    return make_df(
        spark, "key STRING, tied BIGINT, spread DOUBLE, amount DECIMAL(30, 2)", rows
    )


def assert_tiles_equal_ntile(df, tiles, **options):
    actual = df.select(
        "key", *build_ntile_columns(df, "key", MEASURES, tiles, **options).values()
    )
    ntile_exprs = [
        f"ntile({tiles}) OVER (ORDER BY {measure}, key)" for measure in MEASURES
    ]
    assert to_multiset(actual) == to_multiset(df.selectExpr("key", *ntile_exprs))


@pytest.mark.parametrize("count", [0, 1, 3, 5, 7, 64])
def test_quintiles_match_ntile_on_small_inputs(spark, count):
    assert_tiles_equal_ntile(make_customer_metrics(spark, count), 5)


@pytest.mark.parametrize("tiles", [1, 2, 10])
def test_tiles_match_ntile_for_other_tile_counts(spark, tiles):
    assert_tiles_equal_ntile(make_customer_metrics(spark, 23), tiles)


@pytest.mark.parametrize(("count", "sort_limit"), [(5003, 400), (203, 20)])
def test_tiles_match_ntile_when_row_count_exceeds_sort_limit(spark, count, sort_limit):
    assert_tiles_equal_ntile(
        make_customer_metrics(spark, count), 5, sort_limit=sort_limit
    )


def test_global_row_numbers_are_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 11)
    df = make_customer_metrics(session, 500).repartition(4)
    expected = df.selectExpr("*", "99L + row_number() OVER (ORDER BY tied, key)")
    assert to_multiset(
        with_global_row_number(df, ["tied", "key"], "number", first=100)
    ) == to_multiset(expected)


def test_rank_totals_breaks_ties_by_ascending_label(spark):
    totals_df = make_df(
        spark, "label STRING, n INT", [("b", 2), ("a", 2), (None, 2), ("z", 3)]
    )
    expected = [(1, "z", 3), (2, None, 2), (3, "a", 2)]
    assert to_multiset(rank_totals(totals_df, "n", "label", top=3)) == to_multiset(
        expected
    )
