"""Market basket analysis with exact product co-occurrence counts for baskets of any size.

Regular orders are exploded into product pairs. Bulk orders are not, since one with a million
products would produce a trillion pairs. Instead, products that appear in exactly the same bulk
orders are grouped (the ``kind`` column), and shared bulk orders are counted once per group pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.frames import skew_aware_join, union_all
from ordermart.sources.scratch import materialize

MIN_SHARED_BASKETS = 2

_PAIR_KEY = ["product_id", "partner_id"]


def top_partners(baskets: DataFrame, top: int = 5, bulk_from: int = 32) -> DataFrame:
    """Return each product's ``top`` co-purchased products, with confidence and lift.

    Partners are ranked by shared basket count, with ties broken by id. ``baskets`` holds distinct
    pairs of ``order_id`` and ``product_id``. An order with at least ``bulk_from`` products is
    treated as a bulk order, which affects performance but not the result.
    """
    baskets = materialize(baskets, "baskets")
    num_baskets = baskets.select("order_id").distinct().count()
    frequent_products = baskets.groupBy("product_id").agg(F.count("*").alias("baskets"))
    frequent_products = materialize(
        frequent_products.filter(F.col("baskets") >= MIN_SHARED_BASKETS), "popular"
    )
    items = skew_aware_join(baskets, frequent_products, "product_id", "semi")
    basket_sizes = (
        items.groupBy("order_id").agg(F.count("*").alias("size")).filter("size > 1")
    )
    items = materialize(skew_aware_join(items, basket_sizes, "order_id"), "members")

    regular_pairs = _regular_order_pairs(items.filter(F.col("size") < bulk_from))
    pairs = _add_bulk_order_counts(
        regular_pairs, items.filter(F.col("size") >= bulk_from), top
    )
    top_pairs = _top_k_per_group(
        pairs.filter(F.col("pair_orders") >= MIN_SHARED_BASKETS), "product_id", top
    )
    top_pairs = skew_aware_join(
        top_pairs, frequent_products.toDF("partner_id", "partner_baskets"), "partner_id"
    )
    return top_pairs.join(frequent_products, "product_id").selectExpr(
        "product_id",
        "place",
        "partner_id",
        "pair_orders",
        "pair_orders / baskets AS confidence",
        f"DOUBLE(pair_orders) * {num_baskets} / (DOUBLE(baskets) * partner_baskets) AS lift",
    )


def _regular_order_pairs(items: DataFrame) -> DataFrame:
    baskets = items.groupBy("order_id").agg(
        F.collect_list("product_id").alias("products")
    )
    exploded = baskets.selectExpr("explode(products) AS product_id", "products")
    return exploded.selectExpr(
        "product_id", "explode(products) AS partner_id", "1L AS pair_orders"
    )


def _add_bulk_order_counts(
    regular_pairs: DataFrame, bulk_items: DataFrame, top: int
) -> DataFrame:
    """Return the total ``pair_orders`` of every pair that could rank in a product's ``top``."""
    # Fingerprint each product's set of orders with two sums of 64-bit hashes to avoid collecting it.
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), "order_id").cast("decimal(38, 0)"))
        for seed in (1, 2)
    ]
    product_groups = bulk_items.groupBy("product_id").agg(
        F.concat_ws(" ", *hash_sums).alias("kind")
    )
    product_groups = materialize(product_groups, "kinds")
    order_groups = (
        skew_aware_join(bulk_items, product_groups, "product_id")
        .select("order_id", "kind")
        .distinct()
    )
    group_pairs = skew_aware_join(
        order_groups, order_groups.toDF("order_id", "partner_kind"), "order_id"
    )
    bulk_counts = group_pairs.groupBy("kind", "partner_kind").agg(
        F.count("*").alias("pair_orders")
    )
    bulk_counts = materialize(bulk_counts, "shared-orders")

    # A bulk-only partner can qualify only if it has one of the lowest ids in its group, and it ranks
    # the same for all products in a group. Keep ``top + 1`` to allow for the product itself.
    partner_groups = product_groups.toDF("partner_id", "partner_kind")
    first_partners = _top_k_per_group(
        partner_groups.withColumn("pair_orders", F.lit(0)), "partner_kind", top + 1
    )
    candidates = skew_aware_join(
        bulk_counts.filter(F.col("pair_orders") >= MIN_SHARED_BASKETS),
        first_partners.select(partner_groups.columns),
        "partner_kind",
    )
    candidates = skew_aware_join(
        product_groups, _top_k_per_group(candidates, "kind", top + 1), "kind"
    ).select(_PAIR_KEY)
    pairs = (
        union_all([regular_pairs, candidates])
        .filter("product_id <> partner_id")
        .groupBy(_PAIR_KEY)
    )
    pairs = pairs.agg(F.count("pair_orders").alias("usual_orders"))
    pairs = skew_aware_join(pairs, product_groups, "product_id", "left")
    pairs = skew_aware_join(pairs, partner_groups, "partner_id", "left")
    pairs = skew_aware_join(pairs, bulk_counts, ["kind", "partner_kind"], "left")
    return pairs.selectExpr(
        *_PAIR_KEY, "usual_orders + coalesce(pair_orders, 0) AS pair_orders"
    )


def _top_k_per_group(pairs: DataFrame, group_key: str, k: int) -> DataFrame:
    """Return the top ``k`` rows per group.

    Each task keeps its local top ``k`` before the shuffle, so large groups are not shuffled in full.
    """
    window = Window.partitionBy(group_key).orderBy(F.desc("pair_orders"), "partner_id")
    return pairs.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= k
    )
