"""Skew-tolerant grouping: tiled aggregation, tiled joins and connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.frames import skew_aware_join
from ordermart.sources.scratch import materialize


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Run a skew-aware sort-merge join, for inputs that both grow too large to broadcast.

    Spark estimates an input from its file size, but narrow rows need far more driver memory.
    """
    return skew_aware_join(left, right.hint("merge"), on, how)


def group_into_tiles(
    rows: DataFrame, key: str, member_cols: Sequence[str], size: int
) -> DataFrame:
    """Group rows by ``key`` into tiles: ``members`` arrays of up to roughly ``size`` structs.

    Larger groups are split across several rows without dropping members. Tiles are assigned by
    hashing the first of ``member_cols``, which must be unique within a group.
    """
    tile_counts = rows.groupBy(key).agg(F.ceil(F.count("*") / size).alias("tiles"))
    hot_keys = materialize(tile_counts.filter("tiles > 1").hint("rebalance"), "crowded")
    tile = F.pmod(F.xxhash64(member_cols[0]), "tiles").alias("tile")
    tiles = shuffle_join(rows, hot_keys, key, "left").groupBy(key, tile)
    return tiles.agg(F.collect_list(F.struct(*member_cols)).alias("members")).drop(
        "tile"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, member_cols: Sequence[str], size: int
) -> DataFrame:
    """Equi-join in one shuffle, returning pairs of ``left`` and ``right`` tiles that share a key.

    Each pair of matching rows appears in exactly one tile pair. See ``group_into_tiles`` for tiling.
    """
    combined = left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False))
    )
    tile_counts = combined.groupBy(key).agg(
        F.ceil(F.count_if("is_left") / size).alias("lefts"),
        F.ceil(F.count_if(~F.col("is_left")) / size).alias("rights"),
    )
    hot_keys = materialize(
        tile_counts.filter("lefts > 1 OR rights > 1").hint("rebalance"), "crowded"
    )
    rows = skew_aware_join(combined, hot_keys, key, "left").fillna(
        1, ["lefts", "rights"]
    )
    salted = rows.filter("lefts > 0 AND rights > 0").selectExpr(
        "*",
        f"pmod(xxhash64({member_cols[0]}), if(is_left, lefts, rights)) AS own_tile",
        "explode(sequence(0, if(is_left, rights, lefts) - 1)) AS other_tile",
    )
    pair_id = F.expr(
        "if(is_left, own_tile * rights + other_tile, other_tile * rights + own_tile)"
    )
    tiles = salted.groupBy(key, pair_id).agg(
        F.collect_list(F.when(F.col("is_left"), F.struct(*member_cols))).alias("left"),
        F.collect_list(F.when(~F.col("is_left"), F.struct(*member_cols))).alias(
            "right"
        ),
    )
    return tiles.filter((F.size("left") > 0) & (F.size("right") > 0)).select(
        "left", "right"
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs`` is an edge list with endpoints ``a`` and ``b``. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until every component is a star, which takes a logarithmic
    number of iterations in practice. They use only partial aggregates and skew-aware joins, so
    components can be any size. Each iteration is materialized in shared scratch space.
    """
    oriented = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = _materialize_edges(oriented.filter("node <> root"))
    while not _has_converged(edges):
        edges = _materialize_edges(_small_star(_large_star(edges)))
    return edges


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.distinct(), "edges")


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = shuffle_join(edges, min_roots, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    joined = shuffle_join(edges, _min_root_per_node(edges), "node")
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, hangs)")
    checks = endpoints.groupBy("id").agg(
        (F.max("hangs") & (F.count("*") > 1)).alias("flawed")
    )
    return checks.filter("flawed").count() == 0
