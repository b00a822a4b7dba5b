"""K-means clustering on RFM features, initialized from the rule-based segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.literals import sql_literal
from ordermart.operators.rfm import CUSTOMER_ID_COLUMN
from ordermart.sources.scratch import materialize

_FEATURE_EXPRS = {
    "r": "CAST(recency AS DOUBLE)",
    "f": "ln(frequency)",
    "m": "ln(monetary)",
}

Centroids = Mapping[str, Sequence[float]]


def rfm_clusters(customers: DataFrame, max_iterations: int = 10) -> DataFrame:
    """Assign each customer to the nearest centroid, returning ``cluster_name`` and ``distance``.

    Features are standardized recency, log frequency and log spend. Each segment initializes one
    centroid with its name and mean. Each iteration scans the data once and collects one row per
    centroid. An empty cluster keeps its previous centroid.
    """
    feature_exprs = [f"{expr} AS {feature}" for feature, expr in _FEATURE_EXPRS.items()]
    features = _standardize(
        materialize(
            customers.selectExpr(CUSTOMER_ID_COLUMN, "segment", *feature_exprs),
            "points",
        )
    )
    centroids = _compute_centroids(features, F.col("segment"))
    cluster_names = sorted(centroids)
    if not cluster_names:
        return features.selectExpr(
            CUSTOMER_ID_COLUMN, "segment", "segment AS cluster_name", "0D AS distance"
        )
    for _ in range(max_iterations):
        new_centroids = _compute_centroids(
            _assign_clusters(features, centroids), F.col("cluster_name")
        )
        if new_centroids.items() <= centroids.items():
            break
        centroids = {**centroids, **new_centroids}
    return _assign_clusters(features, centroids).select(
        CUSTOMER_ID_COLUMN, "segment", "cluster_name", "distance"
    )


def _standardize(features: DataFrame) -> DataFrame:
    stats = features.selectExpr(
        *(
            f"struct(avg({feature}), stddev_pop({feature}), min({feature}) < max({feature}))"
            for feature in _FEATURE_EXPRS
        )
    ).first()
    return features.withColumns(
        {
            feature: (F.col(feature) - mean) / stddev if has_variance else F.lit(0.0)
            for feature, (mean, stddev, has_variance) in zip(_FEATURE_EXPRS, stats)
        }
    )


def _compute_centroids(
    features: DataFrame, group_column: Column
) -> dict[str, Sequence[float]]:
    return {
        name: centroid
        for name, *centroid in features.groupBy(group_column)
        .avg(*_FEATURE_EXPRS)
        .collect()
    }


def _assign_clusters(features: DataFrame, centroids: Centroids) -> DataFrame:
    """Assign each row to its nearest centroid, breaking ties by ascending cluster name."""
    cluster_names = sorted(centroids)
    squared_distances_sql = ", ".join(
        " + ".join(
            f"pow({feature} - {sql_literal(coord)}, 2)"
            for feature, coord in zip(_FEATURE_EXPRS, centroids[name])
        )
        for name in cluster_names
    )
    nearest_index = F.expr("CAST(array_position(squares, array_min(squares)) AS INT)")
    return features.selectExpr(
        "*", f"array({squared_distances_sql}) AS squares"
    ).withColumns(
        {
            "cluster_name": F.element_at(F.lit(cluster_names), nearest_index),
            "distance": F.expr("sqrt(array_min(squares))"),
        }
    )
