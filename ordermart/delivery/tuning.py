"""Tune the random forest hyperparameters and alert threshold by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.delivery import evaluation, sampling
from ordermart.delivery.features import LABEL
from ordermart.delivery.forest import (
    ForestSettings,
    LateDeliveryModel,
    fit_state_encoding,
)
from ordermart.functions.sampling import uniform_draw
from ordermart.operators.frames import union_all
from ordermart.session import map_concurrently
from ordermart.sources.scratch import materialize

_HYPERPARAMETER_COLUMNS = ["tree_count", "max_depth"]


def tune_forest(
    features: DataFrame,
    tree_counts: Sequence[int] = (30, 150),
    depths: Sequence[int] = (4, 7, 10),
    num_folds: int = 3,
) -> DataFrame:
    """Return the cross-validated ROC AUC and best alert threshold for each tree count and depth.

    Each fold is scored in full by a model trained on the other folds' balanced orders. Validation
    keeps the original class distribution because a threshold tuned on balanced data would raise
    far too many alerts. ``chosen`` marks the highest mean AUC; ties go to the smaller model.

    Only the deepest forest is fitted per tree count and fold; shallower ones are pruned from it.
    """
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    materialized = materialize(features, "features")
    orders = sampling.balance_classes(
        materialized, sampling.count_classes(materialized)
    ).withColumn(
        "fold", F.floor(uniform_draw("order_id", "fold", sampling.SEED) * num_folds)
    )
    indexer = fit_state_encoding(materialized)
    scored = union_all(
        map_concurrently(
            features.sparkSession,
            lambda trial: _score_validation_fold(orders, indexer, set(depths), *trial),
            product(set(tree_counts), range(num_folds)),
        )
    )
    metrics = _aggregate_fold_auc(scored).join(
        evaluation.best_threshold(scored, _HYPERPARAMETER_COLUMNS),
        _HYPERPARAMETER_COLUMNS,
    )
    return metrics.select(
        *_HYPERPARAMETER_COLUMNS,
        "mean_auc",
        "worst_auc",
        "threshold",
        "precision",
        "recall",
        "f1",
        "chosen",
    )


def _score_validation_fold(
    orders: DataFrame,
    indexer: StringIndexerModel,
    depths: set[int],
    tree_count: int,
    fold: int,
) -> DataFrame:
    spark = orders.sparkSession
    max_depth = max(depths)
    train_df = orders.filter(f"kept AND fold <> {fold}")
    full_model = LateDeliveryModel.fit(
        train_df, ForestSettings(tree_count, max_depth), indexer
    )
    models = {max_depth: full_model, **full_model.cut_to(spark, depths - {max_depth})}

    def score_at_depth(depth: int) -> DataFrame:
        scored = models[depth].score(orders.filter(f"fold = {fold}"))
        trial_cols = [f"{tree_count} AS tree_count", f"{depth} AS max_depth", "fold"]
        return materialize(
            scored.selectExpr(*trial_cols, LABEL, "late_probability"), "scores"
        )

    return union_all(map_concurrently(spark, score_at_depth, models))


def _aggregate_fold_auc(scored: DataFrame) -> DataFrame:
    is_best_expr = "row_number() OVER (ORDER BY mean_auc DESC, tree_count, max_depth) = 1 AS chosen"
    return (
        evaluation.roc_auc(
            scored, "late_probability", [*_HYPERPARAMETER_COLUMNS, "fold"]
        )
        .groupBy(_HYPERPARAMETER_COLUMNS)
        .agg(F.avg("auc").alias("mean_auc"), F.min("auc").alias("worst_auc"))
        .selectExpr("*", is_best_expr)
    )
