"""Train and evaluate the random forest with a random holdout or an out-of-time backtest."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.delivery import evaluation, sampling
from ordermart.delivery.features import LABEL
from ordermart.delivery.forest import (
    ForestSettings,
    LateDeliveryModel,
    fit_state_encoding,
)
from ordermart.session import run_concurrently
from ordermart.sources.scratch import materialize

BACKTEST_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_delivered_customer_date",
)


@dataclass(frozen=True)
class Holdout:
    """A model fitted on the balanced ``train`` split, with all orders tagged by ``subset``."""

    model: LateDeliveryModel
    orders: DataFrame
    sizes: sampling.ClassSizes
    train_count: int
    test_count: int

    @classmethod
    def run(
        cls, features: DataFrame, settings: ForestSettings | None = None
    ) -> Holdout:
        """Fit the state indexer on all labelled ``features``, then balance, split and train."""
        materialized = materialize(features, "features")
        class_sizes, indexer = run_concurrently(
            materialized.sparkSession,
            lambda: sampling.count_classes(materialized),
            lambda: fit_state_encoding(materialized),
        )
        orders = sampling.split_train_test(
            sampling.balance_classes(materialized, class_sizes)
        )
        is_train = F.col("subset") == "train"
        is_test = F.col("subset") == "test"
        split_counts = orders.agg(F.count_if(is_train), F.count_if(is_test)).first()
        model = LateDeliveryModel.fit(
            orders.filter(is_train), settings, indexer, split_counts[0]
        )
        return cls(model, orders, class_sizes, *split_counts)

    def summary(self) -> DataFrame:
        """Return one row with the class counts, split sizes, tree count and test ROC AUC."""
        scored = self.model.score(self.orders.filter("subset = 'test'"))
        # Materialize the scores so downstream stages do not send the whole model to their tasks.
        scored = materialize(scored.select(LABEL, "late_probability"), "scores")
        return evaluation.roc_auc(scored, "late_probability").selectExpr(
            f"{self.sizes.late}L AS late_count",
            f"{self.sizes.on_time}L AS on_time_count",
            f"{self.train_count}L AS train_count",
            f"{self.test_count}L AS test_count",
            f"{self.model.tree_count} AS tree_count",
            "max(auc) AS auc",
        )

    def calibration(self, bands: int = 10) -> DataFrame:
        """Compare expected and observed late rates for each ``late_probability`` bin.

        Uses all orders outside the training split, weighted to restore the original class sizes.
        """
        held_out = self.orders.filter("subset <> 'train'")
        held_out_late, held_out_on_time, _ = sampling.class_balance(held_out).first()
        late_weight = F.col(LABEL) * (self.sizes.late / max(held_out_late, 1))
        weight = late_weight + (1 - F.col(LABEL)) * (
            self.sizes.on_time / max(held_out_on_time, 1)
        )
        calibrated_probability = sampling.calibrate_probability(
            "late_probability", self.sizes
        )
        bin_expr = f"least(floor(late_probability * {bands}), {bands - 1}) / {bands}"
        return (
            self.model.score(held_out)
            .groupBy(F.expr(f"{bin_expr} AS probability_from"))
            .agg(
                F.count("*").alias("total_orders"),
                (F.sum(weight * calibrated_probability) / F.sum(weight)).alias(
                    "expected_late_rate"
                ),
                (F.sum(late_weight) / F.sum(weight)).alias("observed_late_rate"),
            )
        )


def backtest(
    features: DataFrame, cutoff: date, settings: ForestSettings | None = None
) -> DataFrame:
    """Train on data known before ``cutoff`` and evaluate later months without class balancing.

    ``features`` must include ``BACKTEST_TIMESTAMP_COLUMNS``. Orders not yet delivered at the
    cutoff are excluded from training to avoid label leakage.
    """
    materialized = materialize(features, "features")
    cutoff_sql = f"TIMESTAMP_NTZ '{cutoff}'"
    history = materialized.filter(
        " AND ".join(
            f"{column} < {cutoff_sql}" for column in BACKTEST_TIMESTAMP_COLUMNS
        )
    )
    balanced = sampling.balance_classes(history, sampling.count_classes(history))
    model = LateDeliveryModel.fit(
        balanced.filter("kept"), settings, fit_state_encoding(history)
    )

    scored = model.score(
        materialized.filter(f"order_purchase_timestamp >= {cutoff_sql}")
    ).selectExpr(
        "trunc(CAST(order_purchase_timestamp AS DATE), 'month') AS purchase_month",
        LABEL,
        "late_probability",
        "prediction",
    )
    scored = materialize(scored, "scores")
    monthly_counts = scored.groupBy("purchase_month").agg(
        F.expr("count(*) AS total_orders"),
        F.expr(f"sum({LABEL}) AS late_orders"),
        F.expr("sum(prediction) AS flagged_orders"),
        F.expr(f"sum(prediction * {LABEL}) AS flagged_late"),
    )
    monthly_auc = evaluation.roc_auc(scored, "late_probability", ["purchase_month"])
    return monthly_counts.join(
        monthly_auc.select("purchase_month", "auc"), "purchase_month"
    )
