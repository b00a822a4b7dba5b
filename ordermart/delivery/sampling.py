"""Class balancing and train/test splitting for late-delivery prediction.

Random draws depend only on the order ID and seed, so samples are reproducible on any cluster.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.delivery.features import LABEL
from ordermart.functions.sampling import uniform_draw

SEED = 42
TRAIN_FRACTION = 0.8


class MissingClassError(ValueError):
    """Raised when the training data has no late orders or no on-time orders."""


class ClassSizes(NamedTuple):
    """Counts of late and on-time orders."""

    late: int
    on_time: int


def class_balance(labelled: DataFrame) -> DataFrame:
    """Return one row with the late and on-time counts and their ratio."""
    counts = labelled.selectExpr(
        f"count_if({LABEL} = 1) AS late_count",
        f"count_if({LABEL} = 0) AS on_time_count",
    )
    return counts.selectExpr("*", "try_divide(late_count, on_time_count) AS late_ratio")


def count_classes(labelled: DataFrame) -> ClassSizes:
    """Count both classes, raising ``MissingClassError`` if either is empty."""
    late_count, on_time_count, _ = class_balance(labelled).first()
    if not late_count or not on_time_count:
        raise MissingClassError(
            f"A delivery class is empty: {late_count} orders are late and {on_time_count} on time."
        )
    return ClassSizes(late_count, on_time_count)


def balance_classes(
    labelled: DataFrame, class_sizes: ClassSizes, seed: int = SEED
) -> DataFrame:
    """Add a ``kept`` flag that undersamples the majority class to roughly the minority size."""
    minority_count = min(class_sizes)
    sample_fraction = F.when(
        F.col(LABEL) == 1, minority_count / class_sizes.late
    ).otherwise(minority_count / class_sizes.on_time)
    return labelled.withColumn(
        "kept", uniform_draw("order_id", "balance", seed) < sample_fraction
    )


def calibrate_probability(probability_col: str, class_sizes: ClassSizes) -> Column:
    """Calibrate a probability learned from balanced classes to the original class distribution.

    Balancing multiplies the odds of late delivery by the class ratio; this divides it out.
    """
    weighted_late = F.col(probability_col) * class_sizes.late
    return weighted_late / (
        weighted_late + (1 - F.col(probability_col)) * class_sizes.on_time
    )


def split_train_test(
    balanced: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Replace ``kept`` with ``subset``: ``train`` or ``test`` if sampled, otherwise ``unused``."""
    subset = (
        F.when(~F.col("kept"), "unused")
        .when(uniform_draw("order_id", "split", seed) < train_fraction, "train")
        .otherwise("test")
    )
    return balanced.withColumn("subset", subset).drop("kept")
