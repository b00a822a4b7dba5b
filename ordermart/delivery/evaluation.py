"""Evaluation metrics for late-delivery classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.delivery.features import LABEL, NUMERIC_FEATURES, STATE
from ordermart.operators.frames import union_all

_THRESHOLD_STEPS = 100


def roc_auc(
    scored: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute class counts and exact ROC AUC, overall or grouped by ``group_cols``.

    Tied pairs count as 0.5. AUC is null if either class is missing.
    """
    counts = scored.groupBy(*group_cols, F.col(score_col).alias("score")).agg(
        *_class_counts()
    )
    return _auc_from_counts(counts, group_cols)


def single_feature_auc(features: DataFrame) -> DataFrame:
    """Compute each feature's univariate ROC AUC as a baseline for the model.

    States are target-encoded by their late-delivery rate.
    """
    stack_args = ", ".join(
        [*(f"'{name}', DOUBLE({name}), NULL" for name in NUMERIC_FEATURES)]
        + [f"'state_late_rate', NULL, {STATE}"]
    )
    stack_expr = f"stack({len(NUMERIC_FEATURES) + 1}, {stack_args}) AS (score_name, value, state)"
    # A null-label row ensures one result per feature on empty input without affecting the counts.
    placeholder = features.sparkSession.sql(f"SELECT INT(NULL) AS {LABEL}")
    score = F.expr("coalesce(value, try_divide(late, late + on_time)) AS score")
    counts = (
        union_all([features, placeholder])
        .selectExpr(LABEL, stack_expr)
        .groupBy("score_name", "value", "state")
        .agg(*_class_counts())
        .groupBy("score_name", score)
        .agg(F.sum("late").alias("late"), F.sum("on_time").alias("on_time"))
    )
    return _auc_from_counts(counts, ["score_name"])


def best_threshold(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's F1-maximizing alert ``threshold`` with its F1, precision and recall.

    Thresholds are multiples of 0.01. An order is flagged if its ``late_probability`` exceeds
    the threshold.
    """
    step = F.expr(f"ceil(late_probability * {_THRESHOLD_STEPS}) - 1 AS step")
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(F.desc("step"))
    counts = (
        scored.groupBy(*group_cols, step)
        .agg(*_class_counts())
        .withColumns(
            {
                "caught": F.sum("late").over(cumulative_window),
                "flagged": F.expr("sum(late + on_time)").over(cumulative_window),
                "all_late": F.sum("late").over(group_window),
            }
        )
    )
    best_f1_expr = f"""max(struct(2 * caught / (flagged + all_late) AS f1,
                          step / {_THRESHOLD_STEPS} AS threshold,
                          caught / flagged AS precision,
                          try_divide(caught, all_late) AS recall)) AS best"""
    return (
        counts.groupBy(*group_cols)
        .agg(F.expr(best_f1_expr))
        .select(*group_cols, "best.*")
    )


def _class_counts() -> list[Column]:
    return [
        F.expr(f"count_if({LABEL} = 1) AS late"),
        F.expr(f"count_if({LABEL} = 0) AS on_time"),
    ]


def _auc_from_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC AUC from class counts per distinct score.

    A pair is concordant if the late order scores higher than the on-time order. Pairs are counted
    within each score range partition and then across ranges, so no task processes the scores of
    more than one range.
    """
    partitioned = counts.repartitionByRange(*group_cols, "score").selectExpr(
        "*",
        "spark_partition_id() AS score_range",
        f"{_pair_count_sql('late', 'on_time')} AS half_wins",
    )
    totals = _merge_partial_counts(
        _merge_partial_counts(partitioned, [*group_cols, "score_range"], "score"),
        group_cols,
        "score_range",
    )
    return totals.selectExpr(
        *group_cols,
        "coalesce(late, 0) AS late_count",
        "coalesce(on_time, 0) AS on_time_count",
        f"try_divide(DOUBLE(half_wins), 2 * DOUBLE({_pair_count_sql('late', 'on_time')})) AS auc",
    )


def _merge_partial_counts(
    partial_counts: DataFrame, group_cols: Sequence[str], sort_col: str
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(sort_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_counts.withColumn(
            "beaten", F.coalesce(F.sum("on_time").over(preceding_window), F.lit(0))
        )
        .groupBy(*group_cols)
        .agg(
            F.expr(
                f"sum(half_wins + {_pair_count_sql('2 * late', 'beaten')}) AS half_wins"
            ),
            F.expr("sum(late) AS late"),
            F.expr("sum(on_time) AS on_time"),
        )
    )


def _pair_count_sql(left: str, right: str) -> str:
    """Return SQL that multiplies two row counts as decimals to avoid 64-bit overflow."""
    return f"CAST({left} AS DECIMAL(18, 0)) * CAST({right} AS DECIMAL(18, 0))"
