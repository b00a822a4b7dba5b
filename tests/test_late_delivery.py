"""Tests for late-delivery features, sampling, evaluation and models."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from math import sqrt
from random import Random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.delivery import evaluation, experiments, features, forest, sampling
from ordermart.delivery.forest import ForestSettings, LateDeliveryModel
from ordermart.jobs import late_delivery, streams
from ordermart.plans.clean_tables import CleanTables
from tests.support.compare import to_multiset, run_reference_query
from tests.support.shop import (
    clean_tables,
    make_df,
    make_item,
    to_money,
    make_order,
    product,
    write_input_tables,
)

SMALL_FOREST = ForestSettings(trees=5, depth=3)


def pairwise_auc(scores_and_labels):
    late = np.array([score for score, label in scores_and_labels if label])
    on_time = np.array([score for score, label in scores_and_labels if not label])
    return (np.sign(late[:, None] - on_time).mean() + 1) / 2


@pytest.fixture(scope="module")
def holdout(spark, sample_shop):
    return experiments.Holdout.run(late_delivery.delivery_features(spark, sample_shop))


def test_computes_features_and_label_for_delivered_orders(spark):
    sunday_night = {"bought": "2017-01-01 23:59", "promised": "2017-01-10"}
    tables = clean_tables(
        spark,
        orders=[
            make_order(
                "on_time",
                **sunday_night,
                delivered="2017-01-10",
                approved="2017-01-02 00:01",
            ),
            make_order("late", **sunday_night, delivered="2017-01-10 09:00"),
            make_order("open", **sunday_night),
        ],
        order_items=[
            make_item("late", 1),
            make_item("late", 2),
            make_item("late", 3, "not_in_catalog"),
        ],
        products=[product("p1", weight=2_000_000_000)],
    )
    assert to_multiset(features.delivery_features(tables)) == to_multiset(
        [
            ("on_time", None, to_money(0), 0, 1, 1, 0),
            ("late", None, to_money(3), 4_000_000_000, 0, 1, 1),
        ]
    )


def test_null_and_unseen_states_share_last_index(spark):
    train_rows = [(state,) for state in ("VK", "VK", "ZU", "QL", None, None, None)]
    encoding = forest.fit_state_encoding(
        make_df(spark, "customer_state STRING", train_rows)
    )
    indexed_df = encoding.transform(
        make_df(spark, "customer_state STRING", [*train_rows, ("XX",)])
    )
    assert dict(indexed_df.collect()) == {"VK": 0, "QL": 1, "ZU": 2, None: 3, "XX": 3}


@pytest.mark.parametrize("late", ["id % 7 = 0", "id % 7 > 0", "id % 2 = 0"])
def test_sample_is_balanced_and_split_is_independent_of_row_order(spark, late):
    labels_df = spark.range(7000).selectExpr(
        "STRING(id) AS order_id", f"INT({late}) AS is_late"
    )
    sizes = sampling.count_classes(labels_df)

    def balance_and_split(df):
        return sampling.split_train_test(sampling.balance_classes(df, sizes)).collect()

    rows = balance_and_split(labels_df)
    assert to_multiset(balance_and_split(labels_df.repartition(5))) == to_multiset(rows)
    counts = Counter((row.is_late, row.subset) for row in rows)
    for label, size in ((1, sizes.late), (0, sizes.on_time)):
        sampled_count = size - counts[label, "unused"]
        assert abs(sampled_count - min(sizes)) <= (
            0 if size == min(sizes) else 5 * sqrt(min(sizes))
        )
        assert abs(counts[label, "train"] - 0.8 * sampled_count) <= 2 * sqrt(
            sampled_count
        )


@pytest.mark.parametrize(
    "job",
    [
        late_delivery.balance_classes,
        late_delivery.train_late_delivery_model,
        late_delivery.late_odds_ratios,
    ],
)
def test_job_raises_on_missing_class(spark, tmp_path, job):
    on_time = make_order("o1", delivered="2017-01-05", promised="2017-01-10")
    with pytest.raises(sampling.MissingClassError, match="0 orders are late"):
        job(spark, write_input_tables(tmp_path, raw_orders=[on_time]))


def test_roc_auc_matches_pairwise_auc(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 7)
    rng = Random(1)
    groups = {
        "tied": [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)],
        "many": [(round(rng.gauss(label, 1), 1), label) for label in [0, 0, 1] * 300],
        "one class": [(0.5, 1)],
    }
    rows = [(name, *row) for name, group in groups.items() for row in group]
    scored_df = make_df(session, "name STRING, value DOUBLE, is_late INT", rows)
    auc_by_group = dict(
        evaluation.roc_auc(scored_df, "value", ["name"]).select("name", "auc").collect()
    )
    expected_auc = pytest.approx(pairwise_auc(groups["many"]))
    assert auc_by_group == {"tied": 0.875, "many": expected_auc, "one class": None}


def test_best_threshold_maximizes_f1(spark):
    rows = [(1, 0.9, 1), (1, 0.705, 0), (1, 0.605, 1), (1, 0.3, 0), (1, 0.0, 0)]
    scored_df = make_df(spark, "model INT, late_probability DOUBLE, is_late INT", rows)
    best = evaluation.best_threshold(scored_df, ["model"]).first()
    assert (best.threshold, best.precision, best.recall, best.f1) == (
        0.6,
        2 / 3,
        1,
        0.8,
    )


def test_forest_generalizes_to_test_set(holdout, sample_shop):
    summary = holdout.summary().first()
    scored_rows = holdout.model.score(holdout.orders).collect()
    test_scores = [
        (row.late_probability, row.is_late)
        for row in scored_rows
        if row.subset == "test"
    ]
    assert [summary[:2]] == run_reference_query(
        "class_balance", sample_shop, "late_count, on_time_count"
    )
    assert (summary.tree_count, summary.test_count) == (150, len(test_scores))
    assert summary.auc == pytest.approx(pairwise_auc(test_scores))
    assert summary.auc >= 0.75
    assert all(0 <= row.late_probability <= 1 for row in scored_rows)
    assert all(row.prediction == (row.late_probability > 0.5) for row in scored_rows)


@pytest.fixture(scope="module")
def job_rows(spark, sample_shop):
    """Run the random forest jobs concurrently and return their rows, keyed by job."""
    jobs = [
        late_delivery.tune_late_model,
        late_delivery.feature_importance,
        late_delivery.predict_late,
        late_delivery.late_model_calibration,
        streams.stream_late_risk,
    ]
    with ThreadPoolExecutor(len(jobs)) as pool:
        return dict(
            zip(jobs, pool.map(lambda job: job(spark, sample_shop).collect(), jobs))
        )


def test_model_state_encoding_matches_index_job(spark, holdout, sample_shop):
    expected = late_delivery.index_states(spark, sample_shop).drop("total_orders")
    assert to_multiset(
        holdout.model.encoding.transform(expected.drop("state_index"))
    ) == to_multiset(expected)


def test_state_encoding_rejects_high_cardinality(spark):
    states_df = spark.range(forest.MAX_STATES + 1).selectExpr(
        "STRING(id) AS customer_state"
    )
    with pytest.raises(ValueError, match="distinct values of customer_state"):
        forest.fit_state_encoding(states_df)


def test_fit_preserves_training_rows_with_fewer_rows_than_states(holdout):
    train_df = holdout.orders.orderBy("order_id").limit(3)
    model = LateDeliveryModel.fit(train_df, SMALL_FOREST, holdout.model.encoding)
    predictions_df = model.pipeline.stages[-1].summary.predictions
    assert to_multiset(predictions_df.select("order_id")) == to_multiset(
        train_df.select("order_id")
    )


def test_prediction_and_split_jobs_match_holdout(spark, job_rows, holdout, sample_shop):
    rows = job_rows[late_delivery.predict_late]
    assert to_multiset(rows) == to_multiset(
        holdout.model.score(holdout.orders).select(*rows[0].asDict())
    )
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        late_delivery.split_train_test(spark, sample_shop)
    )
    labels = run_reference_query("delivery_features", sample_shop, "order_id, is_late")
    assert to_multiset(row[:2] for row in rows) == to_multiset(labels)


def test_calibration_job_matches_holdout_bands(job_rows, holdout):
    actual = job_rows[late_delivery.late_model_calibration]
    expected = holdout.calibration().collect()
    assert np.array(sorted(actual)) == pytest.approx(np.array(sorted(expected)))


def test_risk_stream_scores_each_update_once_with_trained_model(
    spark, job_rows, holdout
):
    rows = job_rows[streams.stream_late_risk]
    assert len({row.update_id for row in rows}) == len(rows) > 0
    features_df = make_df(spark, features.FEATURE_SCHEMA, [row[2:7] for row in rows])
    assert to_multiset(row[2:] for row in rows) == to_multiset(
        holdout.model.score(features_df)
    )


def test_state_weight_and_freight_dominate_feature_importance(job_rows):
    rows = sorted(
        job_rows[late_delivery.feature_importance], key=lambda row: -row.importance
    )
    assert [row.place for row in rows] == [1, 2, 3, 4, 5]
    importances = dict(row[:2] for row in rows)
    timing_importances = [
        importances["approval_delay_days"],
        importances["purchase_day_of_week"],
    ]
    assert sum(importances.values()) == pytest.approx(1)
    assert sum(timing_importances) < 0.4 and importances["customer_state"] > max(
        timing_importances
    )


def test_calibration_reweights_unseen_orders_to_original_class_distribution(holdout):
    unseen_pdf = (
        holdout.model.score(holdout.orders).toPandas().query("subset != 'train'")
    )
    late_count, on_time_count = holdout.sizes
    counts = unseen_pdf.is_late.value_counts()
    odds = (
        unseen_pdf.late_probability
        / (1 - unseen_pdf.late_probability)
        * late_count
        / on_time_count
    )
    unseen_pdf = unseen_pdf.assign(
        risk=1 - 1 / (1 + odds),
        weight=unseen_pdf.is_late.map(
            {1: late_count / counts[1], 0: on_time_count / counts[0]}
        ),
    )
    expected = [
        (start, len(band), *np.average(band[["risk", "is_late"]], 0, band.weight))
        for start, band in unseen_pdf.groupby(
            np.minimum(unseen_pdf.late_probability * 4 // 1, 3) / 4
        )
    ]
    actual = sorted(holdout.calibration(bands=4).collect())
    assert np.array(actual) == pytest.approx(np.array(expected))


def test_corrected_probabilities_match_observed_rates_on_large_dataset(
    spark, large_shop
):
    large_holdout = experiments.Holdout.run(
        late_delivery.delivery_features(spark, large_shop)
    )
    bands = sorted(large_holdout.calibration(bands=4).collect())
    assert [band.probability_from for band in bands] == [0, 0.25, 0.5, 0.75]
    for band in bands:
        assert band.observed_late_rate == pytest.approx(
            band.expected_late_rate, abs=0.05
        )


def test_saved_model_matches_fitted_model_on_open_orders(spark, holdout, sample_shop):
    scored_df = late_delivery.score_open_orders(spark, sample_shop)
    is_open = "order_delivered_customer_date IS NULL AND order_status IS DISTINCT FROM 'canceled'"
    rows = to_multiset(scored_df)
    assert [(rows.total(),)] == run_reference_query(
        "clean_orders", sample_shop, f"count(*) FILTER ({is_open})"
    )
    assert rows == to_multiset(
        holdout.model.score(scored_df.drop("late_probability", "prediction"))
    )

    labeled_pdf = holdout.orders.toPandas()
    scored_pdf = scored_df.toPandas()
    late_rates = labeled_pdf.groupby("customer_state").is_late.mean()
    is_high_risk_state = scored_pdf.customer_state.isin(
        late_rates.index[late_rates > labeled_pdf.is_late.mean()]
    )
    mean_probabilities = scored_pdf.groupby(is_high_risk_state).late_probability.mean()
    assert mean_probabilities[True] > mean_probabilities[False]


@pytest.mark.parametrize("state", ["STRING(id % 100)", "'VK'", "STRING(NULL)"])
def test_forest_handles_varying_state_cardinality(spark, state):
    train_df = spark.range(60).selectExpr(
        "STRING(id) AS order_id",
        f"{state} AS customer_state",
        *(f"id AS {name}" for name in features.NUMERIC_FEATURES),
        "INT(id >= 30) AS is_late",
    )
    scored_rows = (
        LateDeliveryModel.fit(train_df, SMALL_FOREST).score(train_df).collect()
    )
    assert (
        pairwise_auc([(row.late_probability, row.is_late) for row in scored_rows]) > 0.9
    )


def test_save_keeps_previous_versions_and_load_skips_incomplete_ones(
    spark, holdout, tmp_path
):
    with pytest.raises(FileNotFoundError):
        LateDeliveryModel.load(spark, str(tmp_path))
    for num_trees in (1, 2):
        LateDeliveryModel.fit(holdout.orders, ForestSettings(num_trees, 1)).save(
            spark, str(tmp_path)
        )
    assert LateDeliveryModel.load(spark, str(tmp_path)).tree_count == 2
    (tmp_path / "version=2" / "_SUCCESS").unlink()
    assert LateDeliveryModel.load(spark, str(tmp_path)).tree_count == 1


def test_scoring_uses_model_saved_by_training(spark, odd_shop, tmp_path):
    root = str(tmp_path / "models")
    late_delivery.train_late_delivery_model(spark, odd_shop, root=root)
    unlabeled_input_dir = write_input_tables(
        tmp_path, raw_orders=[make_order("o1", status="shipped")]
    )
    [scored_row] = late_delivery.score_open_orders(
        spark, unlabeled_input_dir, root=root
    ).collect()
    assert scored_row.order_id == "o1" and 0 < scored_row.late_probability < 1


def test_forest_trained_without_late_orders_predicts_zero_probability(holdout):
    on_time_df = holdout.orders.where("subset = 'test' AND is_late = 0")
    scored_df = LateDeliveryModel.fit(on_time_df, SMALL_FOREST).score(on_time_df)
    assert {row.late_probability for row in scored_df.collect()} == {0}


def test_backtest_meets_minimum_auc_on_later_months(spark, sample_shop):
    months = late_delivery.backtest_late_model(spark, sample_shop).collect()
    assert min(month.purchase_month for month in months) == late_delivery.BACKTEST_START
    assert all(m.flagged_late <= min(m.late_orders, m.flagged_orders) for m in months)
    assert (
        mean(m.auc for m in months if m.auc is not None for _ in range(m.total_orders))
        >= 0.75
    )


def test_backtest_does_not_leak_future_labels(spark, odd_shop):
    tables = CleanTables.from_folder(spark, odd_shop)
    features_df = features.delivery_features(
        tables, *experiments.BACKTEST_TIMESTAMP_COLUMNS
    )
    cutoff = late_delivery.BACKTEST_START
    is_future_delivery = f"order_delivered_customer_date >= TIMESTAMP_NTZ '{cutoff}'"
    flipped_df = features_df.withColumn(
        "is_late", F.expr(f"IF({is_future_delivery}, 1 - is_late, is_late)")
    )
    flagged_counts = [
        to_multiset(
            experiments.backtest(df, cutoff, SMALL_FOREST)[
                "purchase_month", "flagged_orders"
            ]
        )
        for df in (features_df, flipped_df)
    ]
    assert flagged_counts[0] == flagged_counts[1]


def test_tuning_evaluates_full_grid_and_selects_best_model(job_rows):
    rows = job_rows[late_delivery.tune_late_model]
    assert sorted(row[:2] for row in rows) == [
        (n, depth) for n in (30, 150) for depth in (4, 7, 10)
    ]
    [chosen] = [row for row in rows if row.chosen]
    assert chosen.mean_auc == max(row.mean_auc for row in rows) >= 0.75
    assert 0 < chosen.threshold < 1


@pytest.mark.parametrize("shop", ["small_shop", "odd_shop"])
def test_odds_ratios_match_newtons_method_solution(request, spark, shop):
    input_dir = request.getfixturevalue(shop)
    _, state, freight, weight, delay, weekday, labels = zip(
        *run_reference_query("delivery_features", input_dir)
    )
    terms = {
        **{f"state={name}": [s == name for s in state] for name in set(state) - {None}},
        "log_freight": np.log1p(np.maximum(np.array(freight, dtype=float), 0)),
        "log_weight": np.log1p(weight),
        "approval_delay_days": delay,
        "weekend": np.isin(weekday, [1, 7]),
    }
    x = np.array([*terms.values(), np.ones(len(labels))], dtype=float).T
    penalty = np.diag([0.001] * len(terms) + [0])
    coefficients = np.zeros(len(penalty))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ coefficients))
        gradient = x.T @ (p - labels) / len(x) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x / len(x) + penalty, gradient
        )

    actual = dict(late_delivery.late_odds_ratios(spark, input_dir).collect())
    assert actual == pytest.approx(dict(zip(terms, np.exp(coefficients))), rel=0.01)


def test_truncated_forest_matches_forest_trained_to_same_depth(spark):
    orders_df = spark.range(1500).selectExpr(
        "STRING(id) AS order_id",
        "STRING(id % 7) AS customer_state",
        *(
            f"pmod(hash(id, '{name}'), 50) AS {name}"
            for name in forest.NUMERIC_FEATURES
        ),
        "INT(id % 7 + pmod(hash(id), 9) > 7) AS is_late",
    )

    def fit_model(depth):
        return forest.LateDeliveryModel.fit(orders_df, forest.ForestSettings(5, depth))

    truncated_models = fit_model(10).cut_to(spark, [2, 7])
    for depth in (2, 7):
        assert sorted(truncated_models[depth].score(orders_df).collect()) == sorted(
            fit_model(depth).score(orders_df).collect()
        )
