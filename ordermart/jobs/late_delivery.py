"""Jobs that explain and predict late deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermart.delivery import (
    evaluation,
    experiments,
    features,
    forest,
    odds,
    sampling,
    sellers,
    tuning,
)
from ordermart.delivery.experiments import Holdout
from ordermart.delivery.features import FEATURES, LABEL
from ordermart.delivery.forest import MODEL_FOLDER
from ordermart.operators import sketches
from ordermart.plans.clean_tables import CleanTables
from ordermart.sources.scratch import materialize, create_scratch_folder

BACKTEST_START = date(2018, 7, 1)


def order_logistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total freight and product weight per order.

    Both are features of the late-delivery model. Null weights and freight values do not contribute
    to their respective totals.
    """
    return features.order_logistics_from_tables(
        CleanTables.from_folder(spark, data_dir)
    )


def delivery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features and the late label for orders with actual and estimated delivery times.

    The five features are the account's state, freight, weight, approval delay in days and purchase
    weekday, all known before the order ships.
    """
    return features.delivery_features(CleanTables.from_folder(spark, data_dir))


def index_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's index for each customer state, assigned by descending frequency.

    Ties are broken by name. Null and unseen states map to one past the last index.
    """
    states_df = delivery_features(spark, data_dir).select(features.STATE)
    return forest.index_states(materialize(states_df, "states"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the classifier's feature vector for each labeled order.

    The vector contains the state index, freight, weight, approval delay and weekday, all unscaled.
    """
    return forest.assemble_features(
        materialize(delivery_features(spark, data_dir), "features")
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late and on-time delivery counts and their ratio.

    When late orders are the minority class, the ratio is the sampling fraction for on-time orders.
    """
    return sampling.class_balance(_load_labels(spark, data_dir))


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the orders retained when downsampling the majority class to the minority class size.

    Late orders are rare, so a random forest trained on all orders would never predict one. The job
    fails if either class is empty.
    """
    labels_df = materialize(_load_labels(spark, data_dir), "labels")
    return sampling.balance_classes(labels_df, sampling.count_classes(labels_df))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the balanced orders into training (80%) and test (20%) sets.

    Orders excluded by downsampling are marked ``unused``. The split is deterministic: an order's
    random value depends only on its ID and the seed.
    """
    return sampling.split_train_test(balance_classes(spark, data_dir))


def train_late_delivery_model(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Train the random forest and report class counts, split sizes and holdout ROC AUC.

    The model has 150 trees with a maximum depth of 10. An AUC of 0.5 is no better than chance, and
    1 is perfect. If ``root`` is provided, the model is saved there for scoring.
    """
    holdout = Holdout.run(delivery_features(spark, data_dir))
    if root:
        holdout.model.save(spark, f"{root}/{MODEL_FOLDER}")
    return holdout.summary()


def predict_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, subset, predicted probability and prediction for each labeled order.

    Intended for inspecting individual misclassifications. Probabilities assume balanced classes;
    ``late_model_calibration`` maps them to actual rates.
    """
    holdout = Holdout.run(delivery_features(spark, data_dir))
    scored_df = holdout.model.score(holdout.orders)
    return scored_df.select(
        "order_id", LABEL, "subset", "late_probability", "prediction"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five features by their importance in the trained random forest.

    Importances sum to 1. They show whether geography and logistics matter more than the shop's own
    approval times.
    """
    return Holdout.run(delivery_features(spark, data_dir)).model.feature_importance(
        spark
    )


def late_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map predicted probabilities, which class balancing inflates, to actual late rates."""
    return Holdout.run(delivery_features(spark, data_dir)).calibration()


def score_open_orders(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Score undelivered orders with the saved model, training and saving one if none exists.

    High-risk orders can still be expedited, or their customers notified. Canceled orders are
    excluded.
    """
    features_df = features.build_order_features(
        CleanTables.from_folder(spark, data_dir)
    )
    features_df = materialize(features_df.drop("customer_id"), "orders")
    path = f"{root or create_scratch_folder(spark, 'models')}/{MODEL_FOLDER}"
    if not forest.LateDeliveryModel.is_saved(spark, path):
        Holdout.run(features.examples(features_df)).model.save(spark, path)
    open_orders_df = features.filter_open_orders(features_df).select(
        "order_id", *FEATURES
    )
    return forest.LateDeliveryModel.load(spark, path).score(open_orders_df)


def backtest_late_model(
    spark: SparkSession, data_dir: str, *, cutoff: date = BACKTEST_START
) -> DataFrame:
    """Train a model on data before ``cutoff`` and evaluate it on each subsequent month.

    Unlike the random holdout, this shows realistic monthly alert volumes and whether performance
    degrades over time.
    """
    tables = CleanTables.from_folder(spark, data_dir)
    features_df = features.delivery_features(
        tables, *experiments.BACKTEST_TIMESTAMP_COLUMNS
    )
    return experiments.backtest(features_df, cutoff)


def tune_late_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's tree count, depth and alert threshold by cross-validation.

    Returns one row per combination of tree count and depth, with the best marked as ``chosen``.
    """
    return tuning.tune_forest(delivery_features(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each individual feature as a baseline for the model.

    The random forest is only worth its cost if it outperforms the best single feature.
    """
    return evaluation.single_feature_auc(delivery_features(spark, data_dir))


def late_rate_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the late-delivery rate by each of the five features.

    Freight is binned in steps of 10 and weight in steps of 1 kg. The rates are model-independent,
    so they serve as a sanity check on model results.
    """
    return features.late_rate_by_band(delivery_features(spark, data_dir))


def seller_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each seller misses the shipping deadline and those orders arrive late."""
    tables = CleanTables.from_folder(spark, data_dir)
    return sellers.seller_handover(
        tables.items, features.label_late_orders(tables.orders)
    )


def late_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate late-delivery odds ratios for state, freight, weight, approval delay and weekends.

    A ratio above 1 means higher odds, all else being equal. Unlike feature importances, odds ratios
    show the direction of an effect.
    """
    return odds.late_odds_ratios(delivery_features(spark, data_dir))


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery time percentiles per state, to help set realistic delivery dates.

    Returns the approximate p50, p90 and p99 in days for delivered orders.
    """
    tables = CleanTables.from_folder(spark, data_dir)
    return sketches.estimate_delivery_percentiles(tables.orders, tables.customers)


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    orders_df = CleanTables.from_folder(spark, data_dir).orders
    return features.label_late_orders(orders_df).select("order_id", LABEL)
