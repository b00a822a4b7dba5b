"""Pipelines for the order change feed, which may contain out-of-order and duplicate updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.delivery import features
from ordermart.delivery.experiments import Holdout
from ordermart.delivery.forest import ForestSettings, LateDeliveryModel
from ordermart.operators import merges
from ordermart.plans.clean_tables import CleanTables
from ordermart.sources.batch_table import BatchTable
from ordermart.sources.scratch import materialize
from ordermart.streaming.flow import MicroBatchPipeline, deduplicate_stream

LATE_UPDATE_THRESHOLD = "INTERVAL 24 HOURS"
SCORED_STATUSES = ("approved", "shipped")

_STATUS_COUNTS_SCHEMA = schemas.schema(
    change_date=schemas.DATE,
    order_status=schemas.STRING,
    update_count=schemas.LONG,
    late_updates=schemas.LONG,
)
_RISK_SCORES_SCHEMA = schemas.schema(
    schemas.schema(update_id=schemas.LONG, order_id=schemas.STRING),
    features.FEATURE_SCHEMA,
    late_probability=schemas.DOUBLE,
    prediction=schemas.INT,
)


class CurrentOrdersPipeline(MicroBatchPipeline):
    """Maintains the latest state of every order in the change feed.

    The table itself keeps the latest update per order, so the streaming query is stateless.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        path = f"{self.root}/orders"
        self.orders = BatchTable(
            spark, path, merges.TRACKED_ORDERS_SCHEMA, merges.latest_updates
        )

    def changes(self, updates: DataFrame) -> DataFrame:
        return updates

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.orders.commit(batch_id, merges.latest_updates(batch_df))

    def read(self) -> DataFrame:
        return self.orders.read()


class StatusCountsPipeline(MicroBatchPipeline):
    """Counts total and late-arriving updates by event date and order status."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        self.counts = BatchTable(
            spark,
            f"{self.root}/status_counts",
            _STATUS_COUNTS_SCHEMA,
            _sum_daily_status_counts,
        )

    def changes(self, updates: DataFrame) -> DataFrame:
        return deduplicate_stream(
            updates.selectExpr(
                "update_id",
                "CAST(changed_at AS DATE) AS change_date",
                "order_status",
                f"BIGINT(received_at > changed_at + {LATE_UPDATE_THRESHOLD}) AS late_updates",
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.commit(
            batch_id,
            _sum_daily_status_counts(batch_df.withColumn("update_count", F.lit(1))),
        )

    def read(self) -> DataFrame:
        return self.counts.read()


class LateDeliveryRiskPipeline(MicroBatchPipeline):
    """Scores late-delivery risk for each update with an approved or shipped status.

    The first run trains the random forest and saves it under the root directory. All batches are
    scored with that saved model, including after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: CleanTables,
        root: str | None = None,
        settings: ForestSettings | None = None,
    ) -> None:
        super().__init__(spark, root)
        self.scores = BatchTable(spark, f"{self.root}/late_risk", _RISK_SCORES_SCHEMA)
        self._states = materialize(
            tables.customers.select("customer_id", features.STATE), "states"
        )
        self._logistics = materialize(
            features.order_logistics_from_tables(tables), "logistics"
        )
        model_path = f"{self.root}/model"
        if not LateDeliveryModel.is_saved(spark, model_path):
            features_df = features.add_features(
                tables.orders, self._states, self._logistics
            )
            Holdout.run(features.examples(features_df), settings).model.save(
                spark, model_path
            )
        self.model = LateDeliveryModel.load(spark, model_path)

    def changes(self, updates: DataFrame) -> DataFrame:
        required_columns = ["order_id", "order_purchase_timestamp"]
        eligible_updates = updates.filter(F.col("order_status").isin(*SCORED_STATUSES))
        valid_updates = eligible_updates.dropna(subset=required_columns)
        return deduplicate_stream(
            valid_updates.select(
                "update_id", *required_columns, "customer_id", "order_approved_at"
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = self.staged(batch_df, "orders")
        # Pre-filter the static tables by join key to avoid shuffling them for a small batch.
        states = _filter_by_batch_keys(self._states, orders, "customer_id")
        logistics = _filter_by_batch_keys(self._logistics, orders, "order_id")
        features_df = features.add_features(orders, states, logistics)
        self.scores.commit(batch_id, self.model.score(features_df))

    def read(self) -> DataFrame:
        return self.scores.read()


def _sum_daily_status_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("change_date", "order_status").agg(
        F.sum("update_count").alias("update_count"),
        F.sum("late_updates").alias("late_updates"),
    )


def _filter_by_batch_keys(
    df: DataFrame, batch_df: DataFrame, join_key: str
) -> DataFrame:
    return df.join(batch_df.select(join_key).distinct(), join_key, "semi")
