"""Pipelines for payments, which have no event time and whose duplicates may be arbitrarily late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.operators import cleaning, rfm
from ordermart.operators.frames import skew_aware_join, union_all
from ordermart.operators.rfm import CUSTOMER_ID_COLUMN
from ordermart.plans.clean_tables import CleanTables
from ordermart.sources.batch_table import BatchTable
from ordermart.sources.scratch import materialize
from ordermart.streaming.flow import MicroBatchPipeline, deduplicate_stream

_DATED_PAYMENTS_SCHEMA = schemas.schema(
    schemas.ORDER_PAYMENTS, order_purchase_timestamp=schemas.TIMESTAMP_NTZ
)
_PAYMENT_ARRIVALS_SCHEMA = schemas.schema(
    schemas.ORDER_PAYMENTS, batch_time=schemas.LONG
)
_PURCHASE_ARRIVALS_SCHEMA = schemas.schema(
    order_id=schemas.STRING,
    order_purchase_timestamp=schemas.TIMESTAMP_NTZ,
    batch_time=schemas.LONG,
)
_CUSTOMER_ACTIVITY_SCHEMA = schemas.schema(
    customer_unique_id=schemas.STRING,
    last_purchase=schemas.DATE,
    frequency=schemas.LONG,
    monetary=schemas.MONEY_GRAND_TOTAL,
)


class DistinctPaymentsPipeline(MicroBatchPipeline):
    """Deduplicates valid payments and appends them to a table."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        self.payments = BatchTable(
            spark, f"{self.root}/payments", schemas.ORDER_PAYMENTS
        )

    def changes(self, payments: DataFrame) -> DataFrame:
        return deduplicate_stream(cleaning.PAYMENTS.valid(payments))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.payments.commit(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.payments.read()


class PaidOrdersPipeline(MicroBatchPipeline):
    """Joins deduplicated payments and purchases on ``order_id`` and appends the matches.

    Either side may arrive first, with unbounded delay. New rows are joined to the persisted other
    side using batch joins, which unlike a stream-stream join can split a skewed key across tasks.

    The streaming state tracks which batches contained each order, and both sides are clustered by
    batch and order. Each batch therefore reads only earlier batches that contain one of its orders.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        self.payments, self.purchases = (
            BatchTable(
                spark,
                f"{self.root}/{name}",
                schema,
                cluster_by=("batch_time", "order_id"),
            )
            for name, schema in (
                ("payments", _PAYMENT_ARRIVALS_SCHEMA),
                ("purchases", _PURCHASE_ARRIVALS_SCHEMA),
            )
        )
        self.matches = BatchTable(
            spark, f"{self.root}/paid_orders", _DATED_PAYMENTS_SCHEMA
        )

    def changes(self, orders: DataFrame, payments: DataFrame) -> DataFrame:
        """Collect batch timestamps (``sightings``) per record and per order (null ``arrival``)."""
        purchases = orders.select("order_id", "order_purchase_timestamp").dropna()
        events = union_all([cleaning.PAYMENTS.valid(payments), purchases]).selectExpr(
            "order_id",
            f"explode(array(struct({', '.join(_DATED_PAYMENTS_SCHEMA.names[1:])}), NULL)) AS arrival",
            "unix_millis(current_timestamp()) AS batch_time",
        )
        batch_times = F.collect_set("batch_time").alias("sightings")
        return events.groupBy("order_id", "arrival").agg(batch_times)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        staged_df = self.staged(batch_df, "seen")
        new_df = staged_df.filter("size(sightings) = 1")
        new_df = new_df.selectExpr(
            "order_id", "arrival.*", "sightings[0] AS batch_time"
        )
        payments = self.payments.commit(batch_id, new_df.dropna(subset="payment_value"))
        purchases = self.purchases.commit(
            batch_id, new_df.dropna(subset="order_purchase_timestamp")
        )

        existing_orders = staged_df.filter("arrival IS NULL AND size(sightings) > 1")
        batch_times_df = existing_orders.select(F.explode("sightings")).distinct()
        batch_times = [batch_time for (batch_time,) in batch_times_df.collect()]

        def read_history(table: BatchTable) -> DataFrame:
            candidates = table.entries(before=batch_id).filter(
                F.col("batch_time").isin(batch_times)
            )
            return skew_aware_join(
                candidates, existing_orders.select("order_id"), "order_id", "semi"
            )

        join_pairs = [
            (payments, union_all([read_history(self.purchases), purchases])),
            (read_history(self.payments), purchases),
        ]
        matches = [
            skew_aware_join(*pair, "order_id").drop("batch_time") for pair in join_pairs
        ]
        self.matches.commit(batch_id, union_all(matches))

    def read(self) -> DataFrame:
        return self.matches.read()


class RfmPipeline(MicroBatchPipeline):
    """Maintains recency, frequency and monetary value per customer, using a static orders table."""

    def __init__(
        self, spark: SparkSession, tables: CleanTables, root: str | None = None
    ) -> None:
        super().__init__(spark, root)
        self.activity = BatchTable(
            spark,
            f"{self.root}/activity",
            _CUSTOMER_ACTIVITY_SCHEMA,
            _aggregate_by_customer,
        )
        valid_orders = rfm.valid_orders(tables.purchases, tables.accounts).selectExpr(
            "order_id",
            CUSTOMER_ID_COLUMN,
            "CAST(order_purchase_timestamp AS DATE) AS purchase_date",
        )
        self._orders = materialize(valid_orders, "valid-orders")

    def changes(self, payments: DataFrame) -> DataFrame:
        """Emit new payments, plus a null-payment marker row the first time each order is paid."""
        payment_columns = ", ".join(schemas.ORDER_PAYMENTS.names[1:])
        payments_with_markers = cleaning.PAYMENTS.valid(payments).selectExpr(
            "order_id", f"explode(array(struct({payment_columns}), NULL)) AS payment"
        )
        return deduplicate_stream(payments_with_markers)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        order_totals = batch_df.groupBy("order_id").agg(
            F.expr("count_if(payment IS NULL) AS frequency"),
            F.expr("coalesce(sum(payment.payment_value), 0) AS monetary"),
        )
        deltas = self.staged(order_totals, "gains").join(self._orders, "order_id")
        deltas = deltas.withColumnRenamed("purchase_date", "last_purchase")
        self.activity.commit(batch_id, _aggregate_by_customer(deltas))

    def read(self) -> DataFrame:
        as_of_date = self._orders.agg(F.max("purchase_date")).first()[0]
        return rfm.compute_metrics_as_of(self.activity.read(), as_of_date)


def _aggregate_by_customer(activity: DataFrame) -> DataFrame:
    return activity.groupBy(CUSTOMER_ID_COLUMN).agg(
        F.max("last_purchase").alias("last_purchase"),
        F.sum("frequency").alias("frequency"),
        F.sum("monetary").cast(schemas.MONEY_GRAND_TOTAL).alias("monetary"),
    )
