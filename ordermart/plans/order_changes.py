"""Order updates from a change feed, preserved across rewrites of the clean zone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermart.functions.dates import purchase_month
from ordermart.operators import merges
from ordermart.operators.frames import union_all
from ordermart.schemas import FACT_PARTITION_COLUMNS
from ordermart.sources import files
from ordermart.sources.batch_table import BatchTable
from ordermart.sources.buckets import BucketedTable
from ordermart.sources.scratch import materialize
from ordermart.sources.tables import ParquetTable, IncompleteTableError

_PURCHASE_TIMESTAMP_COLUMN = "order_purchase_timestamp"


class OrderChanges:
    """A log of the latest order updates, and the current orders derived from it and the extract.

    The current orders table exists only after a feed batch has been applied. It is partitioned by
    purchase month and never derived from its own contents, so writes to it are idempotent.
    """

    def __init__(self, root: str, extracted: BucketedTable) -> None:
        self._spark = spark = extracted.spark
        self._extracted = extracted
        self._applied_loads = f"{root}/state/applied_order_loads.txt"
        self.log = BatchTable(
            spark,
            f"{root}/state/order_updates",
            merges.TRACKED_ORDERS_SCHEMA,
            merges.latest_updates,
        )
        self.current = ParquetTable(
            spark,
            f"{root}/clean/current_orders",
            merges.CURRENT_ORDERS_SCHEMA,
            FACT_PARTITION_COLUMNS,
        )

    def orders(self) -> ParquetTable:
        """Return the table that holds the current state of the orders."""
        if not self.log.next_batch():
            return self._extracted
        if not self._is_in_step():
            raise IncompleteTableError(
                f"The table {self.current.path} is missing or unfinished."
            )
        return self.current

    def write_extract(self, orders: DataFrame, buckets: int = 0) -> None:
        """Overwrite the extracted clean orders and replay all logged updates on top of them."""
        if not self.log.next_batch():
            self._extracted.overwrite(orders, buckets)
            return
        files.write_text(self._spark, self._applied_loads)
        self._extracted.overwrite(orders, buckets)
        self._write_all_months()

    def apply(self, updates: DataFrame) -> None:
        """Log a batch of updates and rewrite the partitions that hold or once held its orders."""
        extracted = self._extracted.read_complete()
        was_in_sync = self._is_in_step()
        batch = self.log.commit(self.log.next_batch(), merges.latest_updates(updates))
        if not was_in_sync:
            self._write_all_months()
            return
        versions = union_all([extracted, self.log.entries()]).withColumns(
            purchase_month(_PURCHASE_TIMESTAMP_COLUMN)
        )
        affected_months = self.current.partitions_of(
            versions.join(batch, "order_id", "semi")
        )
        partition_filter = self.current.within(affected_months)
        # Updates can move an order between partitions, so fully resolve any order ever in these months.
        order_ids = materialize(
            versions.filter(partition_filter).select("order_id").distinct(),
            "touched-orders",
        )
        latest_updates = merges.latest_updates(
            self.log.entries().join(order_ids, "order_id", "semi")
        )
        merged = merges.upsert_orders(
            extracted.join(order_ids, "order_id", "semi"),
            materialize(latest_updates, "winners"),
        ).filter(partition_filter)
        emptied_months = affected_months - self.current.partitions_of(merged)
        self.current.overwrite_partitions(
            merged.hint("rebalance", *FACT_PARTITION_COLUMNS), emptied_months
        )
        self._note_in_step()

    def _write_all_months(self) -> None:
        # Materialize the latest updates so that Spark shuffles them rather than the bucketed extract.
        merged = merges.upsert_orders(
            self._extracted.read(), materialize(self.log.read(), "winners")
        )
        self.current.overwrite(merged.hint("rebalance", *FACT_PARTITION_COLUMNS))
        self._note_in_step()

    def _is_in_step(self) -> bool:
        return files.read_text(self._spark, self._applied_loads) == str(
            self.log.next_batch()
        )

    def _note_in_step(self) -> None:
        files.write_text(self._spark, self._applied_loads, str(self.log.next_batch()))
