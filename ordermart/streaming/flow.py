"""Base classes and shared helpers for streaming pipelines."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordermart.sources.scratch import create_scratch_folder
from ordermart.sources.tables import ParquetTable

# State is unbounded, so store it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingPipeline(ABC):
    """A set of streaming queries whose tables and checkpoints share a root directory.

    Restarting with the same root resumes from the checkpoints. Pipelines do not set a watermark,
    because late-arriving rows must never be dropped.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or create_scratch_folder(spark, "stream")

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the writers for the input streams, keyed by checkpoint name."""

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger interval (e.g. ``"1 minute"``) or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _use_default_settings(self.spark, _STATE_STORE_SETTINGS):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.root}/progress/{name}"
                )
                for name, writer in self.writers(*streams).items()
            ]

    def catch_up(self, *streams: DataFrame) -> Self:
        """Process all available input, then stop."""
        queries = self.start(*streams)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self

    def staged(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` for one batch to avoid recomputation and provide size statistics."""
        table = ParquetTable(self.spark, f"{self._work_folder}/{name}", df.schema)
        table.overwrite(df)
        return table.read()

    @cached_property
    def _work_folder(self) -> str:
        return create_scratch_folder(self.spark, "batch")


class MicroBatchPipeline(StreamingPipeline):
    """A single-query pipeline that applies each micro-batch to its tables via ``foreachBatch``."""

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the stream whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. The same batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last committed batch."""

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        writer = self.changes(*streams).writeStream.outputMode("update")
        return {"batches": writer.foreachBatch(self.apply)}


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first occurs.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. The aggregation emits a row in every batch that contains it,
    and the row is new if and only if all its occurrences have the same batch timestamp.
    """
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(stream_df.columns)
        .agg(F.expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set, so queries inherit them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
