"""A Parquet table with idempotent, exactly-once batch writes for streams and feeds."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermart.operators.frames import create_empty_df
from ordermart.sources import files
from ordermart.sources.tables import ParquetTable


@dataclass(frozen=True)
class BatchTable:
    """A table stored as one directory per batch. A replayed batch overwrites its own directory.

    For tables with updates, ``fold`` merges the rows of consecutive batches, for example by keeping
    the latest row per key or summing. Each batch then writes only its delta, merged on read.

    Every ``merge_every`` directories are compacted into one, and this repeats at each level. With
    the default, after a million batches a row has been rewritten four times and a read opens fewer
    than 100 directories. Rows are sorted by ``cluster_by``, so filters on it skip most files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    fold: Callable[[DataFrame], DataFrame] = lambda df: df
    merge_every: int = 16
    cluster_by: tuple[str, ...] = ()

    def commit(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch, run any compactions that are due, and return the batch's stored rows."""
        current_range, *compaction_ranges = self._runs_ending_at(batch_id + 1)
        sort_cols = self.cluster_by
        self._folder(current_range).overwrite(
            df.sortWithinPartitions(*sort_cols) if sort_cols else df
        )
        for batch_range in compaction_ranges:
            merged_df = self.fold(self._scan(batch_range, longest=len(batch_range) - 1))
            self._folder(batch_range).overwrite(
                merged_df.sort(*sort_cols, *merged_df.columns)
                if sort_cols
                else merged_df
            )
        return self._folder(current_range).read()

    def next_batch(self) -> int:
        """Return the ID following the last started batch, whether or not that batch completed."""
        batch_ids = files.list_partition_values(
            self.spark, f"{self.path}/batches", "batch"
        )
        return max(batch_ids, default=-1) + 1

    def entries(self, before: int | None = None) -> DataFrame:
        """Read committed batches with IDs below ``before``, without applying ``fold``."""
        before = self.next_batch() if before is None else before
        return self._scan(range(before), longest=before)

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        return self.fold(self.entries())

    def _scan(self, batch_ids: range, longest: int) -> DataFrame:
        """Read ``batch_ids`` from the fewest committed directories of up to ``longest`` batches."""
        paths, end = [], batch_ids.stop
        while end > batch_ids.start:
            candidate_ranges = [
                ids for ids in self._runs_ending_at(end) if len(ids) <= longest
            ]
            committed_ranges = [
                ids for ids in candidate_ranges if self._folder(ids).is_complete()
            ]
            if committed_ranges:
                paths.append(self._folder(committed_ranges[-1]).path)
            end = committed_ranges[-1].start if committed_ranges else end - 1
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _runs_ending_at(self, end: int) -> Iterator[range]:
        """Yield the batch and compaction ranges ending at ``end`` (exclusive), shortest first."""
        length = 1
        while end % length == 0:
            yield range(end - length, end)
            length *= self.merge_every

    def _folder(self, batch_ids: range) -> ParquetTable:
        subdir = (
            f"batches/batch={batch_ids[0]}"
            if len(batch_ids) == 1
            else f"merged/{batch_ids[0]}-{batch_ids[-1]}"
        )
        return ParquetTable(self.spark, f"{self.path}/{subdir}", self.schema)
