"""Large tables bucketed by their join key to avoid shuffles in joins."""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.frames import union_all
from ordermart.sources import files
from ordermart.sources.tables import ParquetTable

_ROWS_PER_BUCKET = 1_000_000

# Maximum bucket size as a multiple of the average. Limits skew, since one task joins each bucket.
_MAX_IMBALANCE = 2

# Each task writes one file per bucket. Above this bucket count, repartitioning first is cheaper
# than writing that many small files.
_MAX_DIRECT_BUCKETS = 256


@dataclass(frozen=True)
class BucketedTable(ParquetTable):
    """A Parquet table optionally bucketed by ``key``.

    The directory remains readable as plain Parquet. Spark gets bucketing metadata only from the
    catalog, so the directory is temporarily registered as an external table for each read or write.
    ``sort_by`` sorts rows within each bucket file, which improves compression when keys repeat.
    """

    key: str | None = None
    sort_by: tuple[str, ...] = ()

    def buckets(self) -> int:
        """Return the stored table's bucket count, or 0 if it is not bucketed."""
        return int(files.read_text(self.spark, self._bucket_note) or 0)

    def read(self) -> DataFrame:
        if not (num_buckets := self.buckets()):
            return super().read()
        escaped_path = (
            files.qualify_path(self.spark, self.path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with self._passing_name() as table_name:
            self.spark.sql(
                f"""CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet
                    CLUSTERED BY ({self.key}) INTO {num_buckets} BUCKETS
                    LOCATION '{escaped_path}'"""
            )
            return self.spark.table(table_name)

    def overwrite(self, df: DataFrame, num_buckets: int = 0) -> None:
        """Overwrite the table, bucketing it if both ``key`` and ``num_buckets`` are set."""
        if not (num_buckets and self.key):
            super().overwrite(df)
            return
        if num_buckets > _MAX_DIRECT_BUCKETS:
            df = df.repartition(num_buckets, self.key)
        writer = self._writer(df).option(
            "path", files.qualify_path(self.spark, self.path)
        )
        if self.sort_by:
            writer = writer.sortBy(*self.sort_by)
        with self._passing_name() as table_name:
            writer.bucketBy(num_buckets, self.key).saveAsTable(
                table_name, mode="overwrite"
            )
        files.write_text(self.spark, self._bucket_note, str(num_buckets))

    def append(self, df: DataFrame) -> None:
        files.write_text(self.spark, self._bucket_note)
        super().append(df)

    @property
    def _bucket_note(self) -> str:
        return f"{self.path}/_BUCKETS"

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        table_name = f"ordermart_buckets_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def even_buckets(
    dfs: Collection[DataFrame], keys: Collection[str], max_rows: int
) -> int:
    """Return a bucket count for tables of up to ``max_rows``, or 0 if any of ``keys`` is skewed.

    Skewed tables are better shuffled, since AQE can split a shuffle partition but not a bucket.
    """
    parallelism = next(iter(dfs)).sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, math.ceil(max_rows / _ROWS_PER_BUCKET))
    bucket_sizes_df = union_all(
        df.dropna(subset=key)
        .groupBy(F.pmod(F.hash(key), num_buckets).alias("bucket"))
        .count()
        for df in dfs
        for key in keys
        if key in df.columns
    )
    max_bucket_size = bucket_sizes_df.agg(F.max("count")).first()[0] or 0
    return (
        num_buckets if max_bucket_size * num_buckets <= _MAX_IMBALANCE * max_rows else 0
    )
