"""Plain Parquet tables with an explicit schema."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.sources import files

# Marker file written once a staged revision has been copied into its table.
_PUBLISHED = "_PUBLISHED"


class IncompleteTableError(RuntimeError):
    """A required table is missing, partially written, or inconsistent with other tables."""


@dataclass(frozen=True)
class ParquetTable:
    """A table stored in one Parquet directory, optionally partitioned by integer columns."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        """Read the table."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def is_complete(self) -> bool:
        """Return whether the last overwrite was committed."""
        return files.is_committed(self.spark, self.path)

    def read_complete(self) -> DataFrame:
        """Read the table, raising ``IncompleteTableError`` if it is missing or uncommitted."""
        if not self.is_complete():
            raise IncompleteTableError(
                f"The table {self.path} is missing or unfinished."
            )
        return self.read()

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table, including partitions that are absent from ``df``."""
        self._writer(df).option("partitionOverwriteMode", "static").save(
            mode="overwrite"
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._writer(df).save(mode="append")

    def overwrite_partitions(
        self, df: DataFrame, emptied: Collection[tuple[int, ...]] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate those listed in ``emptied``.

        Files in all other partitions are left untouched.
        """
        self._writer(df).option("partitionOverwriteMode", "dynamic").save(
            mode="overwrite"
        )
        partition_paths = self.partitions() if emptied else {}
        empty_df = df.select(self.schema.names).drop(*self.partition_by).limit(0)
        for values in partition_paths.keys() & emptied:
            empty_df.write.parquet(partition_paths[values], "overwrite")

    def partitions_of(self, df: DataFrame) -> set[tuple[int, ...]]:
        """Return the distinct partition values in ``df``."""
        return {
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        }

    def within(self, partitions: Collection[tuple[int, ...]]) -> Column:
        """Build a predicate that matches the given partitions and allows partition pruning."""
        partition_keys = ["/".join(map(str, values)) for values in partitions]
        return F.concat_ws("/", *self.partition_by).isin(partition_keys)

    def partitions(self) -> dict[tuple[int, ...], str]:
        """Return the existing partition directories, keyed by partition values."""
        partition_paths = {(): self.path}
        for column in self.partition_by:
            partition_paths = {
                (*values, value): f"{parent_dir}/{column}={value}"
                for values, parent_dir in partition_paths.items()
                for value in files.list_partition_values(self.spark, parent_dir, column)
            }
        return partition_paths

    def is_revisable(self) -> bool:
        """Return whether a complete copy of the table exists for ``revise`` to start from."""
        return self.is_complete() or (
            files.is_committed(self.spark, self._revision)
            and not files.exists(self.spark, f"{self._revision}/{_PUBLISHED}")
        )

    def revise(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Overwrite the table with the result of applying ``transform`` to it.

        The result is first committed to a staging directory, so a complete copy always exists
        and the next call can recover from an interrupted publish. ``transform`` may add change
        metadata columns. These are excluded from the table but included in the returned
        DataFrame, which stays readable until the next revision.
        """
        if not self.is_revisable():
            raise FileNotFoundError(
                f"There is no complete table to revise at {self.path}."
            )
        if not self.is_complete():
            self._publish(self.spark.read.parquet(self._revision))
        revised_df = transform(self.read())
        require_columns(revised_df, self.schema, self.path)
        codec = files.get_parquet_codec(self.spark)
        revised_df.write.parquet(self._revision, "overwrite", compression=codec)
        revised_df = self.spark.read.schema(revised_df.schema).parquet(self._revision)
        self._publish(revised_df)
        return revised_df

    @property
    def _revision(self) -> str:
        return f"{self.path}_revision"

    def _publish(self, revised_df: DataFrame) -> None:
        self.overwrite(revised_df)
        files.write_text(self.spark, f"{self._revision}/{_PUBLISHED}")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        require_columns(df, self.schema, self.path)
        writer = df.selectExpr(self.schema.names).write.format("parquet")
        writer = writer.options(
            path=self.path, compression=files.get_parquet_codec(self.spark)
        )
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer


def require_columns(df: DataFrame, schema: StructType, target: str) -> None:
    """Raise ``ValueError`` unless ``df`` has every column in ``schema`` with the same type."""
    types = {field.name: field.dataType for field in df.schema}
    missing = [
        field.simpleString()
        for field in schema
        if types.get(field.name) != field.dataType
    ]
    if missing:
        raise ValueError(
            f"The rows for {target} lack the columns {', '.join(missing)}."
        )
