"""Helpers for running NumPy and Arrow batch functions inside Spark tasks."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart.sources import files
from ordermart.sources.scratch import create_scratch_folder

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Sequence]

# Spark's default is 64 MB, which the executor and its Python worker each hold off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20

_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to Python workers, and lower the Arrow batch size if it is not set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    if spark.sparkContext in _prepared_contexts:
        return
    package = Path(__file__).parents[1]
    # If the library is running from an archive, that archive was already submitted to Spark.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = (
            f"{create_scratch_folder(spark, 'code')}/{package.name}-{uuid4().hex}.zip"
        )
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield lists of columns in ``schema`` order."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if columns:
                typed_columns = zip(columns, arrow_schema.types, strict=True)
                yield pa.record_batch(
                    [pa.array(values, dtype) for values, dtype in typed_columns],
                    arrow_schema,
                )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def rows_to_columns(rows: Iterable[tuple]) -> Columns:
    """Transpose rows into the columnar format that ``map_batches`` functions yield."""
    return list(zip(*rows, strict=True))
