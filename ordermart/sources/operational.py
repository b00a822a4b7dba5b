"""Read operational tables stored as ``<name>.parquet`` files or subdirectories of one directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermart import schemas

Source = Callable[[str], DataFrame]
"""A callable that returns a raw operational table by name, such as ``customers`` or ``orders``."""

INPUT_TABLES = {
    **{f"raw_{name}": schema for name, schema in schemas.SOURCE_TABLES.items()},
    "raw_order_updates": schemas.ORDER_UPDATES,
    "source_csv_lines": schemas.CSV_LINES,
}

DEFAULT_BATCH_BYTES = 256 * 2**30


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a file stream, with about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(INPUT_TABLES[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Use a glob: a literal path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_parquet_source(spark: SparkSession, data_dir: str) -> Source:
    """Create a source for the five ``raw_*`` Parquet tables in ``data_dir``."""
    return lambda name: read_input(spark, data_dir, f"raw_{name}")
