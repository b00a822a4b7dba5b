"""Open the operational tables from a job's configured source location."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ordermart.sources.database import Connection, database_source
from ordermart.sources.operational import Source, create_parquet_source

SourceLocation = str | Connection
"""A directory of ``raw_*`` Parquet tables, or a database connection with the same table names."""


def open_source(spark: SparkSession, location: SourceLocation) -> Source:
    """Return a source for the five operational tables at ``location``."""
    if isinstance(location, Connection):
        return database_source(spark, location)
    return create_parquet_source(spark, location)
