"""Register Parquet directories as external catalog tables and query them by name."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from hashlib import sha256
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources import files
from ordermart.sources.tables import ParquetTable


@dataclass(frozen=True)
class CatalogDatabase:
    """A database in the session catalog."""

    spark: SparkSession
    name: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.name):
            raise ValueError(f"{self.name!r} is not a plain database name.")

    @classmethod
    def create(
        cls, spark: SparkSession, name: str | None, location: str
    ) -> CatalogDatabase:
        """Create the database if it is missing. The default name is derived from ``location``."""
        location = files.qualify_path(spark, location)
        database = cls(
            spark, name or f"ordermart_{sha256(location.encode()).hexdigest()[:16]}"
        )
        location_literal = _string_literal(location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database.name} LOCATION {location_literal}"
        )
        return database

    def register(self, tables: Mapping[str, ParquetTable]) -> None:
        """Register missing tables and sync each table's partition metadata with the file system.

        The tables are external, so dropping one keeps its files. Raises ``ValueError`` if a name is
        already registered at another location, since reports would silently read the wrong data.
        """
        for name, table in tables.items():
            full_name = f"{self.name}.{name}"
            location = files.qualify_path(self.spark, table.path)
            if self.spark.catalog.tableExists(full_name):
                self._require_location(full_name, location)
            else:
                self.spark.sql(_build_table_ddl(full_name, table, location))
            if table.partition_by:
                self.spark.sql(f"REPAIR TABLE {full_name} SYNC PARTITIONS")
            self.spark.catalog.refreshTable(full_name)

    def table_names(self) -> list[str]:
        """Return the database's table names in sorted order, excluding temporary views."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {self.name}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def table(self, name: str) -> DataFrame:
        """Read a table through the catalog."""
        return self.spark.table(f"{self.name}.{name}")

    def sql(
        self, text: str, args: Mapping[str, object] | None = None, **dfs: DataFrame
    ) -> DataFrame:
        """Run SQL, resolving unqualified table names against this database.

        ``args`` binds ``:name`` parameters, and ``dfs`` binds ``{name}`` table placeholders.
        """
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.name)
        try:
            return self.spark.sql(text, args=dict(args) if args else None, **dfs)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def _require_location(self, full_name: str, location: str) -> None:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}").collect()
        actual_location = next(
            (row.data_type for row in details if row.col_name == "Location"), ""
        )
        if urlsplit(unquote(actual_location)) != urlsplit(unquote(location)):
            raise ValueError(
                f"{full_name} is already declared over {actual_location}, not {location}."
            )


def _build_table_ddl(full_name: str, table: ParquetTable, location: str) -> str:
    columns = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in table.schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )
    location_literal = _string_literal(location)
    return f"CREATE TABLE {full_name} ({columns}) USING parquet {partition_clause} LOCATION {location_literal}"


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
