"""Streaming ingestion of CSV exports into typed raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ordermart.schemas import SOURCE_TABLES
from ordermart.sources.csv_files import parse_lines
from ordermart.sources.tables import ParquetTable
from ordermart.streaming.flow import StreamingPipeline


class CsvIngestionPipeline(StreamingPipeline):
    """Parses each numbered CSV line into a typed row and appends it to its target table.

    Each table has its own file sink, whose commit log guarantees exactly-once writes.
    """

    def writers(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            table_name: parse_lines(lines, table_name)
            .writeStream.format("parquet")
            .option("path", self._table(table_name).path)
            for table_name in SOURCE_TABLES
        }

    def read(self, table_name: str) -> DataFrame:
        """Read an ingested table. This method serves as the source for a warehouse refresh."""
        return self._table(table_name).read()

    def _table(self, table_name: str) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.root}/landed/{table_name}", SOURCE_TABLES[table_name]
        )
