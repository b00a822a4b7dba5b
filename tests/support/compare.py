"""Helpers for comparing results with each other and with reference SQL, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ordermart.jobs.sql import sql_for
from ordermart.sources.operational import INPUT_TABLES


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, rounding floats to 12 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(_normalize_value(row) for row in rows)


def run_sql(query: str, input_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the input tables in ``input_dir``."""
    connection = duckdb.connect(config={"threads": 1})
    for name in INPUT_TABLES:
        path = Path(input_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection.sql(query)


def run_reference_query(name: str, input_dir: str, columns: str = "*") -> list[tuple]:
    """Run the library's reference SQL query ``name`` and return its rows."""
    return run_sql(f"SELECT {columns} FROM ({sql_for(name)})", input_dir).fetchall()


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time in nanoseconds of each Parquet file under ``directory``."""
    return {
        file: file.stat().st_mtime_ns for file in Path(directory).rglob("*.parquet")
    }


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(item) for item in value)
    return value
