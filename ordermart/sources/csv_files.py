"""Read CSV exports of the operational tables, from files or from a table of numbered lines.

Fields map to columns by position, and extra fields are ignored. Missing, empty and malformed fields
load as null without affecting the rest of the row. Case and whitespace are preserved. Fields may be
enclosed in double quotes, with embedded quotes escaped by doubling. Every non-empty line after the
header is a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.parsing import (
    all_fields,
    is_lost_value,
    leading_fields,
    typed_value,
)
from ordermart.operators.frames import skew_aware_join, union_with_label
from ordermart.schemas import CSV_LINES, SOURCE_TABLES
from ordermart.sources.operational import Source
from ordermart.sources.scratch import materialize

# Glob pattern matching a table's files or subdirectories.
DEFAULT_PATTERN = "{table}*"


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the CSV files at ``path`` using the schema of ``table``.

    Files are read as text because Spark's CSV reader drops whitespace-only records and fails on
    very wide ones. Header detection runs per block, so large files are still processed in parallel.
    """
    row_number_sql = "row_number() OVER (PARTITION BY file_name, block ORDER BY serial)"
    lines_df = _read_file_lines(spark, path).selectExpr(
        "line_text", f"block = 0 AND {row_number_sql} = 1 AS header"
    )
    return _parse_records(lines_df.filter("NOT header AND line_text <> ''"), table)


def create_csv_source(
    spark: SparkSession, csv_dir: str, pattern: str = DEFAULT_PATTERN
) -> Source:
    """Create a source that reads each table from the paths in ``csv_dir`` matching ``pattern``."""
    return lambda table: read_csv_table(
        spark, f"{csv_dir}/{pattern.format(table=table)}", table
    )


def read_numbered_lines(
    spark: SparkSession, csv_dir: str, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Read every line of the files ``create_csv_source`` would read, with per-file line numbers.

    Large files are split into blocks. Lines are numbered within each block, then offset by the line
    count of the preceding blocks.
    """
    lines_by_table = {
        table: _read_file_lines(spark, f"{csv_dir}/{pattern.format(table=table)}")
        for table in SOURCE_TABLES
    }
    lines_df = materialize(union_with_label("source_table", lines_by_table), "lines")
    cumulative_count_sql = "sum(count(*)) OVER (PARTITION BY file_name ORDER BY block)"
    offsets_df = lines_df.groupBy("file_name", "block").agg(
        F.expr(f"{cumulative_count_sql} - max(serial) AS shift")
    )
    joined_df = skew_aware_join(lines_df, offsets_df, ["file_name", "block"])
    return joined_df.withColumn("line_no", F.expr("serial + shift")).select(
        CSV_LINES.names
    )


def parse_lines(lines_df: DataFrame, table: str) -> DataFrame:
    """Parse the numbered lines of ``table`` into typed rows. Supports batch and streaming input."""
    return _parse_records(
        _filter_data_lines(lines_df).filter(F.col("source_table") == table), table
    )


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return numbered lines with the wrong field count or an invalid value that would load as null.

    All tables are validated in a single scan.
    """
    when_clauses = " ".join(
        f"WHEN '{table}' THEN {_column_specs_sql(table)}" for table in SOURCE_TABLES
    )
    invalid_column_names = F.zip_with(
        "fields",
        "layout",
        lambda text, spec: F.when(is_lost_value(text, spec["type"]), spec["name"]),
    )
    validation_cols = {
        "field_count": F.array_size("fields"),
        "width": F.array_size("layout"),
        "first_lost": F.get(F.array_compact(invalid_column_names), 0),
    }
    return (
        _filter_data_lines(lines_df)
        .withColumn("fields", _evaluate_once(all_fields("line_text")))
        .selectExpr("*", f"CASE source_table {when_clauses} END AS layout")
        .withColumns(validation_cols)
        .filter("field_count <> width OR first_lost IS NOT NULL")
        .selectExpr(
            *CSV_LINES.names,
            "field_count",
            """CASE WHEN field_count < width THEN 'too_few_fields'
                    WHEN field_count > width THEN 'too_many_fields'
                    ELSE 'bad_value' END AS fault""",
            "IF(field_count = width, first_lost, NULL) AS column_name",
        )
    )


def _column_specs_sql(table: str) -> str:
    """Return a SQL array expression with the name and type of each of the table's columns."""
    column_specs = ", ".join(
        f"struct('{column.name}' AS name, '{column.dataType.simpleString()}' AS type)"
        for column in SOURCE_TABLES[table]
    )
    return f"array({column_specs})"


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter("line_no <> 1 AND line_text <> ''")


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so later filters do not recompute it per use."""
    return F.explode_outer(F.array(expr))


def _read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its file path, block offset and an ID that increases within the block."""
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
        "value AS line_text",
    )


def _parse_records(records_df: DataFrame, table: str) -> DataFrame:
    schema = SOURCE_TABLES[table]
    fields_df = records_df.select(
        _evaluate_once(leading_fields("line_text", len(schema))).alias("fields")
    )
    return fields_df.select(
        [
            typed_value(F.get("fields", index), column.dataType).alias(column.name)
            for index, column in enumerate(schema)
        ]
    )
