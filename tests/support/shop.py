"""Helpers for building test rows, DataFrames and Parquet input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart.plans.clean_tables import CleanTables
from ordermart.schemas import SOURCE_TABLES
from ordermart.sources.operational import INPUT_TABLES, Source

day = date.fromisoformat
OPEN_END_DATE = date.max


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def to_money(amount: float | None) -> Decimal | None:
    return None if amount is None else Decimal(f"{amount:.2f}")


def make_customer(customer_id, customer_unique_id, city="town", state="VK") -> tuple:
    return (customer_id, customer_unique_id, 1000, city, state)


def product(product_id, category="toys", weight=100) -> tuple:
    return (product_id, category, 10, 20, 1, weight, 30, 20, 10)


def make_order(
    order_id,
    customer_id="c1",
    bought="2017-01-01",
    status="delivered",
    approved=None,
    delivered=None,
    promised=None,
) -> tuple:
    timestamps = (at(bought), at(approved), None, at(delivered), at(promised))
    return (order_id, customer_id, status, *timestamps)


def make_item(order_id, position=1, product_id="p1", price=10, freight=1) -> tuple:
    return (
        order_id,
        position,
        product_id,
        "s1",
        None,
        to_money(price),
        to_money(freight),
    )


def make_payment(order_id, value, position=1, payment_type="credit_card") -> tuple:
    return (order_id, position, payment_type, 1, to_money(value))


def update(update_id, changed_at, updated_order: tuple) -> tuple:
    return (update_id, at(changed_at), at(changed_at), *updated_order)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Sequence[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_source(spark: SparkSession, **tables: Sequence[tuple]) -> Source:
    """Return a source for the given operational tables. Omitted tables are empty."""
    return lambda name: make_df(spark, SOURCE_TABLES[name], tables.get(name, []))


def clean_tables(spark: SparkSession, **tables: Sequence[tuple]) -> CleanTables:
    return CleanTables.from_source(make_source(spark, **tables))


def write_input_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are empty."""
    for name in INPUT_TABLES:
        add_input_file(folder, name, tables.get(name, []))
    return str(folder)


def add_input_file(folder: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Atomically add a Parquet file to an input table, so streams never read a partial file."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        _to_arrow_table(INPUT_TABLES[table_name], rows), table_dir / ".arriving"
    )
    (table_dir / ".arriving").rename(part_file)


def _to_arrow_table(schema: StructType, rows: Sequence[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
