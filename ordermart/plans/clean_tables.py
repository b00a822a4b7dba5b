"""Clean input tables for all downstream steps, read from storage or derived on the fly."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import prices, rfm
from ordermart.operators.cleaning import ANALYSIS_RULES
from ordermart.schemas import SOURCE_TABLES
from ordermart.sources.operational import Source, create_parquet_source
from ordermart.sources.tables import ParquetTable


class CleanTables:
    """Lazy access to the five clean tables, with exact duplicate payments removed.

    Deduplication compares columns in schema order, so Spark cannot prune trailing columns even
    though they do not affect leading ones. The narrow views here prune them explicitly to keep them
    out of scans and shuffles. ``bucketed`` tables are evenly bucketed by order or account, and join
    without a shuffle.
    """

    def __init__(
        self, load: Callable[[str, list[str]], DataFrame], bucketed: bool = False
    ) -> None:
        self._load = load
        self.bucketed = bucketed

    @classmethod
    def from_source(cls, source: Source) -> CleanTables:
        """Clean the raw tables of ``source`` as part of each query."""
        return cls(
            lambda name, columns: ANALYSIS_RULES[name].clean(
                source(name).select(columns)
            )
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> CleanTables:
        """Clean the ``raw_*`` Parquet tables in ``data_dir`` as part of each query."""
        return cls.from_source(create_parquet_source(spark, data_dir))

    @classmethod
    def from_stored(
        cls, tables: Mapping[str, ParquetTable], bucketed: bool = False
    ) -> CleanTables:
        """Read tables that are already clean. Accessing an incomplete table raises an error."""
        return cls(
            lambda name, columns: tables[name].read_complete().select(columns), bucketed
        )

    def purchased_before(self, cutoff: date) -> CleanTables:
        """Return these tables with orders filtered to those placed before ``cutoff``."""
        return self._with_orders(f"order_purchase_timestamp < TIMESTAMP_NTZ '{cutoff}'")

    def purchased_from(self, cutoff: date) -> CleanTables:
        """Return these tables with orders filtered to those placed on or after ``cutoff``."""
        return self._with_orders(
            f"order_purchase_timestamp >= TIMESTAMP_NTZ '{cutoff}'"
        )

    def table(self, name: str, through: str | None = None) -> DataFrame:
        """Return a clean table, or its leading columns up to and including ``through``."""
        columns = SOURCE_TABLES[name].names
        return self._load(
            name, columns[: columns.index(through) + 1] if through else columns
        )

    @cached_property
    def customers(self) -> DataFrame:
        """Accounts with their ``customer_unique_id`` and address."""
        return self.table("customers")

    @cached_property
    def accounts(self) -> DataFrame:
        """Accounts with their ``customer_unique_id`` only."""
        return self.table("customers", through="customer_unique_id")

    @cached_property
    def products(self) -> DataFrame:
        """The product catalog."""
        return self.table("products")

    @cached_property
    def orders(self) -> DataFrame:
        """Orders with all timestamp columns."""
        return self.table("orders")

    @cached_property
    def purchases(self) -> DataFrame:
        """Orders with account, status and purchase timestamp only."""
        return self.table("orders", through="order_purchase_timestamp")

    @cached_property
    def items(self) -> DataFrame:
        """Order line items, one row per unit sold."""
        return self.table("order_items")

    @cached_property
    def payments(self) -> DataFrame:
        """Distinct payments."""
        return self.table("order_payments")

    @cached_property
    def sales(self) -> DataFrame:
        """Items with the ``purchase_date`` of their order."""
        return prices.join_purchase_dates(self.items, self.purchases, self.bucketed)

    @cached_property
    def rfm_metrics(self) -> DataFrame:
        """Recency, frequency and monetary value per customer, materialized on first access."""
        return rfm.rfm_metrics(
            self.purchases, self.accounts, self.payments, self.bucketed
        )

    @cached_property
    def paying_people(self) -> DataFrame:
        """The customer IDs that belong in the customer dimension."""
        return rfm.paying_people(self.purchases, self.accounts, self.payments)

    def _with_orders(self, condition: str) -> CleanTables:
        def load(name: str, columns: list[str]) -> DataFrame:
            df = self._load(name, columns)
            return df.filter(condition) if name == "orders" else df

        return CleanTables(load, self.bucketed)
