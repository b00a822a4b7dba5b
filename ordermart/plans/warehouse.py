"""Warehouse storage layout and the pipeline stages that populate it.

::

    <root>/raw/<table>           unmodified copies of the operational tables
    <root>/clean/<table>         validated and deduplicated tables, plus distinct_payments and,
                                 once a change feed has been applied, current_orders
    <root>/quarantine/<table>    rows rejected during cleaning, with the rejection reason
    <root>/star/<table>          three dimensions and the fact table, partitioned by year and month
    <root>/state/                price history, monthly sales, the order update log, and state
                                 files for restart recovery
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermart import schemas
from ordermart.functions.dates import purchase_month
from ordermart.operators import (
    calendar,
    cleaning,
    facts,
    integrity,
    prices,
    quality,
    rfm,
)
from ordermart.operators.day_ranges import compute_range_bounds
from ordermart.operators.frames import repartition_by_key, union_with_label
from ordermart.plans.clean_tables import CleanTables
from ordermart.plans.order_changes import OrderChanges
from ordermart.session import map_concurrently, run_concurrently
from ordermart.sources import files
from ordermart.sources.buckets import BucketedTable, even_buckets
from ordermart.sources.catalog import CatalogDatabase
from ordermart.sources.operational import Source, create_parquet_source, read_input
from ordermart.sources.scratch import create_scratch_folder
from ordermart.sources.tables import ParquetTable, IncompleteTableError

# The monetary column summed for each table's control total, where it has one.
CONTROL_TOTAL_COLUMNS = {
    "order_items": "price",
    "order_payments": "payment_value",
    "distinct_payments": "payment_value",
    "dim_product": "product_price",
    "dim_customer": "monetary",
    "fact_sales": "price",
}

# Maps each clean table to its raw source table and cleaning rule.
_CLEAN_ZONE = {
    **{name: (name, rule) for name, rule in cleaning.CLEAN_ZONE_RULES.items()},
    "distinct_payments": ("order_payments", cleaning.DISTINCT_PAYMENTS),
}

# Per-table row count at which avoiding shuffles justifies the extra scans and files.
LARGE_TABLE_ROWS = 250_000

# The bucketing key for each large clean table.
_BUCKET_KEYS = {
    "customers": "customer_id",
    "orders": "order_id",
    "order_items": "order_id",
    "distinct_payments": "order_id",
}

# Each task sorts its range partition of the fact table twice, so it gets half a bucket's rows.
_RANGES_PER_BUCKET = 2

# Each dimension with surrogate keys has a state file recording whether the fact table uses them.
_KEYED_DIMENSIONS = ("dim_product", "dim_customer")
_IN_FACT = "in the fact"
_NOT_IN_FACT = "not yet in the fact"
_CHANGING = "being updated"


class IncompleteStarSchemaError(IncompleteTableError):
    """The star schema is missing or partially written, or its fact table has stale foreign keys."""


class Warehouse:
    """The warehouse tables under one root directory, which defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or create_scratch_folder(spark, "warehouse")
        source_schemas = schemas.SOURCE_TABLES
        self.raw = {
            name: self._table(f"raw/{name}", source_schemas[name])
            for name in source_schemas
        }
        self.clean = {
            name: BucketedTable(
                spark,
                f"{self.root}/clean/{name}",
                source_schemas[raw_name],
                key=_BUCKET_KEYS.get(name),
            )
            for name, (raw_name, _) in _CLEAN_ZONE.items()
        }
        self.quarantine = {
            name: self._table(
                f"quarantine/{name}", schemas.schema(schema, reason=schemas.STRING)
            )
            for name, schema in source_schemas.items()
        }
        self.dim_product = self._table("star/dim_product", schemas.DIM_PRODUCT)
        self.dim_customer = self._table("star/dim_customer", schemas.DIM_CUSTOMER)
        self.dim_date = self._table("star/dim_date", schemas.DIM_DATE)
        self.fact_sales = self._table(
            "star/fact_sales", schemas.FACT_SALES, schemas.FACT_PARTITION_COLUMNS
        )
        self.star = {
            "dim_product": self.dim_product,
            "dim_customer": self.dim_customer,
            "dim_date": self.dim_date,
            "fact_sales": self.fact_sales,
        }
        self.price_history = BucketedTable(
            spark,
            f"{self.root}/state/price_history",
            schemas.PRICE_HISTORY,
            key="product_id",
            sort_by=("product_id", "price_date"),
        )
        self.order_changes = OrderChanges(self.root, self.clean["orders"])
        self._monthly_sales = self._table(
            "state/monthly_sales", schemas.MONTHLY_SALES, schemas.FACT_PARTITION_COLUMNS
        )
        self.refresh_journal = f"{self.root}/state/finished_stages.txt"
        self._sales_note = f"{self.root}/state/monthly_sales.txt"

    def raw_source(self) -> Source:
        """Return a source that reads from the raw zone."""
        return lambda name: self.raw[name].read()

    def clean_tables(self) -> CleanTables:
        """Return the stored clean tables, with change feed updates applied to the orders."""
        return CleanTables.from_stored(
            {
                **self._current_clean_zone(),
                "order_payments": self.clean["distinct_payments"],
            },
            bucketed=bool(self.order_buckets()),
        )

    def order_buckets(self) -> int:
        """Return the number of evenly filled order buckets, or 0 if the clean zone is unbucketed."""
        return min(self.clean[name].buckets() for name in _BUCKET_KEYS)

    def monthly_sales(self) -> DataFrame:
        """Return the clean items partitioned by purchase month, so loads can prune partitions.

        Items have no date column, so they are joined to their orders. The result is materialized
        on first access after each change to the clean zone.
        """
        if not files.read_text(self.spark, self._sales_note):
            sales = self.clean_tables().sales.withColumns(
                purchase_month("purchase_date")
            )
            self._monthly_sales.overwrite(
                sales.hint("rebalance", *schemas.FACT_PARTITION_COLUMNS)
            )
            files.write_text(self.spark, self._sales_note, "current")
        return self._monthly_sales.read()

    def write_raw_zone(self, source: Source) -> None:
        """Copy the five operational tables to the raw zone unchanged."""
        map_concurrently(
            self.spark, lambda name: self.raw[name].overwrite(source(name)), self.raw
        )

    def write_clean_zone(
        self, source: Source, table_names: Iterable[str] | None = None
    ) -> None:
        """Write the given clean tables (all by default), preserving earlier order updates.

        Large file-backed tables are bucketed unless they are skewed toward one order or account.
        """
        rules = {
            name: _CLEAN_ZONE[name]
            for name in (self.clean if table_names is None else table_names)
        }
        raw_dfs = {raw_name: source(raw_name) for raw_name, _ in rules.values()}
        is_file_backed = all(df.inputFiles() for df in raw_dfs.values())
        row_counts = (
            map_concurrently(self.spark, DataFrame.count, raw_dfs.values())
            if is_file_backed
            else []
        )
        is_large = any(row_count >= LARGE_TABLE_ROWS for row_count in row_counts)
        buckets = 0
        if is_large and rules.keys() & _BUCKET_KEYS.keys():
            buckets = even_buckets(
                raw_dfs.values(), set(_BUCKET_KEYS.values()), max(row_counts)
            )

        def write_table(name: str) -> None:
            raw_name, rule = rules[name]
            clean_df = rule.clean(raw_dfs[raw_name], stored=is_large)
            if name == "orders":
                self.order_changes.write_extract(clean_df, buckets)
            else:
                self.clean[name].overwrite(clean_df, buckets)

        files.write_text(self.spark, self._sales_note)
        map_concurrently(self.spark, write_table, rules)

    def apply_order_updates(self, updates: DataFrame) -> None:
        """Apply a change feed batch. An older update never overwrites a newer one."""
        files.write_text(self.spark, self._sales_note)
        self.order_changes.apply(updates)

    def write_quarantine(self, source: Source) -> None:
        """Quarantine the rows rejected during cleaning. Requires a Parquet source."""
        row_id_expr = "struct(_metadata.row_index, _metadata.file_path) AS _row_id"

        def write_table(name: str) -> None:
            raw_df = source(name).selectExpr("*", row_id_expr)
            self.quarantine[name].overwrite(
                cleaning.ANALYSIS_RULES[name].rejected(raw_df, "_row_id")
            )

        map_concurrently(self.spark, write_table, self.quarantine)

    def write_dim_product(
        self, sales: DataFrame, products: DataFrame, buckets: int = 0
    ) -> None:
        """Write the product dimension and the price history used by later merges.

        If ``buckets`` is set, the history is bucketed by product so versioning avoids a shuffle.
        """
        self._note_keys(_NOT_IN_FACT, "dim_product")
        files.write_text(self.spark, self.last_key_note("product_key"))
        history = prices.price_history(repartition_by_key(sales, "product_id", buckets))
        self.price_history.overwrite(history, buckets)
        self.dim_product.overwrite(
            prices.dim_product(self.price_history.read(), products)
        )

    def write_dim_customer(self, tables: CleanTables) -> None:
        """Write the customer dimension."""
        self._note_keys(_NOT_IN_FACT, "dim_customer")
        files.write_text(self.spark, self.last_key_note("cust_key"))
        self.dim_customer.overwrite(
            rfm.dim_customer(tables.rfm_metrics, tables.customers)
        )

    def write_dimensions(
        self, tables: CleanTables, period: calendar.Period = calendar.REPORTING_PERIOD
    ) -> None:
        """Write the three dimensions concurrently."""
        run_concurrently(
            self.spark,
            lambda: self.write_dim_product(
                tables.sales, tables.products, _choose_product_bucket_count(tables)
            ),
            lambda: self.write_dim_customer(tables),
            lambda: self.dim_date.overwrite(calendar.dim_date(self.spark, period)),
        )

    def order_headers(self, tables: CleanTables) -> DataFrame:
        """Build the order-level fact columns, using keys from the stored customer dimension."""
        dim_customer = self.dim_customer.read_complete()
        return facts.order_headers(
            tables.purchases,
            tables.accounts,
            tables.payments,
            dim_customer,
            tables.bucketed,
        )

    def write_fact(self, tables: CleanTables, sales: DataFrame | None = None) -> None:
        """Overwrite the fact table from sales already reflected in the stored dimensions.

        By default, the dates that need a product key come from the stored price history, avoiding
        a second shuffle of the items. Pass ``sales`` if the history may not cover every date.
        """
        buckets = 0
        if sales is None:
            buckets = self.price_history.buckets()
            sales = self.price_history.read().withColumnRenamed(
                "price_date", "purchase_date"
            )
        product_keys = prices.lookup_effective_product_keys(
            sales, self.dim_product.read_complete(), buckets
        )
        order_lines = facts.build_order_lines(
            tables.items, self.order_headers(tables), tables.bucketed
        )
        num_ranges = _RANGES_PER_BUCKET * self.order_buckets()
        bounds = (
            compute_range_bounds(tables.sales, num_ranges) if tables.bucketed else []
        )
        fact_df = facts.fact_rows(order_lines, product_keys, bounds)
        self.fact_sales.overwrite(
            facts.assign_sales_keys_by_month(fact_df, in_ranges=bool(bounds))
        )
        self.finish_change()

    def build_dimensions(
        self, source: Source, order_updates: DataFrame | None = None
    ) -> CleanTables:
        """Write the required clean tables, then the dimensions, and return the clean tables."""
        self.write_clean_zone(source, self.clean.keys() - {"order_payments"})
        if order_updates is not None:
            self.apply_order_updates(order_updates)
        tables = self.clean_tables()
        self.write_dimensions(tables)
        return tables

    def last_key_note(self, key_col: str) -> str:
        """Return the high-water mark file path for ``key_col``. A dimension rebuild resets it."""
        return f"{self.root}/state/last_{key_col}.txt"

    def begin_change(self) -> None:
        """Mark the star schema as being updated, so reports reject it until ``finish_change``.

        Surrogate keys stay valid. The last refresh's journal is now stale, so it is cleared and
        that refresh cannot be resumed.
        """
        files.write_text(self.spark, self.refresh_journal)
        self._note_keys(_CHANGING, *_KEYED_DIMENSIONS)

    def finish_change(self) -> None:
        """Mark the fact table as in sync with the product and customer dimensions."""
        self._note_keys(_IN_FACT, *_KEYED_DIMENSIONS)

    def has_star(self) -> bool:
        """Return whether the star schema directory exists, even if its tables are incomplete."""
        return files.exists(self.spark, f"{self.root}/star")

    def keys_agree(self) -> bool:
        """Return whether the fact table is complete and no dimension was rekeyed after its build."""
        return self.fact_sales.is_complete() and self._key_notes() <= {
            _IN_FACT,
            _CHANGING,
        }

    def is_in_step(self) -> bool:
        """Return whether the keys are consistent and no update is running or was interrupted."""
        return self.fact_sales.is_complete() and self._key_notes() == {_IN_FACT}

    def require_star(self) -> None:
        """Raise if the star schema is incomplete or out of sync, to prevent incorrect reports."""
        incomplete = [
            name for name, table in self.star.items() if not table.is_complete()
        ]
        if incomplete or not self.is_in_step():
            reason = f"{', '.join(incomplete or ['fact_sales'])} missing, unfinished or out of step"
            raise IncompleteStarSchemaError(
                f"There is no finished star in {self.root}: {reason}."
            )

    def register(self, database: str | None = None) -> CatalogDatabase:
        """Register the star schema in a catalog database, by default named after the root."""
        self.require_star()
        catalog = CatalogDatabase.create(self.spark, database, f"{self.root}/catalog")
        catalog.register(self.star)
        return catalog

    def check(self) -> DataFrame:
        """Return the checked and failed row counts for each star schema integrity check."""
        self.require_star()
        star_dfs = {name: table.read() for name, table in self.star.items()}
        return integrity.star_integrity(
            **star_dfs, product_buckets=self.price_history.buckets()
        )

    def control_totals(self) -> DataFrame:
        """Return the row count and monetary total of each stored raw, clean and star table."""

        def compute_zone_totals(zone: dict[str, ParquetTable]) -> DataFrame:
            totals_by_table = {
                name: quality.compute_control_total(
                    table.read(), CONTROL_TOTAL_COLUMNS.get(name)
                )
                for name, table in zone.items()
            }
            return union_with_label("table_name", totals_by_table)

        zones = {
            "raw": self.raw,
            "clean": self._current_clean_zone(),
            "star": self.star,
        }
        return union_with_label(
            "zone", {name: compute_zone_totals(zone) for name, zone in zones.items()}
        )

    def _current_clean_zone(self) -> dict[str, ParquetTable]:
        return {**self.clean, "orders": self.order_changes.orders()}

    def _key_notes(self) -> set[str]:
        return {
            files.read_text(self.spark, self._key_note(name))
            for name in _KEYED_DIMENSIONS
        }

    def _key_note(self, dimension: str) -> str:
        return f"{self.root}/state/{dimension}_keys.txt"

    def _note_keys(self, state: str, *dimensions: str) -> None:
        for dimension in dimensions:
            files.write_text(self.spark, self._key_note(dimension), state)

    def _table(
        self, relative_path: str, schema: StructType, partition_by: tuple[str, ...] = ()
    ) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.root}/{relative_path}", schema, partition_by
        )


def _choose_product_bucket_count(tables: CleanTables) -> int:
    """Return the price history bucket count, or 0 if inputs are unbucketed or skewed by product."""
    if not tables.bucketed:
        return 0
    return even_buckets([tables.items], ["product_id"], tables.items.count())


def build_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None, with_feed: bool = False
) -> Warehouse:
    """Build the star schema from the ``raw_*`` tables in ``data_dir`` and return the warehouse.

    If ``with_feed`` is set, the order updates in ``data_dir`` are applied first.
    """
    warehouse = Warehouse(spark, root)
    order_updates = (
        read_input(spark, data_dir, "raw_order_updates") if with_feed else None
    )
    warehouse.write_fact(
        warehouse.build_dimensions(
            create_parquet_source(spark, data_dir), order_updates
        )
    )
    return warehouse


def get_or_build_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None, with_feed: bool = False
) -> Warehouse:
    """Return the warehouse at ``root``. Build its star schema if absent; raise if incomplete."""
    warehouse = Warehouse(spark, root)
    if not warehouse.has_star():
        return build_warehouse(spark, data_dir, warehouse.root, with_feed)
    warehouse.require_star()
    return warehouse
