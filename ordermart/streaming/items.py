"""Pipelines for the order item stream, where a later record may correct an existing order line."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions.dates import purchase_month
from ordermart.functions.literals import sql_literal
from ordermart.operators import cleaning, facts, prices
from ordermart.operators.frames import create_empty_df, skew_aware_join, union_all
from ordermart.plans.warehouse import IncompleteStarSchemaError, Warehouse
from ordermart.sources import files
from ordermart.sources.batch_table import BatchTable
from ordermart.sources.scratch import materialize
from ordermart.sources.tables import ParquetTable
from ordermart.streaming.flow import MicroBatchPipeline

Month = tuple[int, int]

_ITEM_KEY = schemas.SOURCE_KEYS["order_items"]
_NON_KEY_COLUMNS = [name for name in schemas.ORDER_ITEMS.names if name not in _ITEM_KEY]

# A deduplicated item, the batch in which its key first appeared, and the values it replaced.
_DEDUPLICATED_ITEMS_SCHEMA = schemas.schema(
    schemas.ORDER_ITEMS,
    purchase_date=schemas.DATE,
    first_batch=schemas.INT,
    replaced_product_id=schemas.STRING,
    replaced_price=schemas.MONEY,
)

# Both tables are changelogs: a positive ``tally`` inserts a row and a negative one retracts it.
_PRICE_COUNTS_SCHEMA = schemas.schema(schemas.PRICE_HISTORY, tally=schemas.LONG)
_VERSION_COUNTS_SCHEMA = schemas.schema(
    product_id=schemas.STRING,
    product_price=schemas.DOUBLE,
    dw_start_date=schemas.DATE,
    dw_end_date=schemas.DATE,
    tally=schemas.LONG,
)

# Compact a monthly fact partition once this many batches have appended to it.
_APPENDS_PER_MONTH = 32


class OrderItemsPipeline(MicroBatchPipeline):
    """Applies the clean zone's rules to items across batches, using a static orders table.

    Items are the largest table, too large for a state store. Deduplicated items are stored in a
    Parquet table instead, which each batch scans only within its own range of purchase dates.
    """

    def __init__(
        self, spark: SparkSession, orders: DataFrame, root: str | None
    ) -> None:
        super().__init__(spark, root)
        self.items = BatchTable(
            spark,
            f"{self.root}/items",
            _DEDUPLICATED_ITEMS_SCHEMA,
            _deduplicate_items,
            cluster_by=("purchase_date",),
        )
        self._orders = orders

    def changes(self, items: DataFrame) -> DataFrame:
        return cleaning.ORDER_ITEMS.valid(items)

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return the items that have a new key or sort before the existing record."""
        staged_df = self.staged(
            prices.join_purchase_dates(batch_df, self._orders), "arrived"
        )
        min_date, max_date = staged_df.agg(
            F.min("purchase_date"), F.max("purchase_date")
        ).first()
        incoming_df = cleaning.dedupe_stored(staged_df, _ITEM_KEY, self.staged)
        key_expr = f"struct({', '.join(_ITEM_KEY)}) AS position"
        value_expr = f"struct({', '.join(_NON_KEY_COLUMNS)})"
        incoming_df = incoming_df.selectExpr("*", key_expr)
        existing_df = (
            self.items.entries(before=batch_id)
            .filter(
                f"purchase_date BETWEEN {sql_literal(min_date)} AND {sql_literal(max_date)}"
            )
            .selectExpr(key_expr, f"{value_expr} AS kept", "first_batch")
            .join(incoming_df.select("position"), "position", "semi")
        )
        upserts = (
            incoming_df.join(
                cleaning.dedupe_by_key(existing_df, ["position"]), "position", "left"
            )
            .filter(f"kept IS NULL OR {value_expr} < kept")
            .fillna(batch_id, ["first_batch"])
            .selectExpr(
                "*",
                "kept.product_id AS replaced_product_id",
                "kept.price AS replaced_price",
            )
        )
        return self.items.commit(batch_id, upserts)


class PriceVersionsPipeline(OrderItemsPipeline):
    """Maintains the SCD Type 2 price history.

    Each batch recomputes only the affected products, starting from the version in effect before
    its earliest date. Both tables are clustered by date and product, so scans skip older rows.
    """

    def __init__(
        self, spark: SparkSession, orders: DataFrame, root: str | None = None
    ) -> None:
        purchases = materialize(
            orders.select("order_id", "order_purchase_timestamp"), "purchases"
        )
        super().__init__(spark, purchases, root)
        price_keys = ("price_date", "product_id")
        version_keys = ("dw_end_date", "product_id")
        self.prices = BatchTable(
            spark,
            f"{self.root}/prices",
            _PRICE_COUNTS_SCHEMA,
            _sum_net_counts,
            cluster_by=price_keys,
        )
        self.versions = BatchTable(
            spark,
            f"{self.root}/versions",
            _VERSION_COUNTS_SCHEMA,
            _sum_net_counts,
            cluster_by=version_keys,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        price_changelog = self.admit(batch_df, batch_id).selectExpr(
            "purchase_date AS price_date",
            """stack(2, product_id, price, 1, replaced_product_id, replaced_price, -1)
               AS (product_id, price, tally)""",
        )
        price_deltas = self.prices.commit(
            batch_id, _sum_net_counts(price_changelog.dropna())
        )
        min_date = sql_literal(
            price_deltas.agg(F.min("price_date")).first()[0] or date.max
        )
        affected_products = price_deltas.select("product_id").distinct()

        def sum_affected(entries: DataFrame, condition: str) -> DataFrame:
            return _sum_net_counts(
                skew_aware_join(
                    entries.filter(condition), affected_products, "product_id", "semi"
                )
            )

        recent_prices = sum_affected(
            self.prices.entries(before=batch_id + 1), f"price_date >= {min_date}"
        )
        old_versions = sum_affected(
            self.versions.entries(before=batch_id), f"dw_end_date >= {min_date} - 1"
        )
        opening_prices = old_versions.filter(f"dw_start_date < {min_date}").select(
            "product_id",
            F.col("dw_start_date").alias("price_date"),
            F.col("product_price").cast(schemas.MONEY).alias("price"),
        )
        history = union_all([opening_prices, recent_prices.drop("tally")])
        new_versions = prices.build_price_versions(history).withColumn(
            "tally", F.lit(1)
        )
        version_deltas = _sum_net_counts(
            union_all([new_versions, old_versions.withColumn("tally", -F.col("tally"))])
        )
        self.versions.commit(batch_id, version_deltas)

    def read(self) -> DataFrame:
        return self.versions.read().drop("tally")


class FactLoadPipeline(OrderItemsPipeline):
    """Loads items into a warehouse's sales fact table, using its fully loaded dimensions.

    The first batch overwrites the table. Later batches append to its monthly partitions, but
    rewrite a partition from the deduplicated items when they correct one of its rows, when it needs
    compaction, or when they are replayed after publishing began. Reports reject the star schema
    while a batch is being published.
    """

    def __init__(self, warehouse: Warehouse, root: str | None = None) -> None:
        tables = warehouse.clean_tables()
        super().__init__(warehouse.spark, tables.purchases, root)
        self._warehouse = warehouse
        self._fact = warehouse.fact_sales
        self._last_begun = f"{self.root}/last_begun_batch.txt"
        headers = warehouse.order_headers(tables).withColumns(
            purchase_month("purchase_date")
        )
        path = f"{self._work_folder}/headers"
        headers_table = ParquetTable(
            self.spark, path, headers.schema, schemas.FACT_PARTITION_COLUMNS
        )
        headers_table.overwrite(
            headers.hint("rebalance", *schemas.FACT_PARTITION_COLUMNS)
        )
        self._headers = headers_table.read()
        self._dim_product = warehouse.dim_product.read_complete()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and not self._warehouse.keys_agree():
            raise IncompleteStarSchemaError(
                f"The dimensions of {self._fact.path} were numbered anew."
            )
        upserts = self.admit(batch_df, batch_id).withColumns(
            purchase_month("purchase_date")
        )
        months = self._fact.partitions_of(upserts)
        is_first_attempt = files.read_text(self.spark, self._last_begun) == str(
            batch_id - 1
        )
        self._warehouse.begin_change()
        files.write_text(self.spark, self._last_begun, str(batch_id))
        if batch_id == 0:
            self._fact.overwrite(self.fact_rows(upserts, months, 0))
        else:
            rewrite_months = (
                self._to_rewrite(upserts, months, batch_id)
                if is_first_attempt
                else months
            )
            if months - rewrite_months:
                self._fact.append(
                    self.fact_rows(upserts, months - rewrite_months, 2 * batch_id)
                )
            if rewrite_months:
                current_items = self._kept_in(rewrite_months, batch_id)
                self._fact.overwrite_partitions(
                    self.fact_rows(current_items, rewrite_months, 2 * batch_id + 1)
                )
        self._warehouse.finish_change()

    def fact_rows(
        self, items: DataFrame, months: set[Month], load_number: int
    ) -> DataFrame:
        """Build fact rows for the items in ``months``, joining only their headers and products."""
        items = items.filter(self._fact.within(months))
        product_ids = self.staged(items.select("product_id").distinct(), "sold")
        versions = skew_aware_join(self._dim_product, product_ids, "product_id", "semi")
        headers = self._headers.filter(self._fact.within(months))
        lines = facts.build_order_lines(
            items, headers.drop("purchase_date", *schemas.FACT_PARTITION_COLUMNS)
        )
        fact_df = facts.fact_rows(
            lines, prices.lookup_effective_product_keys(items, versions)
        )
        return facts.assign_sales_keys_by_load(fact_df, load_number)

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self._fact.path):
            return create_empty_df(self.spark, schemas.FACT_SALES)
        return self._fact.read()

    def _to_rewrite(
        self, upserts: DataFrame, months: set[Month], batch_id: int
    ) -> set[Month]:
        corrected_months = self._fact.partitions_of(
            upserts.filter(f"first_batch < {batch_id}")
        )
        return corrected_months | {
            month
            for month, path in self._fact.partitions().items()
            if month in months
            and files.count_writes(self.spark, path) >= _APPENDS_PER_MONTH
        }

    def _kept_in(self, months: set[Month], batch_id: int) -> DataFrame:
        min_month, max_month = (
            sql_literal(date(*month, 1)) for month in (min(months), max(months))
        )
        entries = self.items.entries(before=batch_id + 1)
        entries = entries.filter(
            f"purchase_date BETWEEN {min_month} AND last_day({max_month})"
        )
        entries_with_month = entries.withColumns(purchase_month("purchase_date"))
        return self.staged(
            _deduplicate_items(entries_with_month.filter(self._fact.within(months))),
            "kept",
        )


def _deduplicate_items(items: DataFrame) -> DataFrame:
    return cleaning.dedupe_by_key(items, _ITEM_KEY)


def _sum_net_counts(tallied: DataFrame) -> DataFrame:
    grouped = tallied.groupBy([name for name in tallied.columns if name != "tally"])
    return grouped.agg(F.sum("tally").alias("tally")).filter("tally <> 0")
