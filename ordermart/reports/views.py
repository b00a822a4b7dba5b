"""Views of the star schema at the grains that reports need.

``WarehouseSalesViews`` reads from a built warehouse. ``DerivedSalesViews`` derives the same rows
from the clean tables, without surrogate keys, so an ad hoc report computes only the steps it needs.
Every report works with either implementation.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import date_key
from ordermart.functions.money import to_cents
from ordermart.operators import facts, prices, rfm
from ordermart.operators.calendar import REPORTING_PERIOD, Period, dim_date
from ordermart.operators.frames import repartition_by_key, skew_aware_join
from ordermart.operators.rfm import CUSTOMER_ID_COLUMN
from ordermart.plans.clean_tables import CleanTables
from ordermart.plans.warehouse import Warehouse


class Sales(ABC):
    """Base class for reporting views of the star schema.

    The data types of the ``buyer`` and ``product`` identifiers depend on the implementation. With
    ``profiled`` set, a view also includes the customer's ``segment`` and ``customer_state``.
    """

    def __init__(self, tables: CleanTables) -> None:
        self._tables = tables

    def payments(self) -> DataFrame:
        """Return deduplicated payments, including those whose order is not in the fact table."""
        return self._tables.payments

    @abstractmethod
    def calendar(self) -> DataFrame:
        """Return the date dimension."""

    @abstractmethod
    def customers(self, profiled: bool = False) -> DataFrame:
        """Return one row per customer, with ``buyer`` and ``customer_state``."""

    @abstractmethod
    def versions(self) -> DataFrame:
        """Return one row per price version, with its category, price and effective dates."""

    @abstractmethod
    def orders(self, profiled: bool = False) -> DataFrame:
        """Return one row per order in the fact table.

        Columns include ``order_id``, ``buyer``, ``order_status``, ``date_key``, ``order_year``,
        ``order_month`` and ``revenue`` (the sum of all payments). ``payment_cents``,
        ``freight_cents`` and ``freight_lines`` (the count of non-null freight values) are
        aggregated over the order's fact rows.
        """

    @abstractmethod
    def purchase_times(self) -> DataFrame:
        """Return ``date_key`` and ``order_purchase_timestamp`` for each order in the fact table."""

    @abstractmethod
    def lines(self, profiled: bool = False) -> DataFrame:
        """Return line items with ``product`` and ``price``; each represents ``copies`` fact rows."""

    @abstractmethod
    def categories(self) -> DataFrame:
        """Return the ``product_category_name`` of each ``product`` that has one."""

    @abstractmethod
    def baskets(self) -> DataFrame:
        """Return the distinct pairs of ``order_id`` and ``product_id`` in the fact table."""

    @abstractmethod
    def sold_versions(self, flags: Mapping[str, Column]) -> DataFrame:
        """Return one row per price version, with ``product_price`` and a boolean column per flag.

        Flags are conditions on an order's year, month and customer profile. A flag is true if any
        of the version's fact rows satisfies it. Versions with no true flag may be omitted.
        """

    def in_calendar(self, df: DataFrame) -> DataFrame:
        """Join ``df`` to the date dimension, dropping rows outside its date range."""
        return df.join(self.calendar(), "date_key")


class WarehouseSalesViews(Sales):
    """Views over a built star schema. Payments and purchase times come from the clean zone."""

    def __init__(self, warehouse: Warehouse) -> None:
        warehouse.require_star()
        super().__init__(warehouse.clean_tables())
        self._warehouse = warehouse

    @cached_property
    def _fact(self) -> DataFrame:
        renames = {"cust_key": "buyer", "order_purchase_date_key": "date_key"}
        return self._warehouse.fact_sales.read().withColumnsRenamed(renames)

    def profiled_fact(self) -> DataFrame:
        """Return fact rows with ``buyer``, ``date_key`` and the customer's segment and state."""
        return self._profiled(self._fact, True)

    def calendar(self) -> DataFrame:
        return self._warehouse.dim_date.read()

    def customers(self, profiled: bool = False) -> DataFrame:
        customers_df = self._warehouse.dim_customer.read()
        return customers_df.selectExpr("cust_key AS buyer", "customer_state", "segment")

    def versions(self) -> DataFrame:
        return self._warehouse.dim_product.read()

    def orders(self, profiled: bool = False) -> DataFrame:
        group_cols = [
            "order_id",
            "buyer",
            "order_status",
            "date_key",
            "order_year",
            "order_month",
        ]
        lines_df = repartition_by_key(
            self._fact, "order_id", self._warehouse.order_buckets()
        )
        totals_df = lines_df.groupBy(group_cols).agg(
            F.sum(to_cents("payment_value")).alias("payment_cents"),
            F.sum(to_cents("freight_value")).alias("freight_cents"),
            F.count("freight_value").alias("freight_lines"),
        )
        payments_df = facts.summarize_payments(self._tables.payments).withColumnRenamed(
            "paid", "revenue"
        )
        return self._profiled(totals_df.join(payments_df, "order_id", "left"), profiled)

    def purchase_times(self) -> DataFrame:
        orders_df = self._fact.select("order_id", "date_key").distinct()
        return orders_df.join(self._tables.purchases, "order_id")

    def lines(self, profiled: bool = False) -> DataFrame:
        lines_df = self._fact.selectExpr(
            "buyer", "product_key AS product", "price", "1L AS copies"
        )
        return self._profiled(lines_df, profiled)

    def categories(self) -> DataFrame:
        categorized_df = self.versions().filter("product_category_name IS NOT NULL")
        return categorized_df.selectExpr(
            "product_key AS product", "product_category_name"
        )

    def baskets(self) -> DataFrame:
        sales_df = skew_aware_join(self._fact, self.versions(), "product_key")
        return sales_df.select("order_id", "product_id").distinct()

    def sold_versions(self, flags: Mapping[str, Column]) -> DataFrame:
        flagged_df = self.profiled_fact().withColumns(flags).filter(" OR ".join(flags))
        return (
            flagged_df.groupBy("product_key")
            .agg(*_bool_or_columns(flags))
            .join(self.versions(), "product_key")
        )

    def _profiled(self, df: DataFrame, profiled: bool) -> DataFrame:
        return skew_aware_join(df, self.customers(True), "buyer") if profiled else df


class DerivedSalesViews(Sales):
    """Views derived from the clean tables.

    Optional columns come from left joins to tables that are unique on the join key by construction,
    so Spark eliminates those joins when a report does not use the columns.
    """

    def __init__(self, tables: CleanTables, period: Period = REPORTING_PERIOD) -> None:
        super().__init__(tables)
        self._period = period

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> DerivedSalesViews:
        """Create views over the ``raw_*`` Parquet tables in ``data_dir``."""
        return cls(CleanTables.from_folder(spark, data_dir))

    def calendar(self) -> DataFrame:
        return dim_date(self._tables.purchases.sparkSession, self._period)

    def customers(self, profiled: bool = False) -> DataFrame:
        customers_df = self._segments if profiled else self._tables.paying_people
        states_df = rfm.customer_location(self._tables.customers).drop("customer_city")
        return customers_df.join(
            states_df, CUSTOMER_ID_COLUMN, "left"
        ).withColumnRenamed(CUSTOMER_ID_COLUMN, "buyer")

    def versions(self) -> DataFrame:
        versions_df = prices.build_price_versions(
            prices.price_history(self._tables.sales)
        )
        return skew_aware_join(versions_df, self._catalog, "product_id", "left")

    def orders(self, profiled: bool = False) -> DataFrame:
        item_totals_df = self._tables.items.groupBy("order_id").agg(
            F.expr("count(*) AS items"),
            F.expr("count(freight_value) AS freight_items"),
            F.sum(to_cents("freight_value")).alias("item_freight_cents"),
        )
        fact_measures = {
            "payment_cents": to_cents("paid_first") * F.col("items"),
            "freight_cents": F.expr("item_freight_cents * copies"),
            "freight_lines": F.expr("freight_items * copies"),
        }
        orders_df = self._purchases.join(item_totals_df, "order_id").withColumns(
            fact_measures
        )
        return self._of_customers(orders_df, profiled)

    def purchase_times(self) -> DataFrame:
        return self.orders()

    def lines(self, profiled: bool = False) -> DataFrame:
        orders_df = self._of_customers(self._purchases, profiled)
        lines_df = skew_aware_join(self._tables.items, orders_df, "order_id")
        return lines_df.withColumn("product", F.col("product_id"))

    def categories(self) -> DataFrame:
        return self._catalog.withColumnRenamed("product_id", "product")

    def baskets(self) -> DataFrame:
        return self.lines().select("order_id", "product_id").distinct()

    def sold_versions(self, flags: Mapping[str, Column]) -> DataFrame:
        # Sales excluded from the fact table never set a flag, but still affect the price versions.
        fact_flags = {
            name: F.isnotnull("buyer") & condition for name, condition in flags.items()
        }
        orders_df = skew_aware_join(
            self._purchases, self._owners(True), "customer_id", "left"
        )
        sales_df = skew_aware_join(
            self._tables.items, orders_df.withColumns(fact_flags), "order_id"
        )
        price_col = F.expr("DOUBLE(version_price) AS product_price")
        daily_sales_df = prices.aggregate_daily_sales(
            sales_df, *_bool_or_columns(flags)
        )
        return daily_sales_df.groupBy("product_id", "dw_start_date", price_col).agg(
            *_bool_or_columns(flags)
        )

    @cached_property
    def _catalog(self) -> DataFrame:
        return self._tables.table("products", through="product_category_name")

    @cached_property
    def _segments(self) -> DataFrame:
        segments_df = rfm.segments(self._tables.rfm_metrics.drop("monetary"))
        return segments_df.filter(f"{CUSTOMER_ID_COLUMN} IS NOT NULL").select(
            CUSTOMER_ID_COLUMN, "segment"
        )

    @cached_property
    def _purchases(self) -> DataFrame:
        payments_df = facts.summarize_payments(self._tables.payments).withColumnRenamed(
            "paid", "revenue"
        )
        return (
            self._tables.purchases.join(payments_df, "order_id", "left")
            .withColumn(
                "purchase_date", F.expr("CAST(order_purchase_timestamp AS DATE)")
            )
            .withColumns(
                {
                    "date_key": date_key("purchase_date"),
                    "order_year": F.year("purchase_date"),
                    "order_month": F.month("purchase_date"),
                    "copies": F.expr("greatest(first_payments, 1)"),
                }
            )
        )

    def _owners(self, profiled: bool) -> DataFrame:
        accounts_df = self._tables.accounts.withColumnRenamed(
            CUSTOMER_ID_COLUMN, "buyer"
        )
        return skew_aware_join(accounts_df, self.customers(profiled), "buyer")

    def _of_customers(self, orders_df: DataFrame, profiled: bool) -> DataFrame:
        return skew_aware_join(orders_df, self._owners(profiled), "customer_id")


def open_sales_views(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Sales:
    """Return views over the warehouse at ``root`` if given, else the raw tables in ``data_dir``."""
    return (
        WarehouseSalesViews(Warehouse(spark, root))
        if root
        else DerivedSalesViews.from_folder(spark, data_dir)
    )


def _bool_or_columns(flag_names: Iterable[str]) -> list[Column]:
    return [F.expr(f"bool_or({name}) AS {name}") for name in flag_names]
