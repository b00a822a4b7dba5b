"""Jobs that build, register, refresh and validate the sales fact table and its star schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.jobs import customers, products
from ordermart.operators import calendar, facts
from ordermart.operators.frames import skew_aware_join, union_with_label
from ordermart.plans import incremental, stages
from ordermart.plans.clean_tables import CleanTables
from ordermart.plans.refresh import refresh
from ordermart.plans.warehouse import Warehouse, build_warehouse, get_or_build_warehouse
from ordermart.reports import comparison, controls
from ordermart.schemas import FACT_PARTITION_COLUMNS, FACT_SALES
from ordermart.session import run_concurrently
from ordermart.sources.csv_files import DEFAULT_PATTERN, create_csv_source
from ordermart.sources.operational import create_parquet_source, read_input
from ordermart.sources.origins import SourceLocation, open_source

LAST_LOAD_END = date(2018, 6, 16)


def build_dim_date(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Write the date dimension for 2016 to 2018 and return it with daily order counts.

    The counts are not persisted. They include cleaned orders of any status and make gaps in an
    extract easy to spot.
    """
    table = Warehouse(spark, root).dim_date
    table.overwrite(calendar.dim_date(spark))
    purchase_date = F.expr("CAST(order_purchase_timestamp AS DATE) AS full_date")
    purchases = CleanTables.from_folder(spark, data_dir).purchases
    daily_counts = purchases.groupBy(purchase_date).agg(
        F.count("*").alias("total_orders")
    )
    with_counts = (
        table.read().join(daily_counts, "full_date", "left").fillna({"total_orders": 0})
    )
    return with_counts.select(*table.schema.names, "total_orders")


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a date dimension of full calendar years that covers every purchase date.

    Use its first and last year to set the calendar range for a refresh.
    """
    years = calendar.purchase_years(CleanTables.from_folder(spark, data_dir).purchases)
    return calendar.dim_date(spark, years)


def primary_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's distinct first payments, as used in the fact table.

    If an order has several distinct first payments, its items fan out to multiple fact rows.
    """
    return facts.get_primary_payments(CleanTables.from_folder(spark, data_dir).payments)


def fact_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile cleaned items with the fact table, reporting why items are dropped or duplicated.

    An item is dropped if it has no matching order, account or customer, or if that customer has no
    spend. The counts sum to the cleaned item count on the input side and the fact row count on the
    output side.
    """
    tables = CleanTables.from_folder(spark, data_dir)
    return facts.fact_exclusions(
        tables.items,
        tables.purchases,
        tables.accounts,
        tables.payments,
        tables.paying_people,
    )


def build_fact_sales(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Write the star schema and return the stored fact rows joined to their product versions.

    The fact table has one row per order item and first payment, partitioned by purchase year and
    month. It includes orders of any status, but only for customers in the customer dimension.
    """
    warehouse = build_warehouse(spark, data_dir, root)
    dim_product = warehouse.dim_product.read()
    sales = skew_aware_join(
        warehouse.fact_sales.read(), dim_product, "product_key", "left"
    )
    return sales.select(
        *FACT_SALES.names, "product_id", "dw_start_date", "product_price"
    )


def star_integrity(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Check keys, referential integrity and validity ranges, building the star schema if missing.

    Three checks reflect source data quality and may fail even on a correct build: empty versions,
    products missing from the catalog, and purchases outside the date dimension.
    """
    return get_or_build_warehouse(spark, data_dir, root).check()


def register_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Register the star schema in the catalog, building it if missing, and list tables and months.

    SQL users and dashboards can then query the four tables by name. They are external tables, so
    dropping one does not delete its files.
    """
    return controls.describe_tables(
        get_or_build_warehouse(spark, data_dir, root).register(database)
    )


def refresh_warehouse(
    spark: SparkSession,
    origin: SourceLocation,
    *,
    root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run a full refresh, register the warehouse and return control totals for every table.

    Row counts and monetary totals are read back from each zone, so that differences can be traced.
    ``origin`` is a directory or a database connection.
    """
    warehouse = Warehouse(spark, root)
    refresh(warehouse, open_source(spark, origin))
    warehouse.register(database)
    return warehouse.control_totals()


def warehouse_from_files(
    spark: SparkSession,
    csv_dir: str,
    *,
    root: str | None = None,
    database: str | None = None,
    pattern: str = DEFAULT_PATTERN,
) -> DataFrame:
    """Build and register the warehouse from CSV exports and return a quarterly summary.

    The summary is queried through the catalog, so it serves as an end-to-end check from the source
    files to the registered tables.
    """
    warehouse = Warehouse(spark, root)
    refresh(warehouse, create_csv_source(spark, csv_dir, pattern))
    return controls.summarize_quarters(warehouse.register(database))


def resume_warehouse_refresh(
    spark: SparkSession,
    origin: SourceLocation,
    *,
    root: str | None = None,
    database: str | None = None,
    stop_after: str = "dimensions",
) -> DataFrame:
    """Stop and resume a refresh, then return fact totals by month and segment.

    The first run stops after the ``stop_after`` stage. Both runs resume solely from the state
    persisted under ``root`` and skip stages that are already complete.
    """
    source = open_source(spark, origin)
    warehouse = Warehouse(spark, root)
    refresh(warehouse, source, resume=True, stop_after=stop_after)
    refresh(warehouse, source, resume=True)
    catalog = warehouse.register(database)
    sales = skew_aware_join(
        catalog.table("fact_sales"), catalog.table("dim_customer"), "cust_key"
    )
    group_cols = [*FACT_PARTITION_COLUMNS, "segment"]
    return controls.compute_fact_totals(
        sales, catalog.table("dim_product"), group_cols
    ).drop("total_customers")


def reload_fact_months(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    cutoff: date = LAST_LOAD_END,
    runs: int = 2,
) -> DataFrame:
    """Reload fact partitions from the month of ``cutoff`` onward and return monthly totals.

    If the fact table is missing, it is first loaded with purchases before ``cutoff``. The reload
    runs ``runs`` times, so the totals also verify that it is idempotent.
    """
    warehouse = Warehouse(spark, root)
    if not warehouse.keys_agree():
        tables = warehouse.build_dimensions(create_parquet_source(spark, data_dir))
        warehouse.write_fact(tables.purchased_before(cutoff))
    for _ in range(runs):
        incremental.reload_months(warehouse, warehouse.clean_tables(), cutoff)
    return controls.compute_reload_totals(warehouse.fact_sales.read(), cutoff)


def update_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    cutoff: date = LAST_LOAD_END,
) -> DataFrame:
    """Load new months and the change feed, preserving surrogate keys, and return fact totals.

    Apart from the keys, the result matches a full rebuild, so earlier months may change and
    customers may be removed. If ``root`` has no star schema, one is first built from the orders
    placed before ``cutoff``.
    """
    warehouse = Warehouse(spark, root)
    source = create_parquet_source(spark, data_dir)
    if not warehouse.has_star():
        initial_orders = CleanTables.from_source(source).purchased_before(cutoff).orders
        refresh(
            warehouse, lambda name: initial_orders if name == "orders" else source(name)
        )
    last_product_key = incremental.update(
        warehouse, source, read_input(spark, data_dir, "raw_order_updates")
    )
    return controls.compute_update_totals(warehouse, last_product_key)


def run_stored_stages(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the fact build, registration, validation and training stages in order.

    Each stage reads the persisted output of upstream stages, as it would when scheduled as a
    separate task. If ``root`` has no star schema, the clean zone and dimensions are built first,
    including a product merge and a customer upsert.
    """
    warehouse = Warehouse(spark, root)
    if not warehouse.has_star():
        warehouse.write_clean_zone(create_parquet_source(spark, data_dir))
        tables = warehouse.clean_tables()

        def upsert_customers() -> None:
            warehouse.write_dim_customer(
                tables.purchased_before(customers.EARLIER_SNAPSHOT)
            )
            incremental.upsert_customers(warehouse, tables)

        run_concurrently(
            spark,
            upsert_customers,
            lambda: incremental.merge_sales_due_from(
                warehouse, tables, products.FIRST_LOAD_END
            ),
            lambda: warehouse.dim_date.overwrite(calendar.dim_date(spark)),
        )
    stage_metrics = {
        name: stages.run_stage(warehouse, name, database) for name in stages.STAGE_NAMES
    }
    return union_with_label("stage", stage_metrics)


def diff_warehouses(
    spark: SparkSession,
    data_dir: str,
    *,
    old_root: str | None = None,
    new_root: str | None = None,
) -> DataFrame:
    """List the orders whose sales were added, removed or changed between two stored warehouses.

    Use this to preview a rebuild before it goes live. Missing warehouses are built first: the old
    one from the raw tables, the new one with the change feed applied.
    """
    old_warehouse, new_warehouse = run_concurrently(
        spark,
        lambda: get_or_build_warehouse(spark, data_dir, old_root),
        lambda: get_or_build_warehouse(spark, data_dir, new_root, with_feed=True),
    )
    return comparison.find_changed_orders(old_warehouse, new_warehouse)
