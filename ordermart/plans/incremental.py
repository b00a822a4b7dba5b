"""Idempotent incremental updates to an existing warehouse between full refreshes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators import facts, merges, prices, rfm
from ordermart.plans.clean_tables import CleanTables
from ordermart.plans.warehouse import IncompleteStarSchemaError, Warehouse
from ordermart.session import map_concurrently, run_concurrently
from ordermart.sources import files
from ordermart.sources.operational import Source
from ordermart.sources.scratch import materialize
from ordermart.sources.tables import require_columns


def update(
    warehouse: Warehouse, source: Source, order_updates: DataFrame | None = None
) -> int:
    """Sync the star schema with ``source`` and all order updates, preserving surrogate keys.

    The result matches a full build apart from the keys: remaining customers and price versions keep
    theirs, and deleted keys are never reused. Only the changed monthly partitions of the fact table
    are rewritten. Returns the product key high-water mark from before the update.

    Inputs are validated before the first write, so a rejected update changes nothing. After that,
    reports are blocked until the update completes; rerun it if it is interrupted.
    """
    if not warehouse.keys_agree():
        raise IncompleteStarSchemaError(
            f"There is no finished star to update in {warehouse.root}."
        )
    extract = {name: source(name) for name in warehouse.raw}
    _validate_inputs(warehouse, extract, order_updates)

    warehouse.begin_change()
    warehouse.write_raw_zone(extract.get)
    warehouse.write_clean_zone(warehouse.raw_source())
    if order_updates is not None:
        warehouse.apply_order_updates(order_updates)
    tables = warehouse.clean_tables()
    last_product_key, _ = run_concurrently(
        warehouse.spark,
        lambda: _rebuild_product_versions(warehouse, tables),
        lambda: upsert_customers(warehouse, tables, drop_absent=True),
    )
    _replace_changed_months(warehouse, tables)
    warehouse.finish_change()
    return last_product_key


def merge_sales(
    warehouse: Warehouse, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Merge a batch of dated sales into the product dimension and return it with its changes.

    Versions may be split or removed from the batch's earliest purchase onward. If a fact table
    exists, reports are therefore blocked until it has been rebuilt or updated.
    """
    if warehouse.is_in_step():
        warehouse.begin_change()
    batch_prices = materialize(prices.price_history(sales), "new-prices")
    existing_prices = warehouse.price_history.read().join(
        batch_prices, batch_prices.columns, "semi"
    )
    warehouse.price_history.append(
        batch_prices.join(existing_prices, batch_prices.columns, "anti")
    )

    def merge_versions(existing: DataFrame) -> DataFrame:
        last_key = _update_key_high_water_mark(warehouse, existing, "product_key")
        history = warehouse.price_history.read()
        return merges.merge_price_versions(
            existing, history, batch_prices, products, last_key
        )

    return warehouse.dim_product.revise(merge_versions)


def merge_sales_due_from(
    warehouse: Warehouse, tables: CleanTables, cutoff: date
) -> DataFrame:
    """Run ``merge_sales`` on all items except those due to ship before ``cutoff``.

    If the product dimension does not exist yet, it is first built from the excluded items.
    """
    is_early = f"(shipping_limit_date < TIMESTAMP_NTZ '{cutoff}') <=> true AS early"
    flagged_sales = tables.sales.selectExpr(
        "product_id", "purchase_date", "price", is_early
    )
    flagged_sales = materialize(flagged_sales.distinct(), "loads")
    if not warehouse.dim_product.is_revisable():
        warehouse.write_dim_product(flagged_sales.filter("early"), tables.products)
    return merge_sales(warehouse, flagged_sales.filter("NOT early"), tables.products)


def upsert_customers(
    warehouse: Warehouse, tables: CleanTables, drop_absent: bool = False
) -> DataFrame:
    """Rescore and upsert all customers, and return the dimension with ``previous_segment``.

    Customers who no longer qualify are left unchanged unless ``drop_absent`` is set, which is
    intended for when their fact rows are about to be deleted too.
    """
    rescored = rfm.dim_customer(tables.rfm_metrics, tables.customers)

    def upsert(existing: DataFrame) -> DataFrame:
        last_key = _update_key_high_water_mark(warehouse, existing, "cust_key")
        retained = (
            existing.join(rescored, rfm.CUSTOMER_ID_COLUMN, "semi")
            if drop_absent
            else existing
        )
        return merges.upsert_customers(retained, rescored, last_key)

    return warehouse.dim_customer.revise(upsert)


def reload_months(warehouse: Warehouse, tables: CleanTables, since: date) -> None:
    """Overwrite fact partitions from the month of ``since``, without reading older facts or items.

    Raises before writing if an existing month would be left empty, since that suggests an
    incomplete extract. Use ``update`` to empty a month intentionally.
    """
    lines = materialize(recent_lines(warehouse, tables, since), "recent-lines")
    months = (
        lines.selectExpr("year(purchase_date)", "month(purchase_date)")
        .distinct()
        .collect()
    )
    missing_months = warehouse.fact_sales.partitions().keys() - set(map(tuple, months))
    missing_months = {
        month for month in missing_months if month >= (since.year, since.month)
    }
    fact = warehouse.fact_sales
    if missing_months and (
        emptied_months := fact.partitions_of(
            fact.read().filter(fact.within(missing_months))
        )
    ):
        raise ValueError(
            f"The reload has no rows for the stored months {sorted(emptied_months)}."
        )
    versions = warehouse.dim_product.read().filter(
        F.col("dw_end_date") >= since.replace(day=1)
    )
    fact_df = facts.fact_rows(
        lines, prices.lookup_effective_product_keys(lines, versions)
    )
    fact.overwrite_partitions(facts.assign_sales_keys_by_month(fact_df))


def recent_lines(warehouse: Warehouse, tables: CleanTables, since: date) -> DataFrame:
    """Return the order lines from the month of ``since`` onward."""
    sales = warehouse.monthly_sales().filter(
        f"order_year * 100 + order_month >= {since:%Y%m}"
    )
    headers = warehouse.order_headers(tables.purchased_from(since.replace(day=1)))
    return facts.build_order_lines(sales, headers.drop("purchase_date"))


def _validate_inputs(
    warehouse: Warehouse, extract: dict[str, DataFrame], order_updates: DataFrame | None
) -> None:
    """Raise if an input has the wrong columns or a previously populated source table is empty."""

    def validate_table(name: str) -> None:
        raw_table = warehouse.raw[name]
        require_columns(extract[name], raw_table.schema, name)
        baseline = raw_table if raw_table.is_complete() else warehouse.clean[name]
        if (
            extract[name].isEmpty()
            and baseline.is_complete()
            and not baseline.read().isEmpty()
        ):
            raise ValueError(
                f"The source has no {name} at all. If that is right, refresh instead."
            )

    map_concurrently(warehouse.spark, validate_table, extract)
    if order_updates is not None:
        require_columns(order_updates, merges.TRACKED_ORDERS_SCHEMA, "the order feed")


def _rebuild_product_versions(warehouse: Warehouse, tables: CleanTables) -> int:
    """Rebuild all price versions, since any historical sale may have been updated or deleted."""
    warehouse.price_history.overwrite(prices.price_history(tables.sales))
    versions = prices.build_price_versions(warehouse.price_history.read())
    warehouse.dim_product.revise(
        lambda existing: merges.assign_product_keys(
            existing,
            versions,
            tables.products,
            _update_key_high_water_mark(warehouse, existing, "product_key"),
        )
    )
    return _read_key_high_water_mark(warehouse, "product_key")


def _replace_changed_months(warehouse: Warehouse, tables: CleanTables) -> None:
    fact = warehouse.fact_sales
    daily_prices = warehouse.price_history.read().withColumnRenamed(
        "price_date", "purchase_date"
    )
    lines = facts.build_order_lines(
        tables.items, warehouse.order_headers(tables), tables.bucketed
    )
    fact_df = facts.fact_rows(
        lines,
        prices.lookup_effective_product_keys(
            daily_prices, warehouse.dim_product.read()
        ),
    )
    fact_df, old_checksums = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            fact_df.select("order_item_id", *fact.schema.names[1:]), "fact-rows"
        ),
        lambda: facts.compute_month_checksums(fact.read()),
    )
    new_checksums = facts.compute_month_checksums(fact_df)
    if new_checksums != old_checksums:
        changed_months = {
            month
            for month, checksum in new_checksums.items()
            if old_checksums.get(month) != checksum
        }
        fact_df = facts.assign_sales_keys_by_month(
            fact_df.filter(fact.within(changed_months))
        )
        fact.overwrite_partitions(
            fact_df, emptied=old_checksums.keys() - new_checksums.keys()
        )


def _update_key_high_water_mark(
    warehouse: Warehouse, dimension: DataFrame, key_col: str
) -> int:
    """Persist and return the highest key ever assigned, as its row may be about to be deleted."""
    saved_mark = _read_key_high_water_mark(warehouse, key_col)
    high_water_mark = max(saved_mark, dimension.agg(F.max(key_col)).first()[0] or 0)
    if high_water_mark > saved_mark:
        files.write_text(
            warehouse.spark, warehouse.last_key_note(key_col), str(high_water_mark)
        )
    return high_water_mark


def _read_key_high_water_mark(warehouse: Warehouse, key_col: str) -> int:
    return int(files.read_text(warehouse.spark, warehouse.last_key_note(key_col)) or 0)
