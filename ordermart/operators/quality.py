"""Data quality checks for raw and clean tables: profiling, duplicates, conflicts and orphans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import money_sum
from ordermart.operators.frames import union_all, union_with_label

# SQL predicates that detect inconsistent order timestamps and statuses.
TIMELINE_VIOLATIONS = {
    "approved_before_purchase": "order_approved_at < order_purchase_timestamp",
    "handed_over_before_purchase": "order_delivered_carrier_date < order_purchase_timestamp",
    "delivered_before_purchase": "order_delivered_customer_date < order_purchase_timestamp",
    "delivered_before_handover": "order_delivered_customer_date < order_delivered_carrier_date",
    "promised_before_purchase": (
        "DATE(order_estimated_delivery_date) < DATE(order_purchase_timestamp)"
    ),
    "canceled_but_delivered": (
        "order_status = 'canceled' AND order_delivered_customer_date IS NOT NULL"
    ),
    "delivered_without_time": (
        "order_status = 'delivered' AND order_delivered_customer_date IS NULL"
    ),
}


def count_table_rows(
    tables: Mapping[str, DataFrame], count_column: str = "row_count"
) -> DataFrame:
    """Return the row count for each ``table_name``."""
    counts = {
        table_name: df.selectExpr(f"count(*) AS {count_column}")
        for table_name, df in tables.items()
    }
    return union_with_label("table_name", counts)


def audit_row_counts(
    raw_tables: Mapping[str, DataFrame], clean_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each table's row count before and after cleaning."""
    counts = count_table_rows(raw_tables, "raw_rows").join(
        count_table_rows(clean_tables, "clean_rows"), "table_name"
    )
    return counts.selectExpr("*", "raw_rows - clean_rows AS removed_rows")


def compute_control_total(df: DataFrame, amount_column: str | None) -> DataFrame:
    """Return one row with the ``row_count`` and the ``money_total`` of ``amount_column``, if set."""
    total = money_sum(amount_column) if amount_column else F.lit(None).cast("double")
    return df.agg(F.count("*").alias("row_count"), total.alias("money_total"))


def profile_rows(df: DataFrame) -> DataFrame:
    """Return one row with the counts of rows, distinct rows and null values."""
    return _count_occurrences(df, df.columns).selectExpr(
        "coalesce(sum(_copies), 0) AS row_count",
        "count(*) AS distinct_rows",
        f"coalesce(sum(_copies * ({_null_count_sql(df)})), 0) AS null_cells",
    )


def profile_ids(df: DataFrame) -> DataFrame:
    """Return one row with the counts of rows, distinct IDs in the first column and null values."""
    counts_by_id = df.groupBy(F.col(df.columns[0]).alias("id")).agg(
        F.expr("count(*) AS copies"), F.expr(f"sum({_null_count_sql(df)}) AS nulls")
    )
    return counts_by_id.selectExpr(
        "coalesce(sum(copies), 0) AS row_count",
        "count(id) AS distinct_ids",
        "coalesce(sum(nulls), 0) AS null_cells",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row count, non-null count and distinct count for each column."""
    summaries_sql = ", ".join(
        f"""named_struct('column_name', '{name}', 'row_count', count(*),
                         'filled_count', count({name}), 'distinct_count', count(DISTINCT {name}))"""
        for name in df.columns
    )
    return df.selectExpr(f"array({summaries_sql}) AS summaries").select(
        F.inline("summaries")
    )


def find_duplicates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return duplicate combinations of ``columns`` (all columns by default) with their counts."""
    duplicates = _count_occurrences(df, columns or df.columns).filter("_copies > 1")
    return duplicates.withColumnRenamed("_copies", "duplicate_count")


def conflicting_keys(raw: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys (an ID and an optional position) that have multiple distinct rows."""
    id_column, *position_columns = key
    return (
        _count_occurrences(raw.filter(f"{id_column} IS NOT NULL"), raw.columns)
        .groupBy(*key)
        .agg(F.expr("sum(_copies) AS row_count"), F.expr("count(*) AS distinct_rows"))
        .filter("distinct_rows > 1")
        .selectExpr(
            f"{id_column} AS record_id",
            f"CAST({position_columns[0] if position_columns else 'NULL'} AS INT) AS position_no",
            "row_count",
            "distinct_rows",
        )
    )


def count_orphans(
    tables: Mapping[str, DataFrame],
    id_column: str,
    relations: Sequence[tuple[str, str]],
) -> DataFrame:
    """Count the source rows with no matching target ID for each (source, target) relation.

    A single aggregation counts each table's rows per ID and covers all relations.
    """
    table_names = sorted({name for relation in relations for name in relation})
    ids = union_all(
        tables[name].selectExpr(id_column, f"1 AS {name}") for name in table_names
    )
    counts_by_id = ids.groupBy(id_column).agg(
        *(F.count(name).alias(name) for name in table_names)
    )
    findings_sql = ", ".join(
        f"""named_struct('relation', '{source}_to_{target}',
                         'rows_checked', coalesce(sum({source}), 0),
                         'orphan_rows', coalesce(sum(IF({target} = 0, {source}, 0)), 0),
                         'missing_ids', count_if({source} > 0 AND {target} = 0))"""
        for source, target in relations
    )
    return counts_by_id.selectExpr(f"array({findings_sql}) AS findings").select(
        F.inline("findings")
    )


def payment_reconciliation(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return orders whose payments differ from item prices plus freight, with a ``finding``."""
    billed = items.groupBy("order_id").agg(
        F.expr("sum(price + coalesce(freight_value, 0)) AS due")
    )
    paid = payments.groupBy("order_id").agg(F.expr("sum(payment_value) AS received"))
    return (
        orders.join(billed, "order_id", "left")
        .join(paid, "order_id", "left")
        .selectExpr(
            "order_id",
            "order_status",
            "CAST(coalesce(due, 0) AS DECIMAL(20, 2)) AS billed",
            "CAST(coalesce(received, 0) AS DECIMAL(20, 2)) AS paid",
            "CAST(coalesce(received, 0) - coalesce(due, 0) AS DECIMAL(20, 2)) AS difference",
            """CASE WHEN due IS NULL THEN 'no_items'
                    WHEN received IS NULL THEN 'no_payments'
                    WHEN received > due THEN 'overpaid'
                    ELSE 'underpaid' END AS finding""",
        )
        .filter("difference <> 0")
    )


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Return one row per order and matching ``TIMELINE_VIOLATIONS`` rule, named in ``fault``."""
    violations_sql = ", ".join(
        f"IF({predicate}, '{name}', NULL)"
        for name, predicate in TIMELINE_VIOLATIONS.items()
    )
    violations = orders.selectExpr(
        "order_id", "order_status", f"explode(array({violations_sql})) AS fault"
    )
    return violations.filter("fault IS NOT NULL")


def _count_occurrences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.expr("count(*) AS _copies"))


def _null_count_sql(df: DataFrame) -> str:
    return " + ".join(f"INT({name} IS NULL)" for name in df.columns)
