"""Row numbering: global row numbers for surrogate keys, and ranks for aggregated reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.sources.scratch import materialize


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, from ``first`` in ascending ``order_by`` order.

    Each range partition is numbered locally, then offset by the row counts of earlier partitions.
    The sorted data is materialized first because re-evaluation could pick different range bounds.
    ``order_by`` must be unique per row, which also avoids skew when leading columns tie.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_exprs = [
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    ]
    sorted_df = materialize(sorted_df.selectExpr("*", *id_exprs), "ranges")

    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets, next_number = {}, first
    for partition_id, min_serial, row_count in sorted(partition_stats):
        offsets[partition_id] = next_number - min_serial
        next_number += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    row_number_expr = f"_serial + array({offsets_sql})[_range] AS {output_col}"
    return sorted_df.selectExpr("* EXCEPT (_range, _serial)", row_number_expr)


def rank_totals(
    totals: DataFrame, metric_col: str, label_col: str, top: int | None = None
) -> DataFrame:
    """Add a ``place`` rank by descending metric, breaking ties by label, limited to ``top`` if given.

    Intended for small aggregated reports, with one row per state, hour, status or category.
    """
    sort_order = [F.desc(metric_col), F.asc_nulls_first(label_col)]
    if top is not None:
        totals = totals.orderBy(sort_order).limit(top)
    return totals.select(
        F.row_number().over(Window.orderBy(sort_order)).alias("place"), "*"
    )
