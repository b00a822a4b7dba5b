"""Balanced range partitioning by purchase date, shared by the product key join and the write.

Sales are ordered by date, then by a hash of the product ID. Each range spans few months, a
high-volume day is split across ranges, and sales of the same product and date stay together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLOTS_PER_DAY = 2**24
_RANGE_KEY_SQL = f"""DOUBLE(unix_date(purchase_date) * {_SLOTS_PER_DAY}L
                    + pmod(xxhash64(product_id), {_SLOTS_PER_DAY}))"""


def compute_range_bounds(sales: DataFrame, num_ranges: int) -> list[float]:
    """Return ascending bounds that split ``sales`` into ``num_ranges`` roughly equal ranges.

    Return no bounds if a single product and date, which cannot be split, would fill a range.
    """
    if num_ranges < 2:
        return []
    probabilities = [index / num_ranges for index in range(num_ranges + 1)]
    bounds = sales.selectExpr(f"{_RANGE_KEY_SQL} AS place").approxQuantile(
        "place", probabilities, 0.05 / num_ranges
    )
    return bounds if len(set(bounds)) == len(bounds) else []


def partition_by_bounds(df: DataFrame, bounds: Sequence[float]) -> DataFrame:
    """Add a ``_range`` column and repartition into one partition per range.

    Rows outside ``bounds`` are spread across all ranges, so the bounds affect only partition sizes.
    """
    num_ranges = len(bounds) - 1
    splits = [-math.inf, *bounds[1:-1], math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_place", outputCol="_range")
    in_bounds = F.col("_place").between(bounds[0], bounds[-1])
    partition_id = (
        F.when(in_bounds, F.col("_range"))
        .otherwise(F.pmod("_place", num_ranges))
        .cast("int")
    )
    bucketized = bucketizer.transform(df.withColumn("_place", F.expr(_RANGE_KEY_SQL)))
    return (
        bucketized.withColumn("_range", partition_id)
        .drop("_place")
        .repartitionById(num_ranges, "_range")
    )
