"""DataFrame helpers for unions and skew-aware joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns_sql = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {null_columns_sql} WHERE false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, prepending a ``label_column`` that holds each source DataFrame's name."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def combine_single_row_dfs(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row, computing them concurrently."""
    unioned = union_all(dfs)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))


def skew_aware_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffles
    and nothing downstream relies on their partitioning. A plain join does not qualify when one side
    has just been deduplicated by the join key or the result is grouped by it, which covers most
    warehouse joins. Adding a hash of the key to the join columns gives the join its own
    partitioning without changing the result. One bit is enough and adds negligible shuffle data. A
    side that turns out to be small is still broadcast.

    Inner joins are split on both sides, other join types only on the left.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hash_bit = F.xxhash64(*join_keys) < 0
    left, right = (df.withColumn("_digest", hash_bit) for df in (left, right))
    return left.join(right, [*join_keys, "_digest"], how).drop("_digest")


def repartition_by_key(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Hash-partition ``df`` by ``key``, or return it unchanged if ``num_buckets`` is 0.

    Later aggregations and windows on the key, and joins to a table with the same bucket count, need
    no further shuffle. Buckets are never split, so ``key`` must not be skewed.
    """
    return df.repartition(num_buckets, key) if num_buckets else df


def bucket_aware_join(
    left: DataFrame, right: DataFrame, on: str, bucketed: bool
) -> DataFrame:
    """Inner join without shuffling an evenly bucketed side, or else use ``skew_aware_join``."""
    return left.join(right, on) if bucketed else skew_aware_join(left, right, on)
