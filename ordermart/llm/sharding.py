"""Partition an ordered corpus into contiguous shards, minimizing the largest shard size.

Identical texts form a group that is never split. Groups are ordered by text hash, which also
interleaves the sources. A binary search finds the smallest capacity at which greedily filled shards
fit the whole corpus, and the ends of those shards become the shard boundaries.

The search runs on aggregates over hash ranges rather than on individual groups. Spark refines only
the ranges near a boundary, until every boundary that affects the result falls between two known
groups. The result is the same as a search over all groups.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.texts import select_id_and_text
from ordermart.operators.ranking import with_global_row_number
from ordermart.sources.scratch import materialize

_KEY_BITS = 60
# Splitting a range produces at most 2**_STEP_BITS rows, regardless of corpus size.
_STEP_BITS = 10
# Boundaries shift by a few groups during refinement, so also split ranges within this many rows.
_MARGIN_ROWS = 64


class ShardPlan(NamedTuple):
    """The smallest feasible capacity, and the position of each non-empty shard's first row."""

    capacity: int
    first_rows: list[int]


class _KeyRange(NamedTuple):
    """Aggregates for the groups whose keys differ only in their lowest ``free_bits`` bits."""

    first_key: int
    last_key: int
    free_bits: int
    size: int
    rows: int


class _FillResult(NamedTuple):
    """Shard boundaries from a greedy fill, and the unsplit ranges where they were estimated."""

    holds_all: bool
    cuts: list[int]
    guessed: list[int]


def assign_shards(documents: DataFrame, shard_count: int) -> DataFrame:
    """Return the shard manifest: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    A document's size is its text length in UTF-8 bytes plus one; null text is treated as empty.
    Slots are numbered from 0 within each shard, ordered by group and then ``doc_id``, nulls first.
    A group that exceeds the capacity gets its own shard so that it does not skew the others. With
    very few groups, the last shards stay empty. Duplicate rows each get a slot, other columns are
    dropped, and empty input produces an empty manifest. Texts are read once and are not shuffled.
    """
    checksum = F.crc32(F.col("text").cast("binary")).alias("text_crc32")
    sized_df = materialize(
        _add_key_and_size(documents).select("doc_id", "key", "size", checksum), "sizes"
    )
    sharded_df = _place(sized_df, plan_shards(sized_df, shard_count))
    return sharded_df.select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(documents: DataFrame, shard_count: int, path: str) -> None:
    """Write ``doc_id``, ``text`` and ``slot`` as in ``assign_shards``, partitioned by shard.

    ``path`` must not exist yet. The number of tasks writing a shard scales with its size.
    """
    sized_df = _add_key_and_size(documents)
    plan = plan_shards(
        materialize(sized_df.select("key", "size"), "sizes"), shard_count
    )
    sharded_df = _place(sized_df, plan).select("doc_id", "text", "shard", "slot")
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def plan_shards(sized_df: DataFrame, shard_count: int) -> ShardPlan:
    """Compute minimax boundaries for rows with a 60-bit group ``key`` and a positive ``size``."""
    if shard_count < 1:
        raise ValueError("There must be at least one shard.")
    ranges = _split_ranges(sized_df, [_KeyRange(0, 2**_KEY_BITS - 1, _KEY_BITS, 0, 0)])
    while True:
        byte_offsets = [0, *accumulate(r.size for r in ranges)]
        row_offsets = [0, *accumulate(r.rows for r in ranges)]
        lower_bound, capacity = 0, byte_offsets[-1]
        while capacity - lower_bound > 1:
            mid = (lower_bound + capacity) // 2
            if _fill_shards(ranges, byte_offsets, mid, shard_count).holds_all:
                capacity = mid
            else:
                lower_bound = mid

        best = _fill_shards(ranges, byte_offsets, capacity, shard_count)
        unresolved = (
            best.guessed
            + _fill_shards(ranges, byte_offsets, lower_bound, shard_count).guessed
        )
        if not unresolved:
            boundaries = [
                row_offsets[bisect_left(byte_offsets, offset)] for offset in best.cuts
            ]
            return ShardPlan(capacity, [0, *boundaries[:-1]])
        ranges_to_split = set()
        for range_idx in unresolved:
            start = max(
                0, bisect_right(row_offsets, row_offsets[range_idx] - _MARGIN_ROWS) - 1
            )
            stop = bisect_left(row_offsets, row_offsets[range_idx + 1] + _MARGIN_ROWS)
            ranges_to_split.update(
                r for r in ranges[start:stop] if r.first_key < r.last_key
            )
        ranges = sorted(
            [
                *(set(ranges) - ranges_to_split),
                *_split_ranges(sized_df, ranges_to_split),
            ]
        )


def _fill_shards(
    ranges: list[_KeyRange], byte_offsets: list[int], capacity: int, shard_count: int
) -> _FillResult:
    """Fill shards greedily, assuming a multi-group range can be split at any byte offset."""
    boundaries = []
    unresolved = []
    assigned_bytes = 0
    total_bytes = byte_offsets[-1]
    while assigned_bytes < total_bytes and len(boundaries) < shard_count:
        max_offset = assigned_bytes + capacity
        range_idx = bisect_right(byte_offsets, max_offset) - 1
        if max_offset >= total_bytes:
            assigned_bytes = total_bytes
        elif ranges[range_idx].first_key < ranges[range_idx].last_key:
            unresolved.append(range_idx)
            assigned_bytes = max_offset
        else:
            assigned_bytes = byte_offsets[
                range_idx if byte_offsets[range_idx] > assigned_bytes else range_idx + 1
            ]
        boundaries.append(assigned_bytes)
    return _FillResult(assigned_bytes == total_bytes, boundaries, unresolved)


def _split_ranges(sized_df: DataFrame, ranges: Iterable[_KeyRange]) -> list[_KeyRange]:
    """Split ``ranges`` into subranges and return their aggregates in key order."""
    prefixes_by_bits = defaultdict(list)
    for key_range in ranges:
        prefixes_by_bits[key_range.free_bits].append(
            key_range.first_key >> key_range.free_bits
        )
    free_bits_exprs = [
        F.when(F.shiftright("key", bits).isin(prefixes), bits - _STEP_BITS)
        for bits, prefixes in prefixes_by_bits.items()
    ]
    in_range_df = sized_df.withColumn("free_bits", F.coalesce(*free_bits_exprs)).dropna(
        subset="free_bits"
    )
    totals = in_range_df.groupBy("free_bits", F.expr("shiftright(key, free_bits)")).agg(
        F.min("key").alias("first_key"),
        F.max("key").alias("last_key"),
        F.sum("size").alias("size"),
        F.count("*").alias("rows"),
    )
    return sorted(
        _KeyRange(*row) for row in totals.select(*_KeyRange._fields).collect()
    )


def _add_key_and_size(documents: DataFrame) -> DataFrame:
    return select_id_and_text(documents).withColumns(
        {
            "key": F.shiftrightunsigned(F.xxhash64("text"), 64 - _KEY_BITS),
            "size": F.octet_length("text").cast("long") + 1,
        }
    )


def _place(sized_df: DataFrame, plan: ShardPlan) -> DataFrame:
    """Assign each row a ``shard`` and ``slot`` from its global row number.

    Range partitioning on both key and id spreads even a single very large group across tasks.
    """
    numbered_df = with_global_row_number(
        sized_df, ["key", "doc_id"], "position", first=0
    )
    sharded_df = numbered_df.withColumn("shard", _shard_lookup_expr(plan.first_rows, 0))
    first_row = F.lit(plan.first_rows)[F.col("shard")]
    return sharded_df.withColumn("slot", F.col("position") - first_row)


def _shard_lookup_expr(first_rows: Sequence[int], first_shard: int) -> Column:
    """Build a binary search expression that maps ``position`` to its shard."""
    if len(first_rows) == 1:
        return F.lit(first_shard)
    mid = len(first_rows) // 2
    left = _shard_lookup_expr(first_rows[:mid], first_shard)
    right = _shard_lookup_expr(first_rows[mid:], first_shard + mid)
    return F.when(F.col("position") < first_rows[mid], left).otherwise(right)
