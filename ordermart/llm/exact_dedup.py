"""Exact deduplication with an extendible hash index, using only built-in DataFrame functions.

Each text is keyed by its content hash. The directory maps key prefixes to buckets and doubles
whenever an overflowing bucket needs another bit to split. Each bucket covers a key range and is
processed by a single task, which resolves hash collisions by chaining and comparing content bytes.
Matching hashes alone are never treated as proof of equality.

Splitting a bucket cannot separate duplicates of one text. A hot key that exceeds the bucket capacity
on its own is therefore salted (the ``lane`` column) to spread it across tasks. The results are then
merged by comparing one representative text per salt and chain position (the ``link`` column).

Texts are scanned twice and shuffled once. The index stores IDs and digests rather than the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.texts import WHITESPACE, select_id_and_text
from ordermart.operators.frames import skew_aware_join
from ordermart.sources.scratch import materialize, create_scratch_folder

# Per-entry overhead in bytes, excluding the text.
_ENTRY_BYTES = 256
# Caps the row count of both broadcast tables: the directory and the hot keys.
_MAX_GLOBAL_DEPTH = 22


@dataclass(frozen=True)
class IndexLayout:
    """Index sizing parameters. They affect how work is distributed, but never the result."""

    bucket_bytes: int = 2**18
    """Bucket split threshold. The average slot size at ``max_depth`` is used instead if larger."""
    max_depth: int = 20
    key_bits: int = 62

    def __post_init__(self) -> None:
        if not (
            1 <= self.max_depth <= min(_MAX_GLOBAL_DEPTH, self.key_bits)
            and self.key_bits <= 63
        ):
            raise ValueError(
                f"Need 1 <= max_depth <= key_bits <= 63 and max_depth <= {_MAX_GLOBAL_DEPTH}."
            )


@dataclass(frozen=True)
class HashIndex:
    """The two persisted tables of an extendible hash index."""

    directory: DataFrame
    """One row per ``slot``, with the ``bucket`` it points to and that bucket's ``local_depth``."""
    entries: DataFrame
    """One row per document. Two are duplicates if and only if both ``key`` and ``link`` match."""


def find_exact_duplicates(
    documents: DataFrame,
    index_dir: str | None = None,
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Group exact duplicates and select the document to keep from each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are compared with whitespace removed, so null, empty and whitespace-only texts form one
    group. The row with the longest original text in code points is kept, with ties broken by
    smallest ID (nulls last). Duplicate input rows are each counted and returned with the same
    result. Other columns are dropped, and empty input produces empty output.

    The index is written to ``index_dir``, which must not already contain one, or to shared scratch
    space by default.
    """
    entries = build_index(documents, index_dir, layout).entries
    sort_key = F.struct(-F.col("chars"), F.isnull("doc_id"), "doc_id")
    groups = entries.groupBy("key", "link").agg(
        F.min(sort_key)["doc_id"].alias("keep_id"), F.count("*").alias("group_size")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    members = skew_aware_join(entries, groups, ["key", "link"])
    return members.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def build_index(
    documents: DataFrame,
    index_dir: str | None = None,
    layout: IndexLayout = IndexLayout(),
) -> HashIndex:
    """Index ``documents`` and write the hash directory and buckets under ``index_dir``."""
    index_dir = index_dir or create_scratch_folder(documents.sparkSession, "hash-index")
    hashed = _add_hash_key(documents, layout)
    size_bytes = F.sum(F.octet_length("content").cast("long") + _ENTRY_BYTES).alias(
        "load"
    )
    key_sizes = materialize(hashed.groupBy("key").agg(size_bytes), "key-loads")
    total_bytes = key_sizes.agg(F.sum("load")).first()[0] or 0
    capacity = max(layout.bucket_bytes, (total_bytes >> layout.max_depth) + 1)

    directory, depth = _grow_directory(
        key_sizes.filter(F.col("load") <= capacity), capacity, layout
    )
    directory = _write_and_reload(directory, f"{index_dir}/directory")
    hot_keys = key_sizes.select(
        "key", F.ceil(F.col("load") / capacity).alias("lanes")
    ).filter("lanes > 1")
    salted = (
        hashed.withColumn("slot", _key_prefix(depth, layout))
        .join(F.broadcast(directory), "slot", "left")
        .join(F.broadcast(hot_keys), "key", "left")
        .withColumn("lane", F.pmod(F.xxhash64("doc_id"), "lanes"))
    )
    buckets = _write_and_reload(_build_collision_chains(salted), f"{index_dir}/buckets")
    return HashIndex(directory, _merge_salted_chains(buckets))


def _add_hash_key(documents: DataFrame, layout: IndexLayout) -> DataFrame:
    content = reduce(
        lambda text, char: F.replace(text, F.lit(char)), WHITESPACE, F.col("text")
    )
    normalized = select_id_and_text(documents).select(
        "doc_id",
        F.length("text").alias("chars"),
        content.cast("binary").alias("content"),
    )
    key = F.shiftrightunsigned(F.xxhash64("content"), 64 - layout.key_bits)
    return normalized.withColumn("key", key)


def _key_prefix(depth: int, layout: IndexLayout) -> Column:
    return F.shiftright("key", layout.key_bits - depth)


def _grow_directory(
    key_sizes: DataFrame, capacity: int, layout: IndexLayout
) -> tuple[DataFrame, int]:
    """Double a single-slot directory until no bucket overflows; return it and its global depth."""
    leaf_groups = key_sizes.groupBy(
        _key_prefix(layout.max_depth, layout).alias("prefix")
    )
    ancestors = leaf_groups.agg(F.sum("load").alias("load")).withColumn(
        "local_depth", F.explode(F.sequence(F.lit(0), F.lit(layout.max_depth - 1)))
    )
    slot = F.expr(f"shiftright(prefix, {layout.max_depth} - local_depth)").alias("slot")
    slot_sizes = ancestors.groupBy("local_depth", slot).agg(F.sum("load").alias("load"))
    overflowing = materialize(
        slot_sizes.filter(F.col("load") > capacity).repartition(1), "overfull"
    )
    global_depth = overflowing.agg(F.max("local_depth") + 1).first()[0] or 0

    directory = key_sizes.sparkSession.range(1, numPartitions=1).selectExpr(
        "id slot", "0 local_depth"
    )
    for depth in range(global_depth):
        slots_to_split = overflowing.filter(F.col("local_depth") == depth).selectExpr(
            "slot", "1 AS splits"
        )
        directory = directory.join(
            F.broadcast(slots_to_split), "slot", "left"
        ).selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "local_depth + coalesce(splits, 0) AS local_depth",
        )
    suffix_bits = f"{global_depth} - local_depth"
    first_slot = F.expr(f"shiftleft(shiftright(slot, {suffix_bits}), {suffix_bits})")
    return directory.withColumn("bucket", first_slot), global_depth


def _build_collision_chains(salted: DataFrame) -> DataFrame:
    """Repartition by bucket or salted key, and assign chain positions by ranking content per key."""
    partition_key = F.when(F.isnull("lane"), F.col("bucket")).otherwise(
        F.xxhash64("key", "lane")
    )
    window = Window.partitionBy("owner", "key", "lane").orderBy("content")
    is_representative = F.isnotnull("lane") & (
        F.row_number().over(window) == F.rank().over(window)
    )
    return (
        salted.withColumn("owner", partition_key)
        .repartition("owner")
        .select(
            *("bucket", "key", "lane", "doc_id", "chars"),
            F.dense_rank().over(window).alias("link"),
            F.sha2("content", 256).alias("text_sha256"),
            F.when(is_representative, F.col("content")).alias("lane_head"),
        )
    )


def _merge_salted_chains(buckets: DataFrame) -> DataFrame:
    """Make each key's chain positions consistent across salts by comparing representative texts."""
    representatives = buckets.filter(F.isnotnull("lane_head")).select(
        "key", "lane", "link", "lane_head"
    )
    window = Window.partitionBy("key").orderBy("lane_head")
    ranked = (
        representatives.select("key", "lane_head")
        .distinct()
        .withColumn("merged", F.rank().over(window))
    )
    link_mapping = skew_aware_join(representatives, ranked, ["key", "lane_head"]).drop(
        "lane_head"
    )
    # Unsalted rows keep their original chain position.
    entries = skew_aware_join(buckets, link_mapping, ["key", "lane", "link"], "left")
    link = F.coalesce("merged", "link").alias("link")
    return entries.select("bucket", "key", link, "doc_id", "chars", "text_sha256")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
