"""Near-duplicate detection using 64-bit SimHash fingerprints and deletion-variant signatures.

Fingerprints are split into ``k // 2 + 1`` segments, so any two within Hamming distance ``k`` have a
segment that differs by at most one bit. Each distinct segment value is indexed under every variant
with one bit replaced by a wildcard, and an equi-join on the variants finds values one bit apart.
At most two values can share a variant, so that join has no hot keys.

Fingerprints with equal or neighbouring segment values are then verified in pairs of tiles. A value
shared by many distinct fingerprints produces more tiles rather than a larger task. Tasks return a
spanning forest of the verified edges instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ordermart.llm.groups import group_into_tiles, shuffle_join, connected_components
from ordermart.llm.tasks import Batches, Columns, map_batches
from ordermart.llm.texts import (
    slice_by_weight,
    sizes_to_offsets,
    select_id_and_text,
    concat_segments,
    offsets_to_segment_ids,
    ranges,
    split_words,
    split_text_batches,
)
from ordermart.sources.scratch import materialize

SEED = 42

_SHINGLES_PER_BATCH = 2**17
_PAIRS_PER_BATCH = 2**19
_BYTE_TO_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


def find_near_duplicates(
    documents: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Documents are connected if their fingerprints differ by at most ``max_distance`` bits, and each
    component is identified by its smallest id. Null, empty and blank texts have fingerprint zero
    and are clustered like any other. Duplicate rows are preserved, other columns are dropped, and
    empty input produces an empty result. A row with a null id adds no edges: it gets the component
    of its fingerprint, or null if no row with an id shares that fingerprint.
    """
    fingerprints_df = materialize(fingerprints(documents, shingle_size), "fingerprints")
    return cluster_fingerprints(fingerprints_df, max_distance)


def fingerprints(documents: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return ``doc_id`` and the SimHash ``fingerprint`` of its full text as a signed 64-bit value.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles,
    including duplicates. A shingle is ``shingle_size`` consecutive words, ASCII-lowercased and
    joined by spaces; a shorter text forms a single shingle.
    """
    if shingle_size < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_fingerprints(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            yield batch["doc_id"], _fingerprint_texts(batch["text"], shingle_size)

    return map_batches(
        select_id_and_text(documents),
        compute_fingerprints,
        "doc_id long, fingerprint long",
    )


def cluster_fingerprints(
    rows: DataFrame, max_distance: int = 3, tile_size: int = 512
) -> DataFrame:
    """Add ``component_id`` to materialized rows of ``doc_id`` and ``fingerprint``."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    # Collapse rows with the same fingerprint into one node, identified by their smallest id.
    nodes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).dropna()
    nodes = materialize(nodes, "nodes")
    segmented = _segments(nodes, max(2, max_distance // 2 + 1))
    tiles = group_into_tiles(segmented, "segment", ["fingerprint", "node"], tile_size)
    tiles = materialize(tiles, "tiles")

    def verify(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield from _verify_candidate_pairs(
                batch["members"], batch["partners"], max_distance
            )

    roots = connected_components(
        map_batches(_candidate_tile_pairs(tiles), verify, "a long, b long")
    )
    components = shuffle_join(nodes, roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    clustered = shuffle_join(
        rows.select("doc_id", "fingerprint"), components, "fingerprint", "left"
    )
    return clustered.select("doc_id", "fingerprint", "component_id")


def _fingerprint_texts(texts: pa.Array, shingle_size: int) -> np.ndarray:
    words, offsets = split_words(pc.ascii_lower(texts))
    words = words.cast(pa.large_binary())
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = ranges(offsets[:-1], shingle_counts)
    text_ids = offsets_to_segment_ids(sizes_to_offsets(shingle_counts))
    bit_counts = np.zeros((len(texts), 8, 8))
    for batch_start in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        text_idx = text_ids[batch]
        sizes = np.minimum(word_counts[text_idx], shingle_size)
        shingles = concat_segments(
            words.take(ranges(starts[batch], sizes)), sizes_to_offsets(sizes), b" "
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles.to_numpy(False), repeat(SEED)), "<u8"
        )
        batch_counts = bit_counts[text_idx[0] : text_idx[-1] + 1]
        bin_offsets = (text_idx - text_idx[0]) * 256
        for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(
                bin_offsets + values, minlength=len(batch_counts) * 256
            ).reshape(-1, 256)
            batch_counts[:, byte_idx] += histogram.astype(float) @ _BYTE_TO_BITS
    majority = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _segments(nodes: DataFrame, count: int) -> DataFrame:
    """Explode each node into one row per fingerprint ``segment``.

    The low 32 bits hold the segment's value, and the high bits hold its width and bit offset.
    """
    boundaries = [64 * i // count for i in range(count + 1)]
    segments = [
        F.shiftrightunsigned("fingerprint", low)
        .bitwiseAND((1 << high - low) - 1)
        .bitwiseOR(low << 40 | high - low << 32)
        for low, high in pairwise(boundaries)
    ]
    return nodes.withColumn("segment", F.explode(F.array(*segments)))


def _find_one_bit_neighbours(segments: DataFrame) -> DataFrame:
    """Find ``segment`` and ``partner`` pairs one bit apart by joining on wildcard variants."""
    wildcard = (
        "explode(sequence(0, int(shiftright(segment, 32) & 255) - 1)) AS wildcard"
    )
    variants = segments.selectExpr("segment", wildcard).selectExpr(
        "segment & ~shiftleft(1L, wildcard) | shiftleft(bigint(wildcard), 48) AS variant",
        "bit_get(segment, wildcard) AS hidden",
    )
    zeros, ones = (
        variants.filter(F.col("hidden") == bit).select("variant") for bit in (0, 1)
    )
    bit_cleared = f"variant & {2**48 - 1}L"
    bit_set = f"{bit_cleared} | shiftleft(1L, int(shiftright(variant, 48)))"
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast.
    pairs = zeros.join(ones.hint("merge"), "variant")
    return pairs.selectExpr(f"{bit_cleared} AS segment", f"{bit_set} AS partner")


def _candidate_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Return ``members`` and ``partners`` for tiles whose segments differ by at most one bit."""
    sizes = tiles.groupBy("segment").agg(F.sum(F.size("members")).alias("size"))
    self_pairs = sizes.filter("size > 1").selectExpr("segment", "segment AS partner")
    segment_pairs = self_pairs.unionByName(_find_one_bit_neighbours(sizes))
    partners = tiles.selectExpr("segment AS partner", "members AS partners")
    pairs = shuffle_join(
        shuffle_join(segment_pairs, tiles, "segment"), partners, "partner"
    )
    unique_pairs = pairs.filter(
        "segment <> partner OR members[0].fingerprint <= partners[0].fingerprint"
    )
    return unique_pairs.select("members", "partners").hint("rebalance")


def _verify_candidate_pairs(
    left_tiles: pa.Array, right_tiles: pa.Array, distance: int
) -> Iterator[Columns]:
    """Compare paired tiles by Hamming distance in bounded batches, yielding edges for matches."""
    (left_bits, left_nodes), (right_bits, right_nodes) = (
        [field.to_numpy() for field in tiles.flatten().flatten()]
        for tiles in (left_tiles, right_tiles)
    )
    tile_idx = offsets_to_segment_ids(
        sizes_to_offsets(left_tiles.value_lengths().to_numpy())
    )
    sizes = right_tiles.value_lengths().to_numpy()
    starts = sizes_to_offsets(sizes)[tile_idx]
    counts = sizes[tile_idx]
    for batch in slice_by_weight(counts, _PAIRS_PER_BATCH):
        left_idx = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
        right_idx = ranges(starts[batch], counts[batch])
        is_match = (
            np.bitwise_count(
                (left_bits[left_idx] ^ right_bits[right_idx]).view(np.uint64)
            )
            <= distance
        )
        yield _reduce_to_star_edges(
            left_nodes[left_idx[is_match]], right_nodes[right_idx[is_match]]
        )


def _reduce_to_star_edges(a: np.ndarray, b: np.ndarray) -> Columns:
    """Reduce edges to one from each non-root node to its root, preserving connected components."""
    nodes, edges = np.unique(np.concatenate([a, b]), return_inverse=True)
    edges = edges.reshape(2, len(a))
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    is_leaf = nodes[root] != nodes
    return nodes[is_leaf], nodes[root[is_leaf]]
