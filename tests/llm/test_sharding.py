"""Tests that contiguous shards are optimally balanced and never split a group."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random
from zlib import crc32

import numpy as np
import pytest

from ordermart.llm import sharding
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support.compare import to_multiset
from tests.support.shop import make_df


def optimal_max_shard_size(sizes, num_shards):
    """Minimize the largest shard size over all contiguous partitions using dynamic programming."""
    prefix_sums = np.array([0, *accumulate(sizes)])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best[: n + 1], end - prefix_sums[: n + 1]).min()
                for n, end in enumerate(prefix_sums)
            ]
        )
    return best[-1]


@pytest.mark.parametrize(
    ("groups", "key_bits", "shards", "giant"),
    [
        (3000, 60, 8, 1),
        (2000, 14, 5, 1),
        (1500, 35, 8, 400_000),
        (3, 60, 8, 1),
        (50, 60, 1, 1),
    ],
)
def test_plan_minimizes_max_shard_size(spark, groups, key_bits, shards, giant):
    rng = Random(groups)
    keys = sorted(rng.sample(range(2**key_bits), groups))
    sizes = [rng.randint(1, 1000) for _ in keys]
    sizes[groups // 3] = giant
    plan = sharding.plan_shards(
        make_df(spark, "key long, size long", list(zip(keys, sizes))), shards
    )
    shard_sizes = np.add.reduceat(sizes, plan.first_rows)
    assert len(shard_sizes) == min(shards, groups)
    assert shard_sizes.max() == optimal_max_shard_size(sizes, shards)


def test_edge_case_rows_get_contiguous_slots_and_duplicates_are_colocated(spark):
    rows = make_edge_case_rows() + [(n, f"text {max(n, 200)}") for n in range(100, 400)]
    manifest = sharding.assign_shards(documents(spark, rows), 4).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert to_multiset(row[:3] for row in manifest) == to_multiset(
        (doc_id, len(text) + 1, crc32(text)) for doc_id, text in encoded
    )
    shards_by_checksum = defaultdict(set)
    for row in manifest:
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())
    counts = Counter(row.shard for row in manifest)
    assert sorted(row[3:] for row in manifest) == [
        (shard, slot) for shard in range(4) for slot in range(counts[shard])
    ]


def test_written_shards_match_manifest(spark, tmp_path):
    rows = [(n, "word " * (n % 23)) for n in range(100)]
    sharding.write_shards(documents(spark, rows), 3, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    manifest_df = sharding.assign_shards(documents(spark, rows), 3)
    assert to_multiset(written_df["doc_id", "shard", "slot"]) == to_multiset(
        manifest_df["doc_id", "shard", "slot"]
    )
    assert to_multiset(written_df["doc_id", "text"]) == to_multiset(rows)
