"""Tests for byte-level exact deduplication across index layouts."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from ordermart.llm.exact_dedup import IndexLayout, build_index, find_exact_duplicates
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support.compare import to_multiset


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (
            doc_id,
            min(group)[2],
            len(group),
            doc_id == min(group)[2],
            sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for *_, doc_id in group
    ]


@pytest.mark.parametrize(
    "layout",
    [
        IndexLayout(),
        IndexLayout(2**30, max_depth=2, key_bits=2),
        IndexLayout(1, max_depth=6, key_bits=6),
    ],
    ids=["production", "collisions", "collisions-in-lanes"],
)
def test_duplicate_groups_match_brute_force(spark, layout):
    rows = make_edge_case_rows() + [
        (n, f"text {max(n, 400) // 2}" + " " * (n % 3)) for n in range(100, 900)
    ]
    assert to_multiset(
        find_exact_duplicates(documents(spark, rows), layout=layout)
    ) == to_multiset(brute_force_dedup(rows))


def test_index_splits_oversized_buckets_and_salts_hot_keys(spark, tmp_path):
    rows = [(n, f"{max(n, 1000):04}") for n in range(3000)]
    index = build_index(
        documents(spark, rows), str(tmp_path), IndexLayout(bucket_bytes=260 * 64)
    )
    slots = sorted(index.directory.collect())
    assert [row.slot for row in slots] == list(
        range(2 ** max(row.local_depth for row in slots))
    )
    assert len({row.local_depth for row in slots}) > 1
    slots_per_bucket = Counter(row.bucket for row in slots)
    assert all(
        slots_per_bucket[row.bucket] << row.local_depth == len(slots) for row in slots
    )
    bucket_counts = (
        spark.read.parquet(str(tmp_path / "buckets"))
        .groupBy("bucket", "lane")
        .count()
        .collect()
    )
    assert all(size <= (64 if lane is None else 128) for _, lane, size in bucket_counts)
    assert sum(size for *_, size in bucket_counts) == len(rows)
