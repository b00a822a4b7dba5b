"""Tests for SimHash fingerprints and connected components against a brute-force reference."""

from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ordermart.llm import groups, simhash
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support.compare import to_multiset
from tests.support.shop import make_df


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def with_components(rows, max_distance):
    ids, fingerprints = np.array([row for row in rows if row[0] is not None]).T
    adjacency = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    )
    while (ids != (ids := np.where(adjacency, ids, ids.max()).min(axis=1))).any():
        pass
    components = dict(zip(fingerprints.tolist(), ids.tolist()))
    return [(*row, components.get(row[1])) for row in rows]


def test_near_duplicates_match_brute_force_on_edge_cases_and_edited_texts(spark):
    text = generate_text(Random(2), 400)
    rows = make_edge_case_rows() + [
        (100 + n, f"{text} {generate_text(Random(n), n)}") for n in range(40)
    ]
    expected = with_components(
        [(doc_id, reference_simhash(text)) for doc_id, text in rows], 3
    )
    assert to_multiset(
        simhash.find_near_duplicates(documents(spark, rows))
    ) == to_multiset(expected)


@pytest.mark.parametrize("size", [1, 5])
def test_fingerprints_with_custom_shingle_size(spark, size):
    expected = [
        (doc_id, reference_simhash(text, size))
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(
        simhash.fingerprints(documents(spark, make_edge_case_rows()), size)
    ) == to_multiset(expected)


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_clustering_handles_chains_and_skewed_segments(spark, distance):
    rng, fingerprints = Random(distance), []
    for mutable_bits in (range(64), range(64), range(32), range(32, 64), range(28, 36)):
        current = rng.getrandbits(64)
        for _ in range(120):
            current ^= sum(
                1 << bit
                for bit in rng.sample(mutable_bits, rng.choice([0, 1, 2, 3, 3, 4, 5]))
            )
            fingerprints.append(to_signed_int64(current))
    rows = list(zip(rng.sample(range(10_000), len(fingerprints)), fingerprints))
    clustered_df = simhash.cluster_fingerprints(
        make_df(spark, "doc_id long, fingerprint long", rows), distance, 16
    )
    assert to_multiset(clustered_df) == to_multiset(with_components(rows, distance))


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = Random(1).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(200, 300)), (900, 900)]
    roots = dict(
        groups.connected_components(make_df(spark, "a long, b long", edges)).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 500], 200
    )


def test_hot_key_is_split_into_bounded_tiles(spark):
    skewed_df = spark.range(3000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    tiles = [
        tile.members
        for tile in groups.group_into_tiles(skewed_df, "key", ["id"], 50).collect()
    ]
    assert sorted(member.id for tile in tiles for member in tile) == list(range(3000))
    assert max(map(len, tiles)) < 100


def test_corpus_sized_tables_are_not_broadcast(spark, monkeypatch, capsys):
    def with_explain(func):
        return lambda df, *args: df.explain() or func(df, *args)

    for module, name in (
        (simhash, "map_batches"),
        (simhash, "materialize"),
        (groups, "materialize"),
    ):
        monkeypatch.setattr(module, name, with_explain(getattr(module, name)))
    fingerprints_df = spark.range(40).selectExpr(
        "id AS doc_id", "shiftleft(1L, INT(id)) - 1 AS fingerprint"
    )
    clustered_df = simhash.cluster_fingerprints(fingerprints_df)
    clustered_df.explain()
    plans = capsys.readouterr().out
    assert "variant" in plans and "Broadcast" not in plans
    assert [row.component_id for row in clustered_df.collect()] == [0] * 40
