"""Tests for recall and exact scoring in LSH approximate nearest neighbour search."""

import numpy as np
import pytest

from ordermart.llm.cross_polytope import (
    CrossPolytopeTables,
    select_cheapest_index,
    hadamard_transform,
)
from ordermart.llm.neighbours import (
    SearchConfig,
    measure_recall,
    nearest_neighbours,
    streaming_top_k,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support.shop import make_df


def vectors(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert hadamard_transform(np.eye(8)) == pytest.approx(
        np.kron(h2, np.kron(h2, h2)) / 8**0.5
    )


def test_probes_start_at_query_cell_and_cover_all_cells_in_stable_order():
    queries = np.random.default_rng(1).normal(size=(20, 10))
    index = CrossPolytopeTables(dimensions=10, tables=2, bits=8, seed=1)
    all_cells = index.cells(queries, 256)
    assert (np.sort(all_cells.reshape(20, -1)) == np.arange(512)).all()
    assert (index.cells(queries) == all_cells[:, :, :1]).all()
    assert (index.cells(queries, 9) == all_cells[:, :, :9]).all()


@pytest.mark.parametrize(
    ("noise", "probe_cost"), [(0.05, 0.04), (1, 0.04), (1, 2), (0.5, 20)]
)
def test_cheapest_index_matches_exhaustive_search(noise, probe_cost):
    queries, offsets = np.random.default_rng(3).normal(size=(2, 200, 16))
    neighbours = queries + noise * offsets
    indexes = [
        CrossPolytopeTables(16, num_tables, bits=8, seed=1)
        for num_tables in (1, 2, 4, 8)
    ]
    costs = {}
    for index in indexes:
        hits = (index.cells(queries, 256) == index.cells(neighbours)).any(axis=1)
        num_probes = next(
            n for n in range(1, 257) if hits[:, :n].any(axis=1).sum() >= 190
        )
        costs[index, num_probes] = index.tables * (1 + num_probes * probe_cost)
    selected = select_cheapest_index(indexes, queries, neighbours, 0.95, probe_cost)
    assert costs[selected] == min(costs.values())


@pytest.mark.parametrize(
    "settings", [{"tables": ()}, {"tables": (0, 2)}, {"recall": 1.1}]
)
def test_rejects_invalid_search_config(settings):
    with pytest.raises(ValueError):
        SearchConfig(**settings)


@pytest.mark.parametrize("room", [0, 25, 1_000])
def test_streaming_top_k_handles_ties_and_duplicates(room):
    def brute_force_top_k(blocks):
        pairs = {
            (q, -score, v)
            for block in blocks
            for q, v, score in zip(*block, strict=True)
        }
        return [
            sorted(pair for pair in pairs if pair[0] == query)[:3]
            for query in range(-5, 5)
        ]

    rng = np.random.default_rng(4)
    sizes = (0, 9, 400, 1, 90)
    candidates = [
        (*rng.integers(-5, 5, (2, n)), rng.integers(0, 3, n) / 2) for n in sizes
    ]
    combined = list(streaming_top_k(candidates, 3, room))
    assert brute_force_top_k(combined) == brute_force_top_k(candidates)
    assert all(len(query_ids) <= 30 for query_ids, _, _ in combined)


def test_recall_holds_out_of_sample_with_many_exact_and_near_duplicates(spark):
    matrix = np.random.default_rng(2).normal(size=(3000, 24))
    matrix[::3], matrix[1::3] = matrix[0], matrix[1] + matrix[1::3] / 100
    vectors_df = vectors(spark, list(enumerate(matrix.tolist())))
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    result_df = nearest_neighbours(
        vectors_df,
        queries_df,
        5,
        SearchConfig(cell_rows=16, sample_queries=100, tile_size=64),
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = (unit_vectors @ unit_vectors.T).round(13) - 9 * np.eye(len(unit_vectors))
    expected = {
        (q, v)
        for q in range(0, 3000, 5)
        for v in np.argsort(-cosines[q], kind="stable")[:5]
    }
    actual = sorted(result_df.collect())
    assert [row[:2] for row in actual] == [
        (q, rank) for q in range(0, 3000, 5) for rank in range(1, 6)
    ]
    assert all(
        row.score == pytest.approx(cosines[row.query_id, row.vec_id], abs=1e-12)
        for row in actual
    )
    assert [row.vec_id for row in actual[:5]] == [3, 6, 9, 12, 15]
    recall = len(expected & {(row.query_id, row.vec_id) for row in actual}) / len(
        expected
    )
    assert measure_recall(
        result_df, vectors_df, queries_df, 5, sample_queries=600
    ) == pytest.approx(recall)
    assert recall >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (0, [1e300, 0.0]),
        (1, [1e-300]),
        (2, [-1.0, 0.0]),
        (3, [0.0, 2.0]),
        (3, [0.0, 2.0]),
    ]
    vectors_df = vectors(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 5, SearchConfig(recall=0.1)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 1.0),
        (0, 2, 3, 0.0),
        (0, 3, 2, -1.0),
    ]
