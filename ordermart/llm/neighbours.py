"""Approximate nearest neighbour search by cosine similarity, using cross-polytope LSH.

Each vector is indexed in one cell (hash bucket) per table, and each query probes several cells.
The two sides are equi-joined on the cell in bounded-size tiles, where candidates are reranked by
exact cosine similarity. The number of cells grows with the number of vectors. Each extra table
shuffles all vectors again, and each extra probe shuffles all queries again. The search picks the
cheapest combination that reaches the target recall on a query sample, measured against brute-force
ground truth.

Rows are dropped if the id or vector is null, or if the vector is zero or has a null or non-finite
component. Shorter vectors are zero-padded. Duplicate rows count once and other columns are dropped.
The result is empty if there are no queries or no vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.cross_polytope import CrossPolytopeTables, select_cheapest_index
from ordermart.llm.groups import tiled_join
from ordermart.llm.tasks import Batches, Columns, map_batches
from ordermart.llm.texts import sizes_to_offsets
from ordermart.operators.frames import union_all
from ordermart.sources.scratch import materialize

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_ELEMENTS_PER_BATCH = 2**19
# Probes cost more: an indexed vector is only shuffled, while a query also scans a whole cell.
_PROBE_WEIGHT = 2


@dataclass(frozen=True)
class SearchConfig:
    """Index layout and probing settings."""

    tables: tuple[int, ...] = (2, 3, 4, 6, 8)
    """Candidate hash table counts to try during tuning."""
    cell_rows: int = 128
    """Upper bound on the average number of vectors per cell."""
    recall: float = 0.97
    sample_queries: int = 256
    """Maximum number of queries sampled to tune the index. Only this sample is broadcast."""
    tile_size: int = 512
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.tables, default=0) < 1 or not 0 <= self.recall <= 1:
            raise ValueError("Need at least one table, and a recall from 0 to 1.")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the ``count`` approximate nearest neighbours of each query.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank``, ``vec_id``
    and ``score``. Vectors with the query's own id are excluded, and ties go to the smaller id.
    Queries with too few candidates are retried with more probes, so a query gets fewer than
    ``count`` results only if there are not enough vectors.
    """
    vectors = materialize(_deduplicate_vectors(vectors, count), "vectors")
    queries = materialize(_filter_valid_vectors(queries).distinct(), "queries")
    index, probes = _tune_index(vectors, queries, count, config)
    vector_cells = _assign_cells(vectors, index, 1)

    def rerank(batches: Batches) -> Iterator[Columns]:
        pairs = (_rerank(*batch.columns, index.dimensions, count) for batch in batches)
        return streaming_top_k(pairs, count)

    completed_results = []
    while True:
        query_cells = _assign_cells(queries, index, probes)
        tile_pairs = tiled_join(
            query_cells, vector_cells, "cell", vectors.columns, config.tile_size
        )
        neighbours = materialize(
            _rank_pairs(map_batches(tile_pairs, rerank, _PAIRS_SCHEMA), count),
            "neighbours",
        )
        completed_ids = neighbours.filter(F.col("rank") == count).select("query_id")
        queries = queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        if probes >= 2 ** index.bits or queries.count() == 0:
            return union_all([neighbours, *completed_results])
        completed_results.append(
            neighbours.join(completed_ids, "query_id", "left_semi")
        )
        probes *= 8


def measure_recall(
    neighbours: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    sample_queries: int = 256,
) -> float:
    """Return the recall of ``neighbours`` on a query sample, or 1 if there are no true neighbours.

    The sample is drawn independently of the one used to tune the index.
    """
    vectors = _filter_valid_vectors(vectors).distinct()
    queries = _filter_valid_vectors(queries).distinct()
    sample = queries.orderBy(F.xxhash64(F.lit("recall"), "vec_id")).limit(
        sample_queries
    )
    ground_truth = _brute_force_neighbours(
        vectors, sample, _max_dimensions(vectors, queries), count
    )
    hits = neighbours.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    compared = ground_truth.join(hits, ["query_id", "vec_id"], "left").fillna(
        {"hit": 0.0}
    )
    return compared.agg(F.coalesce(F.avg("hit"), F.lit(1.0))).first()[0]


def streaming_top_k(
    pair_batches: Iterable[Columns], count: int, buffer_size: int = 2**17
) -> Iterator[Columns]:
    """Reduce (query id, vector id, score) batches to the top ``count`` distinct pairs per query.

    The buffer is flushed whenever it exceeds ``buffer_size`` pairs, so the output may include extra
    pairs. Only pairs that cannot be in the top ``count`` are dropped.
    """
    buffer: list[Columns] = []
    for pairs in pair_batches:
        query_ids, vector_ids, scores = map(
            np.concatenate, zip(*buffer, pairs, strict=True)
        )
        order = np.lexsort((vector_ids, -scores, query_ids))
        equals_next = [
            column[order[1:]] == column[order[:-1]]
            for column in (query_ids, vector_ids, scores)
        ]
        order = np.delete(order, np.flatnonzero(np.all(equals_next, axis=0)))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
            < count
        ]
        buffer = [(query_ids[top_k], vector_ids[top_k], scores[top_k])]
        if len(top_k) > buffer_size:
            yield buffer.pop()
    yield from buffer


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_float32 = df.schema["embedding"].dataType.simpleString() == "array<float>"
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    return df.select(F.col("vec_id").cast("long"), embedding).dropna().filter(is_valid)


def _deduplicate_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """Keep the ``count + 1`` smallest ids for each distinct valid embedding.

    Duplicates tie on score and the smaller id wins, so only the first ``count`` can appear in a
    result, plus one in case the query itself is among them. Dropping the rest leaves the results
    unchanged and keeps heavily duplicated vectors cheap.
    """
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    ranked = _filter_valid_vectors(vectors).withColumn("copy", duplicate_rank)
    return ranked.filter(F.col("copy") <= count + 1).drop("copy").distinct()


def _max_dimensions(vectors: DataFrame, queries: DataFrame) -> int:
    return vectors.unionByName(queries).agg(F.max(F.size("embedding"))).first()[0] or 1


def _l2_normalize(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Scale vectors to unit length in double precision, avoiding intermediate overflow."""
    matrix = np.zeros((len(embeddings), dimensions))
    present = np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]
    matrix[present] = embeddings.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_batches(batches: Batches, elements_per_row: int) -> Iterator[pa.RecordBatch]:
    max_rows = max(1, _ELEMENTS_PER_BATCH // elements_per_row)
    for batch in batches:
        yield from (
            batch.slice(start, max_rows) for start in range(0, batch.num_rows, max_rows)
        )


def _assign_cells(df: DataFrame, index: CrossPolytopeTables, probes: int) -> DataFrame:
    """Explode each row by ``cell``, using its best ``probes`` cells in each hash table."""

    def compute_cells(batches: Batches) -> Iterator[Columns]:
        for batch in _split_batches(batches, index.dimensions + index.tables * probes):
            cells = index.cells(
                _l2_normalize(batch["embedding"], index.dimensions), probes
            )
            offsets = np.arange(len(cells) + 1) * cells[0].size
            yield *batch.columns, pa.ListArray.from_arrays(offsets, cells.ravel())

    embedding_type = df.schema["embedding"].dataType.simpleString()
    with_cells = map_batches(
        df, compute_cells, f"vec_id long, embedding {embedding_type}, cells array<long>"
    )
    return materialize(with_cells, "cells").select(
        *df.columns, F.explode("cells").alias("cell")
    )


def _top_k_pairs(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vector_ids: np.ndarray,
    unit_vectors: np.ndarray,
    count: int,
) -> Columns:
    """Return the ``count`` most similar vectors for each query, excluding self-matches."""
    id_order = np.argsort(vector_ids)
    vector_ids = vector_ids[id_order]
    # Unlike matmul, einsum sums a pair in the same order in every tile, which preserves ties.
    scores = np.einsum("qd,vd->qv", queries, unit_vectors[id_order]).clip(-1, 1)
    scores[query_ids[:, None] == vector_ids] = -np.inf
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    scores = np.take_along_axis(scores, top_k, axis=1)
    query_idx, rank_idx = np.nonzero(scores > -np.inf)
    return (
        query_ids[query_idx],
        vector_ids[top_k[query_idx, rank_idx]],
        scores[query_idx, rank_idx],
    )


def _rerank(
    query_tiles: pa.Array, vector_tiles: pa.Array, dimensions: int, count: int
) -> Columns:
    def unpack_tiles(tiles: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids, embeddings = tiles.flatten().flatten()
        for start, stop in pairwise(sizes_to_offsets(tiles.value_lengths().to_numpy())):
            yield ids[start:stop].to_numpy(), _l2_normalize(
                embeddings[start:stop], dimensions
            )

    tile_pairs = zip(unpack_tiles(query_tiles), unpack_tiles(vector_tiles), strict=True)
    top_pairs = [
        _top_k_pairs(*queries, *vectors, count) for queries, vectors in tile_pairs
    ]
    return [np.concatenate(column) for column in zip(*top_pairs, strict=True)]


def _rank_pairs(pairs: DataFrame, count: int) -> DataFrame:
    """Rank pairs by score and keep the top ``count`` distinct pairs per query.

    A pair found by several hash tables gets one rank, and each task shuffles only its local top k.
    """
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.select(
        "query_id", F.dense_rank().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= count).distinct()


def _brute_force_neighbours(
    vectors: DataFrame, sample: DataFrame, dimensions: int, count: int
) -> DataFrame:
    """Compute exact neighbours for a query sample, which must be small enough to broadcast."""
    ids, embeddings = (column.combine_chunks() for column in sample.toArrow().columns)
    sc = vectors.sparkSession.sparkContext
    broadcast_queries = sc.broadcast(
        (ids.to_numpy(), _l2_normalize(embeddings, dimensions))
    )

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in _split_batches(
            batches, dimensions + len(broadcast_queries.value[0])
        ):
            unit_vectors = _l2_normalize(batch["embedding"], dimensions)
            yield _top_k_pairs(
                *broadcast_queries.value,
                batch["vec_id"].to_numpy(),
                unit_vectors,
                count,
            )

    return _rank_pairs(map_batches(vectors, score_batches, _PAIRS_SCHEMA), count)


def _tune_index(
    vectors: DataFrame, queries: DataFrame, count: int, config: SearchConfig
) -> tuple[CrossPolytopeTables, int]:
    """Select the cheapest index and probe count that reach the target recall on a query sample."""
    num_vectors = vectors.count()
    dimensions = _max_dimensions(vectors, queries)
    sample = queries.orderBy(F.xxhash64("vec_id", F.lit(config.seed))).limit(
        config.sample_queries
    )
    ground_truth = _brute_force_neighbours(vectors, sample, dimensions, count)
    ground_truth = ground_truth.join(
        F.broadcast(sample.toDF("query_id", "query")), "query_id"
    )
    pairs = (
        vectors.join(F.broadcast(ground_truth), "vec_id")
        .select("query", "embedding")
        .toArrow()
    )
    query_vectors, neighbours = (
        _l2_normalize(column.combine_chunks(), dimensions) for column in pairs.columns
    )

    bits = max(1, (num_vectors // config.cell_rows).bit_length())
    indexes = [
        CrossPolytopeTables(dimensions, n, bits, config.seed) for n in config.tables
    ]
    probe_cost = _PROBE_WEIGHT * max(queries.count(), 1) / max(num_vectors, 1)
    return select_cheapest_index(
        indexes, query_vectors, neighbours, config.recall, probe_cost
    )
