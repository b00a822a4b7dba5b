"""Multiprobe cross-polytope LSH for unit vectors, based on Andoni et al. (2015).

Each hash function applies a pseudo-random rotation (three passes of random sign flips and the fast
Hadamard transform) and returns the nearest signed axis. A table's bucket ID is the concatenation of
several such hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

_ROTATION_PASSES = 3
# Pad low-dimensional vectors, for which the passes would yield only a few distinct rotations.
_MIN_WIDTH = 16
_CELLS_PER_BATCH = 2**19


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each column in ``O(d log d)`` time."""
    width, num_vectors = matrix.shape
    for level in range(width.bit_length() - 1):
        halves = matrix.reshape(width >> level + 1, 2, num_vectors << level)
        matrix = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return matrix.reshape(width, num_vectors) * width**-0.5


@dataclass(frozen=True)
class CrossPolytopeTables:
    """LSH tables with ``2**bits`` buckets each. A cell ID packs a table and bucket into one integer."""

    dimensions: int
    tables: int
    bits: int
    seed: int

    def cells(self, unit_vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return the top ``num_probes`` cells per vector and table, with the vector's own first."""
        table_cells = [
            self._probe(unit_vectors, table, num_probes) for table in range(self.tables)
        ]
        return np.stack(table_cells, axis=1)

    def probes_needed(
        self,
        queries: np.ndarray,
        neighbours: np.ndarray,
        recall: float,
        max_probes: float = np.inf,
    ) -> int | None:
        """Return the minimum probes per table needed to reach ``recall`` on query-neighbour pairs.

        Returns None if that exceeds ``max_probes``.
        """
        target_cells = self.cells(neighbours)
        probes_per_pair = np.full(len(queries), np.inf)
        num_probes = 1
        required_hits = int(np.ceil(recall * len(queries)))
        while (
            np.isfinite(probes_per_pair).sum() < required_hits
            and num_probes <= max_probes
        ):
            num_probes *= 4
            missed = np.flatnonzero(np.isinf(probes_per_pair))
            num_batches = min(
                len(missed),
                len(missed) * self.tables * num_probes // _CELLS_PER_BATCH + 1,
            )
            for batch in np.array_split(missed, num_batches):
                hits = (
                    self.cells(queries[batch], num_probes) == target_cells[batch]
                ).any(axis=1)
                probes_per_pair[batch] = np.where(
                    hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf
                )
        required_probes = np.sort(probes_per_pair)[:required_hits].max(initial=1)
        return int(required_probes) if required_probes <= max_probes else None

    def _probe(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        """Return one table's top cells, ranked by the vector's summed projections onto their axes."""
        cells = np.full((len(unit_vectors), 1), table)
        scores = np.zeros((len(unit_vectors), 1), np.float32)
        for projections in self._signed_axes(unit_vectors, table):
            if num_probes == 1:
                cells = cells * projections.shape[1] + projections.argmax(
                    axis=1, keepdims=True
                )
                continue
            top_axes, axis_scores = _top_k(projections, num_probes)
            # Prune candidates: the i-th best prefix with the j-th best axis is dominated by
            # i * j - 1 other pairs.
            ranks = np.outer(
                np.arange(cells.shape[1]) + 1, np.arange(top_axes.shape[1]) + 1
            )
            prefix, axis = np.nonzero(ranks <= num_probes)
            best, scores = _top_k(scores[:, prefix] + axis_scores[:, axis], num_probes)
            cells = np.take_along_axis(
                cells[:, prefix] * projections.shape[1] + top_axes[:, axis], best, 1
            )
        return cells

    def _signed_axes(
        self, unit_vectors: np.ndarray, table: int
    ) -> Iterator[np.ndarray]:
        """Yield the vectors' projections onto the signed axes of each hash function.

        The last hash function may use only a subset of the axes.
        """
        width = max(_MIN_WIDTH, 1 << (self.dimensions - 1).bit_length())
        padded = np.zeros((width, len(unit_vectors)), np.float32)
        padded[: self.dimensions] = unit_vectors.T
        rng = np.random.default_rng([self.seed, table])
        for remaining_bits in range(self.bits, 0, -width.bit_length()):
            rotated = padded
            for signs in rng.choice(np.float32([-1, 1]), (_ROTATION_PASSES, width, 1)):
                rotated = hadamard_transform(rotated * signs)
            projections = rotated[: 1 << remaining_bits - 1].T
            yield np.concatenate([projections, -projections], axis=1)


def select_cheapest_index(
    indexes: Iterable[CrossPolytopeTables],
    queries: np.ndarray,
    neighbours: np.ndarray,
    recall: float,
    probe_cost: float,
) -> tuple[CrossPolytopeTables, int]:
    """Return the cheapest index that reaches ``recall`` on the given pairs, and its probe count.

    Each table costs 1 plus ``probe_cost`` per probe. Larger indexes need fewer probes and are
    evaluated first, so smaller ones can be pruned as soon as they cannot beat the best cost.
    """
    best_cost = np.inf
    for index in sorted(indexes, key=lambda index: -index.tables):
        max_probes = (best_cost / index.tables - 1) / probe_cost
        if num_probes := index.probes_needed(queries, neighbours, recall, max_probes):
            best = (index, num_probes)
            best_cost = index.tables * (1 + num_probes * probe_cost)
    return best


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    indices = np.argsort(-values, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(values, indices, axis=1)
