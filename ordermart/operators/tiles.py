"""Exact ``ntile`` over a whole table, without sorting or shuffling it.

Rows are ordered by a measure, ties by a unique key. A row's tile follows from comparing it with the
last row of each tile, so only those few rows have to be found. A sample suggests pivots on either
side of such a row, and a count gives the pivots' exact ranks, which narrows the search about
fiftyfold in two scans (Floyd and Rivest, "Expected time bounds for selection", 1975). Once few
enough rows lie between two known ranks, they are sorted. Sampling thus decides how long the search
takes, never what it finds.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ordermart.functions.literals import sql_literal
from ordermart.functions.sampling import uniform_draw
from ordermart.operators.frames import union_all

# The most rows, give or take the sampling error, that are ever sorted together.
SORT_LIMIT = 100_000

_MAX_ITERATIONS = 50


class _SortKey(NamedTuple):
    """Where a row stands in the order of one measure."""

    value: int | float | Decimal
    key: str | int | None


class _SortRange(NamedTuple):
    """The rows of one order that meet ``condition``, with ``skipped`` rows before them."""

    measure: str
    condition: str
    skipped: int
    sampled_share: float


def build_ntile_columns(
    rows: DataFrame,
    key: str,
    measures: Sequence[str],
    tiles: int,
    sort_limit: int = SORT_LIMIT,
) -> dict[str, Column]:
    """Per measure, an expression equal to ``ntile(tiles) OVER (ORDER BY measure, key)``.

    ``key`` must identify a row and may be null; the measures may not be. ``rows`` is scanned
    several times and so should be a stored table.
    """
    if tiles < 1:
        raise ValueError("There must be at least one tile.")
    total = rows.count()
    size, remainder = divmod(total, tiles)
    last_ranks = [
        tile * size + min(tile, remainder) for tile in range(1, min(tiles, total))
    ]
    points = _find_sort_keys_at_ranks(
        rows, key, measures, last_ranks, total, sort_limit
    )

    def tile(measure: str) -> Column:
        passed = [
            f"INT(NOT {_upper_bound_predicate(measure, key, points[measure][rank])})"
            for rank in last_ranks
        ]
        return F.expr(" + ".join(["1", *passed]))

    return {measure: tile(measure) for measure in measures}


def _find_sort_keys_at_ranks(
    rows: DataFrame,
    key: str,
    measures: Sequence[str],
    ranks: Sequence[int],
    total: int,
    sort_limit: int,
) -> dict[str, dict[int, _SortKey]]:
    """Per measure, the points by rank, among them all of ``ranks``. The searches share jobs."""
    known: dict[str, dict[int, _SortKey]] = {measure: {} for measure in measures}
    for step in range(_MAX_ITERATIONS):
        wanted: dict[_SortRange, set[int]] = {}
        for measure in measures:
            for rank in set(ranks) - known[measure].keys():
                span = _find_bounding_range(
                    rank, measure, key, known[measure], total, sort_limit
                )
                wanted.setdefault(span, set()).update(
                    _get_candidate_positions(rank, span)
                )
        if not wanted:
            return known

        pivots = []
        for span, row in _fetch_rows_at_positions(rows, key, wanted, seed=step):
            point = _SortKey(row[span.measure], row[key])
            if span.sampled_share < 1:
                pivots.append((span.measure, point))
            else:
                known[span.measure][span.skipped + row["_position"]] = point
        if pivots:
            counts = [
                f"count_if({_upper_bound_predicate(measure, key, point)})"
                for measure, point in pivots
            ]
            for (measure, point), rank in zip(pivots, rows.selectExpr(counts).first()):
                known[measure][rank] = point
    raise ValueError(f"Cannot place the tile boundaries; does {key} identify a row?")


def _find_bounding_range(
    rank: int,
    measure: str,
    key: str,
    known: Mapping[int, _SortKey],
    total: int,
    sort_limit: int,
) -> _SortRange:
    """The rows between the nearest known points on either side of ``rank``."""
    below = max((other for other in known if other < rank), default=0)
    above = min((other for other in known if other > rank), default=total)
    after = (
        f"NOT {_upper_bound_predicate(measure, key, known[below])}"
        if below in known
        else "true"
    )
    through = (
        _upper_bound_predicate(measure, key, known[above]) if above in known else "true"
    )
    return _SortRange(
        measure, f"{after} AND {through}", below, min(1.0, sort_limit / (above - below))
    )


def _get_candidate_positions(rank: int, span: _SortRange) -> set[int]:
    """Where ``rank`` lies in a whole span; in a sample, three standard deviations to each side."""
    if span.sampled_share == 1:
        return {rank - span.skipped}
    expected = (rank - span.skipped) * span.sampled_share
    margin = 3 * math.sqrt(expected)
    return {max(1, math.floor(expected - margin)), math.ceil(expected + margin)}


def _fetch_rows_at_positions(
    rows: DataFrame, key: str, wanted: Mapping[_SortRange, Collection[int]], seed: int
) -> list[tuple[_SortRange, Row]]:
    """Sort the sampled share of each span, and fetch the rows at the wanted positions."""
    spans = list(wanted)
    drawn = rows.withColumn("_draw", uniform_draw(key, "pivots", seed))

    def members(measure: str) -> DataFrame:
        cases = " ".join(
            f"WHEN {span.condition} AND _draw < {sql_literal(span.sampled_share)} THEN {index}"
            for index, span in enumerate(spans)
            if span.measure == measure
        )
        return drawn.selectExpr(key, measure, f"CASE {cases} END AS _span")

    # One branch per measure keeps the generated code short enough for the JVM to compile it.
    measures = list(dict.fromkeys(span.measure for span in spans))
    position = (
        f"row_number() OVER (PARTITION BY _span ORDER BY {', '.join(measures)}, {key})"
    )
    is_wanted = " OR ".join(
        f"_span = {index} AND _position IN ({', '.join(map(str, wanted[span]))})"
        for index, span in enumerate(spans)
    )
    found = (
        union_all(members(measure) for measure in measures)
        .filter("_span IS NOT NULL")
        .selectExpr("*", f"{position} AS _position")
        .filter(is_wanted)
    )
    return [(spans[row["_span"]], row) for row in found.collect()]


def _upper_bound_predicate(measure: str, key: str, point: _SortKey) -> str:
    """The condition, never null, that a row comes no later than ``point``. Null keys come first."""
    value = sql_literal(point.value)
    key_up_to = f"coalesce({key} <= {sql_literal(point.key)}, {key} IS NULL)"
    return f"({measure} < {value} OR {measure} = {value} AND {key_up_to})"
