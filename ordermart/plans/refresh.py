"""Resumable full refresh of a warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable
from itertools import takewhile
from typing import NamedTuple

from ordermart.operators.calendar import REPORTING_PERIOD, Period
from ordermart.plans.warehouse import Warehouse
from ordermart.sources import files
from ordermart.sources.operational import Source
from ordermart.sources.tables import ParquetTable

log = logging.getLogger(__name__)

STAGE_NAMES = ("raw_zone", "clean_zone", "dimensions", "fact")


class _Stage(NamedTuple):
    run: Callable[[], None]
    is_intact: Callable[[], bool]


def refresh(
    warehouse: Warehouse,
    source: Source,
    *,
    period: Period = REPORTING_PERIOD,
    resume: bool = False,
    stop_after: str = STAGE_NAMES[-1],
) -> list[str]:
    """Rebuild the warehouse stage by stage, and return the names of the stages that ran.

    With ``resume``, stages completed by the last refresh are skipped. A journal distinguishes their
    output from the complete but stale output of an earlier refresh. Once a stage runs, all
    downstream stages run too, so the fact table's foreign keys always match the dimensions.
    """
    if stop_after not in STAGE_NAMES:
        raise ValueError(
            f"Unknown stage {stop_after!r}; the stages are {', '.join(STAGE_NAMES)}."
        )
    stages = _build_stages(warehouse, source, period)
    journal_path = warehouse.refresh_journal
    recorded_stages = (
        files.read_text(warehouse.spark, journal_path).split() if resume else []
    )

    def is_completed(name: str) -> bool:
        return name in recorded_stages and stages[name].is_intact()

    completed = list(takewhile(is_completed, STAGE_NAMES))
    pending = list(STAGE_NAMES[len(completed) : STAGE_NAMES.index(stop_after) + 1])
    files.write_text(warehouse.spark, journal_path, "\n".join(completed))
    for name in pending:
        log.info("Running stage %s", name)
        stages[name].run()
        completed.append(name)
        files.write_text(warehouse.spark, journal_path, "\n".join(completed))
    return pending


def _build_stages(
    warehouse: Warehouse, source: Source, period: Period
) -> dict[str, _Stage]:
    def make_completion_check(*tables: ParquetTable) -> Callable[[], bool]:
        return lambda: all(table.is_complete() for table in tables)

    dimensions = [warehouse.dim_product, warehouse.dim_customer, warehouse.dim_date]
    return {
        "raw_zone": _Stage(
            lambda: warehouse.write_raw_zone(source),
            make_completion_check(*warehouse.raw.values()),
        ),
        "clean_zone": _Stage(
            lambda: warehouse.write_clean_zone(warehouse.raw_source()),
            make_completion_check(*warehouse.clean.values()),
        ),
        "dimensions": _Stage(
            lambda: warehouse.write_dimensions(warehouse.clean_tables(), period),
            make_completion_check(*dimensions, warehouse.price_history),
        ),
        "fact": _Stage(
            lambda: warehouse.write_fact(warehouse.clean_tables()), warehouse.is_in_step
        ),
    }
