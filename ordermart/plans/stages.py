"""Standalone stages that read the stored output of upstream stages instead of the source.

Stages never modify their inputs, and raise an error naming any missing or incomplete table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermart.delivery import features
from ordermart.delivery.experiments import Holdout
from ordermart.delivery.forest import MODEL_FOLDER
from ordermart.operators.frames import union_with_label
from ordermart.plans.warehouse import Warehouse

STAGE_NAMES = ("fact", "register", "check", "train")


def run_stage(
    warehouse: Warehouse, name: str, database: str | None = None
) -> DataFrame:
    """Run one stage and return its metrics as ``label`` and ``figure``; training adds ``auc``."""
    match name:
        case "fact":
            return _build_fact(warehouse)
        case "register":
            return _register_tables(warehouse, database)
        case "check":
            return warehouse.check().selectExpr(
                "check_name AS label", "rows_failed AS figure"
            )
        case "train":
            return _train_model(warehouse)
    raise ValueError(
        f"Unknown stage {name!r}; the stages are {', '.join(STAGE_NAMES)}."
    )


def _build_fact(warehouse: Warehouse) -> DataFrame:
    tables = warehouse.clean_tables()
    warehouse.write_fact(tables, tables.sales)
    totals = warehouse.fact_sales.read().selectExpr(
        "count(*) AS fact_rows", "coalesce(sum(cust_key), 0) AS cust_key_total"
    )
    return totals.unpivot([], totals.columns, "label", "figure")


def _register_tables(warehouse: Warehouse, database: str | None) -> DataFrame:
    catalog = warehouse.register(database)
    row_counts = {
        name: catalog.table(name).selectExpr("count(*) AS figure")
        for name in warehouse.star
    }
    return union_with_label("label", row_counts)


def _train_model(warehouse: Warehouse) -> DataFrame:
    holdout = Holdout.run(features.delivery_features(warehouse.clean_tables()))
    holdout.model.save(warehouse.spark, f"{warehouse.root}/{MODEL_FOLDER}")
    metric_cols = ["late_count", "on_time_count", "tree_count"]
    metrics = holdout.summary().unpivot("auc", metric_cols, "label", "figure")
    return metrics.select("label", "figure", "auc")
