"""Scratch directories on the cluster's shared storage, which survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources import files

# Thread-local Spark property, inherited by the child threads that run concurrent steps.
_SCOPE_KEY = "ordermart.scratch.folder"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage, kept until its scope or the application ends."""
    parent_dir = spark.sparkContext.getLocalProperty(_SCOPE_KEY) or get_shared_folder(
        spark
    )
    return files.make_temporary_folder(spark, parent_dir, f"ordermart-{label}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit. Intended for long-lived sessions.

    Results may read lazily from those directories, so write or collect them inside the block.
    """
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_KEY)
    with files.temporary_folder(
        spark, get_shared_folder(spark), "ordermart-scope"
    ) as scope_dir:
        sc.setLocalProperty(_SCOPE_KEY, scope_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_KEY, outer_scope)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back to avoid recomputation."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.parquet(path, compression=files.get_parquet_codec(spark))
    return spark.read.schema(rows.schema).parquet(path)
