"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec, defaulting to zstd since Snappy compresses random IDs poorly."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_entry_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def list_partition_values(
    spark: SparkSession, parent: str, partition_col: str
) -> list[int]:
    """Return the sorted values of the ``<partition_col>=<integer>`` directories in ``parent``."""
    parts = [name.partition("=") for name in list_entry_names(spark, parent)]
    return sorted(int(value) for name, _, value in parts if name == partition_col)


def count_writes(spark: SparkSession, directory: str) -> int:
    """Count the Spark writes with files in ``directory``. Part files of one write share a UUID."""
    return len(
        set(
            re.findall(
                r"part-\d+-([0-9a-f-]{36})",
                " ".join(list_entry_names(spark, directory)),
            )
        )
    )


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent``. Only that directory is deleted on exit."""
    fs, temp_dir = _locate(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    if not fs.mkdirs(temp_dir):
        raise OSError(f"Cannot create a working folder in {parent}.")
    fs.deleteOnExit(temp_dir)
    return temp_dir.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a temporary directory in ``parent`` and delete it when the context exits."""
    temp_dir = make_temporary_folder(spark, parent, prefix)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _locate(spark, temp_dir)
        fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a short text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a short text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
