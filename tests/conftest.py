"""Shared SparkSession and dataset fixtures."""

from __future__ import annotations

import os
import shutil

import pytest

from ordermart.plans.warehouse import Warehouse, build_warehouse
from ordermart.session import build_session
from tests.support.odd_shop import generate_edge_case_tables
from tests.support.shop import write_input_tables

_SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.driver.memory": "4g",
    # This time zone has historical DST gaps at midnight, which must not affect naive timestamps.
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    # Tests are too short to benefit from the optimizing JIT compiler.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
}


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    """A local session with eight threads that retries failed tasks once to mimic a cluster."""
    session = build_session("local[8, 2]", _SPARK_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_shop() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_shop() -> str:
    """A dataset with enough orders to train a model."""
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_warehouse(spark, odd_shop, tmp_path_factory) -> Warehouse:
    """The edge-case dataset's star schema. Tests that modify it must use ``own_warehouse``."""
    return build_warehouse(spark, odd_shop, str(tmp_path_factory.mktemp("warehouse")))


@pytest.fixture
def own_warehouse(spark, odd_warehouse, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(shutil.copytree(odd_warehouse.root, tmp_path / "warehouse"))
    )
