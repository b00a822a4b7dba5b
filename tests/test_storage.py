"""Tests for Parquet tables, scratch folders and the catalog."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from ordermart.schemas import INT, schema
from ordermart.session import run_concurrently
from ordermart.sources.catalog import CatalogDatabase
from ordermart.sources.files import exists
from ordermart.sources.scratch import materialize, scratch_scope, get_shared_folder
from ordermart.sources.tables import ParquetTable
from tests.support.compare import to_multiset, get_file_mtimes
from tests.support.shop import make_df


@pytest.fixture
def table(spark, tmp_path):
    parquet_table = ParquetTable(spark, str(tmp_path / "numbers"), schema(n=INT))
    parquet_table.overwrite(make_df(spark, "n INT", [(1,)]))
    return parquet_table


def add_ten(rows):
    return rows.selectExpr("n + 10 AS n", "n AS before")


def test_overwrite_rejects_schema_mismatch_before_writing(spark, table):
    with pytest.raises(ValueError, match="n:int"):
        table.overwrite(make_df(spark, "n DOUBLE", [(2.0,)]))
    assert to_multiset(table.read()) == to_multiset([(1,)])


def test_failed_revise_leaves_table_unchanged(table):
    with pytest.raises(PySparkException):
        table.revise(lambda rows: rows.selectExpr("INT(1 / (n - 1)) AS n"))
    assert to_multiset(table.revise(add_ten)) == to_multiset([(11, 1)])
    assert to_multiset(table.read()) == to_multiset([(11,)])


def test_revise_recovers_from_interrupted_overwrite(table, monkeypatch):
    original_overwrite = ParquetTable.overwrite

    def fail_midway(target, rows):
        original_overwrite(target, rows.selectExpr("INT(1 / (n - 11)) AS n"))

    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(ParquetTable, "overwrite", fail_midway)
        table.revise(add_ten)
    assert not table.is_complete()
    assert to_multiset(table.revise(add_ten)) == to_multiset([(21, 11)])


def test_revise_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ParquetTable(spark, str(tmp_path / "nothing"), schema(n=INT)).revise(add_ten)


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    before_df = materialize(spark.range(3), "numbers")
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, lambda: materialize(before_df, "copy"))
        assert scoped_df.count() == 3
    after_df = materialize(before_df, "copy")
    assert not any(exists(spark, file) for file in scoped_df.inputFiles())
    assert not any("scope" in file for file in after_df.inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


def test_registered_tables_are_external_and_listed_without_views(spark, odd_warehouse):
    spark.range(1).createOrReplaceTempView("a_view")
    catalog = odd_warehouse.register()
    odd_warehouse.register(catalog.name)
    assert catalog.table_names() == sorted(odd_warehouse.star)
    mtimes_before = get_file_mtimes(odd_warehouse.root)
    spark.sql(f"DROP DATABASE {catalog.name} CASCADE")
    assert get_file_mtimes(odd_warehouse.root) == mtimes_before


def test_sql_resolves_unqualified_table_names_without_changing_current_database(
    spark, odd_warehouse
):
    dates_df = odd_warehouse.register().sql(
        "SELECT * FROM dim_date WHERE year = :y", {"y": 2016}
    )
    assert spark.catalog.currentDatabase() == "default"
    assert dates_df.count() == 366


def test_register_rejects_existing_name_with_different_location(
    odd_warehouse, own_warehouse
):
    with pytest.raises(ValueError, match="already declared"):
        own_warehouse.register(odd_warehouse.register().name)


def test_special_characters_are_allowed_in_paths_but_not_database_names(
    spark, tmp_path
):
    table = ParquetTable(spark, str(Path(tmp_path, "it's here")), schema(n=INT))
    table.overwrite(make_df(spark, "n INT", [(1,)]))
    catalog = CatalogDatabase.create(spark, None, str(tmp_path / "catalog"))
    for _ in range(2):
        catalog.register({"numbers": table})
    assert to_multiset(catalog.table("numbers")) == to_multiset([(1,)])
    with pytest.raises(ValueError, match="plain database name"):
        CatalogDatabase(spark, "a; b")
