"""Tests for the CLI, run in-process with the shared Spark session."""

import pytest

from ordermart.cli import main
from ordermart.jobs.registry import JOBS
from tests.support.compare import to_multiset, run_reference_query


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_cli(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        assert main([*args, "--output", output_path], spark) == 0
        return spark.read.parquet(output_path)

    return run_cli


def test_jobs_command_lists_all_jobs_with_summaries(capsys):
    assert main(["jobs"]) == 0
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(summaries) == list(JOBS)
    assert all(summary.endswith(".") for summary in summaries.values())


def test_jobs_command_prints_full_description_of_named_job(capsys):
    assert main(["jobs", "rfm_segments"]) == 0
    assert "Champions" in capsys.readouterr().out


def test_run_command_prints_job_result(spark, odd_shop, capsys):
    assert main(["run", "class_balance", odd_shop], spark) == 0
    assert "late_ratio" in capsys.readouterr().out


def test_run_command_rejects_unsupported_options_and_sources(spark, odd_shop):
    with pytest.raises(SystemExit, match="takes no --cutoff"):
        main(["run", "top_states", odd_shop, "--cutoff", "2018-01-01"], spark)
    with pytest.raises(SystemExit, match="not a database"):
        main(["run", "top_states", "jdbc:derby:memory:shop"], spark)


def test_update_with_unchanged_source_preserves_refresh_totals(
    result_of, odd_shop, tmp_path
):
    args = [str(tmp_path), "--parquet", odd_shop, "--database", "from_the_shell"]
    totals = to_multiset(run_reference_query("refresh_warehouse", odd_shop))
    assert to_multiset(result_of("refresh", *args)) == totals
    assert to_multiset(result_of("update", *args)) == totals


def test_reports_and_sql_read_stored_star_schema(result_of, odd_warehouse, odd_shop):
    root = odd_warehouse.root
    assert to_multiset(result_of("reports", root)) == to_multiset(
        run_reference_query("run_report_suite", odd_shop)
    )
    assert to_multiset(result_of("dashboard", root)) == to_multiset(
        run_reference_query("refresh_dashboard", odd_shop)
    )
    by_state = [
        row[1:]
        for row in run_reference_query("sliced_dashboard", odd_shop)
        if row[0] == "state"
    ]
    assert to_multiset(
        result_of("dashboard", root, "--state", "VK", "ZU")
    ) == to_multiset(by_state)
    assert (
        result_of("sql", root, "SELECT count(*) AS days FROM dim_date").first().days
        == 1096
    )


def test_report_stage_and_diff_commands(result_of, odd_warehouse, odd_shop):
    root = odd_warehouse.root
    assert to_multiset(result_of("report", root, "top_states")) == to_multiset(
        run_reference_query("top_states", odd_shop)
    )
    assert dict(result_of("stage", root, "register").collect())["dim_date"] == 1096
    assert result_of("diff", root, root).collect() == []


def test_check_command_fails_only_on_integrity_violations(spark, own_warehouse):
    assert main(["check", own_warehouse.root], spark) == 0
    own_warehouse.dim_customer.revise(lambda df: df.filter("cust_key > 10"))
    assert main(["check", own_warehouse.root], spark) == 1


@pytest.mark.parametrize("command", ["reports", "dashboard", "check"])
def test_missing_warehouse_root_is_rejected_and_not_created(spark, tmp_path, command):
    with pytest.raises(SystemExit, match="no finished star"):
        main([command, str(tmp_path / "nowhere")], spark)
    assert not any(tmp_path.iterdir())
