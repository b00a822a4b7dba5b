"""Compare jobs with their reference SQL, where available, on typical, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ordermart.jobs.registry import JOBS
from ordermart.jobs.sql import sql_for, statement_names
from tests.support.compare import to_multiset, run_sql

DATASET_FIXTURES = ["small_shop", "odd_shop", "empty_shop"]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since query planning dominates on small inputs."""

    def run_job(job: str, folder: str):
        result_df = JOBS[job](spark.newSession(), folder)
        return result_df.columns, to_multiset(result_df)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [
        (test.callspec.params["job"], test.callspec.params["shop"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (job, shop): pool.submit(run_job, job, request.getfixturevalue(shop))
        for job, shop in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [name for name in JOBS if name in statement_names()])
@pytest.mark.parametrize("shop", DATASET_FIXTURES)
def test_job_matches_reference_sql(request, results, job, shop):
    expected = run_sql(sql_for(job), request.getfixturevalue(shop))
    columns, rows = results[job, shop].result()
    assert columns == expected.columns
    assert rows == to_multiset(expected.fetchall())
