"""Tests that every job with an exact result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from debutcast.jobs import JOBS, runs_without_options
from tests.helpers import STATEMENTS, assert_same_rows, run_sql
from tests.settings import as_if_large

WITHOUT_SQL = [
    name
    for name, job in JOBS.items()
    if name not in STATEMENTS and runs_without_options(job)
]


def run_selected_jobs(request, spark, data_dir):
    """Run the jobs for all selected tests that use the calling fixture, concurrently since each job is small."""
    jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(lambda name: JOBS[name](spark, data_dir).toArrow(), job)
            for job in jobs
        }


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    return run_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward_dir):
    with as_if_large(spark):
        return run_selected_jobs(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


@pytest.mark.parametrize("job", STATEMENTS)
def test_matches_sql_on_sample_tables(sample_runs, sample_dir, job):
    assert_same_rows(sample_runs[job].result(), run_sql(STATEMENTS[job], sample_dir))


@pytest.mark.parametrize("job", STATEMENTS)
def test_matches_sql_on_edge_case_tables_with_many_tasks(
    awkward_runs, awkward_dir, job
):
    expected = run_sql(STATEMENTS[job], awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(awkward_runs[job].result(), expected)


@pytest.mark.parametrize("job", STATEMENTS)
def test_matches_sql_on_empty_tables(empty_runs, empty_dir, job):
    assert_same_rows(empty_runs[job].result(), run_sql(STATEMENTS[job], empty_dir))


@pytest.mark.parametrize("job", WITHOUT_SQL)
def test_model_and_approximate_jobs_return_no_rows_for_empty_tables(empty_runs, job):
    assert empty_runs[job].result().num_rows == 0
