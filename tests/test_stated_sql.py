"""Tests that each job with a reference SQL query returns exactly that query's result."""

import pytest

from tallyhouse.plans.catalog import discover_jobs, get_reference_sql
from tests.support import (
    LARGE_TABLE_CONF,
    assert_rows_equal,
    run_selected_jobs,
    run_sql,
    session_settings,
)

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample):
    return run_selected_jobs(request, spark, sample)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward):
    with session_settings(spark, LARGE_TABLE_CONF):
        return run_selected_jobs(request, spark, awkward)


def check(job_run, source, job):
    expected = run_sql(source, get_reference_sql(job))
    columns, rows = job_run.result()
    assert expected, "the tables should give this job something to find"
    assert columns == list(expected[0])
    assert_rows_equal(rows, expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_reference_sql_on_sample_data(on_sample, sample, name):
    check(on_sample[name], sample, JOBS_WITH_SQL[name])


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_reference_sql_on_edge_cases_across_many_partitions(
    on_awkward, awkward, name
):
    check(on_awkward[name], awkward, JOBS_WITH_SQL[name])
