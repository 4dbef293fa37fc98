"""Tests that each job with a reference SQL statement matches its output on regular, edge-case and empty tables."""

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from hitsieve.cli import discover_jobs
from tests.support import assert_same_rows, in_background, run_sql, tiny_limits

JOBS = discover_jobs()
SQL_STATEMENTS = {
    name: sql
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    if (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}


def start_jobs(spark, data_dir):
    def run_job_and_sql(name):
        return JOBS[name](spark, data_dir).toArrow(), run_sql(
            SQL_STATEMENTS[name], data_dir
        )

    return in_background(
        {name: partial(run_job_and_sql, name) for name in SQL_STATEMENTS}
    )


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def results(request, spark):
    with start_jobs(spark, request.getfixturevalue(request.param)) as futures:
        yield futures


@pytest.fixture(scope="module")
def results_as_if_large(spark, odd_dir):
    with tiny_limits(spark), start_jobs(spark, odd_dir) as futures:
        yield futures


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(request, results, name):
    actual, expected = results[name].result()
    assert len(expected) or request.node.callspec.params["results"] != "data_dir"
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql_without_broadcast(results_as_if_large, name):
    assert_same_rows(*results_as_if_large[name].result())
