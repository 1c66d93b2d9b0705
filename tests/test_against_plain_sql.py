"""Test that each job matches its reference SQL query on typical, edge-case and empty tables."""

import pytest

from tests.support import assert_same_rows, run_duckdb_sql
from tillwise.directory import BATCH_JOBS
from tillwise.plain_sql import get_job_sql

JOBS_WITH_SQL = [name for name, job in BATCH_JOBS.items() if get_job_sql(job)]
# These jobs return a row for each table they build, even if that table is empty.
TABLE_MANAGEMENT_JOBS = [
    "run_all_reports",
    "run_on_named_tables",
    "refresh_named_tables",
    "stale_named_tables",
]
JOBS_WITHOUT_SQL = [
    name for name in BATCH_JOBS if name not in (*JOBS_WITH_SQL, *TABLE_MANAGEMENT_JOBS)
]


def assert_job_matches_sql(spark, name, folder):
    job = BATCH_JOBS[name]
    query = get_job_sql(job)
    result_df = job(spark, folder)
    assert_same_rows(
        result_df, run_duckdb_sql(query, folder), in_order="\nORDER BY" in query
    )
    return result_df


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(with_its_siblings, spark, sample_shop, name):
    with_its_siblings(lambda name: assert_job_matches_sql(spark, name, sample_shop))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcast_joins(
    with_its_siblings, hostile, awkward_shop, name
):
    def check(name):
        plan = (
            assert_job_matches_sql(hostile, name, awkward_shop)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        for slow_operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "EvalPython",
        ):
            assert slow_operator not in plan

    with_its_siblings(check)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_extreme_data(with_its_siblings, spark, extreme_shop, name):
    with_its_siblings(lambda name: assert_job_matches_sql(spark, name, extreme_shop))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_input(with_its_siblings, spark, empty_shop, name):
    with_its_siblings(lambda name: assert_job_matches_sql(spark, name, empty_shop))


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_jobs_without_sql_return_no_rows_on_empty_input(
    with_its_siblings, spark, empty_shop, name
):
    def check(name):
        assert BATCH_JOBS[name](spark, empty_shop).collect() == []

    with_its_siblings(check)
