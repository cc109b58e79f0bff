"""Tests that every job with an equivalent SQL query returns the same result as that query."""

import pytest

from labourlake.cli import find_jobs
from labourlake.equivalent_sql import get_equivalent_sql, list_jobs_with_sql
from tests.support.compare import assert_matches_sql, get_physical_plan

JOBS = find_jobs()


@pytest.mark.parametrize("job", list_jobs_with_sql())
def test_job_matches_equivalent_sql(spark, any_lake, job):
    actual_df = JOBS[job](spark, any_lake)
    assert_matches_sql(actual_df, get_equivalent_sql(job), any_lake)
    plan = get_physical_plan(actual_df)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan
