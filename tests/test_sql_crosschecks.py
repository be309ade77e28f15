"""Test that every job with reference SQL exactly matches DuckDB's result on the same tables."""

import pytest

from starmart.cli import all_jobs
from starmart.crosscheck import get_reference_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in all_jobs().items() if get_reference_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(
        JOBS_WITH_SQL[name](spark, awkward_dir), JOBS_WITH_SQL[name], awkward_dir
    )
