"""Check that every job with a DuckDB reference query returns the same rows as that query."""

import pytest

from tests.support.tables import assert_rows_equal, run_duckdb, to_tuples
from wardlake.plans.catalog import JOBS
from wardlake.plans.cross_check import build_duckdb_sql, list_jobs_with_sql


@pytest.mark.parametrize("job", list_jobs_with_sql())
def test_job_matches_reference_sql(setting, job):
    spark, data_dir = setting
    expected = run_duckdb(data_dir, build_duckdb_sql(job))
    result_df = JOBS[job](spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, to_tuples(expected))
