"""Every job with reference SQL returns the SQL's rows, on sf0.01 and on the odd tables."""

import os

import pytest

from crossline import jobs, jobs_sql

from .compare import duckdb_over, same_rows

# Job functions by name, for the jobs that have reference SQL.
JOB_FUNCTIONS = {
    name: getattr(jobs, name) if hasattr(jobs, name) else getattr(jobs, f"{name}_job")
    for name in jobs_sql.ORACLE
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(jobs_sql.ORACLE))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    rows = JOB_FUNCTIONS[name](spark, folder).collect()
    ok, message = same_rows(rows, con.execute(jobs_sql.ORACLE[name]).fetchall())
    assert ok, message
