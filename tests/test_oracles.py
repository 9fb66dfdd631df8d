"""Each job with reference SQL must return exactly the SQL's bag of rows, on the
regular tables and on the small tables full of odd rows."""

import os

import pytest

from depotflow import runs
from depotflow.jobs.reference_sql import plain_sql, sql_with_repair

from .compare import assert_same_bag, duckdb_over

ORACLES = {**plain_sql(), **sql_with_repair()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, folder, name):
    con = duckdb_over(folder)
    result = getattr(runs, name)(spark, folder)
    sql_columns = con.sql(ORACLES[name]).columns
    if "created_at" in result.columns and "created_at" not in sql_columns:
        # the load time is the clock at run time; the SQL states everything else
        result = result.drop("created_at")
    assert_same_bag(result, con, ORACLES[name])
