"""Quality bars of the models, the nightly close, and guards of the loads."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from depotflow.jobs import master, quality
from depotflow.sources.tables import Tables


@pytest.fixture(scope="module")
def t001(spark, sf001):
    return Tables.from_parquet(spark, sf001)


def test_schema_check_reports_missing_extra_and_mismatch(spark, sf001):
    t = Tables.from_parquet(spark, sf001)
    odd_shift = t.shift.drop("holiday").withColumn("total_time", F.col("total_time").try_cast("int")).withColumn(
        "note", F.lit("x")
    )
    checked = {
        (r.column_name, r.status)
        for r in quality.source_schema_check(t.with_table("shift", odd_shift)).where(F.col("table_name") == "shift").collect()
    }
    assert ("holiday", "missing") in checked
    assert ("total_time", "type_mismatch") in checked
    assert ("note", "extra") in checked
    assert ("work_sawon", "ok") in checked
