import datetime as dt

import pytest
from pyspark.sql import functions as F

from depotflow.plans.release import publish_release, read_release

from .frames import tables


def test_readers_see_all_tables_of_one_date(spark, tmp_path):
    t, folder = tables(spark), str(tmp_path / "reports")

    def report(rows):
        return lambda t, day: t.spark.range(rows).withColumn("day", F.lit(day))

    def failing(t, day):
        return t.spark.range(0, 100, 1, 4).where(F.col("id") < F.when(F.col("id") < 80, 100).otherwise(F.raise_error(F.lit("made-up failure")).cast("int")))

    publish_release(t, folder, "20241217", {"a": report(2), "b": report(3)})
    with pytest.raises(Exception, match="made-up failure"):
        publish_release(t, folder, "20241218", {"a": report(20), "b": failing})
    day, found = read_release(spark, folder, ["a", "b"])
    assert (day, found["a"].count(), found["b"].count()) == (dt.date(2024, 12, 17), 2, 3)
    for _ in range(2):
        publish_release(t, folder, "20241218", {"a": report(4), "b": report(5)})
        day, found = read_release(spark, folder, ["a", "b"])
        assert (day, found["a"].count(), found["b"].count()) == (dt.date(2024, 12, 18), 4, 5)
