"""Intermediate results as tables in the session's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.sinks import run_id, table_path

BROADCAST_ROWS = 1_000_000  # of one number each: some 40 MB as a hash table
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _place(spark: SparkSession, folder: str) -> tuple:
    """The file system of a folder and its path there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """``df`` computed once and read back.  A table keeps nothing of the plan that made it, so
    loops can go on for any number of rounds.  Spark deletes it when the driver ends.

    What was shuffled for it is deleted as soon as it is written.  Spark would otherwise wait for
    the driver to collect garbage, and the steps of a long job would pile up on the disks."""
    spark = df.sparkSession
    folder = folder or table_path(spark, f"intermediate/{run_id()}")
    files, path = _place(spark, folder)
    files.deleteOnExit(path)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def working_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that stores a frame until the end of the block.

    Large tables then take space only while they are needed.  What the block returns must
    be ``stored`` itself, as its plan can no longer read them."""
    made: list[tuple[SparkSession, str]] = []

    def keep(df: DataFrame) -> DataFrame:
        folder = table_path(df.sparkSession, f"intermediate/{run_id()}")
        made.append((df.sparkSession, folder))
        return stored(df, folder)

    try:
        yield keep
    finally:
        for spark, folder in made:
            files, path = _place(spark, folder)
            files.delete(path, True)


def stored_ids(ids: DataFrame) -> DataFrame:
    """The distinct rows of a one-column frame of numbers, stored.  Up to ``BROADCAST_ROWS`` of
    them are sent to every task, so that a large table need not be shuffled to be filtered by
    them; more are joined by a shuffle."""
    ids = stored(ids.distinct())
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
