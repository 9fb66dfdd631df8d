"""Access to the source tables.

A ``Tables`` object hands out one lazy DataFrame per source table.  Jobs take a
``Tables`` and never touch paths or connections themselves, so the same job runs
over Parquet files, a JDBC database or DataFrames built in a test.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from depotflow.sources.schemas import SOURCE_SCHEMAS


class Tables:
    """Named source tables, each read once per ``Tables`` and reused by every job."""

    def __init__(self, spark: SparkSession, reader: Callable[[str], DataFrame]):
        self.spark = spark
        self._reader = reader
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._reader(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def names(self) -> list[str]:
        return list(SOURCE_SCHEMAS)

    def with_table(self, name: str, df: DataFrame) -> Tables:
        """A copy in which ``name`` is replaced by ``df`` (used for reruns and tests)."""
        frames = dict(self._frames)
        frames[name] = df
        copy = Tables(self.spark, self._reader)
        copy._frames = frames
        return copy

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> Tables:
        """Tables stored as ``<root>/<name>.parquet`` (a file or a folder of parts)."""
        base = root.rstrip("/")
        return cls(spark, lambda name: spark.read.parquet(f"{base}/{name}.parquet"))

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> Tables:
        """Tables given as DataFrames; a missing table is an empty frame of its schema."""

        def read(name: str) -> DataFrame:
            if name in frames:
                return frames[name]
            return spark.createDataFrame([], SOURCE_SCHEMAS[name])

        return cls(spark, read)

    @classmethod
    def from_jdbc(
        cls,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str],
        table_names: Mapping[str, str] | None = None,
        partitioning: Mapping[str, Mapping[str, str]] | None = None,
    ) -> Tables:
        """Tables read over JDBC.

        ``table_names`` maps our table names to the database's; ``partitioning``
        gives per-table read options such as ``partitionColumn``, ``lowerBound``,
        ``upperBound`` and ``numPartitions`` so large tables are read in parallel.
        """
        from depotflow.sources.jdbc import scan_table

        names = dict(table_names or {})
        parts = dict(partitioning or {})

        def read(name: str) -> DataFrame:
            return scan_table(spark, url, names.get(name, name), properties, parts.get(name))

        return cls(spark, read)
