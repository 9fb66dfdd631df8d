"""Reading source tables and parameterised queries over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def scan_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partitioning: Mapping[str, str] | None = None,
    fetchsize: int = 10_000,
) -> DataFrame:
    """Read a whole table.  With ``partitioning`` (partitionColumn, lowerBound,
    upperBound, numPartitions) Spark issues one range query per partition."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetchsize))
    for key, value in {**dict(properties), **dict(partitioning or {})}.items():
        reader = reader.option(key, value)
    return reader.load()


def scan_query(
    spark: SparkSession,
    url: str,
    sql: str,
    properties: Mapping[str, str],
    fetchsize: int = 10_000,
) -> DataFrame:
    """Run a query in the source database; columns come from its result metadata.

    Parameters belong in the SQL text the caller builds from typed values; the
    JDBC ``query`` option does not take bind variables.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    reader = reader.option("fetchsize", str(fetchsize))
    for key, value in dict(properties).items():
        reader = reader.option(key, value)
    return reader.load()
