"""Publish the reporting tables of a business date together.

A release is one version of a folder that holds all its tables.  It counts from the moment its marker is
written, after the last table, so readers see all tables of one date or all of the one before.  A
release that stops at any point is never seen; the next run writes a new one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from depotflow import sinks
from depotflow.functions.dates import to_date
from depotflow.jobs.profit import item_profit_monthly
from depotflow.jobs.receivables import receivables_balance
from depotflow.jobs.stock import stock_position
from depotflow.sources.tables import Tables

ReportJob = Callable[[Tables, dt.date], DataFrame]

REPORTS: dict[str, ReportJob] = {
    "item_profit_monthly": lambda t, day: item_profit_monthly(t, as_of=day),
    "receivables_balance": lambda t, day: receivables_balance(t, as_of=day),
    "stock_position": lambda t, day: stock_position(t, as_of=day),
}
DATE_TABLE = "business_date"


def publish_release(t: Tables, folder: str, as_of: str | dt.date, jobs: Mapping[str, ReportJob] = REPORTS) -> None:
    """Write the complete result of every job for ``as_of``, then let readers see all of them at once."""
    day = to_date(as_of)
    version = sinks.new_version(t.spark, folder)
    t.spark.createDataFrame([(day,)], "as_of date").write.parquet(f"{version}/{DATE_TABLE}")
    for name, job in jobs.items():
        job(t, day).write.parquet(f"{version}/{name}")
    sinks.complete_version(t.spark, version)


def read_release(spark: SparkSession, folder: str, names: list[str] | None = None) -> tuple[dt.date, dict[str, DataFrame]]:
    """Business date and tables of the last complete release."""
    version = sinks.current_version(spark, folder)
    day = spark.read.parquet(f"{version}/{DATE_TABLE}").first()[0]
    return day, {name: spark.read.parquet(f"{version}/{name}") for name in names or REPORTS}
