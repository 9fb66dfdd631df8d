"""Run query texts with named values over the source tables, for reports without a job of their own."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from depotflow.sources.tables import Tables


def parameterised_query(
    t: Tables, text: str, values: Mapping[str, Any] | None = None, views: Mapping[str, str] | None = None
) -> DataFrame:
    """The result of the query ``text``, in which ``:name`` stands for the value of that name.

    Values are bound as data and never become part of the text.  A name in the text without a value is an
    error.  Each source table can be queried under its own name.  ``views`` are temporary views by name,
    defined first and in order, also with named values; a view replaces one of the same name, even if
    it reads that one."""
    spark, views, values = t.spark, dict(views or {}), dict(values or {})
    words = set(re.findall(r"\w+", " ".join([text, *views.values()]).lower()))
    for name in t.names():
        if name in words:
            t[name].createOrReplaceTempView(name)
    for name, definition in views.items():
        spark.sql(definition, args=values).createOrReplaceTempView(name)
    return spark.sql(text, args=values)
