"""Codes and blank handling.

Codes and names may carry trailing spaces; missing values come both as NULL and
as ``''``.  Codes are right-trimmed before any comparison; NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.rtrim(c)


def not_blank(col: Column | str) -> Column:
    """Holds something other than spaces; NULL gives NULL, so a filter drops it."""
    return code(col) != ""


def present(col: Column | str) -> Column:
    """Not NULL and not blank, as a plain boolean."""
    return F.coalesce(not_blank(col), F.lit(False))


def case_label(col: Column, cases: dict[str, str], default: str) -> Column:
    """Searched CASE over exact values; anything else, NULL included, is ``default``."""
    expr = None
    for value, label in cases.items():
        expr = F.when(col == value, label) if expr is None else expr.when(col == value, label)
    return F.lit(default) if expr is None else expr.otherwise(default)
