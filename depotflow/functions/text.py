"""Legacy Korean text repair and ASCII checks.

Old systems deliver EUC-KR bytes as if they were Latin-1 characters, so Korean
names arrive looking like ``±èÄ¡``.  Repair re-encodes such a value as Latin-1 and
decodes the bytes strictly as EUC-KR; anything that does not round-trip (already
Korean, cut inside a character, bytes only wider code pages accept) is kept as it
is.  Pure-ASCII values never change, so Spark only hands non-ASCII values to
Python.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

NON_ASCII_PATTERN = r"[^\x00-\x7F]"


def _make_repair_udf():
    # Built inside a function so the worker receives the code itself and does not
    # need this package installed.
    def repair_series(values: pd.Series) -> pd.Series:
        def repair(value):
            if value is None or not isinstance(value, str):
                return value
            try:
                raw = value.encode("latin-1")
            except UnicodeEncodeError:
                return value
            try:
                return raw.decode("euc_kr")
            except UnicodeDecodeError:
                return value

        return values.map(repair, na_action="ignore")

    return pandas_udf(repair_series, StringType())


_repair_udf = None


def _udf():
    global _repair_udf
    if _repair_udf is None:
        _repair_udf = _make_repair_udf()
    return _repair_udf


def repair_value(value):
    """Plain-Python form of the repair, for checks outside Spark."""
    if value is None or not isinstance(value, str):
        return value
    try:
        return value.encode("latin-1").decode("euc_kr")
    except (UnicodeEncodeError, UnicodeDecodeError):
        return value


def has_non_ascii(col: Column | str) -> Column:
    """True when the value holds a character above U+007F; NULL gives false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(NON_ASCII_PATTERN), F.lit(False))


def strip_non_ascii(col: Column | str) -> Column:
    """The value with every character above U+007F removed; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"[^\x00-\x7F]+", "")


def repair_text(col: Column | str) -> Column:
    """Repaired form of a string column; only non-ASCII values reach Python."""
    c = F.col(col) if isinstance(col, str) else col
    needs = c.rlike(NON_ASCII_PATTERN)
    return F.when(needs, _udf()(F.when(needs, c))).otherwise(c)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def repair_columns(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Repair the named string columns (all string columns when ``cols`` is None),
    keeping column order, names and types."""
    targets = set(string_columns(df) if cols is None else cols)
    return df.select(
        *[repair_text(F.col(n)).alias(n) if n in targets else F.col(n) for n in df.columns]
    )


def any_non_ascii(cols: Iterable[str]) -> Column:
    """True when any of the named string columns holds a non-ASCII character."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | has_non_ascii(F.col(c))
    return cond


def repair_table(df: DataFrame) -> DataFrame:
    """Repaired copy of a whole table for large inputs: rows whose string columns
    are all ASCII pass through untouched, and only the other rows are handed to
    Python.  Row order is not kept; the bag of rows is."""
    cols = string_columns(df)
    if not cols:
        return df
    needs = any_non_ascii(cols)
    plain = df.where(~needs)
    mixed = repair_columns(df.where(needs), cols)
    return plain.unionByName(mixed)
