"""Date keys kept as ``yyyyMMdd`` text.

Keys are compared as text so range filters push down to the scan.  ``yyyyMM00``
("day zero") holds a month's opening balance and is not a date, so keys are only
parsed on output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _all_digits(c: Column, length: int) -> Column:
    return (F.length(c) == length) & (F.translate(c, "0123456789", "") == "")


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def is_valid_date_key(col: Column | str) -> Column:
    """Exactly eight digits forming a real calendar date (NULL gives false).

    Checked with digit tests and calendar arithmetic rather than a date parser,
    which keeps it cheap on every row of the fact tables."""
    c = _c(col)
    year = F.substring(c, 1, 4).try_cast("int")
    month = F.substring(c, 5, 2).try_cast("int")
    day = F.substring(c, 7, 2).try_cast("int")
    ok = (
        _all_digits(c, 8)
        & (year >= 1)
        & month.between(1, 12)
        & (day >= 1)
        & (day <= _days_in_month(year, month))
    )
    return F.coalesce(ok, F.lit(False))


def parse_date_key(col: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; anything that is not a real date gives NULL."""
    c = _c(col)
    return F.when(
        is_valid_date_key(c),
        F.make_date(
            F.substring(c, 1, 4).try_cast("int"),
            F.substring(c, 5, 2).try_cast("int"),
            F.substring(c, 7, 2).try_cast("int"),
        ),
    )


def is_day_zero_key(col: Column | str) -> Column:
    """Eight digits whose first six form a real month and whose day is ``00``."""
    c = _c(col)
    year = F.substring(c, 1, 4).try_cast("int")
    month = F.substring(c, 5, 2).try_cast("int")
    ok = _all_digits(c, 8) & (F.substring(c, 7, 2) == "00") & (year >= 1) & month.between(1, 12)
    return F.coalesce(ok, F.lit(False))


def ym_of_valid_key(col: Column | str) -> Column:
    """``yyyyMM`` of a valid date key, NULL for any other value."""
    c = _c(col)
    return F.when(is_valid_date_key(c), F.substring(c, 1, 6))


def month_of_key_in_range(col: Column | str, start_key: str, end_key: str) -> Column:
    """``yyyyMM`` of the month whose text range [yyyyMM01, last day] holds the key.

    This is how a job that runs one text-range query per calendar month buckets
    keys: a seven-digit key like ``2024111`` falls inside November's range while
    ``20241131`` falls in none.  Keys outside [start_key, end_key] give NULL.  The
    months of the range are a literal map from yyyyMM to its last day's key.
    """
    c = _c(col)
    first = to_date(start_key)
    last = to_date(end_key)
    months = month_calendar(first.strftime("%Y%m"), last)
    last_days = F.create_map(*[x for _, last_key, ym in months for x in (F.lit(ym), F.lit(last_key))])
    ym = F.substring(c, 1, 6)
    month_end = F.element_at(last_days, ym)
    inside = (
        (c >= F.lit(start_key))
        & (c <= F.lit(end_key))
        & month_end.isNotNull()
        & (c >= F.concat(ym, F.lit("01")))
        & (c <= month_end)
    )
    return F.when(inside, ym)


def shift_ym(ym: Column, months: int) -> Column:
    """``yyyyMM`` text moved by ``months`` months, by integer arithmetic."""
    year = F.substring(ym, 1, 4).try_cast("int")
    month = F.substring(ym, 5, 2).try_cast("int")
    index = year * 12 + month - 1 + months
    return F.concat(
        F.lpad(F.floor(index / 12).cast("string"), 4, "0"),
        F.lpad((F.pmod(index, F.lit(12)) + 1).cast("string"), 2, "0"),
    )


def date_key(day: dt.date) -> str:
    return day.strftime("%Y%m%d")


def month_open_key(day: dt.date) -> str:
    """``yyyyMM`` of the day followed by ``00``: the key of the month's opening rows."""
    return day.strftime("%Y%m") + "00"


def to_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    text = value.strip()
    if "-" in text:
        return dt.date.fromisoformat(text)
    return dt.datetime.strptime(text, "%Y%m%d").date()


def month_calendar(start_ym: str, as_of: dt.date) -> list[tuple[str, str, str]]:
    """(first day key, last day key, yyyyMM) for each month from ``start_ym``
    (``yyyy-MM`` or ``yyyyMM``) through the month of ``as_of``, each to its last day.
    An empty list when the start lies after ``as_of``."""
    text = start_ym.replace("-", "")
    year, month = int(text[:4]), int(text[4:6])
    months = []
    while (year, month) <= (as_of.year, as_of.month):
        first = dt.date(year, month, 1)
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        last = nxt - dt.timedelta(days=1)
        months.append((date_key(first), date_key(last), first.strftime("%Y%m")))
        year, month = nxt.year, nxt.month
    return months


def month_range_keys(start_ym: str, as_of: dt.date) -> tuple[str, str]:
    """First and last date key covered by ``month_calendar``."""
    months = month_calendar(start_ym, as_of)
    if not months:
        raise ValueError(f"start {start_ym} lies after {as_of}")
    return months[0][0], months[-1][1]
