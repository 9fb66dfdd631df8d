"""Decimal arithmetic with the rounding rules of the reports.

Ratios are rounded half-up once, at the end.  Operands are first brought back to
``decimal(18, s)`` so Spark keeps enough scale in the quotient for that single
rounding to be exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def dec(col: Column, scale: int, precision: int = 18) -> Column:
    return col.cast(DecimalType(precision, scale))


def round_half_up(col: Column, scale: int, precision: int = 18) -> Column:
    """Round half away from zero to ``scale`` places and type as decimal(precision, scale)."""
    return F.round(col, scale).cast(DecimalType(precision, scale))


def div_half_up(num: Column, den: Column, scale: int = 4) -> Column:
    """num/den rounded half-up once to ``scale`` places.

    The numerator is widened to 12 decimal places first: Spark sizes a quotient's
    scale from the operands, and with the default (often 6 places) a second
    rounding to 4 places can round a value like x.49976 up.
    """
    return round_half_up(F.try_divide(num.cast(DecimalType(30, 12)), den), scale)


def safe_ratio(num: Column, den: Column, scale: int = 4) -> Column:
    """0 when the divisor is 0, else num/den rounded half-up; NULL propagates."""
    return F.when(den == 0, F.lit(0).cast(DecimalType(18, scale))).otherwise(
        div_half_up(num, den, scale)
    )


def ratio_or_null(num: Column, den: Column, scale: int = 4) -> Column:
    """num/den rounded half-up, NULL when the divisor is NULL or not positive."""
    return F.when(den > 0, div_half_up(num, den, scale))


def zero_to_one(col: Column) -> Column:
    """1 when the value is 0, otherwise the value (NULL stays NULL)."""
    return F.when(col == 0, F.lit(1).cast(DecimalType(18, 2))).otherwise(col)


def line_amount(qty: Column, price: Column, tax: Column | None = None, scale: int = 4) -> Column:
    """qty * price, or qty * (price + tax), rounded half-up."""
    unit = price if tax is None else price + tax
    return round_half_up(qty * unit, scale)


def value_added_tax(amount: Column, tax_type: Column, rate: str = "0.1", scale: int = 4) -> Column:
    """``rate`` of the amount when tax_type is '1', else 0 (NULL amount gives NULL tax)."""
    return F.when(
        tax_type == "1", round_half_up(amount * F.lit(rate).cast(DecimalType(3, 2)), scale)
    ).otherwise(F.lit(0).cast(DecimalType(18, scale)))
