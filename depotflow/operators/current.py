"""Current rows: the latest version of each order line.

An order line can be re-sent (an exact repeat) or edited (same ``line``, later
``reg_dt``).  The current row is the one with the greatest ``reg_dt``.  This is a
``max_by`` aggregate, so Spark reduces versions map-side before the shuffle on
``line`` instead of sorting every version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str = "line", order: str = "reg_dt") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (rows tied on both
    are copies, so any of them is the answer).  Columns and order are kept."""
    cols = df.columns
    packed = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("row"))
    return packed.select(*[F.col(f"row.{c}").alias(c) for c in cols])


def current_order_lines(order_line: DataFrame) -> DataFrame:
    return latest_by_key(order_line, "line", "reg_dt")
