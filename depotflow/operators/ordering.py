"""Positions of rows inside their groups, for groups of any size.

``index_within_groups`` numbers the rows of each group 0, 1, 2, ... in a given
order without ever gathering a group into one task, so one key holding a third of
all rows is numbered by many tasks in parallel:

1. the rows are range-partitioned and sorted by (group keys, order) and
   materialised, so partition ids and row positions are fixed; a large group
   spans several consecutive partitions;
2. ``monotonically_increasing_id`` over the materialised rows is (partition id,
   position inside the partition);
3. a small table of (partition, group) -> first position and row count is
   aggregated map-side, and a window over each group's (at most one per
   partition) entries gives the rows of the group held by earlier partitions;
4. index = rows in earlier partitions + position - first position.

``assign_pieces`` turns the index into numbered pieces of at most ``size`` rows,
so that a writer can give each piece to one task with a bounded row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow import sinks


def index_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "index") -> DataFrame:
    """``df`` with a 0-based ``name`` column: the row's place inside its group of
    equal ``keys`` (NULL keys form their own group) when sorted by ``order``.
    ``order`` should make the rows of a group unique for a repeatable numbering;
    exact repeats get consecutive numbers in an arbitrary order."""
    cols = [*keys, *order]
    ranged = sinks.materialise(df.repartitionByRange(*cols).sortWithinPartitions(*cols))
    # the row is kept in one piece, so its columns may bear any names
    placed = ranged.select(
        F.struct(*df.columns).alias("row"), F.struct(*keys).alias("group"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"),
    )
    spans = placed.groupBy("part", "group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(
        F.col("part").alias("of_part"), F.col("group").alias("of_group"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("offset"),
    )
    same = (F.col("part") == F.col("of_part")) & F.col("group").eqNullSafe(F.col("of_group"))
    return placed.join(offsets, same).select("row.*", (F.col("place") + F.col("offset")).alias(name))


def assign_pieces(df: DataFrame, keys: Sequence[str], order: Sequence[str], size: int, name: str = "piece") -> DataFrame:
    """``df`` with a 0-based ``name`` column numbering consecutive runs of at most
    ``size`` rows inside each group (in ``order``); a group of n rows has
    ceil(n / size) pieces and every piece but the last is full."""
    if size < 1:
        raise ValueError("a piece holds at least one row")
    indexed = index_within_groups(df, keys, order, "__index")
    return indexed.select(*df.columns, F.floor(F.col("__index") / F.lit(size)).cast("long").alias(name))
