"""Compare two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType


def _as_text(value: Column, kind: DataType) -> Column:
    return F.hex(value) if isinstance(kind, BinaryType) else value.cast("string")


def compare_tables(old: DataFrame, new: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """Every difference between two versions of a table: ``keys``, ``change``, ``column_name``, ``old_value``, ``new_value``.

    A row that only one version has is 'added' or 'removed', without a column; a row of both
    gives 'changed' for each column whose values differ.  Values are shown as text, binary ones in
    hexadecimal.  NULL equals NULL and nothing else.  Both versions must have the same columns and
    types, except those to ``ignore``.  A key that is NULL or repeated within a version stops the query.

    Both versions are grouped by key in one shuffle."""
    left_out = {*keys, *ignore}
    fields = {field.name: field.dataType for field in old.schema if field.name not in ignore}
    others = {field.name: field.dataType for field in new.schema if field.name not in ignore}
    if fields != others:
        differing = sorted(name for name in {*fields, *others} if fields.get(name) != others.get(name))
        raise ValueError(f"the versions differ in the columns or types of {', '.join(differing)}")
    compared = [name for name in fields if name not in left_out]

    def side(version: DataFrame, name: str) -> DataFrame:
        row = F.struct(F.lit(True).alias("there"), *[version[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(compared)])
        return version.select(F.struct(*[version[f"`{key}`"].alias(key) for key in keys]).alias("key"), row.alias(name))

    both = side(old, "old").unionByName(side(new, "new"), allowMissingColumns=True)
    rows = both.groupBy("key").agg(
        F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"),
        F.greatest(F.count("old"), F.count("new")).alias("n"),
    )
    empty = F.lit(False)
    for key in keys:
        empty = empty | F.col("key").getField(key).isNull()
    shown = F.to_json("key")
    problem = F.when(empty, F.concat(F.lit("a key is NULL: "), shown)).when(F.col("n") > 1, F.concat(F.lit("a key is repeated: "), shown))
    rows = rows.where(F.when(problem.isNotNull(), F.raise_error(problem).cast("boolean")).otherwise(True))

    def difference(change: str, name: str | None = None, before: Column | None = None, after: Column | None = None) -> Column:
        nothing = F.lit(None).cast("string")
        return F.struct(
            F.lit(change).alias("change"), F.lit(name).cast("string").alias("column_name"),
            (nothing if before is None else before).alias("old_value"), (nothing if after is None else after).alias("new_value"),
        )

    changes = [
        F.when(F.col("old").isNull(), difference("added")), F.when(F.col("new").isNull(), difference("removed")),
    ]
    for i, name in enumerate(compared):
        before, after = F.col("old")[f"c{i}"], F.col("new")[f"c{i}"]
        differs = F.col("old").isNotNull() & F.col("new").isNotNull() & ~before.eqNullSafe(after)
        changes.append(F.when(differs, difference("changed", name, _as_text(before, fields[name]), _as_text(after, fields[name]))))
    found = rows.select("key", F.explode(F.array_compact(F.array(*changes))).alias("found"))
    return found.select("key.*", "found.*")
