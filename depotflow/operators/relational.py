"""Reusable relational operators for ledger-style reporting.

Each operator is a DataFrame-in, DataFrame-out building block that plans to
built-in Spark operators (joins, unions, generators, conditional aggregates), so
Catalyst can push filters through it and prune the columns it does not use.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Joins and lookups ---------------------------------------------------------------


def join_name_variants(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_col: str,
    suffixes: Sequence[str] = ("", "(A/R)"),
    how: str = "inner",
) -> DataFrame:
    """Rows of ``right`` whose ``right_col``, or ``right_col`` followed by one of
    ``suffixes``, equals ``left_key``.

    Each right row is exploded into the distinct names it answers to and joined
    on equality, which Spark runs as a hash join; the equivalent OR condition would
    force a nested-loop join.  Every match is kept.
    """
    variants = F.array_distinct(F.array(*[F.concat(F.col(right_col), F.lit(s)) for s in suffixes]))
    exploded = right.select("*", F.explode(variants).alias("_name_variant"))
    keyed = left.select("*", left_key.alias("_name_key"))
    return keyed.join(exploded, F.col("_name_key") == F.col("_name_variant"), how).drop(
        "_name_key", "_name_variant"
    )


def lookup_default(fact: DataFrame, other: DataFrame, on: str | list[str], col: str, default) -> DataFrame:
    """Attach ``other[col]`` by a left join on ``on`` (``other`` unique on it);
    a missing match or a NULL value gives ``default``."""
    keys = [on] if isinstance(on, str) else list(on)
    picked = other.select(*keys, F.col(col).alias("_looked_up"))
    joined = fact.join(picked, keys, "left")
    return joined.withColumn(col, F.coalesce(F.col("_looked_up"), F.lit(default))).drop("_looked_up")


def update_from_join(
    target: DataFrame,
    source: DataFrame,
    on: str | list[str],
    assignments: Mapping[str, Column],
    condition: Column | None = None,
) -> DataFrame:
    """``UPDATE target SET col = expr FROM source WHERE keys match [AND condition]``.

    ``source`` must be unique on ``on``; matched rows take the assigned values
    (expressions may use the source's columns), the others keep theirs, and the
    row count never changes.
    """
    keys = [on] if isinstance(on, str) else list(on)
    marked = source.select("*", F.lit(True).alias("_matched"))
    if condition is not None:
        marked = marked.where(condition)
    src_cols = [c for c in source.columns if c not in keys]
    renamed = marked.select(*keys, "_matched", *[F.col(c).alias(f"_src_{c}") for c in src_cols])
    joined = target.join(renamed, keys, "left")

    out = joined
    for col, expr in assignments.items():
        out = out.withColumn(col, F.when(F.col("_matched"), expr).otherwise(F.col(col)))
    return out.select(*target.columns)


def source_col(name: str) -> Column:
    """A source column inside an ``update_from_join`` assignment."""
    return F.col(f"_src_{name}")


def map_codes(df: DataFrame, key: Column, mapping: DataFrame, mapping_key: str) -> DataFrame:
    """Attach the columns of a code mapping (one row per code) by ``key``; a code
    missing from the mapping gives NULLs.  Callers whose mapping has a fixed size
    mark it with ``F.broadcast``; otherwise Spark's size check decides."""
    return df.join(mapping, key == mapping[mapping_key], "left").drop(mapping_key)


def relabel(df: DataFrame, key: str, col: str, mapping: DataFrame) -> DataFrame:
    """Replace ``col`` by the mapping's new value for ``key`` (columns ``key`` and
    ``new_value``, one row per key); rows whose key is not mapped keep their value."""
    m = mapping.select(F.col(key).alias("_relabel_key"), F.col("new_value").alias("_relabel_new"))
    joined = df.join(m, df[key] == F.col("_relabel_key"), "left")
    return joined.withColumn(col, F.coalesce(F.col("_relabel_new"), F.col(col))).select(*df.columns)


# Unions ------------------------------------------------------------------------------


def union_signed(legs: Sequence[tuple[DataFrame, int]], measures: Sequence[str]) -> DataFrame:
    """Stack legs of one schema, multiplying each leg's ``measures`` by its sign
    (types are kept)."""
    out = None
    for df, sign in legs:
        if sign != 1:
            types = dict(df.dtypes)
            df = df.select(
                *[
                    (F.col(c) * F.lit(sign)).cast(types[c]).alias(c) if c in measures else F.col(c)
                    for c in df.columns
                ]
            )
        out = df if out is None else out.unionByName(df)
    return out


def union_padded(legs: Sequence[DataFrame], measures: Mapping[str, DataType]) -> DataFrame:
    """Stack legs that each fill some of ``measures``; the measures a leg lacks are
    typed zeros, not NULL, so a sum over the union is NULL only when every row
    feeding it holds NULL."""
    out = None
    for df in legs:
        padded = df.select(
            *[c for c in df.columns if c not in measures],
            *[
                (F.col(m) if m in df.columns else F.lit(0)).cast(t).alias(m)
                for m, t in measures.items()
            ],
        )
        out = padded if out is None else out.unionByName(padded)
    return out


def post_two_sided(
    df: DataFrame,
    sides: Sequence[tuple[Column, Column, int, Column | None]],
    measures: Sequence[str],
    side_col: str = "whouse_no",
    label_col: str = "side",
) -> DataFrame:
    """Post each row once per side from a single scan.

    ``sides`` holds (label, warehouse code, sign, condition) per side; a row is
    posted on a side when its condition holds (always when it is None).  The
    measures are multiplied by the side's sign."""
    entries = []
    for label, code, sign, cond in sides:
        entry = F.struct(label.alias("label"), code.alias("code"), F.lit(sign).alias("sign"))
        entries.append(F.when(cond, entry) if cond is not None else entry)
    posted = df.select("*", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("_side"))
    types = dict(df.dtypes)
    return posted.select(
        *[c for c in df.columns if c not in measures],
        F.col("_side.label").alias(label_col),
        F.col("_side.code").alias(side_col),
        *[(F.col(m) * F.col("_side.sign")).cast(types[m]).alias(m) for m in measures],
    )


# Aggregates ---------------------------------------------------------------------------


def period_buckets(
    df: DataFrame,
    keys: Sequence[str],
    buckets: Mapping[str, tuple[Column, Column, DataType]],
) -> DataFrame:
    """One pass of conditional sums: for each output bucket (condition, value,
    type), the sum over the group's rows of the value where the condition holds
    and 0 elsewhere, so other buckets' rows count as 0."""
    return df.groupBy(*keys).agg(
        *[
            F.sum(F.when(cond, value).otherwise(F.lit(0).cast(dtype))).alias(name)
            for name, (cond, value, dtype) in buckets.items()
        ]
    )


def having_nonzero(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep groups where any measure is non-zero (NULL counts as zero)."""
    cond = F.lit(False)
    for m in measures:
        cond = cond | F.coalesce(F.col(m) != 0, F.lit(False))
    return df.where(cond)


def sum_of_difference(df: DataFrame, keys: Sequence[Column | str], a: str, b: str, name: str) -> DataFrame:
    """``SUM(a - b)`` per group: a row with either side NULL adds nothing, and a
    group whose rows all have a NULL side sums to NULL."""
    return df.groupBy(*keys).agg(F.sum(F.col(a) - F.col(b)).alias(name))


def null_safe_total(*sums: Column) -> Column:
    """Sum of aggregates, each NULL taken as 0."""
    total = None
    for s in sums:
        term = F.coalesce(s, F.lit(0))
        total = term if total is None else total + term
    return total


# Quality ---------------------------------------------------------------------------


def quarantine_rows(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): the first rule whose condition holds names the
    reason a row is rejected; rows no rule matches are accepted."""
    reason = None
    for name, cond in rules:
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    tagged = df.withColumn("reason", reason if reason is not None else F.lit(None).cast("string"))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())
