"""Data-quality reports over all source tables.

Each report is one aggregation per table that computes every column's counts in
the same pass, unpivoted into (table_name, column_name, ...) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from depotflow.functions.codes import code
from depotflow.functions.dates import is_day_zero_key, parse_date_key
from depotflow.functions.text import (
    any_non_ascii,
    has_non_ascii,
    repair_table,
    repair_text,
    string_columns,
    strip_non_ascii,
)
from depotflow.operators.quality import profile_non_ascii, schema_differences
from depotflow.sources.schemas import DATE_KEY_COLUMNS, SOURCE_SCHEMAS
from depotflow.sources.tables import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _per_column(df: DataFrame, table: str, columns: list[str], measures: dict) -> DataFrame:
    """One aggregation over ``df``; ``measures`` maps an output name to a function
    of a column giving an aggregate.  Returns one row per column."""
    aggs = [fn(F.col(c)).alias(f"{name}__{i}") for i, c in enumerate(columns) for name, fn in measures.items()]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                *[F.col(f"{name}__{i}").cast("bigint").alias(name) for name in measures],
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def text_repair_tables(t: Tables) -> DataFrame:
    """Per string column of every table: non-NULL values, values the repair
    changes, and unchanged values that still hold non-ASCII characters.

    Only non-ASCII values can change, so the Python repair runs only over rows
    holding one; the non-NULL counts come from a plain pass over the table."""
    frames = []
    for table in t.names():
        df = t[table]
        cols = string_columns(df)
        if not cols:
            continue
        counts = df.agg(F.lit(1).alias("one"), *[F.count(F.col(c)).alias(f"n__{i}") for i, c in enumerate(cols)])
        mixed = df.where(any_non_ascii(cols)).select(
            *[F.col(c).alias(c) for c in cols], *[repair_text(F.col(c)).alias(f"{c}__fixed") for c in cols]
        )
        changes = mixed.agg(
            F.lit(1).alias("one"),
            *[
                agg.alias(f"{name}__{i}")
                for i, c in enumerate(cols)
                for name, agg in (
                    ("repaired", F.count_if(F.col(c) != F.col(f"{c}__fixed"))),
                    (
                        "left_non_ascii",
                        F.count_if((F.col(c) == F.col(f"{c}__fixed")) & has_non_ascii(F.col(c))),
                    ),
                )
            ]
        )
        # both sides are single-row aggregates, joined on a constant key
        wide = counts.join(changes, "one")
        rows = F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col(f"n__{i}").cast("bigint").alias("non_null"),
                    F.coalesce(F.col(f"repaired__{i}"), F.lit(0)).cast("bigint").alias("repaired"),
                    F.coalesce(F.col(f"left_non_ascii__{i}"), F.lit(0)).cast("bigint").alias("left_non_ascii"),
                )
                for i, c in enumerate(cols)
            ]
        )
        frames.append(wide.select(F.explode(rows).alias("r")).select("r.*"))
    return _union(frames)


def write_repaired_tables(t: Tables, folder: str) -> dict[str, int]:
    """Write a repaired copy of every table (same schema and row count) under
    ``folder/<table>``; returns the rows written per table."""
    written = {}
    for table in t.names():
        repaired = repair_table(t[table])
        repaired.write.mode("overwrite").parquet(f"{folder}/{table}")
        written[table] = t.spark.read.parquet(f"{folder}/{table}").count()
    return written


def non_ascii_profile(t: Tables, columns: tuple[str, ...] = ("full_name", "unit", "standard")) -> DataFrame:
    """Distinct non-ASCII values of chosen item_master columns, as stored."""
    return profile_non_ascii(t.item_master, list(columns))


def ascii_only_names(t: Tables) -> DataFrame:
    """Each item's name, whether it holds non-ASCII characters, and its ASCII-only form."""
    im = t.item_master
    return im.select(
        "item_no", "full_name",
        has_non_ascii(F.col("full_name")).alias("has_non_ascii"),
        strip_non_ascii(F.col("full_name")).alias("ascii_name"),
    )


SCHEMA_CHECK = StructType(
    [StructField(c, StringType()) for c in ("table_name", "column_name", "expected_type", "actual_type", "status")]
)


def source_schema_check(t: Tables, declared: dict[str, StructType] | None = None) -> DataFrame:
    """Columns and types of each source against its declared schema."""
    declared = declared or SOURCE_SCHEMAS
    rows = []
    for table, schema in declared.items():
        for column, expected, actual, status in schema_differences(t[table].schema, schema):
            rows.append((table, column, expected, actual, status))
    return t.spark.createDataFrame(rows, SCHEMA_CHECK)


def blocking_schema_problems(t: Tables, declared: dict[str, StructType] | None = None) -> list[tuple]:
    """Missing or mistyped columns; dependent jobs must not run while any exist."""
    declared = declared or SOURCE_SCHEMAS
    return [
        (table, *row)
        for table, schema in declared.items()
        for row in schema_differences(t[table].schema, schema)
        if row[3] in ("missing", "type_mismatch")
    ]


def date_key_validation(t: Tables) -> DataFrame:
    """Valid, day-zero, malformed, blank and missing date keys per date column."""
    by_table: dict[str, list[str]] = {}
    for table, column in DATE_KEY_COLUMNS:
        by_table.setdefault(table, []).append(column)

    def classes(c: F.Column):
        blank = c.isNotNull() & (F.trim(c) == "")
        valid = parse_date_key(c).isNotNull()
        zero = is_day_zero_key(c)
        return {
            "valid_rows": F.count_if(valid),
            "day_zero_rows": F.count_if(zero),
            "invalid_rows": F.count_if(c.isNotNull() & ~blank & ~valid & ~zero),
            "blank_rows": F.count_if(blank),
            "null_rows": F.count_if(c.isNull()),
        }

    frames = []
    for table, columns in by_table.items():
        df = t[table]
        names = ["valid_rows", "day_zero_rows", "invalid_rows", "blank_rows", "null_rows"]
        aggs = [classes(F.col(c))[n].alias(f"{n}__{i}") for i, c in enumerate(columns) for n in names]
        wide = df.agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                    *[F.col(f"{n}__{i}").cast("bigint").alias(n) for n in names],
                )
                for i, c in enumerate(columns)
            ]
        )
        frames.append(wide.select(F.explode(rows).alias("r")).select("r.*"))
    return _union(frames)


def duplicate_row_report(t: Tables) -> DataFrame:
    """Exact repeated rows per table (NULLs equal to NULLs)."""
    frames = []
    for table in t.names():
        df = t[table]
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        frames.append(
            copies.agg(
                F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.coalesce(F.max("copies"), F.lit(1)).cast("bigint").alias("max_copies"),
            ).select(
                F.lit(table).alias("table_name"), "rows", "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "max_copies",
            )
        )
    return _union(frames)


# (table, column, master table, master key)
REFERENCES = [
    ("delivery_line", "item_no", "item_master", "item_no"),
    ("return_line", "item_no", "item_master", "item_no"),
    ("stock_move", "item_no", "item_master", "item_no"),
    ("order_line", "item_no", "item_master", "item_no"),
    ("opening_stock", "item_no", "item_master", "item_no"),
    ("delivery_line", "customer", "store_account", "chain_no"),
    ("return_line", "chain", "store_account", "chain_no"),
    ("ar_ledger", "chain_no", "store_account", "chain_no"),
    ("order_line", "chain_no", "store_account", "chain_no"),
    ("pay_terms", "inout_chain_no", "store_account", "chain_no"),
    ("warehouse", "chain_no", "store_account", "chain_no"),
    ("store_account", "rechain_no", "store_account", "chain_no"),
    ("delivery_line", "out_whouse", "warehouse", "whouse_no"),
    ("return_line", "ret_whouse", "warehouse", "whouse_no"),
    ("stock_move", "whouse_no", "warehouse", "whouse_no"),
    ("stock_move", "from_whouse", "warehouse", "whouse_no"),
    ("order_line", "shop_no", "warehouse", "whouse_no"),
    ("opening_stock", "whouse_no", "warehouse", "whouse_no"),
    ("shift", "work_sawon", "employee", "ks_sabun"),
]


def orphan_reference_report(t: Tables) -> DataFrame:
    """Codes in movements and masters that point to no master row."""
    frames = []
    for table, column, master, key in REFERENCES:
        codes = t[table].select(code(column).alias("code")).where(F.col("code") != "")
        known = t[master].select(code(key).alias("code")).distinct().withColumn("known", F.lit(True))
        checked = codes.join(known, "code", "left")
        frames.append(
            checked.agg(
                F.count(F.lit(1)).alias("checked_rows"),
                F.count_if(F.col("known").isNull()).alias("orphan_rows"),
                F.count_distinct(F.when(F.col("known").isNull(), F.col("code"))).alias("orphan_values"),
            ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")
        )
    return _union(frames)


def blank_vs_null_profile(t: Tables) -> DataFrame:
    """NULL, empty, space-only and padded values per string column."""
    measures = {
        "null_count": lambda c: F.count_if(c.isNull()),
        "empty_count": lambda c: F.count_if(c == ""),
        "space_only_count": lambda c: F.count_if(c.rlike("^ +$")),
        "padded_count": lambda c: F.count_if(
            ~c.rlike("^ *$") & (c.startswith(" ") | c.endswith(" "))
        ),
    }
    frames = [
        _per_column(t[table], table, string_columns(t[table]), measures)
        for table in t.names()
        if string_columns(t[table])
    ]
    return _union(frames)


LATE_SOURCES = [
    ("delivery_line", "out_date"),
    ("return_line", "ret_date"),
    ("stock_move", "move_date"),
    ("order_line", "date"),
]


def late_row_report(t: Tables) -> DataFrame:
    """How many days after its business date each row was loaded, in buckets."""
    frames = []
    for table, column in LATE_SOURCES:
        df = t[table]
        business = parse_date_key(column)
        load_day = F.floor(F.unix_timestamp("reg_dt") / 86400)
        lag = (load_day - F.datediff(business, F.lit("1970-01-01").cast("date"))).cast("int")
        bucket = (
            F.when(business.isNull(), "invalid_date")
            .when(lag < 0, "before")
            .when(lag == 0, "same_day")
            .when(lag <= 7, "1-7")
            .when(lag <= 31, "8-31")
            .otherwise("32+")
        )
        frames.append(
            df.select(bucket.alias("bucket"), F.when(business.isNotNull(), lag).alias("lag"))
            .groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("lag").cast("int").alias("max_lag_days"))
            .select(F.lit(table).alias("table_name"), "bucket", "rows", "max_lag_days")
        )
    return _union(frames)
