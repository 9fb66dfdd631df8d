"""Copies of the source tables: what changed in them, and copies for people outside the business."""

from __future__ import annotations

import hmac
import re
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from depotflow.functions.codes import code, not_blank
from depotflow.operators.comparison import compare_tables
from depotflow.operators.current import current_order_lines
from depotflow.sources.tables import Tables

# The columns that tell who a person or store is, and the kind of value they hold.  Values of one
# kind have one pseudonym in all tables.
PERSON, PERSON_NAME, STORE, PLACE_NAME = "person", "person name", "store", "place name"
REPLACED = {
    "store_account": {"chain_no": STORE, "full_name": PLACE_NAME, "rechain_no": STORE},
    "warehouse": {"whouse_name": PLACE_NAME, "chain_no": STORE},
    "employee": {"ks_sabun": PERSON, "ks_name": PERSON_NAME},
    "pay_terms": {"inout_sw_nm": PERSON_NAME, "inout_chain_no": STORE},
    "delivery_line": {"customer": STORE},
    "return_line": {"chain": STORE},
    "ar_ledger": {"chain_no": STORE},
    "order_line": {"chain_no": STORE},
    "shift": {"work_sawon": PERSON},
}
EMPTIED = {"order_line": ["remark"]}
# a value, and the spaces and marks at its end that joins between tables rely on
VALUE_AND_END = re.compile(r"(.*?)((?: |\(A/R\))*)", re.DOTALL)
LEAST_SECRET = 16


def table_comparison(t: Tables, copied_before: str = "2024-12-01 00:00:00+00:00") -> DataFrame:
    """What a copy of the order lines lacks that took each line as it first arrived and then stopped."""
    first = t.order_line.groupBy("line").agg(F.min_by(F.struct(*t.order_line.columns), "reg_dt").alias("row")).select("row.*")
    old = first.where(F.col("reg_dt") < F.lit(copied_before).cast("timestamp"))
    return compare_tables(old, current_order_lines(t.order_line), ["line"], ignore=["reg_dt"])


def pseudonym(value: str, kind: str, secret: bytes) -> str:
    """A name that stands for ``value`` and leads back to it only with the secret."""
    known, end = VALUE_AND_END.fullmatch(value).groups()
    return hmac.digest(secret, f"{kind}:{known}".encode(), "sha256").hex()[:32] + end if known else value


def _pseudonyms(column: str, kind: str, secret: bytes) -> Column:
    # the secret travels inside the function: a literal would show up in plans and event logs
    @F.pandas_udf(StringType())
    def pseudonyms(values: pd.Series) -> pd.Series:
        return values.map({value: pseudonym(value, kind, secret) for value in values.dropna().unique()})

    return pseudonyms(F.col(column))


def shareable(t: Tables, name: str, secret: bytes) -> DataFrame:
    """A source table with people and stores under pseudonyms and without free text on them."""
    table = t[name]
    replaced = {column: _pseudonyms(column, kind, secret) for column, kind in REPLACED.get(name, {}).items()}
    replaced |= {column: F.lit(None).cast(table.schema[column].dataType) for column in EMPTIED.get(name, [])}
    return table.withColumns(replaced) if replaced else table


def _distinct_values(t: Tables) -> DataFrame:
    """(table_name, column_name, filled_rows, distinct_values) of the replaced columns that hold rows."""
    parts = []
    for table, columns in REPLACED.items():
        values = [F.struct(F.lit(name).alias("column_name"), code(name).alias("value")) for name in columns]
        parts.append(t[table].select(F.lit(table).alias("table_name"), F.inline(F.array(*values))))
    values = reduce(DataFrame.unionByName, parts).where(not_blank("value"))
    # equal values are counted first, so a store with very many rows is one row from there on
    values = values.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return values.groupBy("table_name", "column_name").agg(F.sum("n").alias("filled_rows"), F.count(F.lit(1)).alias("distinct_values"))


def shareable_copy(t: Tables, target: str, secret: bytes) -> DataFrame:
    """Write all source tables to the new folder ``target`` with people and stores under pseudonyms.

    The same secret gives the same pseudonyms, so later copies fit earlier ones; keep it, or use a
    random one for a copy that stands alone.  Returns the number of filled rows and of distinct values
    before and after for each replaced column."""
    if len(secret) < LEAST_SECRET:
        raise ValueError(f"the secret needs at least {LEAST_SECRET} bytes, or pseudonyms can be found by trying")
    for name in t.names():
        shareable(t, name, secret).write.parquet(f"{target}/{name}.parquet")
    copied = _distinct_values(Tables.from_parquet(t.spark, target))
    columns = [(table, column) for table, replaced in REPLACED.items() for column in replaced]
    report = t.spark.createDataFrame(columns, "table_name string, column_name string")
    on = ["table_name", "column_name"]
    report = report.join(_distinct_values(t), on, "left").join(
        copied.select(*on, F.col("distinct_values").alias("distinct_pseudonyms")), on, "left"
    )
    return report.fillna(0)
