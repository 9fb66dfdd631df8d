"""Build small source tables for tests from partial rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from depotflow.sources.schemas import SOURCE_SCHEMAS
from depotflow.sources.tables import Tables


def _coerce(value, dtype):
    name = dtype.typeName()
    if value is None:
        return None
    if name == "decimal":
        return Decimal(str(value))
    if name == "timestamp" and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value


def frame(spark, table: str, rows: list[dict]):
    schema = SOURCE_SCHEMAS[table]
    data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark, **rows_by_table) -> Tables:
    return Tables.from_frames(spark, {name: frame(spark, name, rows) for name, rows in rows_by_table.items()})


def mojibake(text: str) -> str:
    """Korean text as a legacy system delivers it: EUC-KR bytes read as Latin-1."""
    return text.encode("euc_kr").decode("latin-1")
