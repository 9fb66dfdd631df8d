"""Stock positions, roll-forwards and stock checks.

Everything starts from the signed stock ledger (``operators.legs.stock_ledger``):
each movement table is scanned once, a transfer is posted on both warehouse
sides by an ``explode``, and the period buckets (brought forward, the day's in and
out) are conditional sums in a single aggregation instead of one query per bucket.
Running balances use windows partitioned by (warehouse, item, month), whose size
is bounded by the days of a month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from depotflow import sinks
from depotflow.functions.codes import code, present
from depotflow.functions.dates import (
    date_key,
    is_day_zero_key,
    is_valid_date_key,
    month_open_key,
    parse_date_key,
    shift_ym,
    to_date,
)
from depotflow.functions.numbers import dec
from depotflow.operators import dims
from depotflow.operators.legs import stock_ledger
from depotflow.operators.relational import having_nonzero, period_buckets, quarantine_rows
from depotflow.sources.schemas import MONEY, QTY
from depotflow.sources.tables import Tables

IN_KINDS = ("receipt", "supplier_return", "adjust", "transfer_in")
OUT_KINDS = ("delivery", "store_return", "transfer_out")
MEASURES = ("pres_qty", "pres_amt", "ins_qty", "ins_amt", "outs_qty", "outs_amt")

POSITION_SCHEMA = StructType(
    [
        *[StructField(c, StringType()) for c in ("whouse_no", "item_no", "full_name", "unit", "standard")],
        StructField("pres_qty", QTY),
        StructField("pres_amt", MONEY),
        StructField("ins_qty", QTY),
        StructField("ins_amt", MONEY),
        StructField("outs_qty", QTY),
        StructField("outs_amt", MONEY),
        StructField("pqty", QTY),
        StructField("pcosts", MONEY),
        StructField("closing_qty", QTY),
        StructField("stock_date", StringType()),
        StructField("created_at", TimestampType()),
    ]
)


def stock_movement_ledger(t: Tables) -> DataFrame:
    """Every stock movement as signed rows per warehouse side."""
    return stock_ledger(t).select(
        "move_source", "doc_no", "move_date", "whouse_no", "item_no", "signed_qty", "signed_amt"
    )


def stock_position_extract(
    t: Tables, as_of: str | dt.date = "2024-12-18", warehouses: list[str] | None = None
) -> DataFrame:
    """Per (warehouse, item): stock brought forward from the month's opening and
    the movements before ``as_of`` in the month, and the day's in and out.

    A bucket's sum is NULL only when every row of the item feeds it NULL: rows of
    other buckets count as 0 in it."""
    day = to_date(as_of)
    d, m = date_key(day), month_open_key(day)
    ledger = stock_ledger(t).where((F.col("move_date") >= m) & (F.col("move_date") <= d))
    earlier = F.col("move_date") < d
    today = F.col("move_date") == d
    is_in = F.col("move_source").isin(*IN_KINDS)
    is_out = F.col("move_source").isin(*OUT_KINDS)
    q, a = F.col("signed_qty"), F.col("signed_amt")
    opening = t.opening_stock.where(F.col("condate") == m).select(
        code("whouse_no").alias("whouse_no"),
        code("item_no").alias("item_no"),
        F.lit("opening").alias("move_source"),
        F.lit(m).alias("move_date"),
        F.col("mat_qty").alias("signed_qty"),
        F.col("mat_amt").alias("signed_amt"),
    )
    rows = ledger.select("whouse_no", "item_no", "move_source", "move_date", "signed_qty", "signed_amt")
    rows = rows.unionByName(opening).where(present("item_no") & F.col("whouse_no").isNotNull())
    if warehouses is not None:
        rows = rows.where(F.col("whouse_no").isin(*warehouses))
    brought = earlier | (F.col("move_source") == "opening")
    sums = period_buckets(
        rows,
        ["whouse_no", "item_no"],
        {
            "pres_qty": (brought, q, QTY),
            "pres_amt": (brought, a, MONEY),
            "ins_qty": (today & is_in, q, QTY),
            "ins_amt": (today & is_in, a, MONEY),
            "outs_qty": (today & is_out, -q, QTY),
            "outs_amt": (today & is_out, -a, MONEY),
        },
    )
    return having_nonzero(sums, MEASURES).select(
        "whouse_no",
        "item_no",
        *[dec(F.col(c), 3 if c.endswith("qty") else 2).alias(c) for c in MEASURES],
    )


def _finish_position(t: Tables, sums: DataFrame, day: dt.date, now: dt.datetime | None) -> DataFrame:
    item = dims.items(t).select("item_no", "full_name", "unit", "standard")
    created = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return sums.join(item, "item_no", "left").select(
        "whouse_no", "item_no", "full_name", "unit", "standard",
        *MEASURES,
        dec(F.col("pres_amt") + F.col("ins_qty") - F.col("outs_qty"), 3).alias("pqty"),
        F.col("outs_amt").alias("pcosts"),
        dec(F.col("pres_qty") + F.col("ins_qty") - F.col("outs_qty"), 3).alias("closing_qty"),
        F.lit(date_key(day)).alias("stock_date"),
        created.alias("created_at"),
    )


def stock_position_all(
    t: Tables,
    as_of: str | dt.date = "2024-12-18",
    warehouses: list[str] | None = ("5000",),
    now: dt.datetime | None = None,
) -> DataFrame:
    """Snapshot rows before the pqty rule is applied (pqty may be NULL)."""
    day = to_date(as_of)
    whs = list(warehouses) if warehouses is not None else None
    return _finish_position(t, stock_position_extract(t, day, whs), day, now)


def stock_position(
    t: Tables,
    as_of: str | dt.date = "2024-12-18",
    warehouses: list[str] | None = ("5000",),
    now: dt.datetime | None = None,
) -> DataFrame:
    """Daily stock snapshot of the given warehouses (all of them with ``None``);
    rows whose pqty cannot be computed are left to ``stock_position_rejected``."""
    accepted, _ = _pqty_rules(stock_position_all(t, as_of, warehouses, now))
    return accepted


def _pqty_rules(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return quarantine_rows(rows, [("pqty_operand_null", F.col("pqty").isNull())])


def stock_position_rejected(
    t: Tables, as_of: str | dt.date = "2024-12-18", warehouses: list[str] | None = ("5000",)
) -> DataFrame:
    _, rejected = _pqty_rules(stock_position_all(t, as_of, warehouses))
    return rejected


def stock_position_network(t: Tables, as_of: str | dt.date = "2024-12-18", now=None) -> DataFrame:
    """The daily stock snapshot of every warehouse in one run."""
    return stock_position(t, as_of, warehouses=None, now=now)


def load_stock_position(
    t: Tables, target: str, quarantine: str, as_of="2024-12-18", warehouses=("5000",)
) -> DataFrame:
    """Replace the snapshot of ``as_of`` (rows ordered by item) and keep other
    days; rows with a NULL pqty operand go to ``quarantine`` with the reason."""
    day = to_date(as_of)
    # computed once: both the snapshot and its quarantine are cut from it
    rows = sinks.materialise(stock_position_all(t, day, warehouses))
    good, bad = _pqty_rules(rows)
    # a range-partitioned sort writes the snapshot in item order from many tasks;
    # the (constant) slice column leads so the partitioned write needs no re-sort
    sinks.replace_slice(good.orderBy("stock_date", "whouse_no", "item_no"), target, "stock_date", date_key(day))
    sinks.replace_slice(bad, quarantine, "stock_date", date_key(day))
    return sinks.read_table(t.spark, f"{target}", POSITION_SCHEMA, partition_by="stock_date").where(
        F.col("stock_date") == date_key(day)
    ).orderBy("whouse_no", "item_no")


def _dated_ledger(t: Tables, year: str | None = "2024") -> DataFrame:
    """Ledger rows with a valid date key (in ``year`` when given) and a non-blank item."""
    led = stock_ledger(t)
    led = led.where(is_valid_date_key("move_date") & present("item_no"))
    if year is not None:
        led = led.where(F.substring("move_date", 1, 4) == year)
    return led


def stock_daily_roll_forward(t: Tables) -> DataFrame:
    """Closing quantity per warehouse, item and movement day of 2024: the month's
    opening plus the net movement from the month's first day through that day."""
    daily = _dated_ledger(t).groupBy("whouse_no", "item_no", "move_date").agg(
        F.coalesce(F.sum(F.when(F.col("signed_qty") > 0, F.col("signed_qty"))), F.lit(0)).alias("in_qty"),
        F.coalesce(-F.sum(F.when(F.col("signed_qty") < 0, F.col("signed_qty"))), F.lit(0)).alias("out_qty"),
        F.coalesce(F.sum("signed_qty"), F.lit(0)).alias("net"),
    ).withColumn("ym", F.substring("move_date", 1, 6))
    opening = t.opening_stock.select(
        code("whouse_no").alias("whouse_no"),
        code("item_no").alias("item_no"),
        F.substring("condate", 1, 6).alias("ym"),
        F.col("mat_qty"),
        F.col("condate"),
    ).where(F.substring("condate", 7, 2) == "00")
    opening = opening.groupBy("whouse_no", "item_no", "ym").agg(F.sum("mat_qty").alias("mat_qty"))
    w = Window.partitionBy("whouse_no", "item_no", "ym").orderBy("move_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rolled = daily.join(opening, ["whouse_no", "item_no", "ym"], "left").select(
        "whouse_no",
        "item_no",
        "ym",
        parse_date_key("move_date").alias("day"),
        dec(F.col("in_qty"), 3).alias("in_qty"),
        dec(F.col("out_qty"), 3).alias("out_qty"),
        dec(F.coalesce(F.col("mat_qty"), F.lit(0)) + F.sum("net").over(w), 3).alias("closing_qty"),
    )
    return rolled


def stock_daily_roll_forward_rows(t: Tables) -> DataFrame:
    return stock_daily_roll_forward(t).select("whouse_no", "item_no", "day", "in_qty", "out_qty", "closing_qty")


def negative_stock_days(t: Tables) -> DataFrame:
    """Days on which an item's book stock in a warehouse is below zero, flagging
    the first day of each negative run within the month."""
    rolled = stock_daily_roll_forward(t)
    w = Window.partitionBy("whouse_no", "item_no", "ym").orderBy("day")
    prev = F.lag("closing_qty").over(w)
    flagged = rolled.withColumn("first_negative", prev.isNull() | (prev >= 0))
    return flagged.where(F.col("closing_qty") < 0).select(
        "whouse_no", "item_no", "day", "closing_qty", "first_negative"
    )


def _opening_rows(t: Tables) -> DataFrame:
    """opening_stock rows of a real month's day-zero key."""
    return t.opening_stock.where(is_day_zero_key("condate")).select(
        code("whouse_no").alias("whouse_no"),
        code("item_no").alias("item_no"),
        F.substring("condate", 1, 6).alias("ym"),
        "mat_qty",
        "mat_amt",
    )


def stock_opening_reconciliation(t: Tables, first_ym: str = "202401", last_ym: str = "202411") -> DataFrame:
    """Each month's computed closing quantity against the next month's recorded
    opening, per warehouse and item."""
    none = F.lit(None).cast(QTY)
    op = _opening_rows(t)
    this_month = op.select("whouse_no", "item_no", "ym", F.col("mat_qty").alias("o"), none.alias("m"), none.alias("n"), F.lit(True).alias("seen"))
    prev_month = op.select("whouse_no", "item_no", shift_ym(F.col("ym"), -1).alias("ym"), none.alias("o"), none.alias("m"), F.col("mat_qty").alias("n"), F.lit(True).alias("seen"))
    led = stock_ledger(t).where(is_valid_date_key("move_date")).select(
        "whouse_no", "item_no", F.substring("move_date", 1, 6).alias("ym"),
        none.alias("o"), F.col("signed_qty").alias("m"), none.alias("n"), F.lit(True).alias("seen"),
    )
    posts = this_month.unionByName(prev_month).unionByName(led).where(F.col("ym").between(first_ym, last_ym))
    sums = posts.groupBy("whouse_no", "item_no", "ym").agg(
        F.coalesce(F.sum("o"), F.lit(0)).alias("o"),
        F.coalesce(F.sum("m"), F.lit(0)).alias("m"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
    )
    return sums.select(
        "whouse_no", "item_no", "ym",
        dec(F.col("o"), 3).alias("opening_qty"),
        dec(F.col("m"), 3).alias("movement_qty"),
        dec(F.col("o") + F.col("m"), 3).alias("closing_qty"),
        dec(F.col("n"), 3).alias("next_opening_qty"),
        dec(F.col("n") - F.col("o") - F.col("m"), 3).alias("difference"),
    )


def stock_value_monthly(t: Tables, year: str = "2024") -> DataFrame:
    """Month-end stock quantity and value per warehouse (opening + movements),
    with the number of items holding a non-zero quantity."""
    op = _opening_rows(t).where(present("item_no") & (F.substring("ym", 1, 4) == year)).select(
        "whouse_no", "item_no", "ym", F.col("mat_qty").alias("q"), F.col("mat_amt").alias("a")
    )
    led = _dated_ledger(t, year).select(
        "whouse_no", "item_no", F.substring("move_date", 1, 6).alias("ym"),
        F.col("signed_qty").alias("q"), F.col("signed_amt").alias("a"),
    )
    per_item = op.unionByName(led).groupBy("whouse_no", "item_no", "ym").agg(
        F.coalesce(F.sum("q"), F.lit(0)).alias("q"), F.coalesce(F.sum("a"), F.lit(0)).alias("a")
    )
    per_wh = per_item.groupBy("whouse_no", "ym").agg(
        F.sum("q").alias("closing_qty"),
        F.sum("a").alias("closing_amt"),
        F.count(F.when(F.col("q") != 0, 1)).alias("items"),
    )
    return per_wh.select(
        "whouse_no", "ym",
        dec(F.col("closing_qty"), 3).alias("closing_qty"),
        dec(F.col("closing_amt"), 2).alias("closing_amt"),
        "items",
    )


def transfer_flow_matrix(t: Tables) -> DataFrame:
    """Monthly quantity and value moved between each pair of warehouses."""
    tr = t.stock_move.where(
        (code("move_kind") == "TR") & is_valid_date_key("move_date") & present("from_whouse")
    ).select(
        F.substring("move_date", 1, 6).alias("ym"),
        code("from_whouse").alias("from_whouse"),
        code("whouse_no").alias("to_whouse"),
        code("item_no").alias("item_no"),
        "qty", "amt",
    )
    sums = tr.groupBy("ym", "from_whouse", "to_whouse").agg(
        F.coalesce(F.sum("qty"), F.lit(0)).alias("qty"),
        F.coalesce(F.sum("amt"), F.lit(0)).alias("amt"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.when(F.col("item_no") != "", F.col("item_no"))).alias("items"),
    )
    return sums.select(
        "ym", "from_whouse", "to_whouse",
        dec(F.col("qty"), 3).alias("qty"), dec(F.col("amt"), 2).alias("amt"),
        "lines", "items",
    )


def transfer_balance_check(t: Tables) -> DataFrame:
    """Transfer lines that cannot balance between two known warehouses, with the
    first reason that applies."""
    known = dims.warehouses(t).select("whouse_no")
    tr = t.stock_move.where(code("move_kind") == "TR").select(
        "move_no", "move_date",
        code("whouse_no").alias("whouse_no"),
        code("from_whouse").alias("from_whouse"),
        code("item_no").alias("item_no"),
        "qty",
    )
    to_known = known.select(F.col("whouse_no").alias("to_k"), F.lit(True).alias("to_ok"))
    from_known = known.select(F.col("whouse_no").alias("from_k"), F.lit(True).alias("from_ok"))
    checked = tr.join(F.broadcast(to_known), tr.whouse_no == to_known.to_k, "left").join(
        F.broadcast(from_known), tr.from_whouse == from_known.from_k, "left"
    )
    reason = (
        F.when(F.coalesce(F.col("from_whouse"), F.lit("")) == "", "no_source")
        .when(F.col("from_whouse") == F.col("whouse_no"), "same_warehouse")
        .when(F.col("to_ok").isNull() | F.col("from_ok").isNull(), "unknown_warehouse")
    )
    return checked.select(
        "move_no", "move_date", "whouse_no", "from_whouse", "item_no", "qty", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def slow_moving_stock(t: Tables, as_of: str | dt.date = "2024-12-18", idle_days: int = 60) -> DataFrame:
    """Items holding stock in a warehouse with no delivery from it for more than
    ``idle_days`` days before ``as_of``."""
    day = to_date(as_of)
    base = stock_position_network(t, day).where(F.col("closing_qty") > 0).select(
        "whouse_no", "item_no", "closing_qty"
    )
    last_out = (
        t.delivery_line.where(is_valid_date_key("out_date") & (F.col("out_date") <= date_key(day)))
        .groupBy(code("out_whouse").alias("whouse_no"), code("item_no").alias("item_no"))
        .agg(F.max("out_date").alias("last_key"))
    )
    joined = base.join(last_out, ["whouse_no", "item_no"], "left").select(
        "whouse_no", "item_no", "closing_qty", parse_date_key("last_key").alias("last_out_date")
    )
    cutoff = F.lit(day - dt.timedelta(days=idle_days))
    return joined.where(F.col("last_out_date").isNull() | (F.col("last_out_date") < cutoff)).select(
        "whouse_no", "item_no", "closing_qty", "last_out_date",
        F.datediff(F.lit(day), F.col("last_out_date")).cast("int").alias("idle_days_actual"),
    )
