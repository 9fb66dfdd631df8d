"""Shipment lines and web orders for the store reporting tables.

Each job is an extract (legs, store filter, item names) in which the date key is
parsed at the end; rows whose key is not a real date are split off into a
quarantine with the reason instead of failing the load.  Costing joins the
item-profit table of the run month (one row per item, small) to the lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from depotflow import sinks
from depotflow.functions.codes import code
from depotflow.functions.dates import date_key, parse_date_key, to_date
from depotflow.functions.numbers import dec, line_amount, value_added_tax
from depotflow.jobs.profit import item_profit_monthly
from depotflow.operators import dims
from depotflow.operators.legs import shipment_legs
from depotflow.operators.quality import load_counts
from depotflow.operators.relational import quarantine_rows, relabel, source_col, update_from_join
from depotflow.sources.schemas import MONEY, QTY, RATIO
from depotflow.sources.tables import Tables

SHIPMENT_COLUMNS = [
    "sale_dy", "chain_no", "chain_name", "item_no", "item_name", "unit", "standard",
    "qty", "sub_amt", "tax_amt", "tot_amt",
]
COSTED_COLUMNS = SHIPMENT_COLUMNS + ["tax_type", "p1_price", "p1_amount", "p1_tax", "p1_tot_amount"]
WEB_ORDER_COLUMNS = [
    "order_date", "chain_no", "item_no", "unit_code", "qty", "time", "remark", "proc_fg",
    "sale_dy", "shop_no", "line", "full_name", "unit", "standard", "chain_price", "amount",
    "chain_name",
]

SHIPMENT_SCHEMA = StructType(
    [
        StructField("sale_dy", DateType()),
        *[StructField(c, StringType()) for c in SHIPMENT_COLUMNS[1:7]],
        StructField("qty", QTY),
        StructField("sub_amt", MONEY),
        StructField("tax_amt", MONEY),
        StructField("tot_amt", MONEY),
    ]
)


def shipment_extract(
    t: Tables, lo: str, hi: str, store_filter: bool = True, with_tax_type: bool = False
) -> DataFrame:
    """Shipment legs between the text keys ``lo`` and ``hi`` with names attached,
    measures defaulted to 0 and ``sale_dy`` parsed (NULL when the key is not a
    date).  With ``store_filter`` only the mapped stores are kept and named by the
    map; otherwise every line is kept and named after its store."""
    legs = shipment_legs(t, lo, hi)
    if store_filter:
        smap = dims.store_map(t)
        kept = legs.join(smap.select("chain_no"), "chain_no", "left_semi").withColumn(
            "chain_name", F.lit(None).cast("string")
        )
        # the store map holds at most 20 rows
        named = relabel(kept, "chain_no", "chain_name", F.broadcast(smap.withColumnRenamed("map_name", "new_value")))
    else:
        names = dims.stores(t).select("chain_no", F.col("full_name").alias("chain_name"))
        named = legs.join(names, "chain_no", "left")
    item_cols = [F.col("item_no"), F.col("full_name").alias("item_name"), "unit", "standard"]
    if with_tax_type:
        item_cols.append("tax_type")
    named = named.join(dims.items(t).select(*item_cols), "item_no", "left")
    extra = ["tax_type"] if with_tax_type else []
    return named.select(
        parse_date_key("date_key").alias("sale_dy"),
        "chain_no", "chain_name", "item_no", "item_name", "unit", "standard",
        F.coalesce(F.col("qty"), F.lit(0)).cast(QTY).alias("qty"),
        F.coalesce(F.col("sub_amt"), F.lit(0)).cast(MONEY).alias("sub_amt"),
        F.coalesce(F.col("tax_amt"), F.lit(0)).cast(MONEY).alias("tax_amt"),
        F.coalesce(F.col("tot_amt"), F.lit(0)).cast(MONEY).alias("tot_amt"),
        *extra,
        "leg", "date_key", "stored_qty", "reg_dt",
    )


def shipments(
    t: Tables, as_of: str | dt.date = "2024-12-18", start_key: str = "20241101"
) -> DataFrame:
    """Signed shipment lines to the mapped stores from ``start_key`` through ``as_of``."""
    ext = shipment_extract(t, start_key, date_key(to_date(as_of)))
    return ext.where(F.col("sale_dy").isNotNull()).select(*SHIPMENT_COLUMNS)


def shipments_all_stores(
    t: Tables, as_of: str | dt.date = "2024-12-18", start_key: str = "20241101"
) -> DataFrame:
    """Signed shipment lines to every store, transfers included."""
    ext = shipment_extract(t, start_key, date_key(to_date(as_of)), store_filter=False)
    return ext.where(F.col("sale_dy").isNotNull()).select(*SHIPMENT_COLUMNS)


def month_unit_costs(t: Tables, first: dt.date, last: dt.date) -> DataFrame:
    """(ym, item_no, unit_cost_price) of the item-profit report for the months
    from ``first`` through ``last``; only those months' lines are scanned."""
    profit = item_profit_monthly(t, start=first.strftime("%Y-%m"), as_of=last)
    return profit.select("ym", "item_no", "unit_cost_price")


def _priced(lines: DataFrame, cost: DataFrame, keys: list[str]) -> DataFrame:
    """Set each line's unit cost from the cost table (one row per key); lines with
    no cost row keep a NULL price."""
    blank = lines.withColumn("p1_price", F.lit(None).cast(RATIO))
    return update_from_join(blank, cost, keys, {"p1_price": source_col("unit_cost_price")})


def _cost(lines: DataFrame) -> DataFrame:
    amount = line_amount(F.col("qty"), F.col("p1_price"))
    return lines.select(
        *SHIPMENT_COLUMNS,
        "tax_type",
        F.col("p1_price").cast(RATIO).alias("p1_price"),
        amount.alias("p1_amount"),
    ).select(
        "*",
        value_added_tax(F.col("p1_amount"), F.col("tax_type")).alias("p1_tax"),
    ).select(
        *SHIPMENT_COLUMNS, "tax_type", "p1_price", "p1_amount", "p1_tax",
        dec(F.col("p1_amount") + F.col("p1_tax"), 4).alias("p1_tot_amount"),
    )


def shipments_costed(
    t: Tables,
    as_of: str | dt.date = "2024-12-18",
    start_key: str = "20241001",
    profit: DataFrame | None = None,
) -> DataFrame:
    """Shipment lines valued at the unit cost of the month of ``as_of`` (every
    line, whatever its own month), with 10% tax on taxable items.

    ``profit`` is the item-profit table (ym, item_no, unit_cost_price, ...);
    by default that month is computed from the sources."""
    day = to_date(as_of)
    ym = day.strftime("%Y%m")
    if profit is None:
        profit = month_unit_costs(t, day, day)
    cost = profit.where(F.col("ym") == ym).select("item_no", "unit_cost_price")
    ext = shipment_extract(t, start_key, date_key(day), with_tax_type=True)
    return _cost(_priced(ext.where(F.col("sale_dy").isNotNull()), cost, ["item_no"]))


def shipments_costed_own_month(
    t: Tables,
    as_of: str | dt.date = "2024-12-18",
    start_key: str = "20241001",
    profit: DataFrame | None = None,
) -> DataFrame:
    """Shipment lines valued at the unit cost of each line's own month."""
    day = to_date(as_of)
    if profit is None:
        profit = month_unit_costs(t, to_date(start_key), day)
    cost = profit.select("ym", "item_no", "unit_cost_price")
    ext = shipment_extract(t, start_key, date_key(day), with_tax_type=True)
    lines = ext.where(F.col("sale_dy").isNotNull()).withColumn(
        "ym", F.date_format("sale_dy", "yyyyMM")
    )
    return _cost(_priced(lines, cost, ["ym", "item_no"]))


def shipment_quarantine(t: Tables, lo: str = "20241001", hi: str = "20241218") -> DataFrame:
    """Leg rows in the text range whose date key is not a real date."""
    legs = shipment_legs(t, lo, hi)
    bad = legs.where(parse_date_key("date_key").isNull())
    return bad.select(
        "leg", "date_key", "chain_no", "item_no", F.col("stored_qty").alias("qty"),
        F.lit("invalid_date").alias("reason"),
    )


def web_order_extract(t: Tables, after_key: str = "20241100") -> DataFrame:
    """Web order lines of the mapped stores with out_date after ``after_key``,
    joined to their items, priced at the list price; ``order_date`` is NULL when
    the order date is not a real date."""
    ol = t.order_line.where((F.col("channel") == "web") & (F.col("out_date") > after_key))
    ol = ol.withColumn("store_code", code("chain_no")).withColumn("item_code", code("item_no"))
    smap = dims.store_map(t).withColumnRenamed("chain_no", "store_code")
    item = dims.items(t).select(
        F.col("item_no").alias("item_code"), F.col("full_name"), F.col("unit").alias("item_unit"),
        "standard", "chain_price",
    )
    joined = ol.join(smap, "store_code", "inner").join(item, "item_code", "inner")
    amount = line_amount(F.col("qty"), F.col("chain_price"))
    return joined.select(
        parse_date_key("date").alias("order_date"),
        "chain_no", "item_no",
        F.col("unit").alias("unit_code"),
        F.coalesce(F.col("qty"), F.lit(0)).cast(QTY).alias("qty"),
        "time", "remark", "proc_fg",
        F.col("out_date").alias("sale_dy"),
        "shop_no", "line", "full_name",
        F.col("item_unit").alias("unit"),
        "standard",
        F.coalesce(F.col("chain_price"), F.lit(0)).cast(MONEY).alias("chain_price"),
        F.coalesce(amount, F.lit(0)).cast(RATIO).alias("amount"),
        F.col("map_name").alias("chain_name"),
        F.col("date").alias("date_key"),
    )


def web_orders(t: Tables, after_key: str = "20241100") -> DataFrame:
    return web_order_extract(t, after_key).where(F.col("order_date").isNotNull()).select(
        *WEB_ORDER_COLUMNS
    )


def web_orders_day(t: Tables, day: str = "20241217") -> DataFrame:
    return web_orders(t).where(F.col("sale_dy") == day)


def load_audit(t: Tables, as_of: str | dt.date = "2024-12-18") -> DataFrame:
    """Rows extracted, loaded and rejected by the web-order, shipment and costed
    shipment loads, each counted in one aggregation over its extract."""
    day = to_date(as_of)
    extracts = {
        "web_orders": web_order_extract(t).select(F.col("order_date").alias("parsed")),
        "shipments": shipment_extract(t, "20241101", date_key(day)).select(
            F.col("sale_dy").alias("parsed")
        ),
        "shipments_costed": shipment_extract(t, "20241001", date_key(day)).select(
            F.col("sale_dy").alias("parsed")
        ),
    }
    frames = [
        ext.agg(
            F.count(F.lit(1)).alias("extracted"),
            F.count_if(F.col("parsed").isNull()).alias("rejected"),
        ).select(F.lit(job).alias("job"), "extracted", "rejected")
        for job, ext in extracts.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(
        "job", "extracted", (F.col("extracted") - F.col("rejected")).alias("loaded"), "rejected"
    )


def _load(extract: DataFrame, parsed: str, columns: list[str], target: str, quarantine: str) -> dict:
    staged = sinks.materialise(extract)
    counts = load_counts(staged, F.col(parsed).isNull())
    accepted, rejected = quarantine_rows(staged, [("invalid_date", F.col(parsed).isNull())])
    sinks.overwrite_table(accepted.select(*columns), target)
    sinks.overwrite_table(rejected, quarantine)
    return counts


def load_shipments(t: Tables, target: str, quarantine: str, as_of="2024-12-18") -> dict:
    """Replace the shipment table; unparseable dates go to ``quarantine``."""
    ext = shipment_extract(t, "20241101", date_key(to_date(as_of)))
    return _load(ext, "sale_dy", SHIPMENT_COLUMNS, target, quarantine)


def load_web_orders(t: Tables, target: str, quarantine: str) -> dict:
    """Replace the web-order table (partitioned by sale_dy); unparseable order
    dates go to ``quarantine``."""
    staged = sinks.materialise(web_order_extract(t))
    counts = load_counts(staged, F.col("order_date").isNull())
    good = staged.where(F.col("order_date").isNotNull()).select(*WEB_ORDER_COLUMNS)
    sinks.overwrite_table(good, target, partition_by="sale_dy")
    sinks.overwrite_table(
        staged.where(F.col("order_date").isNull()).withColumn("reason", F.lit("invalid_date")),
        quarantine,
    )
    return counts


def load_shipments_costed(t: Tables, profit_path: str, target: str, quarantine: str, as_of="2024-12-18") -> dict:
    """Cost the lines with the profit table written by the profit job and write the
    costed table once (never half costed)."""
    from depotflow.jobs.profit import read_profit_table

    day = to_date(as_of)
    profit = read_profit_table(t.spark, profit_path)
    ext = shipment_extract(t, "20241001", date_key(day), with_tax_type=True)
    staged = sinks.materialise(ext)
    counts = load_counts(staged, F.col("sale_dy").isNull())
    cost = profit.where(F.col("ym") == day.strftime("%Y%m")).select("item_no", "unit_cost_price")
    # the extract is already materialised, so the costed rows are one small join
    # away from it and are written in a single job
    costed = _cost(_priced(staged.where(F.col("sale_dy").isNotNull()), cost, ["item_no"]))
    sinks.overwrite_table(costed, target)
    sinks.overwrite_table(
        staged.where(F.col("sale_dy").isNull()).withColumn("reason", F.lit("invalid_date")), quarantine
    )
    return counts


WEB_ORDER_SCHEMA = StructType(
    [
        StructField("order_date", DateType()),
        *[StructField(c, StringType()) for c in ("chain_no", "item_no", "unit_code")],
        StructField("qty", QTY),
        *[
            StructField(c, StringType())
            for c in ("time", "remark", "proc_fg", "sale_dy", "shop_no", "line", "full_name", "unit", "standard")
        ],
        StructField("chain_price", MONEY),
        StructField("amount", RATIO),
        StructField("chain_name", StringType()),
    ]
)


def web_orders_replace_day(t: Tables, target: str, day: str = "20241217") -> DataFrame:
    """Reload one sale day of the web-order table and keep every other day."""
    sinks.replace_slice(web_orders_day(t, day), target, "sale_dy", day)
    return read_web_orders(t.spark, target).where(F.col("sale_dy") == day)


def read_web_orders(spark: SparkSession, target: str) -> DataFrame:
    return sinks.read_table(spark, target, WEB_ORDER_SCHEMA, partition_by="sale_dy")


# Incremental shipment load -------------------------------------------------

MARK_SCHEMA = StructType(
    [
        StructField("source", StringType()),
        StructField("high_water", TimestampType()),
        StructField("run", StringType()),
    ]
)
_LEG_SOURCE = {"delivery": "delivery_line", "return": "return_line", "transfer": "stock_move"}


def _committed_runs(spark: SparkSession, target: str) -> DataFrame:
    return sinks.read_if_exists(spark, f"{target}/marks", MARK_SCHEMA)


def shipments_incremental_run(
    t: Tables,
    target: str,
    until: dt.datetime | None = None,
    lo: str = "20241101",
    hi: str = "20241218",
) -> dict:
    """One incremental run: read the rows loaded after each source's high-water
    mark (and up to ``until``), append their shipment lines, then commit the new
    marks.

    Lines land in ``<target>/lines/run=<id>`` and marks in ``<target>/marks``; a
    run whose marks were never written is ignored by readers and by the next run,
    so a stop at any point neither loses nor repeats rows.
    """
    spark = t.spark
    marks = _committed_runs(spark, target)
    hw = {r["source"]: r["high_water"] for r in marks.groupBy("source").agg(F.max("high_water").alias("high_water")).collect()}
    sliced, new_marks, run = t, [], sinks.run_id()
    for source in ("delivery_line", "return_line", "stock_move"):
        df = t[source]
        if source in hw:
            df = df.where(F.col("reg_dt") > F.lit(hw[source]))
        if until is not None:
            df = df.where(F.col("reg_dt") <= F.lit(until))
        # the mark is fixed before the rows are read, so rows that arrive meanwhile are left
        # to the next run
        top = df.agg(F.max("reg_dt").alias("m")).first()["m"]
        if top is not None:
            df = df.where(F.col("reg_dt") <= F.lit(top))
        if top is not None or source in hw:
            new_marks.append((source, top or hw[source], run))
        sliced = sliced.with_table(source, df)
    ext = sinks.materialise(shipment_extract(sliced, lo, hi, store_filter=False))
    counts = load_counts(ext, F.col("sale_dy").isNull())
    sinks.append_table(
        ext.where(F.col("sale_dy").isNotNull()).select(*SHIPMENT_COLUMNS), f"{target}/lines/run={run}"
    )
    sinks.append_table(
        ext.where(F.col("sale_dy").isNull()).withColumn("reason", F.lit("invalid_date")),
        f"{target}/quarantine/run={run}",
    )
    spark.createDataFrame(new_marks, MARK_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/marks")
    counts["run"] = run
    return counts


def read_incremental_shipments(spark: SparkSession, target: str) -> DataFrame:
    """Committed lines of the incremental shipment table."""
    runs = _committed_runs(spark, target).select("run").distinct()
    schema = StructType(SHIPMENT_SCHEMA.fields + [StructField("run", StringType())])
    lines = spark.read.schema(schema).option("basePath", f"{target}/lines").parquet(f"{target}/lines")
    return lines.join(runs, "run", "left_semi").select(*SHIPMENT_COLUMNS)


# Daily extracts --------------------------------------------------------------


def web_orders_daily_extract(t: Tables, day: str = "20241218") -> DataFrame:
    """Every web order line dated ``day`` exactly, all columns as stored."""
    return t.order_line.where((F.col("channel") == "web") & (F.col("date") == day))


def write_daily_file(df: DataFrame, folder: str, name: str, day: str) -> str:
    """Write the day's rows as the one CSV file ``<folder>/<name>_<day>.csv``
    with a header row, and return its path."""
    return sinks.write_single_csv(df, f"{folder}/{name}_{day}.csv")
