"""Monthly item profit: franchise deliveries less returns, per item and month.

Both sides are stacked into one frame, each filling its own measure columns and 0
in the other side's, and summed in a single group-by on (ym, item_no); Spark
plans a partial aggregate before the shuffle, so a hot item or store only adds
rows to a map-side hash table.  The store-type filter is a semi-join to the
(broadcast) set of franchise store codes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from depotflow import sinks
from depotflow.functions.codes import code, not_blank
from depotflow.functions.dates import month_of_key_in_range, month_range_keys, to_date
from depotflow.functions.numbers import dec, safe_ratio, zero_to_one
from depotflow.operators import dims
from depotflow.operators.relational import union_padded
from depotflow.sources.schemas import MONEY, QTY, RATIO
from depotflow.sources.tables import Tables

FRANCHISE_TYPES = ("3", "4", "9")

PROFIT_SCHEMA = StructType(
    [
        StructField("item_no", StringType()),
        StructField("full_name", StringType()),
        StructField("unit", StringType()),
        StructField("standard", StringType()),
        StructField("o_qty", QTY),
        StructField("o_amt", MONEY),
        StructField("p_amt", MONEY),
        StructField("s_profit", MONEY),
        StructField("adj_o_amt", MONEY),
        StructField("commodity_type", StringType()),
        StructField("sales_unit_price", RATIO),
        StructField("unit_cost_price", RATIO),
        StructField("ym", StringType()),
    ]
)



def profit_legs(t: Tables, lo: str, hi: str, chain_types=FRANCHISE_TYPES) -> DataFrame:
    """Deliveries and returns of type-1 items to franchise stores between the text
    keys ``lo`` and ``hi``, as (ym, item_no, store, d_qty, d_amt, d_cost, r_qty,
    r_amt, r_cost) with the other side's measures padded with 0."""
    dl = t.delivery_line.where(F.col("out_date").between(lo, hi))
    deliveries = dl.where((code("out_gubun") == "1") & (code("item_type") == "1")).select(
        month_of_key_in_range("out_date", lo, hi).alias("ym"),
        code("item_no").alias("item_no"),
        code("customer").alias("store"),
        F.col("out_qty").alias("d_qty"),
        F.col("sub_amt").alias("d_amt"),
        F.col("p_cost").alias("d_cost"),
    )
    rl = t.return_line.where(F.col("ret_date").between(lo, hi))
    returns = rl.where(not_blank("ret_no") & (code("item_type") == "1")).select(
        month_of_key_in_range("ret_date", lo, hi).alias("ym"),
        code("item_no").alias("item_no"),
        code("chain").alias("store"),
        F.col("ret_qty").alias("r_qty"),
        F.col("sub_amt").alias("r_amt"),
        F.col("p_cost").alias("r_cost"),
    )
    franchise = dims.store_codes_of_types(t, chain_types).withColumnRenamed("chain_no", "store")
    measures = {"d_qty": QTY, "d_amt": MONEY, "d_cost": MONEY, "r_qty": QTY, "r_amt": MONEY, "r_cost": MONEY}
    legs = union_padded([deliveries, returns], measures)
    legs = legs.where(F.col("ym").isNotNull() & (F.col("item_no") != ""))
    return legs.join(franchise, "store", "left_semi")


def item_profit_monthly(
    t: Tables,
    start: str = "2024-01",
    as_of: str | dt.date = "2024-12-18",
    chain_types=FRANCHISE_TYPES,
) -> DataFrame:
    """Net sales, cost, profit and unit values per (ym, item_no) for every month
    from ``start`` through the month of ``as_of`` (each to its last day)."""
    lo, hi = month_range_keys(start, to_date(as_of))
    sums = profit_legs(t, lo, hi, chain_types).groupBy("ym", "item_no").agg(
        *[F.sum(c).alias(c) for c in ("d_qty", "d_amt", "d_cost", "r_qty", "r_amt", "r_cost")]
    )
    o_qty = dec(F.col("d_qty") - F.col("r_qty"), 3)
    o_amt = dec(F.col("d_amt") - F.col("r_amt"), 2)
    p_amt = dec(F.col("d_cost") - F.col("r_cost"), 2)
    measures = sums.select(
        "ym", "item_no", o_qty.alias("o_qty"), o_amt.alias("o_amt"), p_amt.alias("p_amt")
    ).select(
        "ym",
        "item_no",
        "o_qty",
        "o_amt",
        "p_amt",
        dec(F.col("o_amt") - F.col("p_amt"), 2).alias("s_profit"),
        zero_to_one(F.col("o_amt")).alias("adj_o_amt"),
        safe_ratio(F.col("o_amt"), F.col("o_qty")).alias("sales_unit_price"),
        safe_ratio(F.col("p_amt"), F.col("o_qty")).alias("unit_cost_price"),
    )
    item = dims.items(t).select("item_no", "full_name", "unit", "standard", "commodity_type")
    joined = measures.join(item, "item_no", "left")
    def zero(c, dtype):
        return F.coalesce(F.col(c), F.lit(0).cast(dtype)).cast(dtype).alias(c)

    commodity = F.when(F.coalesce(F.col("commodity_type"), F.lit("")) == "", F.lit("0"))
    return joined.select(
        "item_no",
        "full_name",
        "unit",
        "standard",
        zero("o_qty", QTY),
        zero("o_amt", MONEY),
        zero("p_amt", MONEY),
        zero("s_profit", MONEY),
        zero("adj_o_amt", MONEY),
        commodity.otherwise(F.col("commodity_type")).alias("commodity_type"),
        zero("sales_unit_price", RATIO),
        zero("unit_cost_price", RATIO),
        "ym",
    )


def load_item_profit_monthly(t: Tables, target: str, **params) -> DataFrame:
    """Replace the whole profit table once with every month, partitioned by ym."""
    result = sinks.materialise(item_profit_monthly(t, **params))
    sinks.overwrite_table(result, target, partition_by="ym")
    return read_profit_table(t.spark, target)


def read_profit_table(spark: SparkSession, target: str) -> DataFrame:
    return sinks.read_table(spark, target, PROFIT_SCHEMA, partition_by="ym")


def item_profit_month_refresh(
    t: Tables, target: str, ym: str = "202411", chain_types=FRANCHISE_TYPES
) -> DataFrame:
    """Recompute one month and replace only that month's slice of the profit table."""
    month_start = f"{ym[:4]}-{ym[4:6]}"
    first = to_date(f"{ym}01")
    month = item_profit_monthly(t, start=month_start, as_of=first, chain_types=chain_types)
    sinks.replace_slice(month, target, "ym", ym)
    return read_profit_table(t.spark, target).where(F.col("ym") == ym)
