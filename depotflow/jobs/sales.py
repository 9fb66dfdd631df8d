"""Sales reports over deliveries and returns: daily commodity sales, net sales per
store, item and month, type roll-ups, top items, return rates, tax checks and
approximate distinct counts, quantiles and heavy hitters.

All of them aggregate the large fact tables on their own keys first (partial
aggregation absorbs hot stores and items) and only then join the dimensions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow import sinks
from depotflow.functions.codes import code, present
from depotflow.functions.dates import (
    is_valid_date_key,
    month_of_key_in_range,
    month_range_keys,
    parse_date_key,
    to_date,
    ym_of_valid_key,
)
from depotflow.functions.numbers import dec, div_half_up, ratio_or_null, round_half_up
from depotflow.operators import dims
from depotflow.operators.legs import shipment_legs
from depotflow.sources.schemas import MONEY
from depotflow.sources.tables import Tables


def commodity_sales_daily(
    t: Tables,
    start: str = "2024-01",
    as_of: str | dt.date = "2024-12-18",
    commodity_type: str = "4",
) -> DataFrame:
    """Net sales of one commodity class per day, item and customer, with transfers
    to a warehouse counted as sales to it."""
    day = to_date(as_of)
    lo, hi = month_range_keys(start, day)
    legs = shipment_legs(t, lo, hi).where(
        month_of_key_in_range("date_key", lo, hi).isNotNull()
    )
    legs = legs.select(
        F.col("date_key").alias("idate"),
        "item_no",
        F.coalesce(F.col("chain_no"), F.col("whouse_no")).alias("customer"),
        F.col("leg"),
        "qty",
        "sub_amt",
        "tax_amt",
        "tot_amt",
    )
    item = dims.items(t).where(F.col("commodity_type") == commodity_type).select(
        "item_no", "full_name", "unit", "standard"
    )
    sums = (
        legs.join(item.select("item_no"), "item_no", "left_semi")
        .groupBy("idate", "item_no", "customer", F.col("leg") == "transfer")
        .agg(*[F.sum(c).alias(c) for c in ("qty", "sub_amt", "tax_amt", "tot_amt")])
        .withColumnRenamed("(leg = transfer)", "is_transfer")
    )
    store = dims.stores(t)
    store_names = store.select(
        F.col("chain_no").alias("customer"), F.col("full_name").alias("store_name"),
        F.col("model_chain_type").alias("store_model"),
    )
    wh = dims.warehouses(t)
    wh_names = wh.join(
        store.select("chain_no", F.col("model_chain_type").alias("wh_model")), "chain_no", "left"
    ).select(F.col("whouse_no").alias("customer"), "whouse_name", "wh_model")
    joined = sums.join(store_names, "customer", "left").join(wh_names, "customer", "left")
    named = joined.select(
        "idate",
        "item_no",
        "customer",
        F.when(F.col("is_transfer"), F.col("whouse_name")).otherwise(F.col("store_name")).alias("chain_name"),
        F.when(F.col("is_transfer"), F.col("wh_model")).otherwise(F.col("store_model")).alias("model_chain_type"),
        "qty", "sub_amt", "tax_amt", "tot_amt",
    ).join(item, "item_no", "inner")
    keys = ["idate", "item_no", "customer", "chain_name", "full_name", "unit", "standard", "model_chain_type"]
    total = named.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("qty", "sub_amt", "tax_amt", "tot_amt")]
    )
    return total.select(
        "idate", "item_no", "customer", "chain_name", "full_name", "unit", "standard",
        dec(F.coalesce(F.col("qty"), F.lit(0)), 3).alias("qty"),
        dec(F.coalesce(F.col("sub_amt"), F.lit(0)), 2).alias("sub_amt"),
        dec(F.coalesce(F.col("tax_amt"), F.lit(0)), 2).alias("tax_amt"),
        dec(F.coalesce(F.col("tot_amt"), F.lit(0)), 2).alias("tot_amt"),
        "model_chain_type",
        F.lit(day.strftime("%Y%m")).alias("ym"),
    )


def commodity_sales_quarantine(result: DataFrame) -> DataFrame:
    """Rows the reporting table would refuse: a missing key column."""
    reason = (
        F.when(F.col("idate").isNull(), "missing_idate")
        .when(F.col("item_no").isNull(), "missing_item_no")
        .when(F.col("customer").isNull(), "missing_customer")
    )
    return result.withColumn("reason", reason).where(F.col("reason").isNotNull())


def commodity_sales_accepted(result: DataFrame) -> DataFrame:
    """Rows the reporting table takes: all key columns are present."""
    return result.dropna(subset=["idate", "item_no", "customer"])


def net_sales_lines(t: Tables, keep_blank_items: bool = False) -> DataFrame:
    """Deliveries and returns with a valid date key (and, unless
    ``keep_blank_items``, a non-blank item) as (chain_no, item_no, ym,
    is_delivery, qty, sub_amt, tax_amt, cost) with the measures as stored
    (returns positive)."""
    dl = t.delivery_line.select(
        code("customer").alias("chain_no"),
        code("item_no").alias("item_no"),
        ym_of_valid_key("out_date").alias("ym"),
        F.lit(True).alias("is_delivery"),
        F.col("out_qty").alias("qty"),
        "sub_amt",
        "tax_amt",
        F.col("p_cost").alias("cost"),
    )
    rl = t.return_line.select(
        code("chain").alias("chain_no"),
        code("item_no").alias("item_no"),
        ym_of_valid_key("ret_date").alias("ym"),
        F.lit(False).alias("is_delivery"),
        F.col("ret_qty").alias("qty"),
        "sub_amt",
        "tax_amt",
        F.col("p_cost").alias("cost"),
    )
    lines = dl.unionByName(rl).where(F.col("ym").isNotNull())
    return lines if keep_blank_items else lines.where(F.col("item_no") != "")


def _signed(col: str) -> F.Column:
    return F.when(F.col("is_delivery"), F.col(col)).otherwise(-F.col(col))


def _side_sum(col: str, delivery: bool) -> F.Column:
    flag = F.col("is_delivery") if delivery else ~F.col("is_delivery")
    return F.coalesce(F.sum(F.when(flag, F.col(col))), F.lit(0))


def store_item_net_sales_monthly(t: Tables) -> DataFrame:
    """Net quantity, sales and cost per (store, item, month), all deliveries less
    all returns, with line counts per side."""
    sums = net_sales_lines(t).groupBy("chain_no", "item_no", "ym").agg(
        (_side_sum("qty", True) - _side_sum("qty", False)).alias("net_qty"),
        (_side_sum("sub_amt", True) - _side_sum("sub_amt", False)).alias("net_sub_amt"),
        (_side_sum("cost", True) - _side_sum("cost", False)).alias("net_cost"),
        F.count(F.when(F.col("is_delivery"), 1)).alias("delivery_lines"),
        F.count(F.when(~F.col("is_delivery"), 1)).alias("return_lines"),
    )
    return sums.select(
        "chain_no", "item_no", "ym",
        dec(F.col("net_qty"), 3).alias("net_qty"),
        dec(F.col("net_sub_amt"), 2).alias("net_sub_amt"),
        dec(F.col("net_cost"), 2).alias("net_cost"),
        "delivery_lines", "return_lines",
    )


def sales_rollup_by_type(t: Tables) -> DataFrame:
    """Net sales by month, store type and commodity class with subtotals per
    (month, store type), per month and a grand total (a ROLLUP)."""
    lines = net_sales_lines(t).select("chain_no", "item_no", "ym", _signed("sub_amt").alias("amt"))
    store_type = dims.stores(t).select("chain_no", F.col("chain_type").alias("st"))
    item_type = dims.items(t).select("item_no", F.col("commodity_type").alias("ct"))
    typed = lines.join(store_type, "chain_no", "left").join(item_type, "item_no", "left")

    def label(c):
        return F.when(F.coalesce(F.col(c), F.lit("")) == "", "none").otherwise(F.col(c))

    typed = typed.select("ym", label("st").alias("chain_type"), label("ct").alias("commodity_type"), "amt")
    rolled = typed.rollup("ym", "chain_type", "commodity_type").agg(
        F.grouping_id().alias("gid"),
        F.coalesce(F.sum("amt"), F.lit(0)).alias("net_sub_amt"),
        F.count(F.lit(1)).alias("line_count"),
    )
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    return rolled.select(
        level.cast("int").alias("level"),
        "ym", "chain_type", "commodity_type",
        dec(F.col("net_sub_amt"), 2).alias("net_sub_amt"),
        "line_count",
    )


def top_items_per_store(t: Tables, top: int = 10) -> DataFrame:
    """The ``top`` items by net sales per store and month (ties by item_no).

    The window runs over (store, month) partitions of the already aggregated
    net sales, whose size is bounded by the number of items."""
    base = store_item_net_sales_monthly(t).select("chain_no", "ym", "item_no", "net_sub_amt")
    w = Window.partitionBy("chain_no", "ym").orderBy(F.desc("net_sub_amt"), F.asc("item_no"))
    ranked = base.withColumn("item_rank", F.row_number().over(w)).where(F.col("item_rank") <= top)
    return ranked.select("chain_no", "ym", F.col("item_rank").cast("int"), "item_no", "net_sub_amt")


def return_rate_by_item(t: Tables) -> DataFrame:
    """Returned quantity as a share of delivered quantity per item and month."""
    sums = net_sales_lines(t).groupBy("item_no", "ym").agg(
        _side_sum("qty", True).alias("delivered_qty"),
        _side_sum("qty", False).alias("returned_qty"),
    )
    return sums.select(
        "item_no", "ym",
        dec(F.col("delivered_qty"), 3).alias("delivered_qty"),
        dec(F.col("returned_qty"), 3).alias("returned_qty"),
        ratio_or_null(dec(F.col("returned_qty"), 3), dec(F.col("delivered_qty"), 3)).alias("return_rate"),
    )


def shipment_vat_monthly(t: Tables) -> DataFrame:
    """Invoiced tax against 10% of taxable net sales, per store and month."""
    lines = net_sales_lines(t, keep_blank_items=True)
    taxed = dims.items(t).select("item_no", "tax_type")
    joined = lines.join(taxed, "item_no", "left").select(
        "chain_no", "ym",
        _signed("sub_amt").alias("sub"),
        _signed("tax_amt").alias("tax"),
        F.coalesce(F.col("tax_type") == "1", F.lit(False)).alias("taxable"),
    )
    sums = joined.groupBy("chain_no", "ym").agg(
        F.coalesce(F.sum(F.when(F.col("taxable"), F.col("sub"))), F.lit(0)).alias("taxable_sub_amt"),
        F.coalesce(F.sum(F.when(~F.col("taxable"), F.col("sub"))), F.lit(0)).alias("exempt_sub_amt"),
        F.coalesce(F.sum("tax"), F.lit(0)).alias("tax_amt"),
    )
    expected = round_half_up(dec(F.col("taxable_sub_amt"), 2) * F.lit("0.1").cast("decimal(2,1)"), 2)
    return sums.select(
        "chain_no", "ym",
        dec(F.col("taxable_sub_amt"), 2).alias("taxable_sub_amt"),
        dec(F.col("exempt_sub_amt"), 2).alias("exempt_sub_amt"),
        dec(F.col("tax_amt"), 2).alias("tax_amt"),
        expected.alias("expected_tax"),
        dec(dec(F.col("tax_amt"), 2) - expected, 2).alias("tax_gap"),
    )


def approx_distinct_stores_per_item(t: Tables, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct stores per item and month (bounded
    memory per group) and the exact line count."""
    dl = t.delivery_line.select(
        code("item_no").alias("item_no"),
        ym_of_valid_key("out_date").alias("ym"),
        code("customer").alias("customer"),
    ).where(F.col("ym").isNotNull() & (F.col("item_no") != ""))
    return dl.groupBy("item_no", "ym").agg(
        F.approx_count_distinct("customer", rsd).alias("store_estimate"),
        F.count(F.lit(1)).alias("line_count"),
    )


def approx_line_amount_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery line amounts per
    commodity class and month (Greenwald-Khanna summaries, merged per group)."""
    dl = t.delivery_line.where(F.col("sub_amt").isNotNull()).select(
        code("item_no").alias("item_no"),
        ym_of_valid_key("out_date").alias("ym"),
        "sub_amt",
    ).where(F.col("ym").isNotNull())
    typed = dl.join(dims.items(t).select("item_no", "commodity_type"), "item_no", "left").select(
        F.when(F.coalesce(F.col("commodity_type"), F.lit("")) == "", "none")
        .otherwise(F.col("commodity_type")).alias("commodity_type"),
        "ym", "sub_amt",
    )
    q = typed.groupBy("commodity_type", "ym").agg(
        F.percentile_approx("sub_amt", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.count(F.lit(1)).alias("line_count"),
    )
    return q.select(
        "commodity_type", "ym",
        F.col("q")[0].cast(MONEY).alias("p50"),
        F.col("q")[1].cast(MONEY).alias("p90"),
        F.col("q")[2].cast(MONEY).alias("p99"),
        "line_count",
    )


def heavy_hitter_items(t: Tables, support: float = 0.01, tracked: int = 32_768) -> DataFrame:
    """Items holding at least ``support`` of all delivery lines, from a mergeable summary of
    ``tracked`` items (one pass over the lines, bounded memory).

    An estimate is never below the truth, nor more than about 3.5 / ``tracked`` of all
    lines above it, so no item with enough lines is left out."""
    top = F.expr(f"approx_top_k(item_no, {int(1 / support) + 1}, {tracked})")
    lines = t.delivery_line.select(code("item_no").alias("item_no"))
    counts = lines.agg(F.count(F.lit(1)).alias("n"), top.alias("top")).select("n", F.inline("top"))
    return counts.where(F.col("count") >= support * F.col("n")).select(
        F.col("item").alias("item_no"),
        F.col("count").cast("bigint").alias("est_count"),
        (F.col("count") / F.col("n")).cast("double").alias("est_share"),
    )


def delivery_amount_check(t: Tables) -> DataFrame:
    """Delivery and return lines with a missing amount, a total that is not net
    plus tax, or a negative quantity (first reason that applies)."""

    def checked(df: DataFrame, source: str, doc: str, date: str, qty: str) -> DataFrame:
        reason = (
            F.when(F.col("sub_amt").isNull() | F.col("tax_amt").isNull() | F.col("tot_amt").isNull(), "missing_amount")
            .when(F.col("tot_amt") != F.col("sub_amt") + F.col("tax_amt"), "total_mismatch")
            .when(F.col(qty) < 0, "negative_quantity")
        )
        return df.select(
            F.lit(source).alias("source"),
            F.col(doc).alias("doc_no"),
            F.col(date).alias("date_key"),
            "item_no",
            F.col(qty).alias("qty"),
            "sub_amt", "tax_amt", "tot_amt",
            reason.alias("reason"),
        ).where(F.col("reason").isNotNull())

    return checked(t.delivery_line, "delivery", "out_no", "out_date", "out_qty").unionByName(
        checked(t.return_line, "return", "ret_no", "ret_date", "ret_qty")
    )


def item_margin_by_store_month(t: Tables) -> DataFrame:
    """Gross margin (net sales less net cost of goods) and margin rate per store,
    item and month, deliveries less returns; the rate is NULL when net sales are
    not positive."""
    base = store_item_net_sales_monthly(t)
    margin = dec(F.col("net_sub_amt") - F.col("net_cost"), 2)
    return base.select(
        "chain_no", "item_no", "ym", "net_sub_amt", "net_cost",
        margin.alias("gross_margin"),
        ratio_or_null(margin, F.col("net_sub_amt")).alias("margin_rate"),
    )


def sales_restatement_history(t: Tables) -> DataFrame:
    """How the net sales of each store and month grew as rows arrived: per month in which rows became known,
    their number, their amount, and the amount known by then.

    A row is known from the UTC month of its load time, or from its own month if it was loaded before."""
    def known(lines: DataFrame, store: str, date: str, sign: int) -> DataFrame:
        return lines.where(present("item_no")).select(
            code(store).alias("chain_no"), ym_of_valid_key(date).alias("ym"),
            F.date_format("reg_dt", "yyyyMM").alias("loaded_ym"), (sign * F.col("sub_amt")).alias("amt"),
        ).where("ym is not null")

    rows = known(t.delivery_line, "customer", "out_date", 1).union(known(t.return_line, "chain", "ret_date", -1))
    changes = rows.groupBy("chain_no", "ym", F.greatest("ym", "loaded_ym").alias("known_ym")).agg(
        F.count(F.lit(1)).alias("new_rows"), F.coalesce(F.sum("amt"), F.lit(0)).alias("change")
    )
    so_far = Window.partitionBy("chain_no", "ym").orderBy("known_ym").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        "chain_no", "ym", "known_ym", "new_rows", dec(F.col("change"), 2).alias("change_amt"),
        dec(F.sum("change").over(so_far), 2).alias("known_amt"),
    )


def items_bought_together(t: Tables, min_share: str = "0.001") -> DataFrame:
    """Pairs of items that share at least ``min_share`` of all delivery slips, with how often each implies
    the other and how much more often they meet than by chance.

    An item on fewer slips than that is in no such pair, so rare items go before pairs are made; the few that
    are left bound the pairs of a slip."""
    slips = t.delivery_line.where(present("item_no")).select("out_no", code("item_no").alias("item_no")).distinct()
    slips = sinks.materialise(slips)
    total = slips.select("out_no").distinct().count()
    enough = F.lit(Decimal(min_share) * total)
    items = slips.groupBy("item_no").agg(F.count(F.lit(1)).alias("slips")).where(F.col("slips") >= enough)
    items = sinks.materialise(items)
    carts = slips.join(items, "item_no", "left_semi").groupBy("out_no").agg(F.sort_array(F.collect_list("item_no")).alias("items"))
    first = carts.select("items", F.posexplode("items").alias("at", "item_a"))
    pairs = first.select("item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
    pairs = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("both_slips")).where(F.col("both_slips") >= enough)
    for side in ("a", "b"):
        pairs = pairs.join(items.select(F.col("item_no").alias(f"item_{side}"), F.col("slips").alias(f"{side}_slips")), f"item_{side}")
    both, a, b = (F.col(c).cast("double") for c in ("both_slips", "a_slips", "b_slips"))
    return pairs.select(
        "item_a", "item_b", "both_slips", "a_slips", "b_slips",
        (both / a).alias("a_to_b"), (both / b).alias("b_to_a"), (both * total / (a * b)).alias("lift"),
    )


def item_price_history(t: Tables) -> DataFrame:
    """The periods over which each item was billed at one price, on the price list for model contracts and on
    the one for all other stores.

    A day's price is the one on most of its lines, the higher one on a tie; days without deliveries keep the
    price before them.  ``lines`` counts all lines of a period's days."""
    is_model = t.store_account.where(code("contract_no") == "2").select(code("chain_no").alias("chain_no"), F.lit("model").alias("model"))
    lines = t.delivery_line.where(is_valid_date_key("out_date") & present("item_no") & F.col("sub_amt").isNotNull() & (F.col("out_qty") > 0))
    lines = lines.select("out_no", "out_seq", "customer", "item_no", "out_date", "sub_amt", "out_qty").dropDuplicates(["out_no", "out_seq"])
    priced = lines.select(
        code("customer").alias("chain_no"), code("item_no").alias("item_no"), parse_date_key("out_date").alias("day"),
        div_half_up(F.col("sub_amt"), F.col("out_qty"), 0).alias("price"),
    ).join(is_model, "chain_no", "left")
    key = ["item_no", F.coalesce("model", F.lit("chain")).alias("price_list")]
    per_price = priced.groupBy(*key, "day", "price").agg(F.count(F.lit(1)).alias("n"))
    days = per_price.groupBy("item_no", "price_list", "day").agg(F.max(F.struct("n", "price"))["price"].alias("price"), F.sum("n").alias("n"))

    by_day = Window.partitionBy("item_no", "price_list").orderBy("day")
    starts = ~F.col("price").eqNullSafe(F.lag("price").over(by_day))
    numbered = days.withColumn("starts", starts).withColumn("period", F.count_if("starts").over(by_day))
    periods = numbered.groupBy("item_no", "price_list", "period").agg(
        F.min("day").alias("valid_from"), F.first("price").alias("price"), F.sum("n").alias("lines")
    )
    following = F.lead("valid_from").over(Window.partitionBy("item_no", "price_list").orderBy("valid_from"))
    return periods.select("item_no", "price_list", "valid_from", F.date_sub(following, 1).alias("valid_to"), dec(F.col("price"), 2).alias("price"), "lines")
