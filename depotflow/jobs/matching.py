"""Match quantities that fill one another in order of time.

Orders filled by deliveries, returns that use up deliveries, and stock made up of the latest
arrivals are all queues.  Laid end to end, the quantities of each side cover stretches of one
scale, and two rows belong together where their stretches overlap.  ``overlaps`` finds that by
sorting the end points of both sides together, so nothing is paired that does not match,
and a store with very many lines costs a sort and no loop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.codes import code, present
from depotflow.functions.dates import date_key, is_valid_date_key, parse_date_key, to_date
from depotflow.functions.numbers import dec
from depotflow.jobs.stock import stock_position_network
from depotflow.operators.current import current_order_lines
from depotflow.sources.tables import Tables

TOTAL = "decimal(38,3)"


def running_end(qty: str, keys: Sequence[str], order: Sequence[Column | str]) -> Column:
    """Where each quantity ends when those of a group are laid end to end in ``order``."""
    in_order = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(qty).over(in_order).cast(TOTAL)


def overlaps(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The stretches of a common scale that a row of ``left`` and a row of ``right`` both cover.

    Both sides have ``keys``, a struct ``row`` and ``start`` and ``end`` on the scale; the stretches of a side
    do not overlap each other.  Returns ``keys``, ``left`` and ``right`` (the rows) and ``qty``, the length.

    All starts and ends cut the scale into pieces.  The row of a side that covers a piece is the last
    one to start at or before it, if it has not ended there."""
    points = []
    for name, side in (("left", left), ("right", right)):
        row = F.struct("row", "end")
        opened, closed = F.struct(F.col("start").alias("at"), row.alias(name)), F.struct(F.col("end").alias("at"), F.when(F.lit(False), row).alias(name))
        # cutting makes two rows of one, so rows go to the place of their group before that
        dealt = side.where(F.col("start") < F.col("end")).repartition(*keys)
        points.append(dealt.select(*keys, F.inline(F.array(opened, closed))))
    cuts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), points)
    place = Window.partitionBy(*keys).orderBy("at")
    pieces = cuts.select(
        *keys, "at", F.lead("at").over(place).alias("next"),
        *[F.last(name, ignorenulls=True).over(place).alias(name) for name in ("left", "right")],
    )
    covered = pieces.where("at < next and left.end > at and right.end > at")
    return covered.select(*keys, F.col("left.row").alias("left"), F.col("right.row").alias("right"), (F.col("next") - F.col("at")).alias("qty"))


def order_delivery_match(t: Tables) -> DataFrame:
    """How far, and when, deliveries filled each current order line.

    Per store and item, deliveries fill the oldest open orders first (those of one day in order of
    ``line``).  What a day delivers beyond all open orders is lost to later ones: in total, the
    greatest lead that deliveries ever had over orders.  The rest lies end to end on the scale of
    ordered quantities.  Orders and deliveries without a valid date, an item or a quantity above 0
    are left out; a repeated delivery line counts once."""
    keys = ["chain_no", "item_no"]
    orders = current_order_lines(t.order_line.select("line", "reg_dt", "date", "chain_no", "item_no", "qty"))
    orders = orders.where(is_valid_date_key("date") & present("item_no") & (F.col("qty") > 0)).select(
        "line", code("chain_no").alias("chain_no"), code("item_no").alias("item_no"), parse_date_key("date").alias("day"), "qty"
    )
    # sent to their store and item once, for all that follows
    orders = orders.repartition(*keys)

    lines = t.delivery_line.where(is_valid_date_key("out_date") & present("item_no") & (F.col("out_qty") > 0))
    delivered = lines.select("out_no", "out_seq", "customer", "item_no", "out_date", "out_qty").dropDuplicates(["out_no", "out_seq"])
    delivered = delivered.groupBy(
        code("customer").alias("chain_no"), code("item_no").alias("item_no"), parse_date_key("out_date").alias("day")
    ).agg(F.sum("out_qty").alias("delivered")).repartition(*keys)

    # a day's orders come before its deliveries; without a store, they wait for those of a later day
    after_orders = F.col("delivered").isNotNull() != F.col("chain_no").isNull()
    in_turn = ["day", after_orders, "line"]
    days = orders.unionByName(delivered, allowMissingColumns=True).select(
        *keys, "day", "delivered", running_end("delivered", keys, in_turn).alias("supply"), running_end("qty", keys, in_turn).alias("demand")
    ).where("delivered is not null").fillna(0, ["demand"])
    by_day = Window.partitionBy(*keys).orderBy("day")
    lost = F.greatest(F.max(F.col("supply") - F.col("demand")).over(by_day), F.lit(0))
    used = days.select(*keys, "day", (F.col("supply") - lost).cast(TOTAL).alias("end"))
    used = used.select(*keys, F.struct("day").alias("row"), F.coalesce(F.lag("end").over(by_day), F.lit(0).cast(TOTAL)).alias("start"), "end")

    queue = orders.withColumn("end", running_end("qty", keys, ["day", "line"]))
    queue = queue.select(*keys, F.struct("line").alias("row"), (F.col("end") - F.col("qty")).cast(TOTAL).alias("start"), "end")
    filled = overlaps(used, queue, keys).groupBy("right.line").agg(
        F.sum("qty").alias("filled"), F.min("left.day").alias("first_delivery"), F.max("left.day").alias("last_delivery")
    )
    got = F.coalesce("filled", F.lit(0))
    return orders.join(filled, "line", "left").select(
        "line", "chain_no", "item_no", F.col("day").alias("order_date"), dec(F.col("qty"), 3).alias("ordered_qty"),
        dec(got, 3).alias("filled_qty"), dec(F.col("qty") - got, 3).alias("open_qty"), "first_delivery", "last_delivery",
    )


def stock_age(t: Tables, as_of: str | dt.date = "2024-12-18") -> DataFrame:
    """The stock on hand by the day on which it arrived.

    The oldest goods leave first, so the stock is what arrived last: going back from ``as_of``, each day's
    receipts and transfers cover what they brought in, until the closing quantity is reached.  Stock that
    no arrival covers has no arrival date."""
    day = to_date(as_of)
    keys = ["whouse_no", "item_no"]
    stock = stock_position_network(t, day).where("closing_qty > 0").select(*keys, "closing_qty")
    kind = code("move_kind")
    arrivals = t.stock_move.where(
        is_valid_date_key("move_date") & (F.col("move_date") <= date_key(day)) & (F.col("qty") > 0)
        & ((kind == "PI") | (kind == "TR") & ~code("from_whouse").eqNullSafe(code("whouse_no")))
    )
    arrivals = arrivals.groupBy(code("whouse_no").alias("whouse_no"), code("item_no").alias("item_no"), "move_date").agg(F.sum("qty").alias("qty"))
    arrivals = arrivals.withColumn("end", running_end("qty", keys, [F.desc("move_date")]))
    covered = stock.join(arrivals, keys).select(
        *keys, parse_date_key("move_date").alias("arrival_date"),
        (F.least("end", "closing_qty") - (F.col("end") - F.col("qty"))).alias("left_qty"),
    ).where("left_qty > 0")
    reached = arrivals.groupBy(*keys).agg(F.max("end").alias("arrived"))
    older = stock.join(reached, keys, "left").select(
        *keys, F.lit(None).cast("date").alias("arrival_date"),
        (F.col("closing_qty") - F.coalesce("arrived", F.lit(0))).alias("left_qty"),
    ).where("left_qty > 0")
    return covered.unionByName(older).select(
        *keys, "arrival_date", dec(F.col("left_qty"), 3).alias("left_qty"),
        F.datediff(F.lit(day), "arrival_date").cast("int").alias("age_days"),
    )


def stock_rebalancing_plan(t: Tables, as_of: str | dt.date = "2024-12-18") -> DataFrame:
    """Transfers that cover shortages (book stock below 0) from the stock of other warehouses, per item.

    Givers in order of surplus and receivers in order of shortage, both largest first, lie end to end on two
    scales.  A giver serves a receiver where they overlap, so the first serves the first and whoever is done
    makes way for the next."""
    stock = stock_position_network(t, as_of).where(present("whouse_no") & (F.col("closing_qty") != 0))
    sides = []
    for has in ("closing_qty > 0", "closing_qty < 0"):
        side = stock.where(has).select("item_no", "whouse_no", F.abs("closing_qty").alias("qty"))
        side = side.withColumn("end", running_end("qty", ["item_no"], [F.desc("qty"), "whouse_no"]))
        sides.append(side.select("item_no", F.struct("whouse_no").alias("row"), (F.col("end") - F.col("qty")).cast(TOTAL).alias("start"), "end"))
    return overlaps(*sides, ["item_no"]).select(
        "item_no", F.col("left.whouse_no").alias("from_whouse"), F.col("right.whouse_no").alias("to_whouse"),
        dec(F.col("qty"), 3).alias("move_qty"),
    )


def _stacked_days(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Which days' deliveries the returns of each day use up, the last delivered first.

    ``days`` has ``keys``, ``day``, ``delivered`` and ``returned``.  Returns ``keys``, ``return_date``, ``day``
    (of the delivery) and ``start`` and ``end``, the stretch used of that day's quantity.  What no delivery
    covers has no ``day``.

    What is delivered and not yet returned is a pile: a day's delivery lies on top of it and a day's
    returns take from the top.  Only totals of days are piled up, so the pile of a group
    has at most one entry for each day, however many lines there are."""
    pile = f"array<struct<day: date, low: {TOTAL}, high: {TOTAL}>>"
    taken = f"array<struct<return_date: date, day: date, start: {TOTAL}, end: {TOTAL}>>"

    def next_day(state: Column, today: Column) -> Column:
        top = (state["height"] + today["delivered"]).cast(TOTAL)
        below = (top - today["returned"]).cast(TOTAL)
        rest = F.greatest(below, F.lit(0).cast(TOTAL))
        arrived = F.struct(today["day"].alias("day"), state["height"].alias("low"), top.alias("high"))
        higher = F.concat(state["pile"], F.when(today["delivered"] > 0, F.array(arrived)).otherwise(F.array().cast(pile)))
        used = F.transform(
            F.filter(higher, lambda part: part["high"] > rest),
            lambda part: F.struct(
                today["day"].alias("return_date"), part["day"].alias("day"),
                (F.greatest(part["low"], rest) - part["low"]).cast(TOTAL).alias("start"),
                (part["high"] - part["low"]).cast(TOTAL).alias("end"),
            ),
        )
        left = F.transform(
            F.filter(higher, lambda part: part["low"] < rest),
            lambda part: F.struct(part["day"].alias("day"), part["low"].alias("low"), F.least(part["high"], rest).alias("high")),
        )
        missing = F.struct(
            today["day"].alias("return_date"), F.lit(None).cast("date").alias("day"),
            F.lit(0).cast(TOTAL).alias("start"), (-below).cast(TOTAL).alias("end"),
        )
        uncovered = F.when(below < 0, F.array(missing)).otherwise(F.array().cast(taken))
        back = today["returned"] > 0
        return F.struct(
            rest.alias("height"), F.when(back, left).otherwise(higher).alias("pile"),
            F.when(back, F.concat(state["taken"], used, uncovered)).otherwise(state["taken"]).alias("taken"),
        )

    nothing = F.struct(F.lit(0).cast(TOTAL).alias("height"), F.array().cast(pile).alias("pile"), F.array().cast(taken).alias("taken"))
    in_order = F.sort_array(F.collect_list(F.struct("day", "delivered", "returned")))
    piled = days.groupBy(*keys).agg(in_order.alias("days"))
    return piled.select(*keys, F.inline(F.aggregate("days", nothing, next_day, lambda state: state["taken"])))


def return_credit_trace(t: Tables) -> DataFrame:
    """The deliveries that returned goods came from, with the price credited and the price paid.

    Per store and item, a day's returns use up delivered quantity that was not returned yet, the last
    delivered first (lines of one day arrive in order of slip and line number).  Returned quantity that no
    delivery covers has no delivery line.  Rows without a valid date, an item, a net
    amount or a quantity above 0 are left out; a repeated delivery line counts once."""
    keys = ["chain_no", "item_no"]
    by_day = [*keys, "day"]
    credits = t.return_line.where(is_valid_date_key("ret_date") & present("item_no") & (F.col("ret_qty") > 0) & F.col("sub_amt").isNotNull())
    credits = credits.groupBy(
        code("chain").alias("chain_no"), code("item_no").alias("item_no"), parse_date_key("ret_date").alias("day")
    ).agg(F.sum("ret_qty").cast(TOTAL).alias("returned"), F.sum("sub_amt").alias("credit"))

    lines = t.delivery_line.where(is_valid_date_key("out_date") & (F.col("out_qty") > 0) & F.col("sub_amt").isNotNull()).select(
        code("customer").alias("chain_no"), code("item_no").alias("item_no"), parse_date_key("out_date").alias("day"),
        "out_no", "out_seq", "out_qty", "sub_amt",
    )
    # most items of a store never come back, so their deliveries go no further than this
    lines = lines.join(credits.select(*keys).distinct(), keys, "left_semi")
    # whole lines are kept as one value, so that totals and prices below read the same shuffled rows
    lines = lines.groupBy("out_no", "out_seq").agg(F.first(F.struct(*by_day, "out_qty", "sub_amt")).alias("line"))
    lines = lines.select("out_no", "out_seq", "line.*")
    delivered = lines.groupBy(*by_day).agg(F.sum("out_qty").cast(TOTAL).alias("delivered"))
    days = delivered.join(credits.drop("credit"), by_day, "full").fillna(0, ["delivered", "returned"])
    used = _stacked_days(days, keys)

    paid = F.struct("out_no", "out_seq", (F.col("sub_amt").cast("double") / F.col("out_qty").cast("double")).alias("paid_price"))
    lines = lines.withColumn("end", running_end("out_qty", by_day, ["out_no", "out_seq"])).select(
        *by_day, paid.alias("row"), (F.col("end") - F.col("out_qty")).cast(TOTAL).alias("start"), "end"
    )
    covered = used.where("day is not null").select(*by_day, F.struct("return_date").alias("row"), "start", "end")
    traced = overlaps(lines, covered, by_day).select(*keys, "right.return_date", "left.out_no", "left.out_seq", "left.paid_price", "qty")
    unknown = used.where("day is null").select(*keys, "return_date", F.col("end").alias("qty"))
    found = traced.unionByName(unknown, allowMissingColumns=True)
    return found.join(credits.withColumnRenamed("day", "return_date"), [*keys, "return_date"]).select(
        *keys, "return_date", "out_no", "out_seq", dec(F.col("qty"), 3).alias("returned_qty"),
        (F.col("credit").cast("double") / F.col("returned").cast("double")).alias("credit_price"), "paid_price",
    )
