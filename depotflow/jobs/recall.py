"""Trace recalled goods from the receipts that brought them in to every place that may hold them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow import sinks
from depotflow.functions.codes import code, present
from depotflow.functions.dates import is_valid_date_key, parse_date_key
from depotflow.functions.numbers import dec
from depotflow.sources.tables import Tables


def _place(kind: str, column: str) -> Column:
    return F.struct(F.lit(kind).alias("kind"), code(column).alias("no"))


def goods_moves(t: Tables) -> DataFrame:
    """(item_no, source, target, day, qty, n) for the goods moved between places by transfer, delivery and
    return: quantity and number of rows a day.  Rows without a valid date, an item, two
    places or a quantity above 0 are left out."""
    legs = [
        (t.stock_move.where(code("move_kind") == "TR"), ("warehouse", "from_whouse"), ("warehouse", "whouse_no"), "move_date", "qty"),
        (t.delivery_line, ("warehouse", "out_whouse"), ("store", "customer"), "out_date", "out_qty"),
        (t.return_line, ("store", "chain"), ("warehouse", "ret_whouse"), "ret_date", "ret_qty"),
    ]
    moves = [
        rows.where(is_valid_date_key(day) & present("item_no") & present(source[1]) & present(target[1]) & (F.col(qty) > 0)).select(
            code("item_no").alias("item_no"), _place(*source).alias("source"), _place(*target).alias("target"),
            parse_date_key(day).alias("day"), F.col(qty).alias("qty"),
        )
        for rows, source, target, day, qty in legs
    ]
    moves = reduce(DataFrame.unionByName, moves).where("source != target")
    return moves.groupBy("item_no", "source", "target", "day").agg(F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("n"))


def recall_trace(t: Tables, whouse_no: str = "5000", start: str = "20240902", end: str = "20240908") -> DataFrame:
    """Every place that may hold goods of the receipts of one warehouse from ``start`` through ``end``.

    A place is exposed from the first day on which the goods can have reached it, over any number of
    moves in order of date.  The search goes on from the places whose day was found or moved forward in the
    last round, until there are none, so cycles end by themselves."""
    receipts = t.stock_move.where(
        (code("move_kind") == "PI") & (code("whouse_no") == whouse_no) & F.col("move_date").between(start, end)
        & is_valid_date_key("move_date") & present("item_no") & (F.col("qty") > 0)
    ).select(code("item_no").alias("item_no"), _place("warehouse", "whouse_no").alias("place"), parse_date_key("move_date").alias("day"), "qty")
    receipts = sinks.materialise(receipts)
    items = receipts.groupBy("item_no").agg(F.min("day").alias("first_day"))
    moves = goods_moves(t).join(items, "item_no").where("day >= first_day").drop("first_day")
    moves = sinks.materialise(moves)

    known = receipts.groupBy("item_no", "place").agg(F.min("day").alias("since"))
    improved = known = sinks.materialise(known)
    while not improved.isEmpty():
        onward = moves.join(improved.withColumnRenamed("place", "source"), ["item_no", "source"]).where("day >= since")
        reached = onward.groupBy("item_no", F.col("target").alias("place")).agg(F.min("day").alias("day"))
        known = sinks.materialise(
            known.withColumn("old", F.col("since")).join(reached, ["item_no", "place"], "full")
            .select("item_no", "place", F.least("old", "day").alias("since"), (F.col("day") < F.coalesce("old", F.lit("9999-12-31").cast("date"))).alias("new"))
        )
        improved = known.where("new").drop("new")
        known = known.drop("new")

    carried = moves.join(known.withColumnRenamed("place", "source"), ["item_no", "source"]).where("day >= since")
    arrivals = receipts.select("item_no", "place", "qty", F.lit(1).cast("long").alias("n")).unionByName(
        carried.select("item_no", F.col("target").alias("place"), "qty", "n")
    )
    sums = arrivals.groupBy("item_no", "place").agg(F.sum("n").alias("arrivals"), F.sum("qty").alias("qty"))
    return known.join(sums, ["item_no", "place"]).select(
        "item_no", F.col("place.kind").alias("place_kind"), F.col("place.no").alias("place_no"),
        F.col("since").alias("exposed_from"), "arrivals", dec(F.col("qty"), 3).alias("arrived_qty"),
    )
