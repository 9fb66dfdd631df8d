"""Average purchase cost of each item, carried from month to month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.codes import code, present
from depotflow.functions.dates import ym_of_valid_key
from depotflow.functions.numbers import dec
from depotflow.sources.tables import Tables

MEASURES = {
    "bought_qty": 3, "sold_qty": 3, "change_qty": 3, "booked_cost": 2,
    # quantity and amount of the receipts and opening rows that have both
    "priced_qty": 3, "priced_amt": 2, "opening_qty": 3, "opening_amt": 2,
}


def _monthly_sums(t: Tables, year: int) -> DataFrame:
    """The ``MEASURES`` per item and month; opening stock belongs to January."""
    january = f"{year}01"
    kind = code("move_kind")
    bought = kind == "PI"
    whole = F.col("qty").isNotNull() & F.col("amt").isNotNull()
    parts = [
        t.opening_stock.where(F.col("condate") == f"{january}00").select(
            "item_no", F.lit(january).alias("ym"), F.col("mat_qty").alias("change_qty"),
            F.when(F.col("mat_amt").isNotNull(), F.col("mat_qty")).alias("opening_qty"),
            F.when(F.col("mat_qty").isNotNull(), F.col("mat_amt")).alias("opening_amt"),
        ),
        t.stock_move.where(kind.isin("PI", "PR", "AD")).select(
            "item_no", ym_of_valid_key("move_date").alias("ym"), F.when(bought, F.col("qty")).alias("bought_qty"),
            F.when(kind == "PR", -F.col("qty")).otherwise(F.col("qty")).alias("change_qty"),
            F.when(bought & whole, F.col("qty")).alias("priced_qty"), F.when(bought & whole, F.col("amt")).alias("priced_amt"),
        ),
        t.delivery_line.select(
            "item_no", ym_of_valid_key("out_date").alias("ym"), F.col("out_qty").alias("sold_qty"),
            (-F.col("out_qty")).alias("change_qty"), F.col("p_cost").alias("booked_cost"),
        ),
        t.return_line.select(
            "item_no", ym_of_valid_key("ret_date").alias("ym"), (-F.col("ret_qty")).alias("sold_qty"),
            F.col("ret_qty").alias("change_qty"), (-F.col("p_cost")).alias("booked_cost"),
        ),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    rows = rows.where(present("item_no") & F.col("ym").between(january, f"{year}12"))
    return rows.groupBy(code("item_no").alias("item_no"), "ym").agg(
        *[dec(F.coalesce(F.sum(name), F.lit(0)), places).alias(name) for name, places in MEASURES.items()]
    )


def _next_cost(before: Column, month: Column) -> Column:
    """Average cost of the stock held, valued at the cost ``before``, and of what came in priced."""
    held = F.when(before.isNotNull(), month["held_qty"]).otherwise(0.0)
    qty = held + month["in_qty"]
    return F.when(qty > 0, (held * F.coalesce(before, F.lit(0.0)) + month["in_amt"]) / qty).otherwise(before)


def average_cost_close(t: Tables, year: int = 2024) -> DataFrame:
    """Quantities, unit cost and values per item and month of a year, all warehouses together.

    The unit cost is the moving average of the stock brought forward and the month's receipts.
    Stock without a cost or not above 0 does not count in it, nor do rows that lack a quantity or
    amount; a month that leaves no quantity keeps the cost before.  Every item with any row has all
    twelve months.  Only the cost depends on the month before in a way that running sums
    cannot state; it is carried through an array of the item's months."""
    sums = _monthly_sums(t, year)
    months = F.array(*[F.lit(f"{year}{month:02d}") for month in range(1, 13)])
    every = sums.select("item_no").distinct().select("item_no", F.explode(months).alias("ym"))
    filled = every.join(sums, ["item_no", "ym"], "left").fillna(0, list(MEASURES))
    by_month = Window.partitionBy("item_no").orderBy("ym")
    closing = F.sum("change_qty").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = filled.withColumn("closing_qty", dec(closing, 3))
    opened = F.col("opening_qty") > 0
    month = F.struct(
        "ym", "bought_qty", "sold_qty", "closing_qty", "booked_cost",
        F.greatest(F.lag("closing_qty").over(by_month), F.lit(0)).cast("double").alias("held_qty"),
        (F.col("priced_qty") + F.when(opened, F.col("opening_qty")).otherwise(0)).cast("double").alias("in_qty"),
        (F.col("priced_amt") + F.when(opened, F.col("opening_amt")).otherwise(0)).cast("double").alias("in_amt"),
    )
    items = filled.select("item_no", month.alias("month")).groupBy("item_no").agg(F.sort_array(F.collect_list("month")).alias("months"))
    costs = F.aggregate(
        "months", F.array().cast("array<double>"),
        lambda costs, month: F.concat(costs, F.array(_next_cost(F.get(costs, F.size(costs) - 1), month))),
    )
    rows = items.select("item_no", F.explode(F.arrays_zip("months", costs.alias("costs"))).alias("row"))
    rows = rows.select("item_no", "row.months.*", F.col("row.costs").alias("unit_cost"))
    return rows.select(
        "item_no", "ym", "bought_qty", "sold_qty", "closing_qty", "unit_cost",
        (F.col("sold_qty").cast("double") * F.col("unit_cost")).alias("sold_cost"), "booked_cost",
        (F.col("closing_qty").cast("double") * F.col("unit_cost")).alias("closing_amt"),
    )
