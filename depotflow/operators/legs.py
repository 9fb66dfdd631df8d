"""Signed legs: the movement tables stacked into one schema.

Shipment legs (what left for stores) and the stock ledger (what changed a
warehouse's stock) are both one ``unionByName`` of narrow projections.  Filters
on the date key are applied per table before the union so they reach each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.codes import code, not_blank
from depotflow.operators.relational import post_two_sided
from depotflow.sources.schemas import MONEY, QTY
from depotflow.sources.tables import Tables


def _range(df: DataFrame, col: str, lo: str | None, hi: str | None) -> DataFrame:
    if lo is not None:
        df = df.where(F.col(col) >= lo)
    if hi is not None:
        df = df.where(F.col(col) <= hi)
    return df


def shipment_legs(t: Tables, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Deliveries (+), store returns (-) and warehouse transfers (+, tax 0).

    Columns: leg, date_key, chain_no (store; NULL for transfers), whouse_no
    (receiving warehouse of a transfer), item_no, qty, sub_amt, tax_amt, tot_amt,
    stored_qty (the quantity before the sign) and reg_dt.  Deliveries need a
    non-blank out_gubun, returns a non-blank ret_no, transfers a non-blank
    move_date; the date keys are compared as text with ``lo``/``hi``.
    """
    dl = _range(t.delivery_line, "out_date", lo, hi).where(not_blank("out_gubun"))
    deliveries = dl.select(
        F.lit("delivery").alias("leg"),
        F.col("out_date").alias("date_key"),
        code("customer").alias("chain_no"),
        F.lit(None).cast("string").alias("whouse_no"),
        code("item_no").alias("item_no"),
        F.col("out_qty").alias("qty"),
        F.col("sub_amt"),
        F.col("tax_amt"),
        F.col("tot_amt"),
        F.col("out_qty").alias("stored_qty"),
        F.col("reg_dt"),
    )
    rl = _range(t.return_line, "ret_date", lo, hi).where(not_blank("ret_no"))
    returns = rl.select(
        F.lit("return").alias("leg"),
        F.col("ret_date").alias("date_key"),
        code("chain").alias("chain_no"),
        F.lit(None).cast("string").alias("whouse_no"),
        code("item_no").alias("item_no"),
        (-F.col("ret_qty")).cast(QTY).alias("qty"),
        (-F.col("sub_amt")).cast(MONEY).alias("sub_amt"),
        (-F.col("tax_amt")).cast(MONEY).alias("tax_amt"),
        (-F.col("tot_amt")).cast(MONEY).alias("tot_amt"),
        F.col("ret_qty").alias("stored_qty"),
        F.col("reg_dt"),
    )
    sm = _range(t.stock_move, "move_date", lo, hi).where(
        (code("move_kind") == "TR") & not_blank("move_date")
    )
    transfers = sm.select(
        F.lit("transfer").alias("leg"),
        F.col("move_date").alias("date_key"),
        F.lit(None).cast("string").alias("chain_no"),
        code("whouse_no").alias("whouse_no"),
        code("item_no").alias("item_no"),
        F.col("qty"),
        F.col("amt").alias("sub_amt"),
        F.lit(0).cast(MONEY).alias("tax_amt"),
        F.col("amt").alias("tot_amt"),
        F.col("qty").alias("stored_qty"),
        F.col("reg_dt"),
    )
    return deliveries.unionByName(returns).unionByName(transfers)


def stock_ledger(t: Tables) -> DataFrame:
    """Every stock movement as signed rows per warehouse side.

    Columns: move_source, doc_no, move_date, whouse_no, item_no, signed_qty,
    signed_amt, reg_dt.  A transfer is posted at the receiving warehouse (+) and,
    when it names one, at the sending warehouse (-); both sides come from one scan
    of stock_move through ``explode``.
    """
    dl = t.delivery_line.select(
        F.lit("delivery").alias("move_source"),
        F.col("out_no").alias("doc_no"),
        F.col("out_date").alias("move_date"),
        code("out_whouse").alias("whouse_no"),
        code("item_no").alias("item_no"),
        (-F.col("out_qty")).cast(QTY).alias("signed_qty"),
        (-F.col("p_cost")).cast(MONEY).alias("signed_amt"),
        F.col("reg_dt"),
    )
    rl = t.return_line.select(
        F.lit("store_return").alias("move_source"),
        F.col("ret_no").alias("doc_no"),
        F.col("ret_date").alias("move_date"),
        code("ret_whouse").alias("whouse_no"),
        code("item_no").alias("item_no"),
        F.col("ret_qty").alias("signed_qty"),
        F.col("p_cost").alias("signed_amt"),
        F.col("reg_dt"),
    )
    kind = code("move_kind")
    source = (
        F.when(kind == "PI", "receipt")
        .when(kind == "PR", "supplier_return")
        .when(kind == "AD", "adjust")
        .when(kind == "TR", "transfer_in")
    )
    sign = F.when(kind == "PR", F.lit(-1)).otherwise(F.lit(1))
    sm = t.stock_move.where(source.isNotNull()).select(
        source.alias("source"),
        F.col("move_no").alias("doc_no"),
        F.col("move_date"),
        code("whouse_no").alias("to_whouse"),
        code("from_whouse").alias("from_code"),
        code("item_no").alias("item_no"),
        (F.col("qty") * sign).cast(QTY).alias("signed_qty"),
        (F.col("amt") * sign).cast(MONEY).alias("signed_amt"),
        F.col("reg_dt"),
        ((kind == "TR") & F.coalesce(not_blank("from_whouse"), F.lit(False))).alias("has_out"),
    )
    posted = post_two_sided(
        sm,
        [
            (F.col("source"), F.col("to_whouse"), 1, None),
            (F.lit("transfer_out"), F.col("from_code"), -1, F.col("has_out")),
        ],
        ["signed_qty", "signed_amt"],
        side_col="whouse_no",
        label_col="move_source",
    )
    moves = posted.select(
        "move_source", "doc_no", "move_date", "whouse_no", "item_no", "signed_qty", "signed_amt", "reg_dt"
    )
    return dl.unionByName(rl).unionByName(moves)
