"""Store receivables: opening balances, current balances, monthly movement,
reconciliation and the roll-up to parent accounts.

The ledger holds one row per store and posting date plus ``yyyyMM00`` rows for a
month's opening balance.  Every job aggregates on the store code first and joins
names afterwards, so the shuffle carries one partial row per store and partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from depotflow import sinks
from depotflow.functions.codes import code
from depotflow.functions.dates import (
    date_key,
    is_day_zero_key,
    parse_date_key,
    is_valid_date_key,
    month_open_key,
    shift_ym,
    to_date,
    ym_of_valid_key,
)
from depotflow.functions.numbers import dec
from depotflow.operators import dims
from depotflow.operators.relational import lookup_default, null_safe_total, sum_of_difference
from depotflow.sources.schemas import MONEY
from depotflow.sources.tables import Tables

CHARGES = ("foodlineamt", "royaltyamt", "posamt", "advamt", "etcamt")
PAYMENTS = ("cashamt", "cardamt", "ticketamt")

OPENING_SCHEMA = StructType(
    [StructField("chain_no", StringType()), StructField("junmisuamt", MONEY)]
)


def receivables_opening(t: Tables, as_of: str | dt.date = "2024-12-18") -> DataFrame:
    """Receivable brought forward per store: sum of (debit - credit) over the
    store's day-zero rows of the month of ``as_of``; NULL when every row has a
    NULL side."""
    key = month_open_key(to_date(as_of))
    ledger = t.ar_ledger.where(F.col("condate") == key).withColumn("chain_no", code("chain_no"))
    sums = sum_of_difference(ledger, ["chain_no"], "chaamt", "daeamt", "junmisuamt")
    return sums.select("chain_no", dec(F.col("junmisuamt"), 2).alias("junmisuamt"))


def load_receivables_opening(t: Tables, target: str, **params) -> DataFrame:
    result = sinks.materialise(receivables_opening(t, **params))
    sinks.overwrite_table(result, target)
    return sinks.read_table(t.spark, target, OPENING_SCHEMA)


def receivables_balance(
    t: Tables,
    as_of: str | dt.date = "2024-12-18",
    from_key: str | None = None,
    to_key: str | None = None,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Opening plus charges less payments per store.

    Ledger rows with ``from_key <= condate`` (and ``<= to_key`` when given) count;
    ``from_key`` defaults to the month-opening key of ``as_of``, so the day-zero
    rows count as ledger rows.  ``opening`` is the opening-balance table (by
    default computed for the month of ``as_of``); a missing or NULL opening is 0.
    """
    day = to_date(as_of)
    lo = from_key or month_open_key(day)
    ledger = t.ar_ledger.where(F.col("condate") >= lo)
    if to_key is not None:
        ledger = ledger.where(F.col("condate") <= to_key)
    sums = ledger.groupBy(code("chain_no").alias("chain_no")).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in CHARGES if c != "etcamt"],
        null_safe_total(F.sum("etcamt"), F.sum("callamt")).alias("etcamt"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in PAYMENTS],
    )
    if opening is None:
        opening = receivables_opening(t, day)
    opening = opening.select("chain_no", F.col("junmisuamt").alias("junmisu"))
    names = dims.stores(t).select("chain_no", F.col("full_name").alias("chain_name"))
    joined = lookup_default(sums, opening, "chain_no", "junmisu", 0).join(names, "chain_no", "left")
    junmisu = F.col("junmisu")
    misu = junmisu
    for c in CHARGES:
        misu = misu + F.col(c)
    for c in PAYMENTS:
        misu = misu - F.col(c)
    return joined.select(
        "chain_no",
        "chain_name",
        dec(junmisu, 2).alias("junmisu"),
        *[dec(F.col(c), 2).alias(c) for c in CHARGES + PAYMENTS],
        dec(misu, 2).alias("misu"),
    )


def load_receivables_balance(t: Tables, opening_path: str, target: str, **params) -> DataFrame:
    """Balance from the opening table written by ``load_receivables_opening``."""
    opening = sinks.read_table(t.spark, opening_path, OPENING_SCHEMA)
    result = sinks.materialise(receivables_balance(t, opening=opening, **params))
    sinks.overwrite_table(result, target)
    return result


def receivables_balance_fixed_date(t: Tables, from_key: str = "20241130") -> DataFrame:
    """Balance from a fixed posting date with no end date; the opening is that of
    the month of ``from_key``."""
    return receivables_balance(t, as_of=to_date(from_key), from_key=from_key)


def receivables_balance_window(t: Tables, as_of: str | dt.date = "2024-11-30") -> DataFrame:
    """Balance over the closed window from the month-opening key to ``as_of``."""
    day = to_date(as_of)
    return receivables_balance(t, as_of=day, to_key=date_key(day))


def receivables_opening_reconciliation(
    t: Tables, first_ym: str = "202401", last_ym: str = "202411"
) -> DataFrame:
    """Closing (opening + movement) of each month against the next month's stored
    opening, per store.  Each ledger row is read once and posted to the months it
    belongs to: a day-zero row is month m's opening and month m-1's next opening."""
    ledger = t.ar_ledger.select(
        code("chain_no").alias("chain_no"),
        F.col("condate"),
        (F.col("chaamt") - F.col("daeamt")).alias("diff"),
    )
    zero = is_day_zero_key("condate")
    valid = is_valid_date_key("condate")
    ym = F.substring("condate", 1, 6)
    none = F.lit(None).cast("decimal(19,2)")
    posts = F.when(
        zero,
        F.array(
            F.struct(ym.alias("ym"), F.col("diff").alias("o"), none.alias("m"), none.alias("n")),
            F.struct(shift_ym(ym, -1).alias("ym"), none.alias("o"), none.alias("m"), F.col("diff").alias("n")),
        ),
    ).when(
        valid,
        F.array(F.struct(ym.alias("ym"), none.alias("o"), F.col("diff").alias("m"), none.alias("n"))),
    )
    exploded = ledger.where(zero | valid).select("chain_no", F.explode(posts).alias("p")).select(
        "chain_no", "p.*"
    )
    sums = (
        exploded.where(F.col("ym").between(first_ym, last_ym))
        .groupBy("chain_no", "ym")
        .agg(
            F.coalesce(F.sum("o"), F.lit(0)).alias("opening"),
            F.coalesce(F.sum("m"), F.lit(0)).alias("movement"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("next_opening"),
        )
    )
    return sums.select(
        "chain_no",
        "ym",
        dec(F.col("opening"), 2).alias("opening"),
        dec(F.col("movement"), 2).alias("movement"),
        dec(F.col("opening") + F.col("movement"), 2).alias("closing"),
        dec(F.col("next_opening"), 2).alias("next_opening"),
        dec(F.col("next_opening") - F.col("opening") - F.col("movement"), 2).alias("difference"),
    )


def receivables_monthly_movement(t: Tables) -> DataFrame:
    """Charges, payments and net per store and month over dated ledger rows."""
    ledger = t.ar_ledger.where(is_valid_date_key("condate"))
    charge_cols = ("foodlineamt", "royaltyamt", "posamt", "advamt", "etcamt", "callamt")

    def total(cols):
        expr = None
        for c in cols:
            s = F.coalesce(F.sum(c), F.lit(0))
            expr = s if expr is None else expr + s
        return expr

    sums = ledger.groupBy(
        code("chain_no").alias("chain_no"), F.substring("condate", 1, 6).alias("ym")
    ).agg(
        total(charge_cols).alias("charges"),
        total(PAYMENTS).alias("payments"),
        F.count(F.lit(1)).alias("rows"),
    )
    names = dims.stores(t).select("chain_no", F.col("full_name").alias("chain_name"))
    return sums.join(names, "chain_no", "left").select(
        "chain_no",
        "ym",
        "chain_name",
        dec(F.col("charges"), 2).alias("charges"),
        dec(F.col("payments"), 2).alias("payments"),
        dec(F.col("charges") - F.col("payments"), 2).alias("net"),
        "rows",
    )


def account_tops(t: Tables) -> DataFrame:
    """(chain_no, top_chain_no, depth) for every store account.

    Walks from each account to its parent until the parent is missing, blank,
    itself or unknown.  When the walk comes back to an account it already visited,
    the top is the smallest code on that cycle and the depth is the number of steps
    up to the repeat.  Each step is one join of the walkers still moving against
    the (dimension-sized) parent table; finished walkers leave the loop.
    """
    spark: SparkSession = t.spark
    accounts = t.store_account.select(
        code("chain_no").alias("node"), code("rechain_no").alias("parent")
    )
    known = accounts.select(F.col("node").alias("parent_node"))
    edges = (
        accounts.join(known, accounts.parent == known.parent_node, "left")
        .select(
            "node",
            F.when(
                F.col("parent_node").isNotNull() & (F.col("parent") != F.col("node")),
                F.col("parent"),
            ).alias("next"),
        )
    )
    walkers = edges.select(
        F.col("node").alias("start"),
        F.col("node").alias("current"),
        F.array(F.col("node")).alias("path"),
        F.lit(0).alias("steps"),
    )
    done = []
    while True:  # ends, as every step follows a parent not yet on the path
        moved = walkers.join(edges.withColumnRenamed("node", "current"), "current", "left")
        stop = moved.where(F.col("next").isNull()).select(
            "start", F.col("current").alias("top_chain_no"), F.col("steps").alias("depth")
        )
        cycle_at = F.array_position(F.col("path"), F.col("next"))
        looped = moved.where(F.col("next").isNotNull() & (cycle_at > 0)).select(
            "start",
            F.array_min(F.slice(F.col("path"), cycle_at.cast("int"), F.size("path"))).alias(
                "top_chain_no"
            ),
            (F.col("steps") + 1).alias("depth"),
        )
        walkers = moved.where(F.col("next").isNotNull() & (cycle_at == 0)).select(
            "start",
            F.col("next").alias("current"),
            F.concat(F.col("path"), F.array(F.col("next"))).alias("path"),
            (F.col("steps") + 1).alias("steps"),
        )
        done.append(stop.unionByName(looped))
        # the walkers still moving are materialised once per step: the emptiness
        # test and the next step both read them, and their plan stays short
        walkers = sinks.materialise(walkers)
        if walkers.isEmpty():
            break
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    result = sinks.materialise(result)
    return result.select(F.col("start").alias("chain_no"), "top_chain_no", F.col("depth").cast("int"))


def receivables_parent_rollup(t: Tables, as_of: str | dt.date = "2024-12-18") -> DataFrame:
    """Current receivables summed to each top account of the parent hierarchy."""
    base = receivables_balance(t, as_of).select("chain_no", "misu")
    tops = account_tops(t)
    joined = base.join(tops, "chain_no", "left").select(
        F.coalesce(F.col("top_chain_no"), F.col("chain_no")).alias("top_chain_no"),
        F.coalesce(F.col("depth"), F.lit(0)).alias("depth"),
        "misu",
    )
    return joined.groupBy("top_chain_no").agg(
        F.count(F.lit(1)).alias("member_count"),
        dec(F.sum("misu"), 2).alias("misu_total"),
        F.max("depth").cast("int").alias("depth_max"),
    )


def late_payment_risk(t: Tables, as_of: str | dt.date = "2024-12-18", months: int = 6) -> DataFrame:
    """Rank store accounts by the risk that their receivable keeps growing unpaid.

    Signals per store over the last ``months`` full months before ``as_of``:
    the share of months in which charges exceeded payments, the payment coverage
    (payments / charges), the slope of the monthly net, and the current balance
    relative to the average monthly charge.  The score is a bounded blend of them;
    rows come riskiest first.
    """
    day = to_date(as_of)
    last_ym = (day.replace(day=1) - dt.timedelta(days=1)).strftime("%Y%m")
    first = day.replace(day=1)
    for _ in range(months):
        first = (first - dt.timedelta(days=1)).replace(day=1)
    first_ym = first.strftime("%Y%m")
    monthly = receivables_monthly_movement(t).where(F.col("ym").between(first_ym, last_ym))
    idx = (
        F.col("ym").substr(1, 4).cast("int") * 12 + F.col("ym").substr(5, 2).cast("int")
    ).cast("double")
    stats = monthly.groupBy("chain_no").agg(
        F.count(F.lit(1)).alias("active_months"),
        F.sum(F.when(F.col("net") > 0, 1).otherwise(0)).alias("growing_months"),
        F.sum("charges").alias("charges"),
        F.sum("payments").alias("payments"),
        F.coalesce(F.regr_slope(F.col("net").cast("double"), idx), F.lit(0.0)).alias("net_trend"),
    )
    balance = receivables_balance(t, day).select("chain_no", "chain_name", "misu")
    joined = stats.join(balance, "chain_no", "full")
    charges = F.coalesce(F.col("charges").cast("double"), F.lit(0.0))
    payments = F.coalesce(F.col("payments").cast("double"), F.lit(0.0))
    coverage = F.when(charges > 0, payments / charges).otherwise(F.lit(1.0))
    avg_charge = F.when(F.col("active_months") > 0, charges / F.col("active_months"))
    burden = F.coalesce(F.col("misu").cast("double") / F.greatest(avg_charge, F.lit(1.0)), F.lit(0.0))
    growing = F.coalesce(F.col("growing_months") / F.lit(float(months)), F.lit(0.0))
    trend = F.coalesce(F.col("net_trend"), F.lit(0.0))
    score = (
        0.35 * growing
        + 0.25 * F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1.0 - coverage))
        + 0.25 * (1.0 / (1.0 + F.exp(-burden + 1.0)))
        + 0.15 * (1.0 / (1.0 + F.exp(-trend / F.greatest(F.abs(avg_charge), F.lit(1.0)))))
    )
    scored = joined.select(
        "chain_no",
        "chain_name",
        dec(F.coalesce(F.col("misu"), F.lit(0)), 2).alias("current_misu"),
        F.coalesce(F.col("growing_months"), F.lit(0)).cast("int").alias("growing_months"),
        F.round(coverage, 4).alias("payment_coverage"),
        F.round(trend, 2).alias("net_trend"),
        F.round(score, 6).alias("risk_score"),
    )
    return scored.orderBy(F.desc("risk_score"), "chain_no")


AGE_BUCKETS = (("days_0_30", 0, 30), ("days_31_60", 31, 60), ("days_61_90", 61, 90))


def receivables_aging(t: Tables, as_of: str | dt.date = "2024-12-18") -> DataFrame:
    """Outstanding receivable per store split by the age of the unpaid charges.

    Dated ledger rows up to ``as_of`` count, and an opening ``yyyyMM00`` balance
    that comes before all other rows of its store: debt from before the ledger
    starts.  It is the store's oldest charge, made by the day before that month
    (or a credit if negative).  Later openings repeat what the rows before them
    add up to and are left out.  A day's charges are the sum of
    the charge kinds; credits are the payment kinds plus any day whose charges
    net below zero.  Credits settle the oldest charges first, so a day's charge
    is outstanding for ``min(charge, max(0, running charges - credits))``; its
    age is ``as_of`` minus the posting date.  Credit beyond all charges is
    reported as ``unapplied_credit``.

    The ledger is first summed to one row per store and day, so the window per
    store holds at most one row per calendar day however many rows a store has.
    """
    day = to_date(as_of)
    charge_cols = ("foodlineamt", "royaltyamt", "posamt", "advamt", "etcamt", "callamt")

    def total(cols):
        expr = None
        for c in cols:
            s = F.coalesce(F.sum(c), F.lit(0))
            expr = s if expr is None else expr + s
        return expr

    is_opening = is_day_zero_key("condate")
    ledger = t.ar_ledger.where((is_valid_date_key("condate") | is_opening) & (F.col("condate") <= date_key(day)))
    daily = ledger.groupBy(code("chain_no").alias("chain_no"), F.col("condate")).agg(
        total(charge_cols).alias("charged"),
        total(PAYMENTS).alias("paid"),
        F.coalesce(F.sum(F.col("chaamt") - F.col("daeamt")), F.lit(0)).alias("brought_forward"),
    )
    place = F.row_number().over(Window.partitionBy("chain_no").orderBy("condate"))
    daily = daily.withColumn("place", place).where(~is_opening | (F.col("place") == 1)).select(
        "chain_no",
        "condate",
        F.when(is_opening, F.date_sub(parse_date_key(F.concat(F.substring("condate", 1, 6), F.lit("01"))), 1))
        .otherwise(parse_date_key("condate"))
        .alias("charged_on"),
        F.when(is_opening, F.col("brought_forward")).otherwise(F.col("charged")).alias("charged"),
        F.when(is_opening, F.lit(0)).otherwise(F.col("paid")).alias("paid"),
    )
    charge = F.greatest(F.col("charged"), F.lit(0))
    credit = F.col("paid") + F.greatest(-F.col("charged"), F.lit(0))
    per_store = Window.partitionBy("chain_no")
    running = per_store.orderBy("condate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    settled = daily.select(
        "chain_no",
        F.datediff(F.lit(day), F.col("charged_on")).alias("age"),
        charge.alias("charge"),
        F.sum(charge).over(running).alias("running_charge"),
        F.sum(credit).over(per_store).alias("credits"),
    )
    open_part = F.least(
        F.col("charge"),
        F.greatest(F.col("running_charge") - F.col("credits"), F.lit(0)),
    )
    buckets = [
        F.sum(F.when(F.col("age").between(lo, hi), open_part).otherwise(F.lit(0))).alias(name)
        for name, lo, hi in AGE_BUCKETS
    ]
    sums = settled.groupBy("chain_no").agg(
        *buckets,
        F.sum(F.when(F.col("age") > 90, open_part).otherwise(F.lit(0))).alias("days_over_90"),
        F.sum(open_part).alias("outstanding"),
        F.greatest(F.max("credits") - F.sum("charge"), F.lit(0)).alias("unapplied_credit"),
    )
    names = dims.stores(t).select("chain_no", F.col("full_name").alias("chain_name"))
    money = [name for name, _, _ in AGE_BUCKETS] + ["days_over_90", "outstanding", "unapplied_credit"]
    return sums.join(names, "chain_no", "left").select(
        "chain_no", "chain_name", *[dec(F.col(c), 2).alias(c) for c in money]
    )


def food_charge_reconciliation(t: Tables) -> DataFrame:
    """Food charges in the ledger against goods delivered less returns, per store and month, with the
    difference summed up so far: charges posted a month late even out there."""
    def monthly(rows: DataFrame, store: str, date: str, delivered: Column, charged: Column) -> DataFrame:
        rows = rows.select(code(store).alias("chain_no"), ym_of_valid_key(date).alias("ym"), delivered.alias("delivered"), charged.alias("charged"))
        return rows.where("ym is not null")

    none = F.lit(None).cast(MONEY)
    rows = monthly(t.delivery_line, "customer", "out_date", F.col("tot_amt"), none)
    rows = rows.union(monthly(t.return_line, "chain", "ret_date", -F.col("tot_amt"), none))
    rows = rows.union(monthly(t.ar_ledger, "chain_no", "condate", none, F.col("foodlineamt")))
    sums = rows.groupBy("chain_no", "ym").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("delivered", "charged")])
    difference = F.col("charged") - F.col("delivered")
    so_far = Window.partitionBy("chain_no").orderBy("ym").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sums.select(
        "chain_no", "ym", dec(F.col("delivered"), 2).alias("delivered_amt"), dec(F.col("charged"), 2).alias("charged_amt"),
        dec(difference, 2).alias("difference"), dec(F.sum(difference).over(so_far), 2).alias("running_difference"),
    )
