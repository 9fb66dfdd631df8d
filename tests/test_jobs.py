"""Hand-built cases for the rules the jobs must keep, and the laws that tie jobs
together.  Rows are made up for the tests; some are deliberately odd (NULL
measures, padded codes, invalid date keys, repeated rows)."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from depotflow.jobs import orders, profit, receivables, sales, shipments, stock
from depotflow.sources.tables import Tables

from .frames import mojibake, tables

D = Decimal


def _store(no, ctype="3", rechain=None, contract="1", name="S"):
    return {"chain_no": no, "full_name": name, "chain_type": ctype, "rechain_no": rechain, "contract_no": contract}


def test_item_profit_null_and_zero_rules(spark):
    t = tables(
        spark,
        store_account=[_store("A000001"), _store("B000002 ", ctype="1")],
        item_master=[{"item_no": "0100001", "full_name": mojibake("김치"), "commodity_type": ""},
                     {"item_no": "0100002", "full_name": "X", "commodity_type": "3"}],
        delivery_line=[
            # NULL measures and no return: sums stay NULL, then become 0
            {"out_no": "D1", "out_seq": 1, "out_date": "20241105", "out_gubun": "1 ", "customer": "A000001 ",
             "item_no": "0100001", "item_type": "1", "out_qty": None, "sub_amt": None, "p_cost": None, "reg_dt": "2024-11-05 10:00:00"},
            # seven-digit key inside November's text range
            {"out_no": "D2", "out_seq": 1, "out_date": "2024111", "out_gubun": "1", "customer": "A000001",
             "item_no": "0100002", "item_type": "1", "out_qty": 3, "sub_amt": 300, "p_cost": 100, "reg_dt": "2024-11-05 10:00:00"},
            # not a franchise store, and an invalid day: both dropped
            {"out_no": "D3", "out_seq": 1, "out_date": "20241105", "out_gubun": "1", "customer": "B000002",
             "item_no": "0100002", "item_type": "1", "out_qty": 9, "sub_amt": 900, "p_cost": 1, "reg_dt": "2024-11-05 10:00:00"},
            {"out_no": "D4", "out_seq": 1, "out_date": "20241131", "out_gubun": "1", "customer": "A000001",
             "item_no": "0100002", "item_type": "1", "out_qty": 9, "sub_amt": 900, "p_cost": 1, "reg_dt": "2024-11-05 10:00:00"},
        ],
        return_line=[
            {"ret_no": "R1", "ret_date": "20241110", "chain": "A000001", "item_no": "0100002", "item_type": "1",
             "ret_qty": 3, "sub_amt": 300, "p_cost": 100, "reg_dt": "2024-11-10 10:00:00"},
            {"ret_no": "  ", "ret_date": "20241110", "chain": "A000001", "item_no": "0100002", "item_type": "1",
             "ret_qty": 1, "sub_amt": 1, "p_cost": 1, "reg_dt": "2024-11-10 10:00:00"},
        ],
    )
    rows = {r.item_no: r for r in profit.item_profit_monthly(t, start="2024-11", as_of="2024-11-30").collect()}
    a = rows["0100001"]
    assert (a.o_qty, a.o_amt, a.adj_o_amt, a.sales_unit_price) == (D("0.000"), D("0.00"), D("0.00"), D("0.0000"))
    assert a.full_name == "김치" and a.commodity_type == "0" and a.ym == "202411"
    b = rows["0100002"]
    # deliveries and returns cancel: o_qty 0 gives unit prices 0, and adj_o_amt 1
    assert (b.o_qty, b.o_amt, b.adj_o_amt, b.sales_unit_price) == (D("0.000"), D("0.00"), D("1.00"), D("0.0000"))


def test_contract_price_fallback_keeps_null(spark):
    day = "20241218"
    t = tables(
        spark,
        store_account=[_store("P000001", rechain="P000001", name="HEAD"),
                       _store("S000001", rechain="P000001", contract="2 "),
                       _store("S000002", rechain="P000001", contract=None)],
        item_master=[{"item_no": "0100001", "full_name": "I", "tax_type": "1", "model_price": 100, "package_model_price": 0,
                      "model_tax": 10, "package_model_tax": None, "chain_price": 200, "package_chain_price": 150,
                      "chain_tax": 20, "package_chain_tax": 0}],
        order_line=[
            {"line": "L1", "channel": "pos", "date": day, "chain_no": "S000001", "item_no": "0100001", "qty": 2, "reg_dt": "2024-12-18 09:00:00"},
            {"line": "L2", "channel": "web", "date": day, "chain_no": "S000002 ", "item_no": "0100001", "qty": 3, "reg_dt": "2024-12-18 09:00:00"},
            # an edit of L2 moved to another day: its current version is not in the sheet
            {"line": "L3", "channel": "web", "date": day, "chain_no": "S000002", "item_no": "0100001", "qty": 1, "reg_dt": "2024-12-18 09:00:00"},
            {"line": "L3", "channel": "web", "date": "20241219", "chain_no": "S000002", "item_no": "0100001", "qty": 1, "reg_dt": "2024-12-18 10:00:00"},
        ],
    )
    rows = {r.line: r for r in orders.order_sheet_priced(t, day).collect()}
    assert set(rows) == {"L1", "L2"}
    # model contract: package price 0 falls back, NULL package tax does not
    assert (rows["L1"].item_price, rows["L1"].item_tax, rows["L1"].total) == (D("100.00"), None, None)
    assert (rows["L2"].item_price, rows["L2"].item_tax, rows["L2"].total) == (D("150.00"), D("20.00"), D("510.0000"))
    assert rows["L1"].tax == "Tax"


def test_parent_rollup_handles_cycles_and_unknown_parents(spark):
    t = tables(
        spark,
        store_account=[_store("A", rechain="A"), _store("B", rechain="A"), _store("C", rechain="B"),
                       _store("X", rechain="Y"), _store("Y", rechain="X "), _store("Z", rechain="Q"),
                       _store("W", rechain="")],
        ar_ledger=[{"condate": "20241210", "chain_no": c, "foodlineamt": 1} for c in ["A", "B", "C", "X", "Y", "Z", "W", "N"]],
    )
    got = {r.top_chain_no: (r.member_count, r.misu_total, r.depth_max) for r in receivables.receivables_parent_rollup(t).collect()}
    assert got == {
        "A": (3, D("3.00"), 2),
        "X": (2, D("2.00"), 2),
        "Z": (1, D("1.00"), 0),
        "W": (1, D("1.00"), 0),
        "N": (1, D("1.00"), 0),
    }


def test_consolidation_runs_once(spark, tmp_path):
    day = "20241218"
    t = tables(spark, order_line=[
        {"line": "L1", "channel": "pos", "date": day, "chain_no": "S1 ", "item_no": "I", "qty": 1, "reg_dt": "2024-12-18 09:00:00"},
        {"line": "L1", "channel": "pos", "date": day, "chain_no": "S1 ", "item_no": "I", "qty": 1, "reg_dt": "2024-12-18 09:00:00"},
        {"line": "L2", "channel": "ars", "date": day, "chain_no": "S2", "item_no": "I", "qty": 1, "reg_dt": "2024-12-18 09:00:00"},
        {"line": "L2", "channel": "ars", "date": day, "chain_no": "S2", "item_no": "I", "qty": 5, "reg_dt": "2024-12-18 11:00:00"},
    ])
    master = str(tmp_path / "master")
    first = orders.consolidate_orders(t, master, day).first()
    assert (first.r_rtn_code, first.r_pos_cnt, first.r_web_cnt, first.r_ars_cnt) == ("0", 1, 0, 1)
    second = orders.consolidate_orders(t, master, day).first()
    assert (second.r_rtn_code, second.r_pos_cnt, second.r_ars_cnt) == ("2", 0, 0)
    assert spark.read.parquet(master).count() == 2
    empty = orders.consolidate_orders(t, master, "20240101").first()
    assert empty.r_rtn_code == "1"


# Laws between jobs, on the regular tables ------------------------------------------


@pytest.fixture(scope="module")
def t001(spark, sf001):
    return Tables.from_parquet(spark, sf001)


def _bag(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_stock_position_is_the_network_row_of_5000(t001):
    network = stock.stock_position_network(t001).where(F.col("whouse_no") == "5000").drop("created_at")
    assert _bag(stock.stock_position(t001).drop("created_at")) == _bag(network)


def test_transfers_cancel_over_known_warehouses(t001):
    from depotflow.operators.legs import stock_ledger

    known = [r.w for r in t001.warehouse.select(F.rtrim("whouse_no").alias("w")).collect()]
    tr = t001.stock_move.where(
        (F.rtrim("move_kind") == "TR") & F.rtrim("whouse_no").isin(known) & F.rtrim("from_whouse").isin(known)
    )
    moves = stock_ledger(t001.with_table("stock_move", tr)).where(F.col("move_source").startswith("transfer"))
    totals = moves.agg(F.sum("signed_qty"), F.sum("signed_amt"), F.count(F.lit(1))).first()
    assert totals[2] > 0 and totals[0] == 0 and totals[1] == 0


def test_roll_forward_closing_matches_stock_position(t001):
    pos = stock.stock_position_network(t001).select("whouse_no", "item_no", "closing_qty")
    day = stock.stock_daily_roll_forward_rows(t001).where(F.col("day") == F.lit("2024-12-18").cast("date"))
    joined = day.join(pos, ["whouse_no", "item_no"]).where(day.closing_qty != pos.closing_qty)
    assert joined.count() == 0


def test_window_to_latest_equals_balance(t001):
    a = receivables.receivables_balance(t001, "2024-12-18", to_key="99999999")
    assert _bag(a) == _bag(receivables.receivables_balance(t001, "2024-12-18"))


def test_all_stores_restricted_equals_shipments(t001):
    from depotflow.operators import dims

    smap = dims.store_map(t001)
    allrows = shipments.shipments_all_stores(t001).join(smap, "chain_no").select(
        "sale_dy", "chain_no", F.col("map_name").alias("chain_name"), "item_no", "item_name", "unit", "standard",
        "qty", "sub_amt", "tax_amt", "tot_amt",
    )
    assert _bag(allrows) == _bag(shipments.shipments(t001))


def test_own_month_costing_agrees_for_december(t001):
    dec_rows = F.date_format("sale_dy", "yyyyMM") == "202412"
    assert _bag(shipments.shipments_costed_own_month(t001).where(dec_rows)) == _bag(
        shipments.shipments_costed(t001).where(dec_rows)
    )


def test_rollup_levels_add_up(t001):
    r = sales.sales_rollup_by_type(t001)
    for lvl, keys in ((3, ["ym", "chain_type"]), (2, ["ym"]), (1, [])):
        lower = r.where(F.col("level") == lvl).groupBy(*keys).agg(F.sum("net_sub_amt").alias("s"), F.sum("line_count").alias("n"))
        upper = r.where(F.col("level") == lvl - 1).select(*keys, F.col("net_sub_amt").alias("s"), F.col("line_count").alias("n"))
        assert _bag(lower.select(*keys, "s", "n")) == _bag(upper.select(*keys, F.col("s").cast("decimal(28,2)"), "n")) or \
            _bag(lower.select(*keys, F.col("s").cast("decimal(18,2)"), "n")) == _bag(upper)


def test_heavy_hitters_against_exact_counts(t001):
    exact = {r.item_no: r["count"] for r in t001.delivery_line.groupBy(F.rtrim("item_no").alias("item_no")).count().collect()}
    n = sum(exact.values())
    got = {r.item_no: r.est_count for r in sales.heavy_hitter_items(t001).collect()}
    for item, c in exact.items():
        if c >= 0.01 * n:
            assert item in got
    for item, est in got.items():
        assert exact[item] >= 0.009 * n
        assert abs(est - exact[item]) <= 0.001 * n


def test_approx_distinct_within_bounds(t001):
    est = sales.approx_distinct_stores_per_item(t001)
    valid = F.col("out_date").rlike("^[0-9]{8}$")
    exact = t001.delivery_line.where(valid).groupBy(
        F.rtrim("item_no").alias("item_no"), F.substring("out_date", 1, 6).alias("ym")
    ).agg(F.count_distinct(F.rtrim("customer")).alias("exact"))
    rows = est.join(exact, ["item_no", "ym"]).collect()
    close = [abs(r.store_estimate - r.exact) <= max(1, 0.05 * r.exact) for r in rows]
    assert sum(close) >= 0.95 * len(rows)
    assert all(abs(r.store_estimate - r.exact) <= max(2, 0.10 * r.exact) for r in rows)


def test_quantiles_within_rank_bounds(t001):
    q = {(r.commodity_type, r.ym): r for r in sales.approx_line_amount_quantiles(t001).collect()}
    from depotflow.operators import dims
    from depotflow.functions.dates import ym_of_valid_key

    lines = t001.delivery_line.where(F.col("sub_amt").isNotNull()).select(
        F.rtrim("item_no").alias("item_no"), ym_of_valid_key("out_date").alias("ym"), "sub_amt"
    ).where(F.col("ym").isNotNull()).join(dims.items(t001).select("item_no", "commodity_type"), "item_no", "left")
    groups = {}
    for r in lines.collect():
        ct = r.commodity_type if r.commodity_type else "none"
        groups.setdefault((ct, r.ym), []).append(r.sub_amt)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = q[key]
        assert row.line_count == n
        for p, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)


def _aging_brute_force(rows, as_of):
    """Settle each store's credits against its charges oldest first, one day at a time."""
    charge_cols = ("foodlineamt", "royaltyamt", "posamt", "advamt", "etcamt", "callamt")
    pay_cols = ("cashamt", "cardamt", "ticketamt")
    days, openings, first_keys = {}, {}, {}
    for r in rows:
        key = r["condate"]
        if key and len(key) == 8 and key.isdigit() and key[6:] == "00" and key <= as_of.strftime("%Y%m%d"):
            store = r["chain_no"].rstrip() if r["chain_no"] is not None else None
            sides = r.get("chaamt"), r.get("daeamt")
            amount = D(0) if None in sides else D(str(sides[0])) - D(str(sides[1]))
            openings[store, key] = openings.get((store, key), D(0)) + amount
            first_keys[store] = min(first_keys.get(store, key), key)
            continue
        try:
            when = dt.datetime.strptime(key, "%Y%m%d").date() if key and len(key) == 8 and key.isdigit() else None
        except ValueError:
            when = None
        if when is None or when > as_of:
            continue
        store = r["chain_no"].rstrip() if r["chain_no"] is not None else None
        day = days.setdefault(store, {}).setdefault(when, [D(0), D(0)])
        day[0] += sum((D(str(r[c])) for c in charge_cols if r.get(c) is not None), D(0))
        day[1] += sum((D(str(r[c])) for c in pay_cols if r.get(c) is not None), D(0))
    for store, key in first_keys.items():
        opened = dt.datetime.strptime(key[:6], "%Y%m").date()
        if all(when >= opened for when in days.get(store, ())):
            days.setdefault(store, {})[opened - dt.timedelta(days=1)] = [openings[store, key], D(0)]
    out = {}
    for store, by_day in days.items():
        credit = sum(p + max(-c, D(0)) for c, p in by_day.values())
        got = [D(0)] * 5
        for when in sorted(by_day):
            charge = max(by_day[when][0], D(0))
            used = min(credit, charge)
            credit -= used
            left = charge - used
            age = (as_of - when).days
            got[0 if age <= 30 else 1 if age <= 60 else 2 if age <= 90 else 3] += left
            got[4] += left
        out[store] = tuple(round(v, 2) for v in got) + (round(credit, 2),)
    return out


def _aging_rows(frame):
    return {
        r.chain_no: (r.days_0_30, r.days_31_60, r.days_61_90, r.days_over_90, r.outstanding, r.unapplied_credit)
        for r in frame.collect()
    }


def test_receivables_aging_settles_oldest_charges_first(spark):
    rows = [
        {"condate": "20240801", "chain_no": "A", "foodlineamt": 100},
        {"condate": "20241001", "chain_no": "A ", "royaltyamt": 50, "etcamt": None},
        {"condate": "20241101", "chain_no": "A", "foodlineamt": 30, "callamt": 20},
        {"condate": "20241210", "chain_no": "A", "foodlineamt": 40},
        {"condate": "20241210", "chain_no": "A", "cashamt": 120},
        # an opening row, a day after as_of and an impossible day: none count
        {"condate": "20241200", "chain_no": "A", "foodlineamt": 999},
        {"condate": "20241220", "chain_no": "A", "foodlineamt": 500},
        {"condate": "20241131", "chain_no": "A", "foodlineamt": 7},
        # overpaid
        {"condate": "20241201", "chain_no": "B", "foodlineamt": 10},
        {"condate": "20241205", "chain_no": "B", "cardamt": 25},
        # a day whose charges net below zero acts as a credit
        {"condate": "20241101", "chain_no": "C", "foodlineamt": 60},
        {"condate": "20241102", "chain_no": "C", "advamt": -20},
        {"condate": "20241103", "chain_no": "C", "posamt": 30},
        # every amount NULL
        {"condate": "20241210", "chain_no": "D"},
    ]
    t = tables(spark, store_account=[_store(s) for s in "ABCD"], ar_ledger=rows)
    got = _aging_rows(receivables.receivables_aging(t, "2024-12-18"))
    z = D("0.00")
    assert got == {
        "A": (D("40.00"), D("50.00"), D("30.00"), z, D("120.00"), z),
        "B": (z, z, z, z, z, D("15.00")),
        "C": (z, D("70.00"), z, z, D("70.00"), z),
        "D": (z, z, z, z, z, z),
    }
    assert got == _aging_brute_force(rows, dt.date(2024, 12, 18))


def test_receivables_aging_settles_debt_from_before_the_ledger_first(spark):
    rows = [
        {"condate": "20240900", "chain_no": "A", "chaamt": 100, "daeamt": 20},
        {"condate": "20241000", "chain_no": "A", "chaamt": 130, "daeamt": 0},
        {"condate": "20240910", "chain_no": "A", "foodlineamt": 50},
        {"condate": "20241210", "chain_no": "A", "cashamt": 60},
        {"condate": "20241200", "chain_no": "B", "chaamt": 0, "daeamt": 30},
        {"condate": "20241201", "chain_no": "B", "foodlineamt": 40},
        {"condate": "20241000", "chain_no": "C", "chaamt": 70, "daeamt": 0},
        # a store with rows before its first opening
        {"condate": "20241101", "chain_no": "D", "foodlineamt": 5},
        {"condate": "20241200", "chain_no": "D", "chaamt": 5, "daeamt": 0},
    ]
    t = tables(spark, store_account=[_store(s) for s in "ABCD"], ar_ledger=rows)
    got = _aging_rows(receivables.receivables_aging(t, "2024-12-18"))
    z = D("0.00")
    assert got == {
        "A": (z, z, z, D("70.00"), D("70.00"), z),
        "B": (D("10.00"), z, z, z, D("10.00"), z),
        "C": (z, z, D("70.00"), z, D("70.00"), z),
        "D": (z, D("5.00"), z, z, D("5.00"), z),
    }
    assert got == _aging_brute_force(rows, dt.date(2024, 12, 18))


def test_receivables_aging_matches_brute_force(spark, sf001):
    t = Tables.from_parquet(spark, sf001)
    rows = [r.asDict() for r in t.ar_ledger.collect()]
    got = _aging_rows(receivables.receivables_aging(t, "2024-12-18"))
    assert got == _aging_brute_force(rows, dt.date(2024, 12, 18))


def test_moved_order_line_counts_only_where_its_latest_version_lies(spark):
    first = {"line": "L1", "channel": "web", "date": "20241218", "chain_no": "S1", "qty": 2, "reg_dt": "2024-12-18 09:00:00"}
    moved = first | {"date": "20241219", "qty": 5, "reg_dt": "2024-12-18 10:00:00"}
    found = orders.orders_per_channel_daily(tables(spark, order_line=[first, first, moved])).orderBy("date").collect()
    assert [tuple(row) for row in found] == [
        ("20241218", "web", 2, 1, 0, 0, 0, 0),
        ("20241219", "web", 1, 1, 1, 0, 1, 5),
    ]
