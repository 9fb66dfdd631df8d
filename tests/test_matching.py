"""Queues, plans and traces over movements against plain computations row by row."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from depotflow.jobs.matching import order_delivery_match, stock_age, stock_rebalancing_plan
from depotflow.jobs.recall import recall_trace
from depotflow.jobs.stock import stock_position_network
from depotflow.sources.queries import parameterised_query
from depotflow.sources.tables import Tables

from .frames import tables

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def t(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return Tables.from_parquet(spark, folder)


def day_of(key):
    try:
        return dt.datetime.strptime(key, "%Y%m%d").date() if key and len(key) == 8 and key.isdigit() else None
    except ValueError:
        return None


def trimmed(value):
    return value.rstrip(" ") if value is not None else None


def usable(day, item, qty):
    return day_of(day) is not None and bool(trimmed(item)) and qty is not None and qty > 0


def matched_plainly(t):
    latest = {}
    for row in t.order_line.collect():
        if row.line not in latest or row.reg_dt > latest[row.line].reg_dt:
            latest[row.line] = row
    orders, deliveries, days = defaultdict(list), defaultdict(Decimal), defaultdict(set)
    for row in latest.values():
        if usable(row.date, row.item_no, row.qty):
            key, day = (trimmed(row.chain_no), trimmed(row.item_no)), day_of(row.date)
            orders[key, day].append([row.line, *key, day, row.qty, Decimal(0), None, None])
            days[key].add(day)
    for row in {(r.out_no, r.out_seq): r for r in t.delivery_line.collect()}.values():
        if usable(row.out_date, row.item_no, row.out_qty):
            key, day = (trimmed(row.customer), trimmed(row.item_no)), day_of(row.out_date)
            deliveries[key, day] += row.out_qty
            days[key].add(day)
    result = []
    for key, found in days.items():
        queue = []
        for day in sorted(found):
            queue += sorted(orders.get((key, day), []))
            left = deliveries.get((key, day), Decimal(0))
            for order in queue:
                used = min(left, order[4] - order[5])
                if used > 0:
                    order[5] += used
                    left -= used
                    order[6], order[7] = order[6] or day, day
        result += queue
    return sorted((line, c, i, day, qty, filled, qty - filled, a, b) for line, c, i, day, qty, filled, a, b in result)


def test_orders_are_filled_as_by_a_loop_over_days(t):
    assert sorted(tuple(row) for row in order_delivery_match(t).collect()) == matched_plainly(t)


def test_a_store_with_many_lines_is_matched_alike(spark):
    order = {"chain_no": "A1", "item_no": "I", "channel": "pos", "shop_no": "5000", "reg_dt": "2024-01-01"}
    day = lambda i: (dt.date(2024, 1, 1) + dt.timedelta(i % 300)).strftime("%Y%m%d")
    t = tables(
        spark,
        order_line=[{**order, "line": f"L{i}", "date": day(i * 7), "qty": 1 + i % 5} for i in range(3000)],
        delivery_line=[
            {"out_no": str(i), "out_seq": 1, "customer": "A1 ", "item_no": "I", "out_date": day(i * 11), "out_qty": 1 + i % 7}
            for i in range(2500)
        ],
    )
    assert sorted(tuple(row) for row in order_delivery_match(t).collect()) == matched_plainly(t)


def test_orders_without_a_store_or_line(spark):
    order = {"item_no": "I", "channel": "pos", "shop_no": "5000", "reg_dt": "2024-01-01", "qty": 5, "date": "20240105"}
    sent = {"out_seq": 1, "item_no": "I ", "out_qty": 5}
    t = tables(
        spark,
        order_line=[
            {**order, "line": "L1"}, {**order, "line": "L2", "date": "20240107"}, {**order, "line": "L3", "date": "20240109"},
            {**order, "chain_no": "A"}, {**order, "chain_no": "A", "line": "M1"}, {**order, "chain_no": "A", "line": "M2", "reg_dt": None},
        ],
        delivery_line=[
            {**sent, "out_no": "1", "out_date": "20240105"}, {**sent, "out_no": "2", "out_date": "20240107"},
            {**sent, "out_no": "3", "out_date": "20240110"}, {**sent, "out_no": "4", "out_date": "20240106", "customer": "A"},
            {**sent, "out_no": "5", "out_date": "20240107", "customer": "A"}, {**sent, "out_no": "5", "out_date": "20240107", "customer": "A"},
        ],
    )
    found = {row.line: (row.filled_qty, row.first_delivery and row.first_delivery.day) for row in order_delivery_match(t).collect()}
    assert found == {"L1": (5, 7), "L2": (5, 10), "L3": (0, None), None: (0, None), "M1": (5, 7)}


def test_stock_is_made_up_of_the_latest_arrivals(t):
    as_of = dt.date(2024, 12, 18)
    arrivals = defaultdict(Decimal)
    for row in t.stock_move.collect():
        moved = trimmed(row.move_kind) == "PI" or trimmed(row.move_kind) == "TR" and trimmed(row.from_whouse) != trimmed(row.whouse_no)
        if moved and usable(row.move_date, row.item_no, row.qty) and day_of(row.move_date) <= as_of:
            arrivals[trimmed(row.whouse_no), trimmed(row.item_no), day_of(row.move_date)] += row.qty
    by_place = defaultdict(list)
    for (place, item, day), qty in arrivals.items():
        by_place[place, item].append((day, qty))
    expected = set()
    for row in stock_position_network(t).where("closing_qty > 0").collect():
        left = row.closing_qty
        for day, qty in sorted(by_place[row.whouse_no, row.item_no], reverse=True):
            if left > 0:
                expected.add((row.whouse_no, row.item_no, day, min(left, qty), (as_of - day).days))
                left -= qty
        if left > 0:
            expected.add((row.whouse_no, row.item_no, None, left, None))
    found = [tuple(row) for row in stock_age(t).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_transfers_cover_the_smaller_side(t):
    givers, takers = defaultdict(list), defaultdict(list)
    for row in stock_position_network(t).collect():
        if row.whouse_no and row.closing_qty:
            (givers if row.closing_qty > 0 else takers)[row.item_no].append([-abs(row.closing_qty), row.whouse_no])
    expected = set()
    for item in givers:
        give, take = sorted(givers[item]), sorted(takers[item])
        while give and take:
            qty = min(-give[0][0], -take[0][0])
            expected.add((item, give[0][1], take[0][1], qty))
            for side in (give, take):
                side[0][0] += qty
                if side[0][0] == 0:
                    side.pop(0)
    found = [tuple(row) for row in stock_rebalancing_plan(t).collect()]
    assert len(found) == len(expected) and set(found) == expected


def traced_plainly(t, start, end):
    moves, since, arrived = defaultdict(list), {}, defaultdict(lambda: [0, Decimal(0)])
    receipts = []
    for row in t.stock_move.collect():
        kind, item = trimmed(row.move_kind), trimmed(row.item_no)
        if not usable(row.move_date, row.item_no, row.qty) or not trimmed(row.whouse_no):
            continue
        place, day = ("warehouse", trimmed(row.whouse_no)), day_of(row.move_date)
        if kind == "PI" and place[1] == "5000" and start <= row.move_date <= end:
            receipts.append((item, place, day, row.qty))
        if kind == "TR" and trimmed(row.from_whouse):
            moves[item].append((("warehouse", trimmed(row.from_whouse)), place, day, row.qty))
    for row in t.delivery_line.collect():
        if usable(row.out_date, row.item_no, row.out_qty) and trimmed(row.out_whouse) and trimmed(row.customer):
            places = ("warehouse", trimmed(row.out_whouse)), ("store", trimmed(row.customer))
            moves[trimmed(row.item_no)].append((*places, day_of(row.out_date), row.out_qty))
    for row in t.return_line.collect():
        if usable(row.ret_date, row.item_no, row.ret_qty) and trimmed(row.chain) and trimmed(row.ret_whouse):
            places = ("store", trimmed(row.chain)), ("warehouse", trimmed(row.ret_whouse))
            moves[trimmed(row.item_no)].append((*places, day_of(row.ret_date), row.ret_qty))
    for item, place, day, qty in receipts:
        since[item, place] = min(day, since.get((item, place), day))
        arrived[item, place][0] += 1
        arrived[item, place][1] += qty
    never, changed = dt.date.max, True
    while changed:
        changed = False
        for item in {item for item, _ in since}:
            for source, target, day, _ in moves[item]:
                if source != target and since.get((item, source), never) <= day < since.get((item, target), never):
                    since[item, target] = day
                    changed = True
    for item in {item for item, _ in since}:
        for source, target, day, qty in moves[item]:
            if source != target and since.get((item, source), never) <= day:
                arrived[item, target][0] += 1
                arrived[item, target][1] += qty
    return sorted((item, *place, day, *arrived[item, place]) for (item, place), day in since.items())


def test_recalled_goods_are_traced_as_by_a_plain_search(t):
    found = sorted(tuple(row) for row in recall_trace(t).collect())
    assert found == traced_plainly(t, "20240902", "20240908") and found


def test_recall_follows_chains_of_one_day_and_ends_on_cycles(spark):
    move = {"move_kind": "TR", "item_no": "I", "qty": 1, "move_date": "20240903"}
    t = tables(spark, stock_move=[
        {**move, "move_kind": "PI", "whouse_no": "5000 "}, {**move, "move_kind": "PI", "whouse_no": "5000", "move_date": "20241003"},
        {**move, "from_whouse": "5000", "whouse_no": "A"}, {**move, "from_whouse": "A", "whouse_no": "B"},
        {**move, "from_whouse": "B", "whouse_no": "A"}, {**move, "from_whouse": "B", "whouse_no": "5000"},
        {**move, "from_whouse": "B", "whouse_no": "C", "move_date": "20240902"}, {**move, "from_whouse": "A", "whouse_no": "A"},
    ], return_line=[{"chain": "S", "ret_whouse": "D", "item_no": "I", "ret_qty": 1, "ret_date": "20240909"}])
    assert sorted(tuple(row) for row in recall_trace(t).collect()) == traced_plainly(t, "20240902", "20240908")
    assert {row.place_no for row in recall_trace(t).collect()} == {"5000", "A", "B"}
    assert recall_trace(tables(spark)).collect() == []


def test_values_are_data_and_views_are_replaced(spark):
    t = tables(spark, delivery_line=[{"customer": c, "out_qty": q} for c, q in (("a", 1), ("' OR 1=1 --", 2), ("b", 3))])
    text = "SELECT customer, out_qty FROM big WHERE customer = :who"
    views = {"big": "SELECT * FROM delivery_line WHERE out_qty >= :least"}
    found = parameterised_query(t, text, {"who": "' OR 1=1 --", "least": 2}, views).collect()
    assert [(row.customer, row.out_qty) for row in found] == [("' OR 1=1 --", 2)]
    assert parameterised_query(t, text, {"who": "a", "least": 1}, views).count() == 1
    own = {"delivery_line": "SELECT customer FROM delivery_line WHERE out_qty = 3"}
    assert [tuple(row) for row in parameterised_query(t, "SELECT * FROM delivery_line", {}, own).collect()] == [("b",)]
    with pytest.raises(Exception, match="UNBOUND_SQL_PARAMETER"):
        parameterised_query(t, text, {"least": 2}, views).collect()
