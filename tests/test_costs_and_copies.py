"""Average costs, traced returns, table comparisons and shareable copies against plain computations."""

import datetime as dt
import os
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from depotflow.jobs.copies import pseudonym, shareable_copy, table_comparison
from depotflow.jobs.costing import average_cost_close
from depotflow.jobs.matching import return_credit_trace
from depotflow.jobs.profit import item_profit_monthly
from depotflow.operators.comparison import compare_tables
from depotflow.sources.tables import Tables
from .frames import frame, tables
from .test_matching import day_of, trimmed, usable

SECRET = b"made up for these tests only"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return Tables.from_parquet(spark, folder)


def costs_plainly(t):
    zero = Decimal(0)
    sums, priced, items = defaultdict(Decimal), defaultdict(lambda: [zero, zero]), set()

    def add(item, ym, **measures):
        items.add(item)
        for name, value in measures.items():
            sums[item, ym, name] += value or zero

    for row in t.opening_stock.collect():
        item = trimmed(row.item_no)
        if row.condate == "20240100" and item:
            add(item, "202400", closing=row.mat_qty)
            if row.mat_qty is not None and row.mat_amt is not None:
                priced[item, "202400"][0] += row.mat_qty
                priced[item, "202400"][1] += row.mat_amt
    for row in t.stock_move.collect():
        item, kind, day = trimmed(row.item_no), trimmed(row.move_kind), day_of(row.move_date)
        if item and day and day.year == 2024 and kind in ("PI", "PR", "AD"):
            ym, qty = f"{day:%Y%m}", row.qty or zero
            add(item, ym, bought=qty if kind == "PI" else zero, closing=-qty if kind == "PR" else qty)
            if kind == "PI" and row.qty is not None and row.amt is not None:
                priced[item, ym][0] += row.qty
                priced[item, ym][1] += row.amt
    lines = [(r.item_no, r.out_date, r.out_qty, r.p_cost, 1) for r in t.delivery_line.collect()]
    lines += [(r.item_no, r.ret_date, r.ret_qty, r.p_cost, -1) for r in t.return_line.collect()]
    for item, key, qty, cost, sign in lines:
        item, day = trimmed(item), day_of(key)
        if item and day and day.year == 2024:
            qty, cost = sign * (qty or zero), sign * (cost or zero)
            add(item, f"{day:%Y%m}", sold=qty, booked=cost, closing=-qty)

    result = {}
    for item in items:
        closing, cost = sums[item, "202400", "closing"], None
        held, amount = priced[item, "202400"]
        for month in range(1, 13):
            ym = f"2024{month:02d}"
            if month > 1:
                held, amount = (closing, closing * cost) if cost is not None else (zero, zero)
            if held <= 0:
                held = amount = zero
            qty = held + priced[item, ym][0]
            if qty > 0:
                cost = (amount + priced[item, ym][1]) / qty
            closing += sums[item, ym, "closing"]
            sold = sums[item, ym, "sold"]
            result[item, ym] = (
                sums[item, ym, "bought"], sold, closing, cost, None if cost is None else sold * cost,
                sums[item, ym, "booked"], None if cost is None else closing * cost,
            )
    return result


def same_numbers(found, expected):
    return all(
        (a is None) == (b is None) and (a is None or float(a) == pytest.approx(float(b), rel=1e-9, abs=1e-6))
        for a, b in zip(found, expected, strict=True)
    )


def test_average_costs_equal_a_loop_over_months(t):
    rows = {(row.item_no, row.ym): tuple(row)[2:] for row in average_cost_close(t).collect()}
    expected = costs_plainly(t)
    assert rows.keys() == expected.keys()
    assert [key for key in rows if not same_numbers(rows[key], expected[key])] == []


def test_cost_stays_when_no_stock_is_left(spark):
    move = {"move_kind": "PI", "whouse_no": "5000", "item_no": "I"}
    t = tables(
        spark,
        stock_move=[
            {**move, "move_date": "20240205", "qty": 10, "amt": 50}, {**move, "move_date": "20240206", "qty": 99},
            {**move, "move_date": "20240401", "qty": 10, "amt": 70, "item_no": "I "},
        ],
        delivery_line=[{"item_no": "I", "out_date": "20240210", "out_qty": 109, "p_cost": 5}],
    )
    costs = [row.unit_cost for row in average_cost_close(t).orderBy("ym").collect()]
    assert costs == [None, 5, 5] + [7] * 9
    assert average_cost_close(tables(spark)).collect() == []


def traced_plainly(t):
    arrived, returned = defaultdict(list), defaultdict(lambda: [Decimal(0), Decimal(0)])
    for row in {(r.out_no, r.out_seq): r for r in t.delivery_line.collect()}.values():
        if usable(row.out_date, row.item_no, row.out_qty) and row.sub_amt is not None:
            key = trimmed(row.customer), trimmed(row.item_no), day_of(row.out_date)
            arrived[key].append([row.out_no, row.out_seq, row.out_qty, float(row.sub_amt) / float(row.out_qty)])
    for row in t.return_line.collect():
        if usable(row.ret_date, row.item_no, row.ret_qty) and row.sub_amt is not None:
            total = returned[trimmed(row.chain), trimmed(row.item_no), day_of(row.ret_date)]
            total[0] += row.ret_qty
            total[1] += row.sub_amt
    piles, result = defaultdict(list), []
    for key in sorted({*arrived, *returned}):
        pile = piles[key[:2]]
        pile += sorted(arrived.get(key, []))
        left, credit = returned.get(key, (Decimal(0), Decimal(0)))
        price = float(credit) / float(left) if left else None
        while left > 0 and pile:
            used = min(left, pile[-1][2])
            result.append((*key, pile[-1][0], pile[-1][1], used, price, pile[-1][3]))
            left -= used
            pile[-1][2] -= used
            if not pile[-1][2]:
                pile.pop()
        if left > 0:
            result.append((*key, None, None, left, price, None))
    return sorted(result, key=str)


def test_returns_are_traced_as_by_taking_lines_from_a_pile(t):
    assert sorted((tuple(row) for row in return_credit_trace(t).collect()), key=str) == traced_plainly(t)


def test_a_store_that_returns_often_is_traced_alike(spark):
    day = lambda i: (dt.date(2024, 1, 1) + dt.timedelta(i % 200)).strftime("%Y%m%d")
    t = tables(
        spark,
        delivery_line=[
            {"out_no": str(i), "out_seq": i % 3, "customer": "A1 ", "item_no": "I", "out_date": day(i * 11), "out_qty": 1 + i % 7, "sub_amt": i}
            for i in range(1500)
        ],
        return_line=[{"chain": "A1", "item_no": "I ", "ret_date": day(i * 7), "ret_qty": 2 + i % 9, "sub_amt": 3 * i} for i in range(1000)],
    )
    found = sorted((tuple(row) for row in return_credit_trace(t).collect()), key=str)
    assert found == traced_plainly(t)
    assert any(row[3] is None for row in found)
    assert return_credit_trace(tables(spark)).collect() == []


def test_odd_rows_of_a_returns_trace(spark):
    sent = {"out_no": "D1", "out_seq": 1, "customer": "A1", "item_no": "I", "out_date": "20240105", "out_qty": 5, "sub_amt": 10}
    back = {"chain": "A1 ", "item_no": "I", "ret_date": "20240106", "ret_qty": 4, "sub_amt": 8}
    t = tables(
        spark,
        delivery_line=[
            sent, sent, {**sent, "out_no": None}, {**sent, "out_no": None}, {**sent, "out_seq": 2, "customer": None},
            {**sent, "out_seq": 3, "item_no": " "}, {**sent, "out_seq": 4, "out_date": "20240132"}, {**sent, "out_seq": 5, "out_qty": None},
            {**sent, "out_seq": 6, "sub_amt": None},
        ],
        return_line=[back, back, {**back, "ret_qty": 3}, {**back, "chain": None}, {**back, "item_no": None}, {**back, "ret_date": None}],
    )
    key, price = ("A1", "I", dt.date(2024, 1, 6)), 24 / 11
    assert sorted((tuple(row) for row in return_credit_trace(t).collect()), key=str) == sorted(
        [(*key, "D1", 1, 5, price, 2), (*key, None, 1, 5, price, 2), (*key, None, None, 1, price, None)], key=str
    )


def differences(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_swapped_versions_give_swapped_differences(t):
    lines = t.order_line.select("line", "qty", "remark", "reg_dt").dropDuplicates(["line"])
    old = lines.where("qty > 2 or qty is null")
    new = lines.selectExpr("line", "if(qty > 9, qty + 1, qty) qty", "nullif(remark, '') remark", "reg_dt").where("qty < 50")
    new = new.selectExpr("line", "cast(qty as decimal(18,3)) qty", "remark", "reg_dt")
    there = differences(compare_tables(old, new, ["line"], ["reg_dt"]))
    other = {"added": "removed", "removed": "added", "changed": "changed"}
    back = [(line, other[change], name, b, a) for line, change, name, a, b in differences(compare_tables(new, old, ["line"], ["reg_dt"]))]
    assert there == sorted(back, key=str)
    assert {row[1] for row in there} == set(other)
    assert differences(compare_tables(old, old, ["line"])) == []


def test_values_are_compared_as_they_are(spark):
    schema = "`a key` int, part string, `x.y` string, n decimal(9,3), data binary"
    old = spark.createDataFrame([(1, "a", None, Decimal("1.5"), b"\x01"), (1, "b", "A", None, None), (2, "a", "é", None, None)], schema)
    new = spark.createDataFrame([(2, "a", "é", None, None), (1, "a", "", Decimal("2"), b"\x02"), (1, "b", "A ", None, None)], schema)
    assert differences(compare_tables(old, new, ["a key", "part"])) == sorted([
        (1, "a", "changed", "x.y", None, ""), (1, "a", "changed", "n", "1.500", "2.000"), (1, "a", "changed", "data", "01", "02"),
        (1, "b", "changed", "x.y", "A", "A "), (2, "a", "changed", "x.y", "é", "é"),
    ], key=str)


@pytest.mark.parametrize("keys, problem", [(["a", None], "NULL"), (["a", "a"], "repeated")])
def test_comparison_needs_one_row_for_each_key(spark, keys, problem):
    bad = spark.createDataFrame([(key, 1) for key in keys], "id string, n int")
    good = spark.createDataFrame([("a", 1)], "id string, n int")
    for versions in ((bad, good), (good, bad)):
        with pytest.raises(PySparkException, match=f"a key is {problem}"):
            compare_tables(*versions, ["id"]).count()
    with pytest.raises(ValueError, match="columns or types of n"):
        compare_tables(good, good.drop("n"), ["id"])


def test_late_edits_show_in_the_order_comparison(spark):
    line = {"line": "L1", "qty": 1, "remark": "x", "reg_dt": "2024-11-30T23:59:59"}
    rows = [line, line, {**line, "qty": 2, "reg_dt": "2024-12-02"}, {**line, "line": "L2", "reg_dt": "2024-12-01"}]
    found = differences(table_comparison(tables(spark, order_line=rows)))
    assert found == [("L1", "changed", "qty", "1.000", "2.000"), ("L2", "added", None, None, None)]


def test_pseudonyms_keep_what_joins_rely_on():
    name = pseudonym("Made Up", "person name", SECRET)
    assert pseudonym("Made Up(A/R)  ", "person name", SECRET) == name + "(A/R)  "
    assert len({name, pseudonym("Made Up", "store", SECRET), pseudonym("Made Up", "person name", SECRET + b"2"), "Made Up"}) == 4
    assert [pseudonym(blank, "store", SECRET) for blank in ("", "  ")] == ["", "  "]


def test_a_short_secret_is_refused(spark):
    with pytest.raises(ValueError, match="16 bytes"):
        shareable_copy(tables(spark, shift=[]), "unused", b"short")


def test_secret_is_not_in_the_plan(spark):
    from depotflow.jobs.copies import shareable

    t = Tables.from_frames(spark, {"shift": frame(spark, "shift", [{"work_sawon": "E1"}])})
    plan = shareable(t, "shift", SECRET)._jdf.queryExecution().toString()
    assert "work_sawon" in plan and SECRET.decode() not in plan
