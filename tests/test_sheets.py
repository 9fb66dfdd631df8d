"""Row numbering inside groups, XLSX workbooks, and the per-account sheet files.

The numbering is checked against a brute-force ``row_number`` over groups of very
different sizes (one key holds most rows, a NULL key, many small keys); the
workbooks are read back from their XML and compared value for value with the
rows that went in.  Rows are made up for the tests."""

import datetime as dt
import math
import os
import re
import tempfile
import zipfile
from collections import Counter
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from depotflow.jobs import orders
from depotflow.operators.ordering import assign_pieces, index_within_groups
from depotflow.sinks.workbooks import column_letters, unescape_text, write_workbooks
from depotflow.sources.tables import Tables

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}


def read_sheet(path: str) -> list[list]:
    """Cell values of the workbook's first sheet, row by row (text as str,
    numbers as str of the stored value, empty cells as None)."""
    with zipfile.ZipFile(path) as z:
        root = ElementTree.fromstring(z.read("xl/worksheets/sheet1.xml"))
    rows = []
    for row in root.iterfind("m:sheetData/m:row", _NS):
        cells = {}
        for c in row.iterfind("m:c", _NS):
            col = re.match(r"[A-Z]+", c.get("r")).group()
            if c.get("t") == "inlineStr":
                cells[col] = unescape_text("".join(t.text or "" for t in c.iterfind(".//m:t", _NS)))
            else:
                cells[col] = c.find("m:v", _NS).text
        width = max((_col_index(k) for k in cells), default=-1) + 1
        rows.append([cells.get(column_letters(i)) for i in range(width)])
    return rows


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _skewed(spark):
    rows = [("hot", i) for i in range(4000)]
    rows += [(None, i) for i in range(7)]
    rows += [(f"k{i % 37}", i) for i in range(500)]
    rows += [("hot", 10), ("k1", 1)]  # exact repeats of existing rows
    return spark.createDataFrame(rows, "k string, v long").repartition(13)


def test_index_within_groups_matches_row_number(spark):
    df = _skewed(spark)
    got = index_within_groups(df, ["k"], ["v"], "ix")
    # exact repeats may swap places, so compare (key, value, index) multisets
    # after ranking the repeats identically
    w = Window.partitionBy("k").orderBy("v")
    want = df.withColumn("ix", F.row_number().over(w) - 1)
    got_rows = Counter((r.k, r.v, r.ix) for r in got.collect())
    want_rows = Counter((r.k, r.v, r.ix) for r in want.collect())
    assert sum(got_rows.values()) == df.count()
    by_group = {}
    for (k, v, ix), n in got_rows.items():
        by_group.setdefault(k, []).extend([ix] * n)
    for k, ixs in by_group.items():
        assert sorted(ixs) == list(range(len(ixs))), k
    # apart from the repeated rows, the numbering is the row_number one
    repeats = {("hot", 10), ("hot", 11), ("k1", 1), ("k1", 38)}
    assert {key: n for key, n in got_rows.items() if key[:2] not in repeats} == {
        key: n for key, n in want_rows.items() if key[:2] not in repeats
    }


def test_assign_pieces_cuts_full_runs(spark):
    df = _skewed(spark)
    pieces = assign_pieces(df, ["k"], ["v"], 1000)
    sizes = {(r.k, r.piece): r.n for r in pieces.groupBy("k", "piece").agg(F.count("*").alias("n")).collect()}
    assert [sizes[("hot", p)] for p in range(5)] == [1000, 1000, 1000, 1000, 1]
    assert sizes[(None, 0)] == 7
    assert all(n <= 1000 for n in sizes.values())
    # the pieces follow the order: piece 0 of the hot key holds its smallest values
    first = pieces.where((F.col("k") == "hot") & (F.col("piece") == 0)).agg(F.max("v")).first()[0]
    assert first == 998  # 0..998 plus the repeated 10
    with pytest.raises(ValueError):
        assign_pieces(df, ["k"], ["v"], 0)


def test_workbooks_round_trip(spark):
    rows = [
        ("a", 1, "plain", 1.5, Decimal("12.30"), dt.date(2024, 12, 18), True),
        ("a", 2, None, None, None, None, None),
        ("a", 3, "ctrl\x01char & <tag>", -0.0, Decimal("-1.00"), dt.date(2024, 1, 1), False),
        ("a", 4, "_x0041_ literal", 1e20, Decimal("0.00"), None, None),
        ("a", 5, "김치  ", float("nan"), None, None, None),
        (None, 1, "null key", 2.0, None, None, None),
        ("b/c", 1, "slash key", 3.0, None, None, None),
    ]
    df = spark.createDataFrame(rows, "g string, n long, s string, x double, d decimal(10,2), day date, ok boolean")
    pieces = assign_pieces(df, ["g"], ["n"], 2)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cols = ["n", "s", "x", "d", "day", "ok"]
    manifest = write_workbooks(pieces, folder, "g", "piece", ["n"], cols, prefix="sheet").collect()
    assert sorted((m.key, m.piece, m.row_count) for m in manifest if m.key) == [
        ("a", 0, 2), ("a", 1, 2), ("a", 2, 1), ("b/c", 0, 1)
    ]
    assert [m.row_count for m in manifest if m.key is None] == [1]
    back = {}
    for m in manifest:
        assert os.path.isfile(m.file_name)
        assert os.path.basename(m.file_name) == f"sheet-{m.piece:05d}.xlsx"
        sheet = read_sheet(m.file_name)
        assert sheet[0] == cols
        assert len(sheet) - 1 == m.row_count
        for r in sheet[1:]:
            back[(m.key, int(r[0]))] = r + [None] * (len(cols) - len(r))
    assert "g=b%2Fc" in next(m.file_name for m in manifest if m.key == "b/c")
    assert len(back) == len(rows)
    for g, n, s, x, d, day, ok in rows:
        got = back[(g, n)]
        assert got[1] == s
        if x is None:
            assert got[2] is None
        elif math.isnan(x):
            assert got[2] == "nan"
        else:
            assert float(got[2]) == x
        assert (got[3] is None) if d is None else Decimal(got[3]) == d
        assert got[4] == (day.isoformat() if day else None)
        assert got[5] == (None if ok is None else str(int(ok)))


def _sheet_tables(spark, folder):
    return Tables.from_parquet(spark, folder)


@pytest.fixture(params=["sf0.001", "odd"])
def sheet_folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_order_sheet_files_pieces_add_up(spark, sheet_folder):
    t = _sheet_tables(spark, sheet_folder)
    sheet = orders.order_sheet_priced(t)
    total = sheet.count()
    per_account = {r.rechain_no: r.n for r in sheet.groupBy("rechain_no").agg(F.count("*").alias("n")).collect()}
    limit = 4  # header plus three rows per file
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    manifest = orders.order_sheet_files(t, folder, max_rows=limit).collect()
    assert sum(m.row_count for m in manifest) == total
    assert all(1 <= m.row_count <= limit - 1 for m in manifest)
    counted = Counter()
    for m in manifest:
        counted[m.rechain_no] += m.row_count
        assert "20241218" in m.file_name and f"account={m.rechain_no}" in m.file_name
    assert dict(counted) == per_account
    assert len(manifest) >= len(per_account)


def test_order_sheet_workbooks_hold_the_sheet(spark, sheet_folder):
    t = _sheet_tables(spark, sheet_folder)
    sheet = orders.order_sheet_priced(t)
    want = Counter((r.rechain_no, r.line) for r in sheet.collect())
    limit = 4
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    manifest = orders.order_sheet_workbooks(t, folder, max_rows=limit).collect()
    assert sum(m.row_count for m in manifest) == sum(want.values())
    got = Counter()
    for m in manifest:
        assert 1 <= m.row_count <= limit - 1
        assert "20241218" in m.file_name and m.rechain_no in m.file_name
        rows = read_sheet(m.file_name)
        assert rows[0] == sheet.columns
        lines = [r[0] for r in rows[1:]]
        assert lines == sorted(lines)
        got.update((m.rechain_no, line) for line in lines)
    assert got == want


def test_daily_file_is_one_named_csv(spark, sf0001):
    from depotflow.jobs import shipments

    t = _sheet_tables(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = shipments.web_orders_daily_extract(t, "20241218")
    path = shipments.write_daily_file(rows, folder, "web_orders", "20241218")
    assert path == f"{folder}/web_orders_20241218.csv" and os.path.isfile(path)
    back = spark.read.option("header", True).schema(rows.schema).csv(path)
    assert Counter(back.collect()) == Counter(rows.collect())
    # a day without rows still gives the file, holding only the header
    empty = shipments.web_orders_daily_extract(t, "20991231")
    path = shipments.write_daily_file(empty, folder, "web_orders", "20991231")
    with open(path) as f:
        assert f.read().strip() == ",".join(empty.columns)
    assert sorted(os.listdir(folder)) == ["web_orders_20241218.csv", "web_orders_20991231.csv"]
