from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from depotflow.functions.dates import (
    is_day_zero_key,
    is_valid_date_key,
    month_calendar,
    month_of_key_in_range,
    parse_date_key,
    shift_ym,
)
from depotflow.functions.numbers import div_half_up, safe_ratio
from depotflow.functions.text import has_non_ascii, repair_text, repair_value, strip_non_ascii

from .frames import mojibake

KOREAN = "김치찌개"


def test_repair_value_rules():
    assert repair_value(mojibake(KOREAN)) == KOREAN
    assert repair_value(KOREAN) == KOREAN  # already Korean script
    assert repair_value("BATTER NOODLE 76") == "BATTER NOODLE 76"
    assert repair_value("") == ""
    assert repair_value(None) is None
    cut = mojibake(KOREAN)[:-1]  # cut inside the last character
    assert repair_value(cut) == cut
    wide = "\x81A"  # a lead byte only wider Korean code pages accept
    assert repair_value(wide) == wide
    padded = mojibake(KOREAN) + "   "
    assert repair_value(padded) == KOREAN + "   "


def test_repair_text_column_matches_python_and_is_idempotent(spark):
    values = [mojibake(KOREAN), KOREAN, "ASCII", "", None, mojibake(KOREAN)[:-1], "\x81A", "é"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(repair_text(F.col("v")).alias("v"))
    twice = once.select(repair_text(F.col("v")).alias("v"))
    got = [r.v for r in once.collect()]
    assert got == [repair_value(v) for v in values]
    assert [r.v for r in twice.collect()] == got


def test_ascii_helpers(spark):
    df = spark.createDataFrame([("a김 b",), (None,), ("김",), ("plain",)], "v string")
    rows = df.select(has_non_ascii("v").alias("h"), strip_non_ascii("v").alias("s")).collect()
    assert [(r.h, r.s) for r in rows] == [(True, "a b"), (False, None), (True, ""), (False, "plain")]


@pytest.mark.parametrize(
    "key,valid,zero",
    [
        ("20241218", True, False),
        ("20240229", True, False),
        ("20230229", False, False),
        ("20240230", False, False),
        ("20241131", False, False),
        ("2024111", False, False),
        ("2024-11-05", False, False),
        ("00000000", False, False),
        ("", False, False),
        ("  ", False, False),
        (None, False, False),
        ("20241100", False, True),
        ("20241300", False, False),
        ("+2024111", False, False),
    ],
)
def test_date_key_classes(spark, key, valid, zero):
    df = spark.createDataFrame([(key,)], "k string")
    row = df.select(
        is_valid_date_key("k").alias("v"), is_day_zero_key("k").alias("z"), parse_date_key("k").alias("d")
    ).first()
    assert row.v is valid
    assert row.z is zero
    assert (row.d is not None) is valid


def test_month_buckets_follow_text_ranges(spark):
    keys = ["20241101", "2024111", "20241130", "20241131", "20241200", "20240101", "20250101", "2024-11-0"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.m for r in df.select(month_of_key_in_range("k", "20240101", "20241231").alias("m")).collect()]
    assert got == ["202411", "202411", "202411", None, None, "202401", None, None]


def test_month_calendar_and_shift(spark):
    months = month_calendar("2024-01", __import__("datetime").date(2024, 3, 5))
    assert months == [("20240101", "20240131", "202401"), ("20240201", "20240229", "202402"), ("20240301", "20240331", "202403")]
    df = spark.createDataFrame([("202401",), ("202412",)], "ym string")
    got = [(r.p, r.n) for r in df.select(shift_ym(F.col("ym"), -1).alias("p"), shift_ym(F.col("ym"), 1).alias("n")).collect()]
    assert got == [("202312", "202402"), ("202411", "202501")]


def test_division_rounds_once_half_up(spark):
    # 104 cents / 209 lies just below a half at the fifth place: 0.0049761..
    cases = [
        ("0.01", "209", "0.0000"),
        ("1.04", "209", "0.0050"),
        ("10453.00", "209", "50.0144"),
        ("-1.00", "8", "-0.1250"),
        ("0.00005", "1", "0.0001"),
    ]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b, _ in cases], "a decimal(18,5), b decimal(18,0)")
    got = [r.q for r in df.select(div_half_up(F.col("a"), F.col("b")).alias("q")).collect()]
    assert got == [Decimal(x) for _, _, x in cases]


def test_safe_ratio_zero_and_null(spark):
    df = spark.createDataFrame([(Decimal("5"), Decimal("0")), (None, Decimal("2")), (Decimal("1"), Decimal("3"))], "a decimal(18,2), b decimal(18,3)")
    got = [r.q for r in df.select(safe_ratio(F.col("a"), F.col("b")).alias("q")).collect()]
    assert got == [Decimal("0.0000"), None, Decimal("0.3333")]


def test_repair_table_equals_repairing_every_row(spark, data_root):
    from collections import Counter

    from depotflow.functions.text import repair_columns, repair_table
    from depotflow.sources.tables import Tables

    t = Tables.from_parquet(spark, f"{data_root}/odd")
    for name in ("item_master", "order_line"):
        split = Counter(tuple(r) for r in repair_table(t[name]).collect())
        whole = Counter(tuple(r) for r in repair_columns(t[name]).collect())
        assert split == whole
