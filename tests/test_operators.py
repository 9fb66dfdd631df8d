"""Reusable operators on small made-up frames, odd rows included."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from depotflow.operators.current import latest_by_key
from depotflow.operators.relational import (
    having_nonzero,
    join_name_variants,
    lookup_default,
    map_codes,
    period_buckets,
    post_two_sided,
    quarantine_rows,
    relabel,
    source_col,
    union_padded,
    union_signed,
    update_from_join,
)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_name_variants_keep_every_match(spark):
    # made-up employee and pay-term names
    left = spark.createDataFrame([("KIM ",), ("LEE",), (None,)], "name string")
    right = spark.createDataFrame([("KIM", 1), ("KIM", 2), ("KIM(A/R)", 3), ("LEE(A/R)", 4), (None, 5)], "nm string, v int")
    got = join_name_variants(left, right, F.rtrim("name"), "nm").select("name", "v")
    assert rows(got) == Counter({("KIM ", 1): 1, ("KIM ", 2): 1})
    left2 = spark.createDataFrame([("LEE(A/R)",)], "name string")
    got2 = join_name_variants(left2, right, F.col("name"), "nm").select("v")
    assert rows(got2) == Counter({(4,): 1})


def test_lookup_default_and_relabel(spark):
    fact = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "k string, x int")
    other = spark.createDataFrame([("A", 10), ("B", None)], "k string, v int")
    assert rows(lookup_default(fact, other, "k", "v", 0).select("k", "v")) == Counter({("A", 10): 1, ("B", 0): 1, ("C", 0): 1})
    named = spark.createDataFrame([("A", "old a"), ("Z", "old z")], "k string, name string")
    mapping = spark.createDataFrame([("A", "new a")], "k string, new_value string")
    assert rows(relabel(named, "k", "name", mapping)) == Counter({("A", "new a"): 1, ("Z", "old z"): 1})


def test_update_from_join_keeps_row_count(spark):
    target = spark.createDataFrame([("A", 1, None), ("A", 2, None), ("B", 3, 7)], "k string, n int, price int")
    source = spark.createDataFrame([("A", 5), ("C", 9)], "k string, p int")
    out = update_from_join(target, source, "k", {"price": source_col("p")})
    assert out.columns == target.columns
    assert rows(out) == Counter({("A", 1, 5): 1, ("A", 2, 5): 1, ("B", 3, 7): 1})


def test_map_codes_misses_give_nulls(spark):
    df = spark.createDataFrame([("D1 ",), ("X",)], "busor string")
    mapping = spark.createDataFrame([("D1", "Store 1")], "code string, name string")
    got = map_codes(df, F.rtrim("busor"), mapping, "code")
    assert rows(got) == Counter({("D1 ", "Store 1"): 1, ("X", None): 1})


def test_padded_union_sums_are_null_only_when_all_feed_null(spark):
    money = DecimalType(18, 2)
    d = spark.createDataFrame([("I1", None), ("I2", None)], "k string, d decimal(18,2)")
    r = spark.createDataFrame([("I2", 5)], "k string, r int").withColumn("r", F.col("r").cast(money))
    u = union_padded([d, r], {"d": money, "r": money})
    sums = {x.k: (x.d, x.r) for x in u.groupBy("k").agg(F.sum("d").alias("d"), F.sum("r").alias("r")).collect()}
    assert sums["I1"][0] is None and sums["I1"][1] == 0
    assert sums["I2"][0] == 0 and sums["I2"][1] == 5


def test_signed_union_and_two_sided_posting(spark):
    a = spark.createDataFrame([("x", 2)], "k string, q int")
    b = spark.createDataFrame([("x", 3)], "k string, q int")
    assert rows(union_signed([(a, 1), (b, -1)], ["q"])) == Counter({("x", 2): 1, ("x", -3): 1})
    moves = spark.createDataFrame([("5001", "5000", 4, True), ("5001", None, 6, False)], "to_w string, from_w string, q int, two boolean")
    posted = post_two_sided(
        moves,
        [(F.lit("in"), F.col("to_w"), 1, None), (F.lit("out"), F.col("from_w"), -1, F.col("two"))],
        ["q"],
    ).select("side", "whouse_no", "q")
    assert rows(posted) == Counter({("in", "5001", 4): 1, ("out", "5000", -4): 1, ("in", "5001", 6): 1})


def test_period_buckets_and_nonzero(spark):
    df = spark.createDataFrame([("I", "20241217", 2), ("I", "20241218", 3), ("J", "20241218", 0), ("K", "20241218", None)], "k string, d string, q int")
    out = period_buckets(
        df, ["k"],
        {"before": (F.col("d") < "20241218", F.col("q"), "int"), "day": (F.col("d") == "20241218", F.col("q"), "int")},
    )
    got = {r.k: (r.before, r.day) for r in having_nonzero(out, ["before", "day"]).collect()}
    assert got == {"I": (2, 3)}


def test_quarantine_takes_the_first_reason(spark):
    df = spark.createDataFrame([(None, -1), ("x", -1), ("y", 1)], "a string, b int")
    ok, bad = quarantine_rows(df, [("missing_a", F.col("a").isNull()), ("negative_b", F.col("b") < 0)])
    assert rows(ok) == Counter({("y", 1): 1})
    assert rows(bad) == Counter({(None, -1, "missing_a"): 1, ("x", -1, "negative_b"): 1})


def test_latest_by_key_keeps_the_last_version(spark):
    df = spark.createDataFrame(
        [("L1", 1, "2024-01-01 00:00:00"), ("L1", 2, "2024-01-02 00:00:00"), ("L1", 2, "2024-01-02 00:00:00"), ("L2", None, "2024-01-03 00:00:00"), ("L2", 5, "2024-01-01 00:00:00")],
        "line string, qty int, ts string",
    ).withColumn("reg_dt", F.to_timestamp("ts")).drop("ts")
    got = {r.line: r.qty for r in latest_by_key(df).collect()}
    assert got == {"L1": 2, "L2": None}
