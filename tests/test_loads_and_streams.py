"""Loads and streams: slice replacement, incremental loads that survive a stop,
and streaming jobs that give the batch answer whatever the batch boundaries and
restarts."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from depotflow import sinks
from depotflow.jobs import shipments
from depotflow.jobs.receivables import receivables_balance
from depotflow.operators.current import current_order_lines
from depotflow.operators.legs import stock_ledger
from depotflow.sources.tables import Tables
from depotflow.streaming import jobs as streams


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def t001(spark, sf001):
    return Tables.from_parquet(spark, sf001)


def test_replace_slice_keeps_other_days(spark, t001, tmp_path):
    target = str(tmp_path / "web_orders")
    shipments.load_web_orders(t001, target, str(tmp_path / "rejected"))
    before = shipments.read_web_orders(spark, target)
    other = _bag(before.where(F.col("sale_dy") != "20241217"))
    day_rows = shipments.web_orders_day(t001, "20241217")
    shipments.web_orders_replace_day(t001, target, "20241217")
    shipments.web_orders_replace_day(t001, target, "20241217")
    after = shipments.read_web_orders(spark, target)
    assert _bag(after.where(F.col("sale_dy") != "20241217")) == other
    assert _bag(after.where(F.col("sale_dy") == "20241217")) == _bag(day_rows.select(*after.columns))
    # an empty reload empties only that day
    empty = spark.createDataFrame([], after.schema)
    sinks.replace_slice(empty, target, "sale_dy", "20241217")
    again = shipments.read_web_orders(spark, target)
    assert again.where(F.col("sale_dy") == "20241217").count() == 0
    assert _bag(again.where(F.col("sale_dy") != "20241217")) == other


def test_partitioned_overwrite_spreads_a_hot_slice(spark, tmp_path):
    # one slice holds a third of the rows; partition coalescing is switched off
    # so the number of write tasks is the configured one
    target = str(tmp_path / "slices")
    df = spark.range(60000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 40).cast("string")).alias("ym"), "id"
    )
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        written = sinks.overwrite_table(df, target, partition_by="ym")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    files = {d: [f for f in os.listdir(f"{written}/{d}") if f.endswith(".parquet")] for d in os.listdir(written)
             if d.startswith("ym=")}
    assert len(files["ym=hot"]) > 1
    assert max(len(v) for k, v in files.items() if k != "ym=hot") <= 2
    back = sinks.read_current(spark, target)
    assert _bag(back.select("ym", "id")) == _bag(df)


def test_incremental_load_equals_one_pass_even_after_a_stop(spark, t001, tmp_path):
    target = str(tmp_path / "incremental")
    shipments.shipments_incremental_run(t001, target, until=dt.datetime(2024, 11, 15))
    # a run that stops after appending lines but before committing its marks
    orphan = shipments.shipment_extract(t001, "20241101", "20241218", store_filter=False)
    orphan.where(F.col("sale_dy").isNotNull()).select(*shipments.SHIPMENT_COLUMNS).write.parquet(
        f"{target}/lines/run=stopped"
    )
    shipments.shipments_incremental_run(t001, target, until=dt.datetime(2024, 12, 10))
    shipments.shipments_incremental_run(t001, target)
    shipments.shipments_incremental_run(t001, target)
    got = shipments.read_incremental_shipments(spark, target)
    assert _bag(got) == _bag(shipments.shipments_all_stores(t001))


def _split(spark, sf001, table, folder, parts):
    """Write ``table`` as ``parts`` files, ordered by load time, for a stream source."""
    df = spark.read.parquet(f"{sf001}/{table}.parquet")
    ranked = df.withColumn("part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("reg_dt") if "reg_dt" in df.columns else __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(F.monotonically_increasing_id())))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"stage-{i}")
        ranked.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _publish(stage_path, source_folder, name):
    files = [f for f in os.listdir(stage_path) if f.endswith(".parquet")]
    for f in files:
        os.link(os.path.join(stage_path, f), os.path.join(source_folder, f"{name}-{f}"))


def test_stream_balance_survives_restart(spark, sf001, tmp_path):
    stages = _split(spark, sf001, "ar_ledger", str(tmp_path), 4)
    source = tmp_path / "source"
    source.mkdir()
    ck, target = str(tmp_path / "ck"), str(tmp_path / "balance")
    _publish(stages[0], str(source), "a")
    _publish(stages[1], str(source), "b")
    streams.receivables_stream_balance(spark, str(source), ck, target, files_per_batch=1).awaitTermination()
    _publish(stages[2], str(source), "c")
    _publish(stages[3], str(source), "d")
    streams.receivables_stream_balance(spark, str(source), ck, target, files_per_batch=1).awaitTermination()
    ledger = spark.read.parquet(f"{sf001}/ar_ledger.parquet")
    expected = streams.finish_receivables_balance(streams.receivables_balance_aggregate(ledger))
    assert _bag(sinks.read_current(spark, target)) == _bag(expected)


def test_stream_stock_position_equals_batch(spark, sf001, tmp_path):
    sources = {}
    for table in ("stock_move", "delivery_line", "return_line"):
        stages = _split(spark, sf001, table, str(tmp_path / table), 3)
        folder = tmp_path / f"src_{table}"
        folder.mkdir()
        for i, st in enumerate(stages):
            _publish(st, str(folder), f"p{i}")
        sources[table] = str(folder)
    target = str(tmp_path / "pos")
    streams.stock_stream_position(spark, sources, str(tmp_path / "ck"), target, files_per_batch=1).awaitTermination()
    t = Tables.from_parquet(spark, sf001)
    expected = streams.stock_position_aggregate(stock_ledger(t))
    assert _bag(sinks.read_current(spark, target)) == _bag(expected)


def test_order_upsert_equals_latest_per_line(spark, sf001, tmp_path):
    stages = _split(spark, sf001, "order_line", str(tmp_path), 3)
    source = tmp_path / "source"
    source.mkdir()
    ck, target = str(tmp_path / "ck"), str(tmp_path / "current")
    _publish(stages[0], str(source), "a")
    streams.order_intake_stream_upsert(spark, str(source), ck, target, files_per_batch=1, buckets=8).awaitTermination()
    _publish(stages[1], str(source), "b")
    _publish(stages[2], str(source), "c")
    streams.order_intake_stream_upsert(spark, str(source), ck, target, files_per_batch=1, buckets=8).awaitTermination()
    expected = current_order_lines(spark.read.parquet(f"{sf001}/order_line.parquet"))
    assert _bag(streams.read_current_order_lines(spark, target)) == _bag(expected)


def test_daily_net_stream_counts_late_rows(spark, sf001, tmp_path):
    paths = {}
    for table in ("delivery_line", "return_line"):
        stages = _split(spark, sf001, table, str(tmp_path / table), 2)
        folder = tmp_path / f"src_{table}"
        folder.mkdir()
        for i, st in enumerate(stages):
            _publish(st, str(folder), f"p{i}")
        paths[table] = str(folder)
    target, late = str(tmp_path / "net"), str(tmp_path / "late")
    for q in streams.delivery_stream_daily_net(spark, paths, str(tmp_path / "ck"), target, late, files_per_batch=1):
        q.awaitTermination()
    dl = spark.read.parquet(f"{sf001}/delivery_line.parquet")
    rl = spark.read.parquet(f"{sf001}/return_line.parquet")
    rows = streams.daily_net_rows(dl, rl)
    assert _bag(sinks.read_current(spark, target)) == _bag(streams.daily_net_aggregate(rows))
    assert spark.read.parquet(late).count() == rows.where(~F.col("on_time")).count() > 0


def test_balance_from_written_opening_table(spark, t001, tmp_path):
    from depotflow.jobs import receivables

    opening = str(tmp_path / "opening")
    receivables.load_receivables_opening(t001, opening)
    written = receivables.load_receivables_balance(t001, opening, str(tmp_path / "balance"))
    assert _bag(written) == _bag(receivables_balance(t001))


def test_a_replace_that_stops_half_way_changes_nothing(spark, tmp_path):
    target = str(tmp_path / "table")
    old = spark.range(10).withColumn("ym", F.lit("202411"))
    sinks.overwrite_table(old, target)
    broken = spark.range(0, 1000, 1, 20).select(
        F.when(F.col("id") < 900, F.col("id")).otherwise(F.raise_error(F.lit("made-up failure"))).cast("long").alias("id"),
        F.lit("202412").alias("ym"),
    )
    for partition in (None, "ym"):
        with pytest.raises(Exception, match="made-up failure"):
            sinks.overwrite_table(broken, target, partition)
        assert _bag(sinks.read_current(spark, target)) == _bag(old)
    # a table may be replaced by what is computed from itself
    doubled = sinks.read_current(spark, target).withColumn("id", F.col("id") * 2)
    sinks.overwrite_table(doubled, target)
    assert _bag(sinks.read_current(spark, target)) == _bag(old.withColumn("id", F.col("id") * 2))
    # slices are replaced and rows appended in the version that readers see
    sinks.overwrite_table(old, target, "ym")
    sinks.replace_slice(old.limit(3), target, "ym", "202411")
    assert sinks.read_table(spark, target, old.schema, "ym").count() == 3
