"""Files keep every value, loads miss no row, and streams read tables of one file or many."""

import csv
import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from depotflow import sinks
from depotflow.jobs import master, receivables, sales
from depotflow.streaming import jobs as streams
from tests.frames import tables


def test_csv_file_gives_back_what_was_written(spark):
    # made-up remarks with everything that can break a CSV file
    rows = [(" outer ", 'say "hi"', "two\nlines", dt.datetime(2024, 1, 2, 3, 4, 5, 678901)), ("a,b", "back\\slash", "x", None)]
    rows += [(str(i), "x", "y", None) for i in range(20)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 3)
    try:
        df = spark.createDataFrame(rows, "a string, b string, c string, d timestamp")
        path = sinks.write_single_csv(df, f"{folder}/day.csv")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    with open(path, newline="") as file:
        read = list(csv.reader(file))[1:]
    assert sorted(r[:3] for r in read) == sorted(list(r[:3]) for r in rows)
    assert "2024-01-02T03:04:05.678901" in {r[3] for r in read}


def test_only_a_missing_table_counts_as_empty(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = spark.range(1).schema
    assert sinks.read_if_exists(spark, f"{folder}/none", schema).count() == 0
    with open(f"{folder}/broken.parquet", "w") as file:
        file.write("made-up text that is no Parquet file")
    with pytest.raises(Exception):
        sinks.read_if_exists(spark, f"{folder}/broken.parquet", schema).collect()


def test_vat_check_counts_lines_without_an_item(spark):
    line = {"customer": "A1", "out_date": "20240105", "sub_amt": 100, "tax_amt": 10}
    t = tables(
        spark, item_master=[{"item_no": "1", "tax_type": "1"}],
        delivery_line=[{**line, "item_no": "1"}, {**line, "item_no": ""}],
    )
    row = sales.shipment_vat_monthly(t).first()
    assert (row.taxable_sub_amt, row.exempt_sub_amt, row.tax_amt) == (100, 100, 20)


def test_trial_row_of_an_empty_source_writes_nothing(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/items"
    master.load_item_master_trial_row(tables(spark, item_master=[]), target)
    with pytest.raises(AnalysisException):
        spark.read.parquet(target)


def test_streams_read_a_folder_of_parts_like_a_file(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [{"chain_no": f"A{i % 3}", "condate": "20240105", "chaamt": i} for i in range(30)]
    ledger = tables(spark, ar_ledger=rows).ar_ledger
    ledger.repartition(4).write.parquet(f"{folder}/ar_ledger.parquet")
    source = streams.StreamSource.table_file(folder, "ar_ledger")
    query = streams.receivables_stream_balance(spark, source, f"{folder}/progress", f"{folder}/balance")
    query.awaitTermination()
    assert sinks.read_current(spark, f"{folder}/balance").count() == 3


def test_parent_walk_has_no_limit_on_a_cycle(spark):
    accounts = [{"chain_no": f"A{i}", "rechain_no": f"A{(i + 1) % 5}"} for i in range(5)]
    tops = receivables.account_tops(tables(spark, store_account=accounts)).collect()
    assert {(r.top_chain_no, r.depth) for r in tops} == {("A0", 5)}
