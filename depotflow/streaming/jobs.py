"""Streaming reporting jobs: running receivable balance, stock position, daily
net sales with a lateness cut-off, and the current-order-lines table.

Aggregations keep one state row per key (store, warehouse-item or day-store),
so state grows with the business, not with the number of rows streamed.  The
result table is rewritten from the complete aggregate after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depotflow import sinks
from depotflow.functions.codes import code
from depotflow.functions.dates import parse_date_key
from depotflow.functions.numbers import dec
from depotflow.operators.legs import stock_ledger
from depotflow.sources.schemas import SOURCE_SCHEMAS
from depotflow.sources.tables import Tables


class StreamSource:
    """Where a table's files arrive: a folder, optionally narrowed to file names
    matching ``glob`` (for a folder that holds several tables' files)."""

    def __init__(self, folder: str, glob: str | None = None):
        self.folder = folder
        self.glob = glob

    @classmethod
    def table_file(cls, folder: str, table: str) -> "StreamSource":
        """``<folder>/<table>.parquet``, a file or a folder of part files."""
        # Spark takes a stream from a single file only where the path is a pattern
        return cls(f"{folder.rstrip('/')}/{table}[.]parquet")


def read_stream(spark: SparkSession, source: StreamSource | str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A source folder of ``table`` as a stream with its declared schema."""
    if isinstance(source, str):
        source = StreamSource(source)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source.folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _overwrite_each_batch(target: str):
    """Replace the table after each batch.  A stream makes many versions, so it removes those it made
    itself but for the last two: a reader may still be at the one before."""
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        made.append(sinks.overwrite_table(batch, target))
        if len(made) > 2:
            sinks.remove_version(batch.sparkSession, made.pop(0))

    return write


# Receivables -------------------------------------------------------------------


def receivables_balance_aggregate(ledger: DataFrame) -> DataFrame:
    """Running debit, credit, balance, row count and latest posting key per store."""
    sums = ledger.groupBy(code("chain_no").alias("chain_no")).agg(
        F.sum("chaamt").alias("debit"),
        F.sum("daeamt").alias("credit"),
        F.count(F.lit(1)).alias("row_count"),
        F.max("condate").alias("last_condate"),
    )
    return sums


def finish_receivables_balance(sums: DataFrame) -> DataFrame:
    debit = F.coalesce(F.col("debit"), F.lit(0))
    credit = F.coalesce(F.col("credit"), F.lit(0))
    return sums.select(
        "chain_no",
        dec(debit, 2).alias("debit_total"),
        dec(credit, 2).alias("credit_total"),
        dec(debit - credit, 2).alias("balance"),
        "row_count",
        "last_condate",
    )


def receivables_stream_balance(
    spark: SparkSession,
    ledger_path: StreamSource | str,
    checkpoint: str,
    target: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``target`` equal to the running balance per store of every ledger row
    streamed so far."""
    ledger = read_stream(spark, ledger_path, "ar_ledger", files_per_batch)
    agg = finish_receivables_balance(receivables_balance_aggregate(ledger))
    writer = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(target))
    )
    return _run(writer, available_now)


# Stock ------------------------------------------------------------------------


def stock_position_aggregate(moves: DataFrame) -> DataFrame:
    sums = moves.groupBy("whouse_no", "item_no").agg(
        F.sum("signed_qty").alias("q"),
        F.sum("signed_amt").alias("a"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return sums.select(
        "whouse_no", "item_no",
        dec(F.coalesce(F.col("q"), F.lit(0)), 3).alias("net_qty"),
        dec(F.coalesce(F.col("a"), F.lit(0)), 2).alias("net_amt"),
        "row_count",
    )


def stock_stream_position(
    spark: SparkSession,
    paths: dict[str, StreamSource | str],
    checkpoint: str,
    target: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Net stock movement per warehouse and item over three streams
    (stock_move, delivery_line, return_line), both sides of every transfer."""
    streams = {name: read_stream(spark, paths[name], name, files_per_batch) for name in ("stock_move", "delivery_line", "return_line")}
    moves = stock_ledger(Tables.from_frames(spark, streams))
    agg = stock_position_aggregate(moves)
    writer = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(target))
    )
    return _run(writer, available_now)


# Daily net sales with a lateness cut-off ------------------------------------------

LATE_AFTER_DAYS = 8


def daily_net_rows(deliveries: DataFrame, returns: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Deliveries (+) and returns (-) with a valid date key as (day, chain_no,
    amount, on_time).  A row is on time when it was loaded before midnight UTC
    that starts the ``late_after_days``-th day after its business date."""
    d = deliveries.select(
        parse_date_key("out_date").alias("day"), code("customer").alias("chain_no"),
        F.col("sub_amt").alias("amount"), "reg_dt",
    )
    r = returns.select(
        parse_date_key("ret_date").alias("day"), code("chain").alias("chain_no"),
        (-F.col("sub_amt")).alias("amount"), "reg_dt",
    )
    rows = d.unionByName(r).where(F.col("day").isNotNull())
    day_start = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date")).cast("long") * 86400
    cutoff = day_start + late_after_days * 86400
    return rows.withColumn("on_time", F.unix_timestamp("reg_dt") < cutoff)


def daily_net_aggregate(rows: DataFrame) -> DataFrame:
    sums = rows.groupBy("day", "chain_no").agg(
        F.sum(F.when(F.col("on_time"), F.col("amount"))).alias("net"),
        F.count(F.when(F.col("on_time"), 1)).alias("line_count"),
        F.count(F.when(~F.col("on_time"), 1)).alias("late_count"),
    )
    return sums.select(
        "day", "chain_no",
        dec(F.coalesce(F.col("net"), F.lit(0)), 2).alias("net_sub_amt"),
        "line_count", "late_count",
    )


def delivery_stream_daily_net(
    spark: SparkSession,
    paths: dict[str, StreamSource | str],
    checkpoint: str,
    target: str,
    late_target: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Daily net sales per store from streamed deliveries and returns; late rows
    are counted but not netted, and are also appended to ``late_target``."""
    dl = read_stream(spark, paths["delivery_line"], "delivery_line", files_per_batch)
    rl = read_stream(spark, paths["return_line"], "return_line", files_per_batch)
    rows = daily_net_rows(dl, rl)
    totals = (
        daily_net_aggregate(rows).writeStream.outputMode("complete")
        .option("checkpointLocation", f"{checkpoint}/totals")
        .foreachBatch(_overwrite_each_batch(target))
    )
    late = (
        rows.where(~F.col("on_time")).writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", f"{checkpoint}/late")
        .option("path", late_target)
    )
    return [_run(totals, available_now), _run(late, available_now)]


# Current order lines ------------------------------------------------------------

BUCKETS = 64


def _merge_batch(target: str, buckets: int):
    from depotflow.operators.current import latest_by_key

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cols = batch.columns
        incoming = latest_by_key(batch, "line", "reg_dt").withColumn(
            "bucket", F.pmod(F.xxhash64("line"), F.lit(buckets)).cast("int")
        )
        incoming = sinks.materialise(incoming)
        touched = [r["bucket"] for r in incoming.select("bucket").distinct().collect()]
        if not touched:
            return
        current = sinks.read_if_exists(spark, target, incoming.schema).where(F.col("bucket").isin(touched))
        merged = incoming.unionByName(current.select(*cols, "bucket"))
        merged = latest_by_key(merged, "line", "reg_dt")
        merged = sinks.materialise(merged)
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(target)
        )

    return merge


def order_intake_stream_upsert(
    spark: SparkSession,
    order_line_path: StreamSource | str,
    checkpoint: str,
    target: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Keep ``target`` holding the latest version of every order line.

    Each batch is reduced to its latest version per line and merged into the
    table by rewriting only the hash buckets of ``line`` it touches; a replayed
    batch merges to the same result."""
    stream = read_stream(spark, order_line_path, "order_line", files_per_batch)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _merge_batch(target, buckets)
    )
    return _run(writer, available_now)


def read_current_order_lines(spark: SparkSession, target: str) -> DataFrame:
    cols = SOURCE_SCHEMAS["order_line"].fieldNames()
    return spark.read.parquet(target).select(*cols)
