"""Order lines from the three channels (POS, web, telephone): current lines,
orders with their parent account, the priced order sheet and its files, the
consolidation into the order master, and order volume reports.

A line can be re-sent (exact repeat) or edited (same line id, later load time);
the current version of a line is the one loaded last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from depotflow import sinks
from depotflow.functions.codes import case_label, code
from depotflow.functions.dates import is_valid_date_key, ym_of_valid_key
from depotflow.functions.numbers import line_amount, round_half_up
from depotflow.functions.text import repair_text
from depotflow.operators import dims
from depotflow.operators.current import current_order_lines
from depotflow.operators.ordering import assign_pieces
from depotflow.operators.quality import profile_non_ascii
from depotflow.sinks.workbooks import SHEET_ROWS, write_workbooks
from depotflow.sources.schemas import ORDER_LINE
from depotflow.sources.tables import Tables

ORDER_COLUMNS = ORDER_LINE.fieldNames()
SHEET_ROW_LIMIT = SHEET_ROWS


def current_lines_of_day(t: Tables, day: str) -> DataFrame:
    """Current versions of the lines dated ``day``.

    Only lines that have a version dated ``day`` are considered (a semi-join on
    the day's line ids), then the latest version of each is kept and must itself
    be dated ``day``.  A version loaded before the earliest of the day's versions
    can never be current, so the scan for versions starts at that load time, which
    lets the Parquet reader skip older row groups."""
    ol = t.order_line
    todays = ol.where(F.col("date") == day)
    first_load = todays.agg(F.min("reg_dt")).first()[0]
    if first_load is None:
        return todays.select(*ORDER_COLUMNS)
    day_ids = todays.select("line").distinct()
    versions = ol.where(F.col("reg_dt") >= F.lit(first_load)).join(day_ids, "line", "left_semi")
    return current_order_lines(versions).where(F.col("date") == day).select(*ORDER_COLUMNS)


def orders_with_parent(t: Tables, day: str = "20241218") -> DataFrame:
    """The day's current order lines with the ordering store's parent account.

    Orders of unknown stores, and of stores whose parent is missing or unknown,
    are dropped (both joins are inner)."""
    lines = current_lines_of_day(t, day).withColumn("store_key", code("chain_no"))
    store = dims.stores(t).select(F.col("chain_no").alias("store_key"), "rechain_no")
    parent = dims.stores(t).select(
        F.col("chain_no").alias("rechain_no"), F.col("full_name").alias("full_name")
    )
    joined = lines.join(store, "store_key", "inner").join(parent, "rechain_no", "inner")
    return joined.select(*ORDER_COLUMNS, "rechain_no", "full_name")


def contract_price(contract_is_model: F.Column, package_model, model, package_chain, chain) -> F.Column:
    """The package value of the store's price list unless it is 0, then the base
    value; a NULL package value stays NULL (no fallback)."""
    model_value = F.when(package_model == 0, model).otherwise(package_model)
    chain_value = F.when(package_chain == 0, chain).otherwise(package_chain)
    return F.when(contract_is_model, model_value).otherwise(chain_value)


def contract_price_check(t: Tables) -> DataFrame:
    """Deliveries billed above and below the contract price, per store and month.

    Bills are in whole won, so a line is wrong from a difference of one won.  A line without a
    price (unknown store or item, or a missing measure) is counted apart."""
    store = t.store_account.select(code("chain_no").alias("chain_no"), F.coalesce(code("contract_no") == "2", F.lit(False)).alias("is_model"))
    item = t.item_master.select(
        code("item_no").alias("item_no"),
        *[
            contract_price(F.lit(is_model), F.col("package_model_price"), F.col("model_price"), F.col("package_chain_price"), F.col("chain_price")).alias(name)
            for name, is_model in (("model", True), ("chain", False))
        ],
    )
    lines = t.delivery_line.select(
        code("customer").alias("chain_no"), code("item_no").alias("item_no"), ym_of_valid_key("out_date").alias("ym"), "out_qty", "sub_amt"
    ).where("ym is not null")
    price = F.when(F.col("is_model"), F.col("model")).when(~F.col("is_model"), F.col("chain"))
    difference = F.col("sub_amt") - F.col("out_qty") * price
    checked = lines.join(store, "chain_no", "left").join(item, "item_no", "left").select("chain_no", "ym", difference.alias("d"))
    over, under = F.col("d") >= 1, F.col("d") <= -1
    sums = checked.groupBy("chain_no", "ym").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("d").isNull()).alias("unpriced_lines"),
        F.count_if(over).alias("over_lines"), F.sum(F.when(over, F.col("d"))).alias("over"),
        F.count_if(under).alias("under_lines"), F.sum(F.when(under, F.col("d"))).alias("under"),
    )
    return sums.select(
        "chain_no", "ym", "lines", "unpriced_lines",
        "over_lines", round_half_up(F.coalesce("over", F.lit(0)), 2).alias("over_amt"),
        "under_lines", round_half_up(F.coalesce("under", F.lit(0)), 2).alias("under_amt"),
    )


def order_sheet_priced(t: Tables, day: str = "20241218") -> DataFrame:
    """The day's order sheet at each store's contract price and tax."""
    lines = current_lines_of_day(t, day).withColumn("store_key", code("chain_no")).withColumn(
        "item_key", code("item_no")
    )
    stores = dims.stores(t)
    store = stores.select(
        F.col("chain_no").alias("store_key"), "rechain_no", "contract_no",
        F.col("full_name").alias("store_name"),
    )
    parent = stores.select(F.col("chain_no").alias("rechain_no"), F.col("full_name").alias("rep_full_name"))
    item = dims.items(t).select(
        F.col("item_no").alias("item_key"), F.col("full_name").alias("item_full_name"), "tax_type",
        "chain_price", "model_price", "package_chain_price", "package_model_price",
        "chain_tax", "model_tax", "package_chain_tax", "package_model_tax",
    )
    joined = lines.join(store, "store_key", "inner").join(parent, "rechain_no", "inner").join(
        item, "item_key", "inner"
    )
    is_model = F.coalesce(F.col("contract_no") == "2", F.lit(False))
    price = contract_price(
        is_model, F.col("package_model_price"), F.col("model_price"),
        F.col("package_chain_price"), F.col("chain_price"),
    )
    tax = contract_price(
        is_model, F.col("package_model_tax"), F.col("model_tax"),
        F.col("package_chain_tax"), F.col("chain_tax"),
    )
    return joined.select(
        "line", "date",
        F.col("store_name").alias("full_name"),
        "rechain_no", "rep_full_name", "item_no", "item_full_name", "qty", "time",
        repair_text(F.col("remark")).alias("remark"),
        "out_date",
        price.alias("item_price"),
        tax.alias("item_tax"),
        case_label(F.col("tax_type"), {"1": "Tax"}, "No Tax").alias("tax"),
        line_amount(F.col("qty"), price, tax).alias("total"),
    )


def load_order_sheet(t: Tables, folder: str, day: str = "20241218") -> DataFrame:
    """Write the day's priced order sheet as one CSV file, and the non-ASCII values left in
    its repaired columns as the table ``<folder>/order_sheet_<day>_non_ascii``; warn when
    the day has no rows."""
    from depotflow.jobs.shipments import write_daily_file
    from depotflow.operators.quality import require_rows

    sheet = sinks.materialise(order_sheet_priced(t, day))
    require_rows(sheet, "warn", f"order sheet {day}")
    profile = profile_non_ascii(sheet, ["full_name", "rep_full_name", "item_full_name", "remark"])
    sinks.overwrite_table(profile, f"{folder}/order_sheet_{day}_non_ascii")
    write_daily_file(sheet, folder, "order_sheet", day)
    return sheet


MANIFEST_SCHEMA = StructType(
    [
        StructField("rechain_no", StringType()),
        StructField("file_name", StringType()),
        StructField("row_count", LongType()),
    ]
)


def _sheet_pieces(t: Tables, day: str, max_rows: int) -> tuple[DataFrame, list[str]]:
    """The priced sheet with ``account`` (the parent account) and ``piece``: each
    account's lines, in line order, cut into runs of at most ``max_rows - 1``
    rows, so a file with its header row stays within ``max_rows``.  Numbering
    the pieces never gathers an account into one task."""
    if max_rows < 2:
        raise ValueError("a file holds a header and at least one row")
    sheet = order_sheet_priced(t, day)
    pieces = assign_pieces(sheet.withColumn("account", F.col("rechain_no")), ["account"], ["line"], max_rows - 1)
    return pieces, sheet.columns


def order_sheet_files(t: Tables, folder: str, day: str = "20241218", max_rows: int = SHEET_ROW_LIMIT) -> DataFrame:
    """Write the priced sheet as CSV files, one per parent account (split into
    pieces of at most ``max_rows`` rows including the header), in parallel, and
    return the manifest (rechain_no, file_name, row_count).

    Rows are hash-partitioned on (account, piece), so a large account is written
    by as many tasks as it has pieces; ``maxRecordsPerFile`` keeps every file
    within the limit when one task holds several pieces."""
    pieces, columns = _sheet_pieces(t, day, max_rows)
    out = f"{folder}/order_sheet_{day}"
    (
        pieces.repartition("account", "piece")
        .sortWithinPartitions("account", "piece", "line")
        .select(*columns, "account")
        .write.mode("overwrite")
        .options(**sinks.CSV_AS_STORED)
        .option("maxRecordsPerFile", max_rows - 1)
        .partitionBy("account")
        .csv(out)
    )
    schema = StructType([f for f in pieces.schema.fields if f.name in columns])
    written = t.spark.read.options(**sinks.CSV_AS_STORED).option("multiLine", True).schema(schema).csv(out)
    manifest = written.select(
        F.col("rechain_no"), F.input_file_name().alias("file_name")
    ).groupBy("file_name").agg(
        F.first("rechain_no").alias("rechain_no"), F.count(F.lit(1)).alias("row_count")
    )
    return manifest.select("rechain_no", "file_name", "row_count")


def order_sheet_workbooks(
    t: Tables, folder: str, day: str = "20241218", max_rows: int = SHEET_ROW_LIMIT
) -> DataFrame:
    """The priced sheet as XLSX workbooks, one per parent account and piece of at
    most ``max_rows`` rows including the header, written by the executors in
    parallel into ``<folder>/order_sheet_<day>/account=<rechain_no>/``; returns
    the manifest (rechain_no, file_name, row_count)."""
    pieces, columns = _sheet_pieces(t, day, max_rows)
    manifest = write_workbooks(
        pieces, f"{folder}/order_sheet_{day}", "account", "piece", ["line"],
        columns, prefix=f"order_sheet_{day}",
    )
    return manifest.select(F.col("key").alias("rechain_no"), "file_name", "row_count")


# Consolidation into the order master -----------------------------------------

STATUS_SCHEMA = StructType(
    [
        StructField("r_rtn_code", StringType()),
        StructField("r_rtn_desc", StringType()),
        StructField("r_pos_cnt", LongType()),
        StructField("r_web_cnt", LongType()),
        StructField("r_ars_cnt", LongType()),
    ]
)
_MASTER_KEY = ["channel", "date", "store_key", "line"]


def read_order_master(spark: SparkSession, master: str) -> DataFrame:
    schema = StructType(ORDER_LINE.fields)
    return sinks.read_if_exists(spark, master, schema)


def consolidate_orders(t: Tables, master: str, day: str = "20241218", flag: str = "0") -> DataFrame:
    """Append the day's new lines from all channels to the order master, once.

    Intake is the latest version of each line dated ``day``; a line is new when
    (channel, date, store, line) is not yet in the master.  Returns one status
    row: '1' no intake, '2' nothing new, '0' lines were added, with the number of
    new lines per channel.  A rerun, or a restart after a stop, finds the lines it
    already appended and adds nothing twice.  ``flag`` is the load mode; only
    '0' (load) is supported.
    """
    if flag != "0":
        raise ValueError("only flag '0' (load) is supported")
    spark = t.spark
    intake = current_order_lines(t.order_line.where(F.col("date") == day))
    intake = sinks.materialise(intake.withColumn("store_key", code("chain_no")))
    existing = read_order_master(spark, master).where(F.col("date") == day).select(
        "channel", "date", code("chain_no").alias("store_key"), "line"
    )
    new = sinks.materialise(intake.join(existing, _MASTER_KEY, "left_anti"))
    counts = new.groupBy().agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("channel") == "pos").alias("pos"),
        F.count_if(F.col("channel") == "web").alias("web"),
        F.count_if(F.col("channel") == "ars").alias("ars"),
    ).first()
    intake_rows = intake.limit(1).count()
    if intake_rows == 0:
        status = ("1", f"no order lines for {day}", 0, 0, 0)
    elif counts["n"] == 0:
        status = ("2", f"order lines for {day} were already consolidated", 0, 0, 0)
    else:
        new.select(*ORDER_COLUMNS).write.mode("append").parquet(master)
        status = ("0", f"consolidated {counts['n']} new order lines for {day}", counts["pos"], counts["web"], counts["ars"])
    return spark.createDataFrame([status], STATUS_SCHEMA)


# Volume reports ---------------------------------------------------------------


def orders_per_channel_daily(t: Tables) -> DataFrame:
    """Per (date, channel): raw rows, distinct rows, current lines, edited lines,
    stores and current quantity.

    A line is current only where its latest version lies, so an edit that moves it to
    another date or channel takes it out of the old group."""
    # one shuffle on the line serves the versions, the latest of them and the group's lines
    narrow = t.order_line.select("line", "reg_dt", "date", "channel", "chain_no", "qty").repartition("line")
    # rows equal in line and reg_dt are copies
    versions = narrow.groupBy("line", "reg_dt").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("date", "channel", "chain_no", "qty")]
    )
    latest = F.max("reg_dt").over(Window.partitionBy("line"))
    current = F.col("reg_dt") == F.col("latest")
    per_line = versions.withColumn("latest", latest).groupBy("date", "channel", "line").agg(
        F.sum("copies").alias("raw"),
        F.count(F.lit(1)).alias("versions"),
        F.count_if(current).alias("current"),
        F.max(F.when(current, F.rtrim("chain_no"))).alias("store"),
        F.sum(F.when(current, F.col("qty"))).alias("qty"),
    )
    out = per_line.groupBy("date", "channel").agg(
        F.sum("raw").alias("raw_rows"),
        F.sum("versions").alias("distinct_rows"),
        F.sum("current").alias("current_lines"),
        F.count_if(F.col("versions") > 1).alias("edited_lines"),
        F.count_distinct("store").alias("stores"),
        F.coalesce(F.sum("qty"), F.lit(0)).alias("current_qty"),
    )
    return out.select(
        "date", "channel",
        F.col("raw_rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
        "current_lines", "edited_lines", "stores",
        F.col("current_qty").cast("decimal(18,3)").alias("current_qty"),
    )


def approx_distinct_items_per_store_day(t: Tables, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct items ordered per store and day."""
    ol = t.order_line.where(is_valid_date_key("date")).select(
        code("chain_no").alias("chain_no"), "date", code("item_no").alias("item_no")
    ).where(F.col("item_no") != "")
    return ol.groupBy("chain_no", "date").agg(
        F.approx_count_distinct("item_no", rsd).alias("item_estimate"),
        F.count(F.lit(1)).alias("row_count"),
    )


def hour_of_day(time: F.Column) -> F.Column:
    """Hour from 'HHmmss' or 'HH:mm' text; anything else or out of range is NULL."""
    hh = F.when(time.rlike(r"^[0-9]{6}$"), F.substring(time, 1, 2)).when(
        time.rlike(r"^[0-9]{2}:[0-9]{2}$"), F.substring(time, 1, 2)
    )
    h = hh.try_cast("int")
    return F.when((h >= 0) & (h <= 23), h)


def order_hour_profile(t: Tables) -> DataFrame:
    """Current lines and quantity per month, channel and hour of arrival."""
    lines = t.order_line.select("line", "reg_dt", "date", "channel", "time", "qty")
    cur = current_order_lines(lines).where(is_valid_date_key("date"))
    out = cur.groupBy(
        F.substring("date", 1, 6).alias("ym"), "channel", hour_of_day(F.col("time")).alias("hour_of_day")
    ).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("decimal(18,3)").alias("qty"),
    )
    return out


def order_fill_rate(t: Tables) -> DataFrame:
    """Ordered (current lines) against delivered quantity per requested delivery
    day, store and item."""
    from depotflow.functions.numbers import dec, ratio_or_null

    lines = t.order_line.select("line", "reg_dt", "out_date", "chain_no", "item_no", "qty")
    orders = current_order_lines(lines).where(is_valid_date_key("out_date")).groupBy(
        F.col("out_date").alias("day"), code("chain_no").alias("chain_no"), code("item_no").alias("item_no")
    ).agg(F.sum("qty").alias("ordered_qty"))
    delivered = t.delivery_line.where(is_valid_date_key("out_date")).groupBy(
        F.col("out_date").alias("day"), code("customer").alias("chain_no"), code("item_no").alias("item_no")
    ).agg(F.sum("out_qty").alias("delivered_qty"))
    joined = orders.join(delivered, ["day", "chain_no", "item_no"], "full")
    o = dec(F.coalesce(F.col("ordered_qty"), F.lit(0)), 3)
    d = dec(F.coalesce(F.col("delivered_qty"), F.lit(0)), 3)
    return joined.select(
        "day", "chain_no", "item_no", o.alias("ordered_qty"), d.alias("delivered_qty"),
        ratio_or_null(d, o).alias("fill_rate"),
    )


def item_price_tiers(t: Tables) -> DataFrame:
    """Per item, the price and tax each contract kind pays after package
    fallbacks, whether a package price is in use, and the tax label."""
    im = t.item_master

    def eff(package: str, base: str) -> F.Column:
        return F.when(F.col(package) == 0, F.col(base)).otherwise(F.col(package))

    def uses(package: str) -> F.Column:
        return F.coalesce(F.col(package) != 0, F.lit(False))

    return im.select(
        "item_no",
        eff("package_model_price", "model_price").alias("model_price_eff"),
        eff("package_model_tax", "model_tax").alias("model_tax_eff"),
        eff("package_chain_price", "chain_price").alias("chain_price_eff"),
        eff("package_chain_tax", "chain_tax").alias("chain_tax_eff"),
        uses("package_model_price").alias("uses_package_model"),
        uses("package_chain_price").alias("uses_package_chain"),
        case_label(code("tax_type"), {"1": "Tax"}, "No Tax").alias("tax_label"),
    )
