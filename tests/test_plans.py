"""Physical plans: filters reach the scans, each source is scanned once where the
job promises it, joins are hash joins, and no row-at-a-time Python runs."""

import pytest

from depotflow.jobs import matching, orders, profit, sales, shipments, stock
from depotflow.sources.tables import Tables


@pytest.fixture(scope="module")
def t001(spark, sf001):
    return Tables.from_parquet(spark, sf001)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profit_date_filter_reaches_the_scan(t001):
    text = profit.item_profit_monthly(t001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(out_date), GreaterThanOrEqual(out_date,20240101), LessThanOrEqual(out_date,20241231)" in text


@pytest.mark.parametrize(
    "job",
    [
        lambda t: profit.item_profit_monthly(t),
        lambda t: shipments.shipments_costed(t),
        lambda t: stock.stock_position(t),
        lambda t: orders.order_sheet_priced(t),
        lambda t: sales.commodity_sales_daily(t),
    ],
)
def test_no_row_at_a_time_python(t001, job):
    text = plan(job(t001))
    assert "BatchEvalPython" not in text


def test_stock_position_scans_each_source_once(t001):
    text = plan(stock.stock_position_extract(t001))
    for table in ("stock_move", "delivery_line", "return_line", "opening_stock"):
        assert text.count(f"{table}.parquet") == 1, table


def test_rows_are_shuffled_before_they_are_cut(spark):
    side = spark.range(9).selectExpr(
        "id % 3 as store", "struct(id) as row", "cast(id as decimal(38,3)) as start", "cast(id + 2 as decimal(38,3)) as end"
    )
    text = plan(matching.overlaps(side, side.where("row.id > 4"), ["store"]))
    assert text.index("Generate inline") < text.index("Exchange hashpartitioning(store")


@pytest.fixture
def fixed_plans(spark):
    """Plans for large tables as they run without adaptive execution, which show shuffles that are used again."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_returns_trace_shuffles_delivery_lines_once(t001, fixed_plans):
    text = plan(matching.return_credit_trace(t001))
    assert text.count("delivery_line.parquet") == 1


def test_order_matching_needs_no_shuffle_for_totals_of_orders(t001, fixed_plans):
    shuffles = [line for line in plan(matching.order_delivery_match(t001)).splitlines() if "- Exchange hashpartitioning" in line]
    # orders by line, by store and by line again; deliveries by slip, day and store; what was filled by line
    assert len(shuffles) == 7
