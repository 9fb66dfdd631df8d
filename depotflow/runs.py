"""Run each reporting job over a folder of source tables.

Every function takes a SparkSession and the folder holding ``<table>.parquet``
files, runs the job with its standard parameters, and returns the result as a
DataFrame.  Jobs that maintain a table write it under the session's shared work
folder (see ``depotflow.sinks.shared_dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession

from depotflow import sinks
from depotflow.jobs import copies, costing
from depotflow.jobs import labour as labour_jobs
from depotflow.jobs import master as master_jobs
from depotflow.jobs import matching as matching_jobs
from depotflow.jobs import orders as order_jobs
from depotflow.jobs import profit as profit_jobs
from depotflow.jobs import quality as quality_jobs
from depotflow.jobs import recall as recall_jobs
from depotflow.jobs import receivables as receivable_jobs
from depotflow.jobs import sales as sales_jobs
from depotflow.jobs import shipments as shipment_jobs
from depotflow.jobs import stock as stock_jobs
from depotflow.operators.relational import quarantine_rows
from depotflow.sources import queries
from depotflow.sources.tables import Tables
from depotflow.streaming import jobs as streams
from depotflow.streaming.jobs import StreamSource


def _tables(spark: SparkSession, source_dir: str) -> Tables:
    return Tables.from_parquet(spark, source_dir)


def _fresh(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job that must start from an empty target."""
    return sinks.table_path(spark, f"{name}/run-{sinks.run_id()}")


# Item master -------------------------------------------------------------------


def item_master_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    return master_jobs.load_item_master_sync(_tables(spark, source_dir), sinks.table_path(spark, "item_master_copy"))


def item_master_trial_row(spark: SparkSession, source_dir: str) -> DataFrame:
    return master_jobs.load_item_master_trial_row(
        _tables(spark, source_dir), sinks.table_path(spark, "item_master_trial")
    )


# Receivables ---------------------------------------------------------------------


def receivables_opening(spark: SparkSession, source_dir: str) -> DataFrame:
    return receivable_jobs.load_receivables_opening(
        _tables(spark, source_dir), sinks.table_path(spark, "receivables_opening")
    )


def receivables_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    opening_path = sinks.table_path(spark, "receivables_opening")
    receivable_jobs.load_receivables_opening(t, opening_path)
    return receivable_jobs.load_receivables_balance(t, opening_path, sinks.table_path(spark, "receivables_balance"))


def receivables_balance_fixed_date(spark: SparkSession, source_dir: str) -> DataFrame:
    result = sinks.materialise(receivable_jobs.receivables_balance_fixed_date(_tables(spark, source_dir)))
    sinks.overwrite_table(result, sinks.table_path(spark, "receivables_balance_fixed_date"))
    return result


def receivables_balance_window(spark: SparkSession, source_dir: str) -> DataFrame:
    return receivable_jobs.receivables_balance_window(_tables(spark, source_dir))


def receivables_opening_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return receivable_jobs.receivables_opening_reconciliation(_tables(spark, source_dir))


def receivables_parent_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return receivable_jobs.receivables_parent_rollup(_tables(spark, source_dir))


def receivables_monthly_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    return receivable_jobs.receivables_monthly_movement(_tables(spark, source_dir))


def late_payment_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return receivable_jobs.late_payment_risk(_tables(spark, source_dir))


def receivables_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    return receivable_jobs.receivables_aging(_tables(spark, source_dir))


def receivables_stream_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    target = _fresh(spark, "receivables_stream_balance")
    query = streams.receivables_stream_balance(
        spark, StreamSource.table_file(source_dir, "ar_ledger"), f"{target}/_checkpoint", f"{target}/table"
    )
    query.awaitTermination()
    return sinks.read_current(spark, f"{target}/table")


# Sales ---------------------------------------------------------------------------


def item_profit_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return profit_jobs.load_item_profit_monthly(_tables(spark, source_dir), sinks.table_path(spark, "item_profit"))


def item_profit_month_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return profit_jobs.item_profit_month_refresh(_tables(spark, source_dir), sinks.table_path(spark, "item_profit"))


def commodity_sales_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    result = sinks.materialise(sales_jobs.commodity_sales_daily(_tables(spark, source_dir)))
    sinks.overwrite_table(sales_jobs.commodity_sales_quarantine(result), sinks.table_path(spark, "commodity_sales_rejected"))
    sinks.overwrite_table(
        sales_jobs.commodity_sales_accepted(result), sinks.table_path(spark, "commodity_sales_daily")
    )
    return result


def store_item_net_sales_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_jobs.store_item_net_sales_monthly(_tables(spark, source_dir))


def sales_rollup_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_jobs.sales_rollup_by_type(_tables(spark, source_dir))


def top_items_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_jobs.top_items_per_store(_tables(spark, source_dir))


def approx_distinct_stores_per_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_jobs.approx_distinct_stores_per_item(_tables(spark, source_dir))


def approx_line_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_jobs.approx_line_amount_quantiles(_tables(spark, source_dir))


def heavy_hitter_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_jobs.heavy_hitter_items(_tables(spark, source_dir))


def return_rate_by_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_jobs.return_rate_by_item(_tables(spark, source_dir))


def shipment_vat_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_jobs.shipment_vat_monthly(_tables(spark, source_dir))


def delivery_stream_daily_net(spark: SparkSession, source_dir: str) -> DataFrame:
    target = _fresh(spark, "delivery_stream_daily_net")
    sources = {n: StreamSource.table_file(source_dir, n) for n in ("delivery_line", "return_line")}
    for query in streams.delivery_stream_daily_net(
        spark, sources, f"{target}/_checkpoint", f"{target}/table", f"{target}/late"
    ):
        query.awaitTermination()
    return sinks.read_current(spark, f"{target}/table")


# Shipments and web orders ------------------------------------------------------------


def web_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    target = sinks.table_path(spark, "web_orders")
    shipment_jobs.load_web_orders(_tables(spark, source_dir), target, sinks.table_path(spark, "web_orders_rejected"))
    return shipment_jobs.read_web_orders(spark, target).select(*shipment_jobs.WEB_ORDER_COLUMNS)


def web_orders_replace_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipment_jobs.web_orders_replace_day(_tables(spark, source_dir), sinks.table_path(spark, "web_orders"))


def web_orders_daily_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    day = "20241218"
    rows = shipment_jobs.web_orders_daily_extract(t, day)
    shipment_jobs.write_daily_file(rows, sinks.table_path(spark, "extracts"), "web_orders", day)
    return rows


def shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    target = sinks.table_path(spark, "shipments")
    shipment_jobs.load_shipments(_tables(spark, source_dir), target, sinks.table_path(spark, "shipments_rejected"))
    return sinks.read_table(spark, target, shipment_jobs.SHIPMENT_SCHEMA)


def shipments_costed(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    profit_path = sinks.table_path(spark, "item_profit")
    profit_jobs.item_profit_month_refresh(t, profit_path, ym="202412")
    target = sinks.table_path(spark, "shipments_costed")
    shipment_jobs.load_shipments_costed(t, profit_path, target, sinks.table_path(spark, "shipments_costed_rejected"))
    return sinks.read_current(spark, target).select(*shipment_jobs.COSTED_COLUMNS)


def shipments_costed_own_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipment_jobs.shipments_costed_own_month(_tables(spark, source_dir))


def shipments_all_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipment_jobs.shipments_all_stores(_tables(spark, source_dir))


def shipment_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipment_jobs.shipment_quarantine(_tables(spark, source_dir))


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipment_jobs.load_audit(_tables(spark, source_dir))


def shipments_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three daily runs over the same sources, each taking the rows loaded since
    the previous one; the last run has no upper bound."""
    t = _tables(spark, source_dir)
    target = _fresh(spark, "shipments_incremental")
    for until in (dt.datetime(2024, 11, 30), dt.datetime(2024, 12, 18), None):
        shipment_jobs.shipments_incremental_run(t, target, until=until)
    return shipment_jobs.read_incremental_shipments(spark, target)


# Stock ------------------------------------------------------------------------------


def stock_position(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_jobs.load_stock_position(
        _tables(spark, source_dir), sinks.table_path(spark, "stock_position"),
        sinks.table_path(spark, "stock_position_rejected"),
    )


def stock_position_network(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_jobs.load_stock_position(
        _tables(spark, source_dir), sinks.table_path(spark, "stock_position_network"),
        sinks.table_path(spark, "stock_position_network_rejected"), warehouses=None,
    )


def stock_daily_roll_forward(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_jobs.stock_daily_roll_forward_rows(_tables(spark, source_dir))


def stock_movement_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_jobs.stock_movement_ledger(_tables(spark, source_dir))


def transfer_balance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_jobs.transfer_balance_check(_tables(spark, source_dir))


def negative_stock_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_jobs.negative_stock_days(_tables(spark, source_dir))


def stock_opening_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_jobs.stock_opening_reconciliation(_tables(spark, source_dir))


def stock_stream_position(spark: SparkSession, source_dir: str) -> DataFrame:
    target = _fresh(spark, "stock_stream_position")
    sources = {n: StreamSource.table_file(source_dir, n) for n in ("stock_move", "delivery_line", "return_line")}
    query = streams.stock_stream_position(spark, sources, f"{target}/_checkpoint", f"{target}/table")
    query.awaitTermination()
    return sinks.read_current(spark, f"{target}/table")


def slow_moving_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_jobs.slow_moving_stock(_tables(spark, source_dir))


def stock_value_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_jobs.stock_value_monthly(_tables(spark, source_dir))


def transfer_flow_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_jobs.transfer_flow_matrix(_tables(spark, source_dir))


# Labour ------------------------------------------------------------------------------


def labour_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return labour_jobs.load_labour_cost(_tables(spark, source_dir), sinks.table_path(spark, "labour_cost"))


def labour_cost_no_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return labour_jobs.load_labour_cost(
        _tables(spark, source_dir), sinks.table_path(spark, "labour_cost_no_store"), with_store=False
    )


def labour_cost_monthly_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return labour_jobs.labour_cost_monthly_by_store(_tables(spark, source_dir))


def pay_terms_name_match(spark: SparkSession, source_dir: str) -> DataFrame:
    return labour_jobs.pay_terms_name_match(_tables(spark, source_dir))


def unmatched_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    return labour_jobs.unmatched_shifts(_tables(spark, source_dir))


def shift_time_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return labour_jobs.shift_time_validation(_tables(spark, source_dir))


def labour_share_of_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return labour_jobs.labour_share_of_sales(_tables(spark, source_dir))


def overlapping_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    return labour_jobs.overlapping_shifts(_tables(spark, source_dir))


# Orders ------------------------------------------------------------------------------


def orders_with_parent(spark: SparkSession, source_dir: str) -> DataFrame:
    day = "20241218"
    rows = sinks.materialise(order_jobs.orders_with_parent(_tables(spark, source_dir), day))
    shipment_jobs.write_daily_file(rows, sinks.table_path(spark, "extracts"), "orders_with_parent", day)
    return rows


def order_sheet_priced(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_jobs.load_order_sheet(_tables(spark, source_dir), sinks.table_path(spark, "extracts"))


def order_sheet_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_jobs.order_sheet_files(_tables(spark, source_dir), _fresh(spark, "order_sheet_files"))


def order_sheet_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_jobs.order_sheet_workbooks(_tables(spark, source_dir), _fresh(spark, "order_sheet_workbooks"))


def consolidate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_jobs.consolidate_orders(_tables(spark, source_dir), _fresh(spark, "order_master"))


def order_intake_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    target = _fresh(spark, "order_intake")
    query = streams.order_intake_stream_upsert(
        spark, StreamSource.table_file(source_dir, "order_line"), f"{target}/_checkpoint", f"{target}/table"
    )
    query.awaitTermination()
    return streams.read_current_order_lines(spark, f"{target}/table")


def orders_per_channel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_jobs.orders_per_channel_daily(_tables(spark, source_dir))


def approx_distinct_items_per_store_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_jobs.approx_distinct_items_per_store_day(_tables(spark, source_dir))


def order_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_jobs.order_hour_profile(_tables(spark, source_dir))


def order_fill_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_jobs.order_fill_rate(_tables(spark, source_dir))


# Data quality --------------------------------------------------------------------------


def text_repair_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    quality_jobs.write_repaired_tables(t, _fresh(spark, "repaired_tables"))
    return quality_jobs.text_repair_tables(t)


def non_ascii_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_jobs.non_ascii_profile(_tables(spark, source_dir))


def ascii_only_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_jobs.ascii_only_names(_tables(spark, source_dir))


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_jobs.source_schema_check(_tables(spark, source_dir))


def date_key_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_jobs.date_key_validation(_tables(spark, source_dir))


def duplicate_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_jobs.duplicate_row_report(_tables(spark, source_dir))


def orphan_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_jobs.orphan_reference_report(_tables(spark, source_dir))


def blank_vs_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_jobs.blank_vs_null_profile(_tables(spark, source_dir))


def late_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_jobs.late_row_report(_tables(spark, source_dir))


# Nightly close -------------------------------------------------------------------------


def daily_close_run(spark: SparkSession, source_dir: str) -> DataFrame:
    from depotflow.plans.daily_close import daily_close_run as close

    return close(_tables(spark, source_dir), _fresh(spark, "daily_close"), as_of="2024-12-18")


# Analytics -------------------------------------------------------------------------------


def demand_forecast_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    from depotflow.jobs import analytics

    return analytics.demand_forecast_weekly(_tables(spark, source_dir))


def return_probability_model(spark: SparkSession, source_dir: str) -> DataFrame:
    from depotflow.jobs import analytics

    return analytics.return_probability_model(_tables(spark, source_dir))


def shipment_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    from depotflow.jobs import analytics

    return analytics.shipment_anomaly_scores(_tables(spark, source_dir))


def store_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    from depotflow.jobs import analytics

    return analytics.store_segments(_tables(spark, source_dir))


def store_item_replenishment_suggestion(spark: SparkSession, source_dir: str) -> DataFrame:
    from depotflow.jobs import analytics

    return analytics.store_item_replenishment_suggestion(_tables(spark, source_dir))


def item_price_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_jobs.item_price_tiers(_tables(spark, source_dir))


def delivery_amount_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_jobs.delivery_amount_check(_tables(spark, source_dir))


def stock_position_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_jobs.stock_position_rejected(_tables(spark, source_dir))


def web_orders_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    ext = shipment_jobs.web_order_extract(_tables(spark, source_dir))
    _, rejected = quarantine_rows(ext, [("invalid_date", ext.order_date.isNull())])
    return rejected.select(*shipment_jobs.WEB_ORDER_COLUMNS[1:], "date_key", "reason")


def item_margin_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_jobs.item_margin_by_store_month(_tables(spark, source_dir))


# Checks, traces and plans over movements ------------------------------------------------

DELIVERIES_OF_A_WAREHOUSE = """
SELECT customer, COUNT(*) AS lines, CAST(COALESCE(SUM(out_qty), 0) AS DECIMAL(18,3)) AS qty,
  CAST(COALESCE(SUM(tot_amt), 0) AS DECIMAL(18,2)) AS tot_amt
FROM deliveries WHERE out_whouse = :whouse_no AND out_date BETWEEN :start AND :end GROUP BY customer
"""
DELIVERIES = """
SELECT rtrim(customer) AS customer, rtrim(out_whouse) AS out_whouse, out_date, out_qty, tot_amt FROM delivery_line
"""


def parameterised_query(spark: SparkSession, source_dir: str) -> DataFrame:
    values = {"whouse_no": "5000", "start": "20241201", "end": "20241218"}
    return queries.parameterised_query(
        _tables(spark, source_dir), DELIVERIES_OF_A_WAREHOUSE, values, {"deliveries": DELIVERIES}
    )


def contract_price_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_jobs.contract_price_check(_tables(spark, source_dir))


def order_delivery_match(spark: SparkSession, source_dir: str) -> DataFrame:
    return matching_jobs.order_delivery_match(_tables(spark, source_dir))


def stock_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return matching_jobs.stock_age(_tables(spark, source_dir))


def stock_rebalancing_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return matching_jobs.stock_rebalancing_plan(_tables(spark, source_dir))


def recall_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    return recall_jobs.recall_trace(_tables(spark, source_dir))


def items_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_jobs.items_bought_together(_tables(spark, source_dir))


def sales_restatement_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_jobs.sales_restatement_history(_tables(spark, source_dir))


def item_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_jobs.item_price_history(_tables(spark, source_dir))


def food_charge_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return receivable_jobs.food_charge_reconciliation(_tables(spark, source_dir))


def average_cost_close(spark: SparkSession, source_dir: str) -> DataFrame:
    return costing.average_cost_close(_tables(spark, source_dir))


def return_credit_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    return matching_jobs.return_credit_trace(_tables(spark, source_dir))


def table_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return copies.table_comparison(_tables(spark, source_dir))


def shareable_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """A copy that stands alone: its secret is forgotten."""
    return copies.shareable_copy(_tables(spark, source_dir), _fresh(spark, "shareable_copy"), secrets.token_bytes(32))
