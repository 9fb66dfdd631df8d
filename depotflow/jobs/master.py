"""Item master copies for the reporting side, with legacy text repaired."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from depotflow import sinks
from depotflow.functions.text import repair_columns
from depotflow.operators.quality import check_columns, load_counts, require_rows
from depotflow.sources.schemas import ITEM_MASTER
from depotflow.sources.tables import Tables

log = logging.getLogger("depotflow")


def item_master_sync(t: Tables) -> DataFrame:
    """Every item_master row (repeats kept) with every string column repaired."""
    source = check_columns(t.item_master, ITEM_MASTER, "item_master")
    return repair_columns(source)


def load_item_master_sync(t: Tables, target: str) -> DataFrame:
    """Check the schema, fail before writing on an empty source, replace the whole
    reporting table and log rows read and written."""
    source = check_columns(t.item_master, ITEM_MASTER, "item_master")
    require_rows(source, "error", "item_master")
    repaired = sinks.materialise(repair_columns(source))
    counts = load_counts(repaired, repaired["item_no"].isNull() & repaired["item_no"].isNotNull())
    sinks.overwrite_table(repaired, target)
    written = sinks.read_table(t.spark, target, ITEM_MASTER)
    log.info("item_master rows read %d, written %d", counts["extracted"], written.count())
    return written


def item_master_trial_row(t: Tables) -> DataFrame:
    """One item_master row, repaired: a trial of the load path."""
    source = check_columns(t.item_master, ITEM_MASTER, "item_master")
    return repair_columns(source.limit(1))


def load_item_master_trial_row(t: Tables, target: str) -> DataFrame:
    """Append one repaired row to the reporting table without clearing it, and log
    the row before and after repair."""
    source = check_columns(t.item_master, ITEM_MASTER, "item_master")
    raw = sinks.materialise(source.limit(1))
    repaired = repair_columns(raw)
    if raw.isEmpty():
        log.warning("item_master is empty: no trial row")
        return repaired
    for before in raw.collect():
        log.info("trial row before repair: %s", before.asDict())
    for after in repaired.collect():
        log.info("trial row after repair: %s", after.asDict())
    sinks.append_table(repaired, target)
    return repaired
