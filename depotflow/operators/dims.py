"""Dimension tables prepared for joining: codes right-trimmed, text repaired.

Dimensions grow with the business (thousands of stores, tens of thousands of
items), not with time, so they are repaired once, before the join, and Spark
broadcasts them when their size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.codes import code
from depotflow.functions.text import repair_text
from depotflow.sources.tables import Tables


def items(t: Tables) -> DataFrame:
    """item_master keyed by the trimmed item_no, names repaired, codes trimmed."""
    im = t.item_master
    return im.select(
        code("item_no").alias("item_no"),
        repair_text(F.col("full_name")).alias("full_name"),
        repair_text(F.col("unit")).alias("unit"),
        repair_text(F.col("standard")).alias("standard"),
        code("commodity_type").alias("commodity_type"),
        code("tax_type").alias("tax_type"),
        "chain_price", "model_price", "package_chain_price", "package_model_price",
        "chain_tax", "model_tax", "package_chain_tax", "package_model_tax",
    )


def stores(t: Tables) -> DataFrame:
    """store_account keyed by the trimmed chain_no, name repaired, codes trimmed."""
    sa = t.store_account
    return sa.select(
        code("chain_no").alias("chain_no"),
        repair_text(F.col("full_name")).alias("full_name"),
        code("chain_type").alias("chain_type"),
        F.col("model_chain_type"),
        code("rechain_no").alias("rechain_no"),
        code("contract_no").alias("contract_no"),
    )


def store_codes_of_types(t: Tables, chain_types) -> DataFrame:
    """Trimmed chain_no of the stores whose trimmed chain_type is one of ``chain_types``."""
    sa = t.store_account
    return sa.where(code("chain_type").isin(list(chain_types))).select(
        code("chain_no").alias("chain_no")
    )


def warehouses(t: Tables) -> DataFrame:
    wh = t.warehouse
    return wh.select(
        code("whouse_no").alias("whouse_no"),
        repair_text(F.col("whouse_name")).alias("whouse_name"),
        code("chain_no").alias("chain_no"),
        F.col("whouse_kind"),
    )


def store_map(t: Tables, size: int = 20, groups: int = 5) -> DataFrame:
    """The ``size`` smallest store codes in text order; the k-th (from 0) is named
    'Store ' || (k mod ``groups``).  At most ``size`` rows, so it is broadcast."""
    from pyspark.sql import Window

    first = t.store_account.select(code("chain_no").alias("chain_no")).orderBy("chain_no").limit(size)
    ranked = first.withColumn("k", F.row_number().over(Window.orderBy("chain_no")) - 1)
    return F.broadcast(
        ranked.select(
            "chain_no",
            F.concat(F.lit("Store "), (F.col("k") % groups).cast("string")).alias("map_name"),
        )
    )
