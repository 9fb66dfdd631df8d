"""Put rows into shards by jump consistent hashing.

A stable key alone decides a row's shard, without a ring table: the key seeds a
sequence of pseudo-random jumps through growing shard counts, and the last jump
below the wanted count is the shard.  When one shard is appended, only the rows
whose next jump lands on it move (one in ``shards + 1``), all of them into the new
shard (Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm").
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators.ordering import index_within_groups

SHARDS = 8


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard (0 to ``shards`` - 1) of each unsigned 64-bit key."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        jump[moving] = ((shard[moving] + 1) * step).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of each row as an int column; a NULL key has a fixed shard too."""

    @F.pandas_udf("int")
    def place(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy().astype(np.int64).view(np.uint64), shards))

    return place(F.xxhash64(key))


def shard_rows(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard``, its place ``slot`` in the shard (gapless from 0, in
    key order) and ``grown_shard``, the shard it takes once one more is appended.

    Columns of these names in ``rows`` are replaced.  Rows with equal keys share a
    shard and take neighbouring slots.  A shard's rows are numbered by many tasks."""
    kept = [c for c in rows.columns if c not in ("shard", "slot", "grown_shard")]
    placed = rows.select(
        *kept, shard_of(F.col(key), shards).alias("shard"), shard_of(F.col(key), shards + 1).alias("grown_shard")
    )
    return index_within_groups(placed, ["shard"], [key], "slot")


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard, slot, size and checksum of every document over ``SHARDS`` shards."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shard_rows(documents, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
