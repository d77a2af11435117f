"""Assignment of documents to training shards by jump consistent hashing.

The shard follows from the key and the number of shards alone.  When a shard is
appended, a row either stays or moves into the new one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.operators.reports import global_rank


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unsigned 64-bit key.

    A key jumps to ever higher shards, each with the chance that the growing
    number of shards gives it, and stays in the last one below ``shards``.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump = np.floor((shard[moving] + 1) * (float(1 << 31) / draw))
        moving, jump = moving[jump < shards], jump[jump < shards]
        shard[moving] = jump.astype(np.int64)
    return shard


def shard_of(key, shards: int):
    """Column with the shard of a hashed key column."""

    @F.pandas_udf("int")
    def assign(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return assign(key)


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and slot of every document.

    Returns one row per input row: doc_id, size (text bytes plus one),
    text_crc32, law ("key"), shard, slot (0, 1, 2 ... inside each shard, equal
    texts side by side) and grown_shard, the shard if one more is appended.
    Rows with the same doc_id, or with none, share a shard.  A null text counts
    as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.xxhash64("doc_id")
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(key, shards).alias("shard"), shard_of(key, shards + 1).alias("grown_shard"))
    ranked = global_rank(placed, ["shard", "text_crc32", "size", "doc_id"], "place")
    starts = ranked.groupBy("shard").agg(F.min("place").alias("start"))
    return ranked.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("place") - F.col("start")).alias("slot"), "grown_shard")
