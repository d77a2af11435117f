"""Bounded samples of rows to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str, parts: int) -> Column:
    """crc32 of the id as text, modulo ``parts``; null for a null id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(parts))


def spread_sample(rows: DataFrame, per_group: int, group: str, key: str) -> DataFrame:
    """About ``per_group`` rows of every group, or all of a smaller one, chosen by a hash of ``key``.

    The sizes of the larger groups are broadcast; there is at most one for
    every ``per_group`` rows.
    """
    large = rows.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_size")) \
        .filter(F.col("_size") > per_group)
    chance = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(F.broadcast(large), F.col(group) == F.col("_group"), "left") \
        .filter(F.col("_size").isNull() | (chance * F.col("_size") < per_group)).drop("_group", "_size")
