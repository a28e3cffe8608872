"""Stable assignment of documents to output shards."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUMBERING_GROUPS = 1024
"""Rows of a shard are numbered in this many groups, so no task meets a whole shard."""


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Jump consistent hashing (Lamping and Veach, 2014) of 64-bit keys.

    A key follows a pseudorandom chain of ever larger shard numbers and stays
    at the last one below ``shards``. One more shard can only lengthen the
    chain by that shard, so no key moves between old shards.
    """
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = (1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        following = ((shard[moving] + 1) * step).astype(np.int64)
        stays = following >= shards
        moving, following = moving[~stays], following[~stays]
        shard[moving] = following
    return shard.astype(np.int32)


def shard_of(key, shards: int):
    """Column with the shard, 0 to ``shards - 1``, of a 64-bit key column."""

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards))

    return jump(key)


def assign_shards(documents: DataFrame, shards: int, keep: Sequence[str] = ()) -> DataFrame:
    """Shard, slot within the shard, and the shard if there were one more.

    Only ``doc_id`` and the number of shards decide the shard; a null id is a
    key like any other, and rows that share an id share a shard. Slots run
    from 0 without gaps. ``size`` is the text's UTF-8 bytes plus 1, and a null
    text counts as empty. ``keep`` names further columns to pass on.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.xxhash64("doc_id")
    group = F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(NUMBERING_GROUPS))
    rows = documents.select(
        "doc_id",
        *keep,
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(key, shards).alias("shard"),
        shard_of(key, shards + 1).alias("grown_shard"),
        group.alias("numbering_group"),
    )
    # At most shards x NUMBERING_GROUPS rows, whatever the input: safe to broadcast.
    counts = (
        documents.select(shard_of(key, shards).alias("shard"), group.alias("numbering_group"))
        .groupBy("shard", "numbering_group")
        .count()
    )
    before = Window.partitionBy("shard").orderBy("numbering_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(
        "shard", "numbering_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")
    )
    within = Window.partitionBy("shard", "numbering_group").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("row", F.row_number().over(within))
        .join(F.broadcast(bases), ["shard", "numbering_group"], "left")
        .select(
            "doc_id", *keep, "size", "text_crc32", "shard",
            (F.col("base") + F.col("row") - 1).alias("slot"), "grown_shard",
        )
    )
