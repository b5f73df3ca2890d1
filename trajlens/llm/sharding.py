"""Spread documents over shards by jump consistent hashing.

The shard depends on the document's key and the shard count only, without a
ring table.  When a shard is appended, just the rows that move into it change
their place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trajlens.llm.tables import read

_LANES = 1024


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: keys jump ahead at random until they pass the last shard."""
    state = keys.astype(np.int64).view(np.uint64).copy()
    at, ahead = np.full(len(state), -1, np.int64), np.zeros(len(state), np.int64)
    moving = np.ones(len(state), bool)
    while moving.any():
        at[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        ahead[moving] = ((at[moving] + 1) * (float(1 << 31) / step)).astype(np.int64)
        moving = ahead < shards
    return at


def shard_of(key: Column, shards: int) -> Column:
    """Shard from 0 to ``shards`` - 1 of a stable key; equal keys share a shard, null keys too."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(jump(keys.to_numpy(), shards), dtype="int32")
    return place(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Columns ``shard``, ``slot`` and ``grown_shard`` beside the given ones, in place of any of the same names.

    ``slot`` numbers the rows of a shard from 0 without gaps.  Each shard is
    numbered in lanes of hashed keys, in parallel; a lane starts after the
    rows of the lanes before it, whose counts are a table of at most
    1024 rows per shard.  ``grown_shard`` is the shard with one more shard.
    Repeated rows all get a slot; rows without a key share one shard.
    """
    # Given columns stay in one struct until the end, so that none clashes with those made here.
    placed = docs.select(F.struct("*").alias("row"), F.col(key).alias("key")).withColumns({
        "shard": shard_of(F.col("key"), shards), "lane": F.pmod(F.xxhash64("key", F.lit("lane")), F.lit(_LANES)).cast("int")})
    counts = placed.groupBy("shard", "lane").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "lane", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "lane").orderBy("key")
    made = {"shard": F.col("shard"), "slot": F.col("start") + F.col("nth"), "grown_shard": shard_of(F.col("key"), shards + 1)}
    return (placed.withColumn("nth", F.row_number().over(within) - 1).join(F.broadcast(starts), ["shard", "lane"])
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in made],
                    *[value.alias(name) for name, value in made.items()]))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over 16 shards, with sizes and checksums for the copy job to verify."""
    text = F.col("text")
    rows = read(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return assign_shards(rows, 16).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
