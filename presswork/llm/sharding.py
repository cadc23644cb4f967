"""Shards by jump consistent hashing, with dense positions inside each shard.

A row's shard depends on its key and the number of shards only, and no table of
ranges or ring points is kept. When a shard is appended, just the rows that
move into it change their shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.llm.storage import stored

SHARDS = 24
# Rows of a shard are numbered in this many independent pieces.
PIECES = 1024


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards`` - 1, of each unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    shard, after = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    live = np.arange(len(state))
    while len(live):
        shard[live] = after[live]
        state[live] = state[live] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[live] >> np.uint64(33)).astype(np.float64) + 1
        after[live] = ((shard[live] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        live = live[after[live] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column | str, shards: int) -> Column:
    """The shard of each row by the hash of ``key`` (null keys share one shard)."""

    @F.arrow_udf("int")
    def pick(hashed: pa.Array) -> pa.Array:
        return pa.array(jump_hash(np.asarray(hashed).view(np.uint64), shards), pa.int32())

    return pick(F.xxhash64(key))


def with_slots(rows: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard is cut into pieces by a hash of the ``order`` columns; rows are
    numbered inside their piece and shifted by the sizes of the pieces before
    it, so no task sorts a whole shard. Equal rows may swap their numbers.
    """
    pieces = rows.withColumn("_piece", F.pmod(F.xxhash64(F.lit("piece"), *order), F.lit(PIECES)).cast("int"))
    before = Window.partitionBy(shard).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy(shard, "_piece").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select(shard, "_piece", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(shard, "_piece").orderBy(*order)) - 1
    numbered = pieces.withColumn("_inside", inside).join(starts, [shard, "_piece"])
    return numbered.withColumn(slot, F.col("_start") + F.col("_inside")).drop("_piece", "_inside", "_start")


def shard_documents(spark: SparkSession, root: str, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document of the corpus folder ``root``.

    The documents' ids decide their shards; ``grown_shard`` is the shard after
    one more is appended. Sizes count the UTF-8 bytes of the text and an 8-byte
    id. Only these few columns are shuffled, never the texts.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select(
        "doc_id",
        (F.octet_length(F.coalesce("text", F.lit(""))) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of("doc_id", shards).alias("shard"),
        shard_of("doc_id", shards + 1).alias("grown_shard"),
    )
    out = with_slots(stored(rows, "shards"), "shard", ["doc_id", "size", "text_crc32"])
    return out.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def with_shard(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id") -> DataFrame:
    """``docs`` with their ``shard`` (an existing column of that name is replaced)."""
    return docs.withColumn("shard", shard_of(key, shards))
