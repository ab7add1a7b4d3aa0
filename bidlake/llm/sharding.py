"""Stable shards by jump consistent hashing.

A key jumps through growing shard counts: standing in shard b, it next moves
when the count passes (b + 1) / r, where r is its next random number in
(0, 1]. Its shard for n shards is the last one it reaches below n. The random
numbers are hashes of the key and the number of the jump, so they need no
table and no state, and a shard that is appended takes its share of the rows
from all others while no row moves between older shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm.common import gapless_number, read_table, texts_of

SHARDS = 16


def jump_shard(shards: int, *key: Column | str) -> Column:
    """The shard, from 0 to `shards` - 1, of a row whose key columns are `key`."""

    def jump(state: Column, number: Column) -> Column:
        random = F.shiftrightunsigned(F.xxhash64(*key, number), 33) + 1  # 1 to 2^31
        further = F.floor((state["next"] + 1) * F.lit(float(1 << 31)) / random)
        return F.when(state["next"] < shards, F.struct(state["next"].alias("shard"), further.alias("next"))).otherwise(state)

    # Every jump goes up by one shard at least, so `shards` jumps always suffice.
    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda state: state["shard"].cast("int"))


def write_shards(docs: DataFrame, path: str, key: str = "doc_id", shards: int = SHARDS) -> None:
    """Write `docs` as one folder `shard=<n>` per shard; a row with a null key has a shard like any other."""
    docs.withColumn("shard", jump_shard(shards, key)).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, its place there, and the shard it would have with one shard more.

    `size` is the UTF-8 bytes of the text plus 1, `slot` counts from 0 without
    gaps in each shard. A null text counts as empty. Rows with equal `doc_id`
    share a shard and have slots of their own.
    """
    rows = texts_of(read_table(spark, folder, "documents")).select(
        "doc_id",
        (F.octet_length("text") + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(SHARDS, "doc_id").alias("shard"),
    )
    placed = gapless_number(rows, ["shard"], ["doc_id", "text_crc32", "size"], "slot")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", jump_shard(SHARDS + 1, "doc_id").alias("grown_shard"))
