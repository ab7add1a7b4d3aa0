"""Exact deduplication that no large group of copies can slow down.

Copies are combined three times, each time comparing whole texts: within the
rows of a task, within salted groups of a digest, and over the salts of a
digest. A group of copies thus shrinks to one row per task and then to one
row per salt before its rows meet. Every document finds its group again by
digest and salt, so the members of a large group stay spread out as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.llm.common import WHITE_SPACE, read_table, stored, texts_of

SALTS = 64


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def mark_copies(docs: DataFrame, digest=sha256) -> DataFrame:
    """Per row of `docs`: the row that stays of all with the same text, and how many there are.

    Texts are the same if they are identical without white space; a null text
    counts as empty. The longest original text stays, then the smallest
    `doc_id`; a null `doc_id` comes last. `digest` maps a text to its digest;
    different texts with equal digests are kept apart.
    """
    texts = texts_of(docs).select(
        "doc_id",
        F.length("text").alias("length"),
        F.translate("text", WHITE_SPACE, "").alias("content"),
    )
    texts = texts.withColumns({"digest": digest(F.col("content")), "salt": F.pmod(F.xxhash64("doc_id", "length"), F.lit(SALTS))})
    first = F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    salted = texts.groupBy("digest", "salt", "content").agg(F.min(first).alias("first"), F.count("*").alias("rows"))
    groups = salted.repartition("digest").groupBy("digest", "content").agg(F.min("first").alias("first"), F.sum("rows").alias("group_size"), F.collect_list("salt").alias("salts"))
    alike = Window.partitionBy("digest")
    groups = stored(
        groups.select(
            "digest",
            F.row_number().over(alike.orderBy("content")).alias("variant"),
            F.when(F.count("*").over(alike) > 1, F.col("content")).alias("content"),
            F.col("first.doc_id").alias("keep_id"),
            "group_size",
            "salts",
        ),
        "copies",
    )
    # Different texts with one digest. Of SHA-256 no such pair is known, so this side is empty.
    clashes = groups.where("content is not null").select("digest", "content", F.col("variant").alias("clash"))
    members = texts.join(F.broadcast(clashes), ["digest", "content"], "left").select("doc_id", "digest", "salt", F.coalesce("clash", F.lit(1)).alias("variant"))
    spread = groups.select("digest", "variant", "keep_id", "group_size", F.explode("salts").alias("salt"))
    return members.join(spread, ["digest", "variant", "salt"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, the size of its group and the digest of its text without white space."""
    return mark_copies(read_table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")
