"""From raw documents to training sequences, in five stages.

Toxic documents go, then exact copies, then near copies; personal data is
masked in what remains, and the documents are packed into token sequences.
Each stage gets all that the one before it kept, as a table in the shared
folder. Documents are told apart by a column that the first stage adds, so a
repeated or missing `doc_id` does no harm. It is called `row_id`, or longer where
the documents have such a column themselves. Run it with `run(spark, folder)`,
where `folder` holds the tables `documents` and `labels`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm import exact_dedup, near_dedup, packing, pii, toxicity
from bidlake.llm.common import read_table, stored
from bidlake.llm.tokenizer_files import tokenizer_json

# Marks, in the metadata of a column, that a stage added it to tell rows apart.
ADDED = "tells_rows_apart"


def key_of(docs: DataFrame) -> str | None:
    """The column that an earlier stage added to `docs`, if any."""
    return next((field.name for field in docs.schema if field.metadata.get(ADDED)), None)


def add_key(docs: DataFrame) -> DataFrame:
    """`docs` with a number of its own for every row, in a new column."""
    name, taken = "row_id", {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return docs.select("*", F.monotonically_increasing_id().alias(name, metadata={ADDED: True}))


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a key column, and its name. A new key is written first, so that a repeated task cannot change it."""
    if key_of(docs) is None:
        docs = stored(add_key(docs), "rows")
    return docs, key_of(docs)


def preference(key: str) -> Column:
    """The order in which equal rows are preferred: smallest `doc_id`, rows without one last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents graded as toxic by a model trained on the labelled ones; the others get their key."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    others = F.struct(*(column for column in docs.columns if column != "text")).alias("row")
    graded = toxicity.grade_texts(docs.select(others, "text"), model, keep_text=True)
    return add_key(graded.where("not toxic").select("row.*", "text").select(docs.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of all with the same text."""
    docs, key = keyed(docs)
    copies = exact_dedup.mark_copies(docs.select(preference(key).alias("doc_id"), "text")).where("not kept")
    return docs.join(copies.select(F.col("doc_id.key").alias(key)), key, "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    docs, key = keyed(docs)
    groups = near_dedup.near_copies(docs.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "component_id")
    kept = groups.join(docs.select(key, "doc_id"), key).groupBy("component_id").agg(F.min(preference(key)).alias("first"))
    return docs.join(kept.select(F.col("first.key").alias(key)), key, "left_semi").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind; every document stays."""
    masked = pii.mask_spans(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into token sequences: one row per piece with its ids, sequence and offset.

    The pieces of one document have their key in common.
    """
    docs, key = keyed(docs)
    packed = packing.pack(docs.select(F.struct("doc_id", key).alias("doc_id"), "text"), tokenizer_json("word_bpe_49k.json"))
    return packed.select("doc_id.*", *packed.columns[1:])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder` and return the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
