"""Shared by the text operators: reading tables, mapping texts in Arrow batches, word hashes, gapless numbers.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. `bytes.split()` cuts UTF-8 text at exactly
these, and `bytes.lower()` lowers exactly A-Z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from bidlake.plans.storage import work_dir

WHITE_SPACE = " \t\n\u000b\f\r"
# Bytes of text that a function over texts gets at once, give or take one text.
BYTES_AT_ONCE = 4_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table `name` of a dataset folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts_of(docs: DataFrame) -> DataFrame:
    """`doc_id` and `text` of a documents table; a null text becomes the empty text."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new table under the shared folder and read it back.

    Later steps then start from files that outlive any executor, instead of
    computing `df` again.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# What operators remember between the tasks of one Python process, by the operator's module.
_remembered: dict[str, tuple[str, object]] = {}


def remembered(make: type, content: str) -> object:
    """`make(content)`, kept for later tasks of this Python process until it maps texts for another operator."""
    known = _remembered.get(make.__module__)
    if known is None or known[0] != content:
        _remembered[make.__module__] = known = content, make(content)
    return known[1]


def forget_others(module: str) -> None:
    """Free what operators of other modules remember."""
    for other in _remembered.keys() - {module}:
        del _remembered[other]


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """`batch` in parts with about `BYTES_AT_ONCE` of column `text` each."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    share = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def map_texts(docs: DataFrame, fields: str, start: Callable[[], Callable[[list[bytes]], Iterable[Sequence]]], keep_text: bool = False) -> DataFrame:
    """Replace column `text` by the columns `fields`, which a function computes from UTF-8 texts.

    `start` runs once per task and returns that function: it gets some of the
    texts, about `BYTES_AT_ONCE`, and yields a row of values for each. The other
    columns of `docs` stay, and with `keep_text` so does `text`.
    """
    others = docs if keep_text else docs.drop("text")
    schema = StructType([*others.schema, *_parse_datatype_string(fields)])
    arrow = to_arrow_schema(schema)
    width = len(others.columns)
    added = list(arrow)[width:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others(start.__module__)
        compute = start()

        def replace(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column("text").cast(pa.binary())
            rows = list(compute([text or b"" for text in texts.to_pylist()]))
            made = [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(added)]
            kept = [batch.column(i).cast(arrow.field(i).type) for i in range(width)]
            return pa.RecordBatch.from_arrays([*kept, *made], schema=arrow)

        for batch in batches:
            for part in slices(batch):
                yield replace(part)
                # Spark keeps this process for later tasks; what it holds back would be missing there, and to the JVM.
                pa.default_memory_pool().release_unused()

    return (docs if keep_text else docs.select(*others.columns, "text")).mapInArrow(run, schema)


MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not words:
        return np.empty(0, np.uint64)
    return hash_array(np.array(words, dtype=object), categorize=False)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every window of `width` consecutive items."""
    count = max(len(hashes) - width + 1, 0)
    out = hashes[:count].copy()
    for i in range(1, width):
        out *= MIX
        out ^= out >> np.uint64(29)
        out += hashes[i : i + count]
    out *= MIX
    out ^= out >> np.uint64(32)
    return out


def gapless_number(df: DataFrame, groups: list[str], order: list[str], name: str, slices: int = 1024) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column `name` (long).

    A group of any size is spread over `slices` by a hash of its order
    columns: rows are numbered within their slice, and the rows of the
    slices before are added. The numbers follow (slice, order). Group columns
    hold no nulls.
    """
    cut = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    keys = [*groups, "_slice"]
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy(*keys).agg(F.count("*").alias("_rows"))
    starts = sizes.select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    numbered = cut.withColumn("_within", within).join(starts, keys)
    return numbered.select(*df.columns, (F.col("_start") + F.col("_within") - 1).alias(name))
