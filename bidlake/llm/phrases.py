"""Phrases whose words occur together far more often than apart, per language.

Counts of all phrases of two to four words are kept in counting quotient
filters. A phrase is the pack of its word numbers, split into two halves. An
invertible shuffle of these bits spreads the phrases evenly. The first half is
then the quotient, by which a filter is sorted and of which it stores only the
steps from one entry to the next; the other half is the remainder, stored in
full. So a filter is small and loses nothing: shuffled back, every entry gives
its phrase. Each chunk of texts makes its own filter, cut into ranges of
quotients, and the sorted pieces of a range are merged from all chunks.

Only words as frequent as a phrase has to be get a number, since no other word
can be part of such a phrase. A chunk receives the numbers of its own words
by a join, so no task holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.llm.common import MIX, gapless_number, read_table, stored

LONGEST = 4
LEAST = 30  # occurrences of a phrase
INSIDE = 80  # percent of a phrase's occurrences inside a longer one that make it a mere part of that
BEST = 2000  # phrases of each language
CHUNK = 8_000_000  # bytes of text whose phrases are counted at once
RANGE = 1 << 21  # words of the whole table for each range of quotients

# Punctuation marks and line breaks part the phrases; as points, they are tokens of their own.
PARTING = bytes.maketrans(b",;:!?\n\v\f\r", b".........")
CHUNK_FIELDS = "lang string, words array<string>, counts array<long>, tokens binary"
FILTER_FIELDS = "lang string, size int, range int, steps binary, rests binary, times binary"


def tokens_of(text: bytes) -> list[bytes]:
    """Words in lower case (A-Z), and a point wherever a phrase has to end."""
    return text.lower().translate(PARTING).replace(b".", b" . ").split()


def chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of one language each: distinct words, their counts, and all tokens as places among the words."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def chunk(lang: str) -> pa.RecordBatch:
        sizes.pop(lang)
        tokens = tokens_of(b"\n".join([b"", *held.pop(lang)]))  # the first token is a point, with place 0
        places, words = pd.factorize(np.array(tokens, dtype=object))
        counts = np.bincount(places)
        row = [[lang], [[word.decode() for word in words[1:]]], [counts[1:]], [places.astype("<i4").tobytes()]]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, (pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary()))], ["lang", "words", "counts", "tokens"])

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, text in zip(batch.column("lang").to_pylist(), texts):
            text = text.as_py()
            held.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text) + 1
            if sizes[lang] >= CHUNK:
                yield chunk(lang)
    for lang in list(held):
        yield chunk(lang)


def shuffle_bits(halves: list[np.ndarray], widths: list[int], back: bool = False) -> list[np.ndarray]:
    """Spread the keys evenly, both halves of theirs keeping their widths in bits; `back` undoes it."""
    halves = [half.copy() for half in halves]
    for turn in range(3, -1, -1) if back else range(4):
        source, target = turn % 2, 1 - turn % 2
        mixed = (halves[source] + np.uint64(turn + 1)) * MIX
        mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
        halves[target] ^= mixed >> np.uint64(64 - widths[target])
    return halves


def half_widths(size: int, bits: int) -> list[int]:
    """Widths of the halves of a phrase of `size` words: the first `size // 2` words, and the others."""
    return [size // 2 * bits, (size - size // 2) * bits]


def to_planes(values: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones and so on: the high bytes, nearly all zero, then compress away."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def from_planes(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def add_up(first: np.ndarray, other: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort entries by both halves and add the counts of equal ones."""
    order = np.lexsort((other, first))
    first, other = first[order], other[order]
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (other[1:] != other[:-1])
    starts = np.flatnonzero(new)
    return first[starts], other[starts], np.add.reduceat(times[order], starts) if len(starts) else times


def count_phrases(bits: int, range_bits: int):
    """Per chunk and phrase length: a filter of all its phrases, cut into ranges of quotients."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, tokens, places, numbers in zip(batch["lang"], batch["tokens"], batch["places"], batch["numbers"]):
                tokens = np.frombuffer(tokens, "<i4")
                number = np.full(int(tokens.max()) + 1, -1)
                number[places] = numbers
                words = number[tokens]
                for size in range(2, LONGEST + 1):
                    rows = filter_ranges(words, size, bits, range_bits)
                    yield pd.DataFrame([(lang, size, *row) for row in rows], columns=["lang", "size", "range", "steps", "rests", "times"])

    return run


def filter_ranges(words: np.ndarray, size: int, bits: int, range_bits: int) -> Iterator[tuple]:
    """The filter of all phrases of `size` words in `words` (numbers; -1 parts phrases), one row for each range in use."""
    count = max(len(words) - size + 1, 0)
    whole = np.logical_and.reduce([words[i : i + count] >= 0 for i in range(size)])
    starts = np.flatnonzero(whole)
    halves = [np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)]
    for i in range(size):
        half = int(i >= size // 2)
        halves[half] = (halves[half] << np.uint64(bits)) | words[starts + i].astype(np.uint64)
    widths = half_widths(size, bits)
    first, other, times = add_up(*shuffle_bits(halves, widths), np.ones(len(starts), np.uint64))
    places = (first >> np.uint64(widths[0] - range_bits)).astype(int)
    edges = np.flatnonzero(np.diff(places, prepend=-1, append=-1)) if len(places) else []
    for start, end in zip(edges, edges[1:]):
        yield places[start], to_planes(np.diff(first[start:end], prepend=np.uint64(0))), to_planes(other[start:end]), to_planes(times[start:end])


def merge_filters(bits: int, least: int):
    """The phrases of one range that occur at least `least` times in all chunks, as word numbers."""

    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        size = int(pieces["size"].iloc[0])
        first = np.concatenate([np.cumsum(from_planes(steps), dtype=np.uint64) for steps in pieces["steps"]])
        other, times = (np.concatenate([from_planes(planes) for planes in pieces[name]]) for name in ("rests", "times"))
        first, other, times = add_up(first, other, times)
        often = times >= least
        halves = shuffle_bits([first[often], other[often]], half_widths(size, bits), back=True)
        words = []
        for i in reversed(range(size)):
            half = int(i >= size // 2)
            words.append((halves[half] & np.uint64((1 << bits) - 1)).astype(np.int64))
            halves[half] = halves[half] >> np.uint64(bits)
        numbers = np.stack(words[::-1], axis=1)
        return pd.DataFrame({"lang": pieces["lang"].iloc[0], "numbers": pd.Series(list(numbers), dtype=object), "a": times[often].astype(np.int64)})

    return run


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to four words (`lang`, `phrase`, `size`, `a`) that occur `least` times, and the words `n` of each language."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    chunks = stored(texts.mapInArrow(chunk_texts, CHUNK_FIELDS).withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda done, count: done + count)
    sums = stored(chunks.groupBy("lang").agg(F.sum(total).alias("n")), "languages")

    held = chunks.select("lang", "chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "word"))
    counted = held.groupBy("lang", "word.words").agg(F.sum("word.counts").alias("a")).withColumnRenamed("words", "word")
    words = stored(gapless_number(counted.where(F.col("a") >= least), ["lang"], ["word"], "number"), "words")
    most = words.agg(F.max("number")).first()[0]
    if most is None:
        return words.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "a"), sums

    all_words = sums.agg(F.sum("n")).first()[0]
    range_bits = (all_words // RANGE).bit_length()
    bits = max(int(most).bit_length(), range_bits, 1)
    known = held.select("lang", "chunk", (F.col("place") + 1).alias("place"), F.col("word.words").alias("word")).join(words, ["lang", "word"])
    numbers = known.groupBy("chunk").agg(F.collect_list("place").alias("places"), F.collect_list("number").alias("numbers"))
    pieces = chunks.select("chunk", "lang", "tokens").join(numbers, "chunk").drop("chunk").mapInPandas(count_phrases(bits, range_bits), FILTER_FIELDS)
    merged = pieces.groupBy("lang", "size", "range").applyInPandas(merge_filters(bits, least), "lang string, numbers array<long>, a long")

    numbered = stored(merged.withColumn("id", F.monotonically_increasing_id()), "phrase_numbers")
    named = numbered.select("id", "lang", "a", F.posexplode("numbers").alias("place", "number")).join(words.select("lang", "number", "word"), ["lang", "number"])
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda part: part["word"])
    longer = named.groupBy("id", "lang", "a").agg(in_order.alias("words"))
    longer = longer.select("lang", F.array_join("words", " ").alias("phrase"), F.size("words").alias("size"), "a")
    return stored(longer.unionByName(words.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "a")), "phrases"), sums


def part_of(phrase: Column, start: int | Column, size: int | Column) -> Column:
    """`size` words of a phrase from word `start` on, counted from 1."""
    return F.array_join(F.slice(F.split(phrase, " "), start, size), " ")


def scored(phrases: DataFrame) -> DataFrame:
    """Candidates with the counts `l`, `r` and the `score` of their weakest cut."""
    candidates = phrases.where("size > 1")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", part_of(F.col("phrase"), 1, F.col("cut"))).withColumn("right", part_of(F.col("phrase"), F.col("cut") + 1, F.lit(LONGEST)))
    count = lambda side, name: phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(name))
    cuts = cuts.join(count("left", "l"), ["lang", "left"]).join(count("right", "r"), ["lang", "right"])
    cuts = cuts.withColumn("score", F.expr("2000000 * cast(a as decimal(20)) div (cast(l as decimal(20)) + r)"))
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    return cuts.groupBy("lang", "phrase", "size", "a").agg(weakest).select("lang", "phrase", "size", "a", "weakest.l", "weakest.r", "weakest.score")


def whole_phrases(candidates: DataFrame) -> DataFrame:
    """Leave out candidates that mostly occur inside one longer candidate."""
    parts = candidates.where("size > 2").select("lang", "phrase", "size", F.col("a").alias("longer"), F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part_size"))
    parts = parts.withColumn("start", F.explode(F.expr("sequence(1, size - part_size + 1)")))
    parts = parts.select("lang", part_of(F.col("phrase"), F.col("start"), F.col("part_size")).alias("phrase"), "longer")
    most = parts.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    inside = F.col("longer").cast("decimal(20)") * 100 >= F.col("a").cast("decimal(20)") * INSIDE
    return candidates.join(most, ["lang", "phrase"], "left").where(~F.coalesce(inside, F.lit(False))).drop("longer")


def mine_phrases(docs: DataFrame, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The `best` phrases of each language with at least `least` occurrences, best first (`rank` from 1).

    `a` counts the phrase, `l` and `r` its two parts at the weakest cut, `n` all
    words of the language. Phrases lie between punctuation marks and line breaks.
    Repeated rows count each time; a null text is empty and a null language is
    `und`; languages without a frequent phrase have no rows.
    """
    phrases, sums = frequent_phrases(docs, least)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = whole_phrases(scored(phrases)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(sums, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))


def phrases_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return mine_phrases(read_table(spark, folder, "documents"))
