"""Packing tokenized documents into training sequences of one length, with little padding.

Documents longer than a window are cut into full windows, and what remains of
each document is one piece. Only the histogram of piece lengths, which has at
most a window's length of entries, decides how pieces meet: non-negative least
squares finds how often to repeat each of many shallow combinations that fill
a window exactly (some equal pieces and one more), the counts are rounded down,
and the pieces left over are packed greedily, longest first. The outcome is a
short plan that says for the n-th piece of a length where it goes, so every
piece finds its place by its number alone and no task sees all pieces.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from bidlake.llm.common import gapless_number, map_texts, read_table, remembered, stored, texts_of
from bidlake.llm.tokenizer_files import tokenizer_json

WINDOW = 4096
END_OF_DOCUMENT = 2
# Most pieces in a combination that least squares may repeat.
DEPTH = 8
# Word parts whose ids a task remembers before it starts anew, to bound its memory.
REMEMBERED = 1_000_000
# New word parts that are encoded at once. The tokenizer holds much more than the ids until it is done.
PARTS_AT_ONCE = 20_000
# A word that ends in marks after a letter or digit; these marks are tokens of their own.
MARKED = r"(?s)^(?P<core>.*[0-9A-Za-zÀ-ÖØ-öø-ÿ])(?P<marks>[.,;:!?#*$%&]+)$"
# Latin letters alone are one unit in any case. The capital I with a dot is left out, as its small form is two characters.
LETTERS = "^[A-Za-zÀ-ÖØ-öø-įı-ɏ]+$"
IDS = pa.large_binary()


class WordIds:
    """Ids of texts under a tokenizer that lowers case, whose tokens never reach across white space and mark the end of a word.

    Each distinct word is encoded once and remembered, in Arrow columns, so
    that no Python object is made for a word that is known.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        model = self.tokenizer.model
        # The same model without the steps before it, for words that need none of them.
        self.letters = Tokenizer(model)
        self.letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(model.end_of_word_suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.parts, self.ids = pa.array([], pa.string()), pa.array([], IDS)

    def learn(self, parts: pa.StringArray) -> pa.StringArray:
        """Encode and remember distinct `parts`; returns them in the order in which they are kept."""
        plain = pc.match_substring_regex(parts, LETTERS)
        letters, others = parts.filter(plain), parts.filter(pc.invert(plain))
        some = lambda of: (of[at : at + PARTS_AT_ONCE] for at in range(0, len(of), PARTS_AT_ONCE))
        ids = [*map(self.encode_letters, some(letters)), *map(self.encode_others, some(others))]
        kept = pa.concat_arrays([letters, others])
        self.parts = pa.concat_arrays([self.parts, kept])
        self.ids = pa.concat_arrays([self.ids, *ids])
        return kept

    def encode_letters(self, parts: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of words of Latin letters, encoded as one text and cut where words end."""
        text = " ".join(parts.to_pylist()).lower()
        ids = np.array(self.letters.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = 4 * np.append(0, np.flatnonzero(self.ends_word[ids]) + 1).astype(np.int64)
        return pa.Array.from_buffers(IDS, len(parts), [None, pa.py_buffer(ends), pa.py_buffer(ids)])

    def encode_others(self, parts: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of any other parts, each encoded by itself."""
        coded = self.tokenizer.encode_batch_fast(parts.to_pylist(), add_special_tokens=False)
        return pa.array([np.array(one.ids, "<u4").tobytes() for one in coded], IDS)

    def ids_of(self, parts: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of each of `parts`."""
        if len(self.parts) > REMEMBERED:
            self.forget()
        coded = parts.dictionary_encode()
        known = len(self.parts)
        at = pc.index_in(coded.dictionary, value_set=self.parts)
        if at.null_count:
            kept = self.learn(coded.dictionary.filter(at.is_null()))
            at = pc.coalesce(at, pc.add(pc.index_in(coded.dictionary, value_set=kept), pa.scalar(known, pa.int32())))
        return self.ids.take(at.take(coded.indices))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        cut = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        coded = cut.flatten().dictionary_encode()
        words = coded.dictionary
        # Words that may hold a special token keep their case, and so do those with other than ASCII
        # letters, whose accents may combine differently.
        as_is = pc.or_(pc.invert(pc.string_is_ascii(words)), pc.match_substring(words, "<|"))
        words = pc.if_else(as_is, words, pc.ascii_lower(words))
        marked = pc.extract_regex(words, MARKED)
        cores = pc.coalesce(pc.struct_field(marked, "core"), words)
        marks = pc.coalesce(pc.struct_field(marked, "marks"), "")
        ids = self.ids_of(pa.concat_arrays([cores, marks]))
        ids = pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], pa.scalar(b"", IDS)).take(coded.indices)
        _, starts, data = ids.buffers()
        at = np.frombuffer(starts, np.int64)[cut.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return [bytes(data[start:end]) for start, end in zip(at, at[1:])]


def cut_pieces(docs: DataFrame, content: str, window: int = WINDOW) -> DataFrame:
    """Pieces of at most `window` ids: `doc_id`, `doc_tokens`, `start`, `length`, `ids` (little-endian, 32 bits each).

    Every document ends with the id `END_OF_DOCUMENT`, so an empty or null
    text is one piece of length 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(content)
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def start():
        own = remembered(WordIds, shared.value)

        def cut(texts: list[bytes]):
            for ids in own.encode(texts):
                ids += end
                yield len(ids) // 4, [(at // 4, ids[at : at + 4 * window]) for at in range(0, len(ids), 4 * window)]

        return cut

    cut = map_texts(docs, "doc_tokens long, pieces array<struct<start: long, ids: binary>>", start)
    return cut.select("doc_id", "doc_tokens", F.inline("pieces")).withColumn("length", (F.octet_length("ids") / 4).cast("long"))


def repeat_counts(pieces: np.ndarray, window: int, sweeps: int = 20) -> list[tuple[int, int, int]]:
    """How often to repeat combinations of `times` pieces of one length and one that fills the rest.

    `pieces[n]` is the number of pieces of length n. Returns (length, times,
    repeats) with whole repeats that the pieces suffice for. Solves for
    non-negative repeats by least squares, one combination after the other.
    """
    combinations = [
        (length, times, window - length * times)
        for length in range(window - 1, 0, -1)
        for times in range(1, min(DEPTH, (window - 1) // length + 1))
        if pieces[length] and pieces[window - length * times]
    ]
    left, repeats = pieces.astype(float).tolist(), [0.0] * len(combinations)
    for _ in range(sweeps):
        moved = 0.0
        for i, (length, times, rest) in enumerate(combinations):
            if length == rest:
                step = left[length] / (times + 1)
            else:
                step = (times * left[length] + left[rest]) / (times * times + 1)
            step = max(step, -repeats[i])
            repeats[i] += step
            left[length] -= times * step
            left[rest] -= step
            moved = max(moved, abs(step))
        if moved < 0.01:
            break
    out, free = [], pieces.astype(int).tolist()
    for (length, times, rest), wanted in zip(combinations, repeats):
        enough = free[length] // (times + 1) if length == rest else min(free[length] // times, free[rest])
        if count := min(int(wanted + 1e-6), enough):
            out.append((length, times, count))
            free[length] -= times * count
            free[rest] -= count
    return out


def plan_sequences(pieces: np.ndarray, window: int = WINDOW) -> pd.DataFrame:
    """Where the pieces of each length go, given `pieces[n]`, the number of pieces of length n.

    A row holds for the pieces `first` to `last` of a length: each of the
    sequences from `sequence` on takes `each` of them, one behind the other from `offset`.
    """
    rows, used, sequence = [], np.zeros(window + 1, int), 0

    def place(parts: list[tuple[int, int]], repeats: int) -> None:
        nonlocal sequence
        offset = 0
        for length, each in parts:
            first = int(used[length])
            used[length] += each * repeats
            rows.append((length, first, int(used[length]) - 1, sequence, each, offset))
            offset += length * each
        sequence += repeats

    if pieces[window]:
        place([(window, 1)], int(pieces[window]))
    for length, times, repeats in repeat_counts(pieces, window):
        place([(length, times), (window - length * times, 1)], repeats)
    lengths = [int(n) for n in np.flatnonzero(pieces - used)]
    while lengths:
        parts, room, at = [], window, len(lengths)
        while room and (at := int(np.searchsorted(lengths[:at], room, "right"))):
            length = lengths[at - 1]
            each = min(room // length, int(pieces[length] - used[length]))
            parts.append((length, each))
            room -= length * each
            at -= 1
        place(parts, min(int(pieces[length] - used[length]) // each for length, each in parts))
        lengths = [n for n in lengths if pieces[n] > used[n]]
    return pd.DataFrame(rows, columns=["length", "first", "last", "sequence", "each", "offset"]).astype("int64")


def pack(docs: DataFrame, content: str, window: int = WINDOW) -> DataFrame:
    """Every piece of `docs` with its ids, its `sequence_id` and its `offset` there.

    `content` is the tokenizer file. Sequences are filled from offset 0
    without gaps and hold at most `window` ids.
    """
    pieces = stored(cut_pieces(docs, content, window), "pieces")
    histogram = np.zeros(window + 1, int)
    for row in pieces.groupBy("length").count().collect():  # one row per length, so `window` at most
        histogram[row["length"]] = row["count"]
    plan = plan_sequences(histogram, window).sort_values(["length", "first"], ignore_index=True)
    # One number orders pieces by length, then by their number; a plan row begins where its first piece stands.
    span = int(histogram.max()) + 1
    begins = (plan["length"] * span + plan["first"]).to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast((begins, plan.drop(columns="last")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        begins, plan = shared.value
        row = plan.iloc[np.searchsorted(begins, length * span + number, "right") - 1].reset_index(drop=True)
        nth = number.reset_index(drop=True) - row["first"]
        return pd.DataFrame({"sequence_id": row["sequence"] + nth // row["each"], "offset": row["offset"] + nth % row["each"] * row["length"]})

    numbered = gapless_number(pieces, ["length"], ["doc_id", "start"], "number", slices=64)
    return numbered.withColumn("place", place("length", "number")).select("doc_id", "start", "length", "ids", "doc_tokens", "place.*")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents, where they lie in the sequences, and a checksum of their ids."""
    packed = pack(texts_of(read_table(spark, folder, "documents")), tokenizer_json("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
