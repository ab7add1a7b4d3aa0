"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Merging pairs step by step gives every prefix of a word exactly one last
token. That token is found directly: of the tokens that end where the prefix
ends, it is the one that stays apart from the last token of the prefix before
it. An automaton over the vocabulary lists the tokens that end at each
position; whether two tokens stay apart is decided by undoing the merges at
their border. The ids follow from the last tokens, from the end backwards.

Texts are cut before every single space that a visible character follows,
where tokens never reach across, and the ids of each piece are remembered.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm.common import map_texts, read_table, texts_of
from bidlake.llm.tokenizer_files import byte_letters, tokenizer_json

# Pieces whose ids a task remembers before it starts anew, to bound its memory.
REMEMBERED = 400_000
NEVER = 1 << 60
# How byte-level vocabularies of this kind cut text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = re.compile(r" (?=\S)")


class Remembered(dict):
    """Results of a function by argument; forgets all when `REMEMBERED` is reached."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class BytePairTokenizer:
    """Encodes and decodes texts with a byte-level tokenizer file (its content in JSON)."""

    def __init__(self, content: str):
        spec = json.loads(content)
        vocabulary = spec["model"]["vocab"]
        letters = byte_letters()
        bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.merge_at = {}
        self.made_at = {}
        self.parts = {}
        for at, (left, right) in enumerate(spec["model"]["merges"]):
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.merge_at[pair] = at
            if token not in self.made_at:
                self.made_at[token], self.parts[token] = at, pair
        self.endings = ahocorasick.Automaton()
        for i, token in bytes_of.items():
            self.endings.add_word(token.decode("latin-1"), (i, len(token)))
        self.endings.make_automaton()
        bytes_of |= {i: token.encode() for token, i in self.specials.items()}
        self.packed = {i: np.array([i], "<u4").tobytes() for i in bytes_of}
        # The bytes of all tokens in one row, with each token's place there, for decoding.
        tokens = [bytes_of.get(i, b"") for i in range(max(bytes_of) + 1)]
        self.all_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(token) for token in tokens])
        self.places = np.cumsum(self.lengths) - self.lengths
        self.stay_apart = lru_cache(1 << 18)(self._stay_apart)
        self.words = regex.compile(WORDS)
        self.special_cut = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self.word_ids = Remembered(self._word_ids)
        self.piece_ids = Remembered(self._piece_ids)
        self.spaced_ids = Remembered(lambda piece: self._piece_ids(" " + piece))

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens at their border before both are complete."""
        left_until = right_until = NEVER  # the merges that end the life of the two tokens at the border
        while True:
            joined = self.merge_at.get((left, right), NEVER)
            # Of equal merges the leftmost comes first.
            if joined < left_until and joined <= right_until and joined != NEVER:
                return False
            left_made, right_made = self.made_at.get(left, -1), self.made_at.get(right, -1)
            if left_made < 0 and right_made < 0:
                return True
            if left_made > right_made:
                left_until, left = left_made, self.parts[left][1]
            else:
                right_until, right = right_made, self.parts[right][0]

    def _word_ids(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1")  # a letter for each byte
        stay_apart = self.stay_apart
        last = [-1] * (len(letters) + 1)  # of each prefix: its last token, and where that starts
        starts = last.copy()
        for end, (token, size) in self.endings.iter(letters):
            end += 1
            if last[end] < 0:
                start = end - size
                if not start or last[start] >= 0 and stay_apart(last[start], token):
                    last[end], starts[end] = token, start
        ids, end = [], len(letters)
        while end:
            ids.append(self.packed[last[end]])
            end = starts[end]
        ids.reverse()
        return b"".join(ids)

    def _piece_ids(self, piece: str) -> bytes:
        return b"".join(map(self.word_ids.__getitem__, self.words.findall(piece)))

    def encode(self, text: str) -> bytes:
        """The ids of `text` as little-endian unsigned 32-bit integers."""
        out = []
        for part in self.special_cut.split(text) if self.special_cut else [text]:
            if part in self.specials:
                out.append(np.array([self.specials[part]], "<u4").tobytes())
            elif part:
                first, *spaced = SPACE.split(part)
                out.append(self.piece_ids[first] if first else b"")
                out.extend(map(self.spaced_ids.__getitem__, spaced))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text that `ids` stand for; bytes that are not UTF-8 become replacement characters."""
        tokens = np.frombuffer(ids, "<u4")
        lengths = self.lengths[tokens]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.places[tokens] - (ends - lengths), lengths)
        return self.all_bytes[shift + np.arange(len(shift))].tobytes().decode("utf-8", "replace")


@lru_cache(1)
def tokenizer(content: str) -> BytePairTokenizer:
    """One tokenizer per Python process, kept between tasks."""
    return BytePairTokenizer(content)


def encode_texts(docs: DataFrame, content: str) -> DataFrame:
    """`docs` with `ids` (binary: little-endian unsigned 32-bit integers) in place of `text`; a null text has no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def start():
        own = tokenizer(shared.value)
        return lambda texts: ((own.encode(text.decode()),) for text in texts)

    return map_texts(docs, "ids binary", start)


def encode_and_decode(docs: DataFrame, content: str) -> DataFrame:
    """`docs` with `ids` and `decoded`, the text that the ids stand for, in place of `text`."""
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def start():
        own = tokenizer(shared.value)
        return lambda texts: ((ids := own.encode(text.decode()), own.decode(ids)) for text in texts)

    return map_texts(docs, "ids binary, decoded string", start)


def round_trip_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, and the digests of its ids and of the text decoded from them."""
    coded = encode_and_decode(texts_of(read_table(spark, folder, "documents")), tokenizer_json("byte_bpe_50k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
