"""Language-model scores by deleted interpolation of word pairs, words and a floor.

The chance of a word mixes how often it follows the word before it, how often
it occurs at all, and a floor for words never seen. How much each counts
depends on how often the word before was seen. The mixture weights are learned
by expectation-maximisation on a part of the training documents, with that
part's own counts deleted from the totals.

Counts stay spread over the cluster. Documents are dealt into chunks; a chunk
asks for the distinct words and pairs it holds, the counts of all chunks are
added up by key, and every chunk gets back the totals it asked for, in the
order it asked. So no task holds more than a chunk or a slice of the keys.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm.common import read_table, stored, texts_of, window_hashes, word_hashes

# Bytes of text in a chunk, on average.
CHUNK = 12_000_000
END = word_hashes([b" "])  # after the last word and before the first; no word holds a space
SMOOTH = 0.1
KINDS = ("words", "pairs")


class Chunk:
    """The tokens of some texts: `words` and `pairs` are their sorted distinct keys, `of` their places there."""

    def __init__(self, texts: pd.Series):
        rows = [np.concatenate([END, word_hashes(text.encode().lower().split()), END]) for text in texts]
        self.lengths = np.array([len(row) - 1 for row in rows], int)
        self.owner = np.repeat(np.arange(len(rows)), self.lengths)
        words, before = (np.unique(np.concatenate([row[cut] for row in rows]), return_inverse=True) for cut in (slice(1, None), slice(-1)))
        pairs = np.unique(np.concatenate([window_hashes(row, 2) for row in rows]), return_inverse=True)
        self.keys = {"words": words[0], "pairs": pairs[0]}
        self.of = {"words": words[1], "pairs": pairs[1]}
        self.before = np.searchsorted(words[0], before[0])[before[1]]  # every text ends with END, so all are there


def cut_keys(keys: np.ndarray, slices: int) -> list[slice]:
    """Cut sorted keys into `slices` (a power of two) ranges of equal width."""
    starts = (np.arange(slices, dtype=np.uint64) << np.uint64(64 - slices.bit_length() + 1)) if slices > 1 else np.zeros(1, np.uint64)
    edges = [*np.searchsorted(keys, starts).tolist(), len(keys)]
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def ask(slices: int):
    """Per chunk: its keys, with their times in training documents and in those set aside for the mixture."""

    def run(docs: pd.DataFrame) -> pd.DataFrame:
        chunk, out = Chunk(docs["text"]), []
        trains, aside = (docs[c].to_numpy()[chunk.owner] for c in ("trains", "aside"))
        for kind in KINDS:
            keys, of = chunk.keys[kind], chunk.of[kind]
            train, deleted = (np.bincount(of[rows], minlength=len(keys)).astype("<u4") for rows in (trains, aside))
            for part, cut in enumerate(cut_keys(keys, slices)):
                if cut.start < cut.stop:
                    out.append((kind, part, docs["chunk"].iloc[0], keys[cut].tobytes(), train[cut].tobytes(), deleted[cut].tobytes()))
        return pd.DataFrame(out, columns=["kind", "part", "chunk", "keys", "train", "deleted"])

    return run


def answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Per slice of the keys: the totals for each chunk that asked; a row without chunk has the slice's own sums."""
    read = lambda column, kind: np.concatenate([np.frombuffer(b, kind) for b in asked[column]])
    keys, place = np.unique(read("keys", "<u8"), return_inverse=True)
    train, deleted = (np.bincount(place, read(c, "<u4"), len(keys)) for c in ("train", "deleted"))
    edges = np.cumsum([len(b) // 8 for b in asked["keys"]])[:-1]
    out = asked[["kind", "part", "chunk"]].copy()
    out["train"] = [train[own].astype("<u4").tobytes() for own in np.split(place, edges)]
    # Only chunks of documents set aside need the counts without these documents.
    out["rest"] = [(train - deleted)[own].astype("<u4").tobytes() if chunk < 0 else b"" for own, chunk in zip(np.split(place, edges), asked["chunk"])]
    out["tokens"], out["aside"], out["distinct"] = 0, 0, 0
    out.loc[out.index[0], ["tokens", "aside", "distinct"]] = int(train.sum()), int(deleted.sum()), int((train > 0).sum())
    return out


def totals_of(answers: pd.DataFrame, column: str) -> dict[str, np.ndarray]:
    answers = answers.sort_values("part")
    return {kind: np.frombuffer(b"".join(answers.loc[answers["kind"] == kind, column]), "<u4").astype(float) for kind in KINDS}


def chances(chunk: Chunk, counts: dict[str, np.ndarray], tokens: int, distinct: int) -> tuple[np.ndarray, np.ndarray]:
    """Per token: the bucket of the word before it, and its chance by pair, by word and by the floor.

    After a word never seen, the chance by word also stands for that by pair.
    """
    before = counts["words"][chunk.before]
    word = counts["words"][chunk.of["words"]] / max(tokens, 1)
    pair = np.where(before > 0, counts["pairs"][chunk.of["pairs"]] / np.maximum(before, 1), word)
    bucket = np.ceil(np.log2(before + 1)).astype(int)
    return bucket, np.stack([pair, word, np.full(len(word), 1 / (distinct + 1))], axis=1)


def learn_mixture(seen: pd.DataFrame, rounds: int = 60) -> np.ndarray:
    """Mixture weights by bucket, from the chances of held-out tokens (`pair`, `word`, `floor`) and their `times`."""
    weights = np.tile([0.4, 0.5, 0.1], (64, 1))
    bucket, times = seen["bucket"].to_numpy(int), seen["times"].to_numpy(float)
    parts = seen[["pair", "word", "floor"]].to_numpy(float)
    for _ in range(rounds):
        share = weights[bucket] * parts
        share *= (times / share.sum(axis=1))[:, None]
        # One token's worth of the starting mixture keeps every weight above zero.
        sums = np.stack([np.bincount(bucket, share[:, k], 64) for k in range(3)], axis=1) + [0.4, 0.5, 0.1]
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score(docs: DataFrame) -> DataFrame:
    """Scores of the texts in `docs` (`doc_id`, `text`, and `part`, from 0 to 9).

    The model learns from all parts but 0; part 1 also sets the mixture. Text
    is lower-cased (A-Z), and every text ends with a token of its own, so an
    empty text has one token. Repeated rows count and are scored each by itself.
    """
    size = docs.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    chunks = size // CHUNK + 1
    slices = 1 << (chunks - 1).bit_length()
    deal = lambda n: F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(n))
    # Chunks of documents set aside have negative numbers.
    docs = docs.select("doc_id", "text", (F.col("part") != 0).alias("trains"), (F.col("part") == 1).alias("aside"))
    docs = docs.withColumn("chunk", F.when(F.col("aside"), -1 - deal(chunks // 8 + 1)).otherwise(deal(chunks)))
    asked = docs.groupBy("chunk").applyInPandas(ask(slices), "kind string, part int, chunk long, keys binary, train binary, deleted binary")
    answers = stored(
        asked.groupBy("kind", "part").applyInPandas(answer, "kind string, part int, chunk long, train binary, rest binary, tokens long, aside long, distinct long"),
        "counts",
    )
    sums = answers.where("kind = 'words'").agg(*(F.sum(name).alias(name) for name in ("tokens", "aside", "distinct"))).first()
    tokens, distinct = sums["tokens"] or 0, sums["distinct"] or 0

    def held_out(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        chunk = Chunk(texts["text"])
        bucket, parts = chances(chunk, totals_of(answers, "rest"), tokens - (sums["aside"] or 0), distinct)
        # Chances are rounded to eighths of a power of two, so that few differ.
        with np.errstate(divide="ignore"):
            level = np.maximum(np.round(np.log2(parts[:, :2]) * 8), -999).astype(int)
        seen = pd.DataFrame({"bucket": bucket, "pair_level": level[:, 0], "word_level": level[:, 1]})
        return seen.value_counts().rename("times").reset_index()

    aside = docs.where("aside").groupBy("chunk").cogroup(answers.where("chunk < 0").groupBy("chunk"))
    seen = aside.applyInPandas(held_out, "bucket int, pair_level int, word_level int, times long")
    seen = seen.groupBy("bucket", "pair_level", "word_level").agg(F.sum("times").alias("times")).toPandas()
    for name in ("pair", "word"):
        seen[name] = np.where(seen[f"{name}_level"] > -999, 2.0 ** (seen[f"{name}_level"] / 8), 0.0)
    seen["floor"] = 1 / (distinct + 1)
    weights = learn_mixture(seen)

    def score_chunk(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        chunk, counts = Chunk(texts["text"]), totals_of(answers, "train")
        bucket, parts = chances(chunk, counts, tokens, distinct)
        own = counts["words"][chunk.of["words"]]
        add = lambda values: np.bincount(chunk.owner, values, len(texts))
        return pd.DataFrame({
            "doc_id": texts["doc_id"],
            "held_out": ~texts["trains"],
            "n_tokens": chunk.lengths,
            "n_known": add(own > 0).astype(int),
            "train_tokens": tokens,
            "base_score": add(np.log10((own + SMOOTH) / (tokens + SMOOTH * (distinct + 1)))),
            "score": add(np.log10((weights[bucket] * parts).sum(axis=1))),
        })

    return (
        docs.groupBy("chunk")
        .cogroup(answers.select("chunk", "kind", "part", "train").groupBy("chunk"))
        .applyInPandas(score_chunk, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them, and under word counts alone.

    Documents are chosen by a checksum of their id; a missing one counts as an empty text.
    """
    part = (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10).alias("part")
    return score(texts_of(read_table(spark, folder, "documents")).select("doc_id", "text", part))
