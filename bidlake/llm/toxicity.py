"""Severity of toxic language by cumulative-link ordinal regression.

The model places a text on one line, by weights of the word beginnings it
holds, and cuts the line at ordered thresholds, one below each grade: all
thresholds share the weights. The expected severity of a text is the sum of
its chances to lie above each threshold.

Word beginnings catch inflected and compound words; shorter words count whole,
and text without spaces counts by all its pairs and triples of characters. Only
those are used that labelled toxic texts hold more often than chance allows. The labels say
whether a text is toxic, not how badly; toxic training texts are therefore
graded by how many such words they hold.
"""

from __future__ import annotations

import math
import re
from collections.abc import Set
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm.common import map_texts, read_table, texts_of

# Labelled texts used for training: at most so many toxic ones and so many others.
SAMPLE = 12_000
# Most word beginnings in a model, and their lengths.
TERMS = 5_000
LENGTHS = (4, 5, 6)
# Scripts without spaces between words: Thai and Lao, Burmese, Khmer, kana, Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]{2,}")
# How many times more often toxic texts must hold a term than others.
LIFT = 2
# Toxic words from which a toxic training text has grade 2, 3.
GRADES = (4, 10)


def beginnings(text: bytes, heads: Set[str] | None = None) -> list[str]:
    """The beginnings of all words, or only of those whose shortest beginning is in `heads`; a shorter word is its own."""
    content = text.lower().decode()
    words = content.split()
    if not content.isascii():
        words += [run[i : i + n] for run in UNSPACED.findall(content) for n in (2, 3) for i in range(len(run) - n + 1)]
    if heads is not None:
        words = [word for word in words if word[: LENGTHS[0]] in heads]
    return [word[:n] for n in LENGTHS for word in words if len(word) >= n] + [word for word in words if len(word) < LENGTHS[0]]


@dataclass(frozen=True)
class SeverityModel:
    """`weights` of word beginnings and the ordered `thresholds` between grades 0, 1, 2, ..."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    @cached_property
    def heads(self) -> frozenset[str]:
        """The shortest beginnings of the terms; most words have none of them and end there."""
        return frozenset(term[: LENGTHS[0]] for term in self.weights)

    def chances(self, text: bytes) -> list[float]:
        """The chance of each grade from 1 on, or a higher one."""
        held: dict[str, int] = {}
        for term in beginnings(text, self.heads):
            if term in self.weights:
                held[term] = held.get(term, 0) + 1
        place = sum(self.weights[term] * math.log1p(times) for term, times in sorted(held.items()))
        return [1 / (1 + math.exp(min(threshold - place, 700))) for threshold in self.thresholds]


def choose_terms(sample: DataFrame) -> list[str]:
    """Word beginnings that toxic texts hold more often than chance allows, the clearest first.

    A likelihood-ratio test compares their shares among toxic and other texts;
    its limit grows with the number tested so that about one passes by chance.
    """
    held = map_texts(sample, "terms array<string>", lambda: lambda texts: ((sorted(set(beginnings(text))),) for text in texts))
    rows = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if not rows.get(1) or not rows.get(0):
        return []
    counts = held.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    share = rows[1] / (rows[0] + rows[1])
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    total = F.col("a") + F.col("b")
    surprise = 2 * (part(F.col("a"), total * share) + part(F.col("b"), total * (1 - share)))
    tested = counts.where("a > 1")
    limit = 2 * math.log(max(tested.count(), 1))
    # Long texts hold more of all words, so common words need more than a small excess among toxic ones.
    often = tested.where((F.col("a") * rows[0] > LIFT * F.col("b") * rows[1]) & (surprise > limit))
    return [row["term"] for row in often.orderBy(surprise.desc(), "term").limit(TERMS).collect()]


def fit(held: list[dict[str, int]], grades: list[int], steps: int = 600, ridge: float = 1e-4) -> SeverityModel:
    """Fit weights and thresholds to texts, given the times each holds its terms, by maximum likelihood with a ridge."""
    terms = sorted(set().union(*held))
    index = {term: i for i, term in enumerate(terms)}
    row = np.array([i for i, own in enumerate(held) for _ in own], int)
    column = np.array([index[term] for own in held for term in own], int)
    value = np.log1p(np.array([times for own in held for times in own.values()], float))
    grade, levels = np.array(grades), max(grades)
    reached = grade[:, None] >= np.arange(levels + 1)[None, :]  # column k: whether the text has grade k or more
    # Parameters: weights, first threshold, logarithms of the gaps between thresholds.
    at = np.concatenate([np.zeros(len(terms)), [1.0], np.zeros(levels - 1)])
    mean, spread = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        weights, gaps = at[: len(terms)], np.exp(at[len(terms) + 1 :])
        thresholds = at[len(terms)] + np.concatenate([[0.0], np.cumsum(gaps)])
        place = np.bincount(row, value * weights[column], len(held))
        above = 1 / (1 + np.exp(np.clip(thresholds[None, :] - place[:, None], -500, 500)))
        edges = np.concatenate([np.ones((len(held), 1)), above, np.zeros((len(held), 1))], axis=1)
        own = np.arange(len(held))
        chance = np.maximum(edges[own, grade] - edges[own, grade + 1], 1e-12)
        slope = above * (1 - above)  # of the chance to lie above each threshold
        sign = np.zeros_like(above)
        sign[reached[:, 1:] & (np.arange(1, levels + 1)[None, :] == grade[:, None])] = 1
        sign[np.arange(1, levels + 1)[None, :] == grade[:, None] + 1] = -1
        pull = sign * slope / chance[:, None]
        down = pull.mean(axis=0)
        gradient = np.concatenate([
            -np.bincount(column, value * pull.sum(axis=1)[row], len(terms)) / len(held) + ridge * weights,
            [down.sum()],
            gaps * np.cumsum(down[::-1])[::-1][1:],
        ])
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient**2
        at -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-9)
    gaps = np.exp(at[len(terms) + 1 :])
    thresholds = at[len(terms)] + np.concatenate([[0.0], np.cumsum(gaps)])
    return SeverityModel(dict(zip(terms, at[: len(terms)].tolist())), tuple(thresholds.tolist()))


def train(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Learn from `docs` whose `toxic` in `labels` is 0 or 1, at most `SAMPLE` of each; the choice does not depend on order."""
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = [labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for toxic in (0, 1)]
    # Two columns of at most twice SAMPLE rows.
    sample = texts_of(docs).join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    terms = set(choose_terms(sample))
    if not terms:
        return SeverityModel({}, (math.inf,))

    def count(text: bytes) -> dict[str, int]:
        held: dict[str, int] = {}
        for term in beginnings(text):
            if term in terms:
                held[term] = held.get(term, 0) + 1
        return held

    rows = map_texts(sample, "held map<string, int>", lambda: lambda texts: ((list(count(text).items()),) for text in texts)).select("toxic", "held").collect()
    times = lambda held: sum(n for term, n in held.items() if len(term) <= LENGTHS[0] or term[: LENGTHS[0]] not in held)
    grade = lambda row: 1 + sum(times(row["held"]) >= least for least in GRADES) if row["toxic"] else 0
    return fit([row["held"] for row in rows], [grade(row) for row in rows])


def grade_texts(docs: DataFrame, model: SeverityModel, keep_text: bool = False) -> DataFrame:
    """`docs` with `severity`, the expected grade, `grade`, the middle one, and `toxic` (grade 1 or more) in place of `text`, or beside it.

    A null or empty text holds no terms and is graded by the thresholds alone. Repeated rows are graded each by itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def grade(texts: list[bytes]):
            for text in texts:
                chances = model.chances(text)
                grade = sum(chance >= 0.5 for chance in chances)
                yield sum(chances), grade, grade > 0

        return grade

    return map_texts(docs, "severity double, grade int, toxic boolean", start, keep_text)


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity, grade and verdict of every document, by a model trained on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return grade_texts(texts_of(docs), train(docs, read_table(spark, folder, "labels")))
