"""Quality rules whose cutoffs keep a stated share of good documents.

Each rule measures one symptom of junk, such as repeated words or symbols in
place of words, as a share. All rules have one cutoff in common, so they are
tightened together. It comes from labelled documents: among the good ones of a
stratum the rules together may reject more than the allowed share only with a
small probability, which the exact binomial distribution decides. Candidate
cutoffs are tried from the mildest to the strictest and the first failure ends
the search, so trying many needs no correction; the number of strata is
corrected for by dividing the probability among them. Strata with too few
labelled documents are pooled, so that they get a cutoff as well.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm.common import map_texts, read_table, stored, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long, n_marks long"

# What each rule measures, in SQL. A document fails where any value is above the cutoff.
RULES = {
    "symbols": "n_symbols / nullif(n_words, 0)",
    "repeated_lines": "n_dup_lines / nullif(n_lines, 0)",
    "repeated_words": "n_repeat_words / nullif(n_words, 0)",
    "capitals": "n_capitals / nullif(word_chars, 0)",
    "marks": "n_marks / nullif(n_words, 0)",
}
# Documents with too few words or mostly repeated ones fail whatever the cutoffs.
BASE_FAILED = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"
# Shares tried as cutoffs, from the mildest to the strictest.
CUTOFFS = [0.95, 0.9, 0.85, 0.8, 0.75, 0.7, 0.65, 0.6, 0.55, 0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1]


def repeated_words(words: list[bytes]) -> int:
    """Words in 3-word windows that the text holds twice or more, the first such window included."""
    windows = window_hashes(word_hashes(words), 3)
    if not len(windows):
        return 0
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    often = np.flatnonzero(times[which] > 1)
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[often + i] = True
    return int(covered.sum())


def measure(text: bytes) -> tuple:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    without = lambda letters: len(text) - len(text.translate(None, letters))
    return (
        len(words),
        len(b"".join(words).decode()),
        without(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        without(CAPITALS),
        without(b"!?"),
    )


def measure_texts(docs: DataFrame) -> DataFrame:
    """`docs` with the columns `MEASURES` in place of `text`; a null text has no words."""
    return map_texts(docs, MEASURES, lambda: lambda texts: map(measure, texts))


def risk_is_limited(rejected: int, rows: int, limit: float, doubt: float) -> bool:
    """Whether a true rejection rate of `limit` or more would give `rejected` or fewer of `rows` with probability `doubt` at most."""
    chance = 0.0
    for k in range(rejected + 1):
        ways = math.lgamma(rows + 1) - math.lgamma(k + 1) - math.lgamma(rows - k + 1)
        chance += math.exp(ways + k * math.log(limit) + (rows - k) * math.log1p(-limit))
        if chance > doubt:
            return False
    return rows > 0


def pool_strata(rows: dict[str | None, int], limit: float, doubt: float) -> list[list[str | None]]:
    """Strata in groups that can get a cutoff: large ones alone, the others together.

    `rows` is the number of good documents of each stratum. If those of the
    small strata do not suffice together, the next larger one joins them.
    """
    names = sorted(rows, key=lambda name: (-rows[name], name is None, name or ""))
    for alone in range(len(names), 0, -1):
        groups = [[name] for name in names[:alone]] + [names[alone:]] * (alone < len(names))
        if all(risk_is_limited(0, sum(rows[name] for name in group), limit, doubt / len(groups)) for group in groups):
            return groups
    return [names]


def choose_cutoffs(measured: DataFrame, good: DataFrame, stratum: str, limit: float = 0.02, doubt: float = 0.05) -> dict[str | None, float]:
    """The cutoff of each stratum of `measured`; without enough good documents in all strata together there is none.

    `good` holds the `doc_id` of the labelled good documents. Of those that do
    not fail anyway, the rules together reject at most the share `limit` in each
    group of strata; the probability that this fails anywhere is at most `doubt`.
    """
    above = [F.count_if(highest_share() > cutoff).alias(f"above {i}") for i, cutoff in enumerate(CUTOFFS)]
    counted = measured.join(good, "doc_id").where(f"not ({BASE_FAILED})").groupBy(stratum).agg(F.count("*").alias("rows"), *above)
    counts = {row[stratum]: row for row in counted.collect()}
    names = [row[stratum] for row in measured.select(stratum).distinct().collect()]
    chosen: dict[str | None, float] = {}
    groups = pool_strata({name: counts[name]["rows"] if name in counts else 0 for name in names}, limit, doubt)
    for group in groups:
        held = [counts[name] for name in group if name in counts]
        for i, cutoff in enumerate(CUTOFFS):
            if not risk_is_limited(sum(row[f"above {i}"] for row in held), sum(row["rows"] for row in held), limit, doubt / len(groups)):
                break
            chosen.update(dict.fromkeys(group, cutoff))
    return chosen


def highest_share() -> Column:
    """The highest value that any rule measures; null without words."""
    return F.greatest(*map(F.expr, RULES.values()))


def fails(cutoffs: dict[str | None, float], stratum: str) -> Column:
    """Whether a measured document is above the cutoff of its stratum."""
    out = F.lit(False)
    for name, cutoff in cutoffs.items():
        out = out | (F.col(stratum).eqNullSafe(F.lit(name)) & F.coalesce(highest_share() > cutoff, F.lit(False)))
    return out


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it is kept.

    A document fails outright with fewer than 50 words or with more than half
    of them repeated; the others are held to the cutoff of their language.
    Labels without a quality are left out.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    measured = stored(measure_texts(docs), "quality")
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct()
    cutoffs = choose_cutoffs(measured, good, "lang")
    failed = F.expr(BASE_FAILED)
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~fails(cutoffs, "lang")).alias("kept"),
    )
