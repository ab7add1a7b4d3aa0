"""Passages that repeat themselves: a few words, a line or a paragraph over and over.

A run is a stretch of consecutive words with a smallest period, at least four
periods and six words long, that goes on for as long as the period holds.

Periods are searched by octave, from 1, 2, 4, ... words up to the double of
that. For each octave a document is cut into overlapping tiles, six times as
long as its shortest period. In the middle of a tile lies a boundary. Two
Z-functions, one to the right and one to the left of it, tell for every period
of the octave how far the words around the boundary repeat. Every run crosses
at least one boundary of its octave, and a run longer than a tile leaves a
fragment in each tile that it crosses. The fragments are shuffled by document
and period and stitched together.

Most tiles repeat nothing. Hashes of word windows, doubled in width from one
octave to the next, single out those that may.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlake.llm.common import map_texts, stored, window_hashes, word_hashes

PERIODS = 4  # least length of a run, in periods
WORDS = 6  # least length of a run, in words
RUN = "struct<start: long, period: long, length: long>"


def z_function(items: Sequence) -> list[int]:
    """For each place, how many items from there on equal those from the start on."""
    z = [0] * len(items)
    left = right = 0
    for i in range(1, len(items)):
        same = min(right - i, z[i - left]) if i < right else 0
        while i + same < len(items) and items[same] == items[i + same]:
            same += 1
        if i + same > right:
            left, right = i, i + same
        z[i] = same
    return z


def likely_boundaries(windows: np.ndarray, octave: int) -> list[int]:
    """Boundaries beside which `octave` words may occur again one period later; `windows` hashes all such windows."""
    found = []
    for shift in (0, octave):  # windows that start at a boundary, and windows that end there
        own = windows[shift:]
        tiles = np.zeros((len(own) // (2 * octave) + 1, 2 * octave), np.uint64)
        tiles.ravel()[: len(own)] = own
        again = (tiles[:, octave:] == tiles[:, :1]).any(axis=1)
        found.append((np.flatnonzero(again) + (shift > 0)) * 2 * octave)
    return np.union1d(*found).tolist()


def tile_fragments(words: list[bytes], boundary: int, octave: int) -> Iterator[tuple[int, int, int]]:
    """Period, start and end of the places around a boundary whose word comes again one period later."""
    reach = 2 * octave
    start, end = max(boundary - reach, 0), min(boundary + reach - 1, len(words))
    after = z_function(words[boundary : boundary + 2 * reach])
    before = words[start:boundary][::-1]
    back = z_function([*before, None, *words[start:end][::-1]])
    for period in range(octave, end - boundary + 1):
        right = min(after[period], reach) if period < len(after) else 0
        left = back[len(before) + 1 + end - boundary - period]
        if max(left, right) < reach and left + right < max((PERIODS - 1) * period, WORDS - period):
            continue
        # A period that is itself a repetition belongs to the run with the smaller one.
        if not any(period % part == 0 and after[part] >= period - part for part in range(1, period // 2 + 1)):
            yield period, boundary - left, boundary + right


def text_fragments(text: bytes) -> list[dict]:
    """The fragments of all runs of a text, and of some repetitions that are too short."""
    words, found = text.split(), []
    windows, octave = word_hashes(words), 1
    while len(words) >= max(PERIODS * octave, WORDS):
        for boundary in likely_boundaries(windows, octave):
            if boundary < len(words):
                found += ({"period": p, "start": a, "end": b} for p, a, b in tile_fragments(words, boundary, octave))
        windows = window_hashes(np.stack([windows[:-octave], windows[octave:]], axis=1).ravel(), 2)[::2]
        octave *= 2
    return found


def stitched(fragments: DataFrame) -> DataFrame:
    """Runs (`row`, `start`, `period`, `length`) from fragments (`row`, `period`, `start`, `end`)."""
    order = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pieces = fragments.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(False)).cast("int"))
    pieces = pieces.withColumn("run", F.sum("apart").over(order))
    runs = pieces.groupBy("row", "period", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length"))
    return runs.where(F.col("length") >= F.greatest(F.col("period") * PERIODS, F.lit(WORDS))).select("row", "start", "period", "length")


def without_repeats(text: bytes, runs: Iterable[dict]) -> str:
    """The words of a text without those that follow the first period of a run."""
    words = text.split()
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
    return b" ".join(np.array(words, dtype=object)[kept].tolist()).decode()


def find_runs(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (`doc_id`, `text`): its `runs` by start and period, and its `text` without the repeats.

    A run has its `start`, counted in words from 0, its `period` and its
    `length`. The words of the new text are one space apart. A null or empty
    text has no runs and gives an empty text; repeated rows stay, each with its
    own result.
    """
    def search(text: bytes):
        return b" ".join(text.split()).decode(), text_fragments(text)

    found = map_texts(docs.select("doc_id", "text"), "words string, fragments array<struct<period: long, start: long, end: long>>", lambda: lambda texts: map(search, texts))
    rows = stored(found.withColumn("row", F.monotonically_increasing_id()), "fragments")
    runs = stitched(rows.select("row", F.inline("fragments"))).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    whole = rows.where("size(fragments) = 0").select("doc_id", F.expr(f"cast(array() as array<{RUN}>)").alias("runs"), F.col("words").alias("text"))
    repeating = rows.where("size(fragments) > 0").select("row", "doc_id", "words").join(runs, "row", "left")
    repeating = repeating.select("doc_id", F.coalesce("runs", F.expr(f"cast(array() as array<{RUN}>)")).alias("runs"), F.col("words").alias("text"))
    return whole.unionByName(drop_repeats(repeating))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """Apply `without_repeats` to texts that come with their `runs`."""
    drop = F.pandas_udf(lambda texts, runs: texts.combine(runs, lambda text, own: without_repeats(text.encode(), own)), "string")
    return docs.withColumn("text", drop("text", "runs"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: number of runs, the longest run, and digests of all runs and of the text without repeats.

    Of runs of equal length the first one counts, then the one with the
    smaller period. Without a run, `start`, `length`, `period` and
    `exponent_milli` (thousandths of periods in the run) are null.
    """
    longest = F.array_min(F.transform("runs", lambda run: F.struct((-run["length"]).alias("back"), run["start"].alias("start"), run["period"].alias("period"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    found = find_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        (-F.col("longest.back")).alias("length"),
        "longest.period",
        F.expr("-1000 * longest.back div longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
