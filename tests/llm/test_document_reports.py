"""The reports over a documents table against plain Python, over rows made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bidlake.llm import exact_dedup, lm_scores, pii, quality, sharding, token_counts, toxicity

BLANK = "\x20\t\n\v\f\r"
WORD = re.compile(f"[^{BLANK}]+")


@pytest.fixture(scope="module")
def rows():
    rng, words = random.Random(8), "The tide ran LOW by é # dawn a.b@c.de 10.20.30.40 4337166598464398 +1(988)555-2485".split()
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "\t", "  "]) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    texts += [texts[0].replace(" ", "  "), texts[0], "", " \n", None, "x\n\nx\nx", "word " * 5000]
    return [*enumerate(texts), (None, "no id"), (None, None)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("run"))
    spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(report):
    """Rows of the documents with an id, by it."""
    return {row.doc_id: row for row in report.collect() if row.doc_id is not None}


def test_scores_report(spark, folder, rows):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = [(i, [*WORD.findall((text or "").translate(lower)), None]) for i, text in rows]
    held = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 10 == 0
    counts = Counter(token for i, own in tokens if not held(i) for token in own)
    total, report = sum(counts.values()), lm_scores.score_documents(spark, folder)
    assert report.count() == len(rows)
    got = by_id(report)
    for i, own in tokens:
        if i is not None:
            base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
            assert tuple(got[i])[1:6] == (held(i), len(own), sum(counts[t] > 0 for t in own), total, pytest.approx(base)) and got[i].score < 0


def test_copies_report(spark, folder, rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(f"[{BLANK}]", "", text or ""), []).append((-len(text or ""), i is None, i or 0))
    got = by_id(exact_dedup.copies_of_documents(spark, folder))
    for i, text in rows:
        if i is not None:
            plain = re.sub(f"[{BLANK}]", "", text or "")
            first = min(groups[plain])[2]
            assert tuple(got[i])[:5] == (i, first, len(groups[plain]), i == first, sha256(plain))


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_report(spark, folder, rows):
    digits = lambda text: re.sub("[^0-9]", "", text)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    got = by_id(pii.find_in_documents(spark, folder))
    for i, text in rows:
        if i is not None:
            spans = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if valid(m[0])] for kind, (pattern, valid) in kinds.items()}
            row, every = got[i], sum(spans.values(), [])
            assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(map(len, spans.values()))
            assert row.base_sha256 == sha256(",".join(every)) and set(every) <= set(row.spans.split(",")) | {""}


def test_quality_report(spark, folder, rows):
    got = by_id(quality.judge_documents(spark, folder))
    for i, text in rows:
        if i is not None:
            words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
            windows = Counter(zip(words, words[1:], words[2:]))
            repeated = {at + k for at in range(len(words) - 2) if windows[tuple(words[at : at + 3])] > 1 for k in range(3)}
            failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
            want = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)
            row = got[i]
            assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == want
            assert row.kept == (not failed)  # without labels only the base rules reject


def test_shards_report(spark, folder, rows):
    report = sharding.shard_documents(spark, folder).collect()
    sizes = sorted((len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for _, text in rows)
    assert sorted((row["size"], row.text_crc32) for row in report) == sizes
    slots = {}
    for row in report:
        slots.setdefault(row.shard, []).append(row.slot)
        assert row.law == "key" and row.grown_shard in (row.shard, 16)
    assert all(0 <= shard < 16 and sorted(own) == list(range(len(own))) for shard, own in slots.items())


def test_white_space_has_tokens(spark):
    cut = token_counts.WORDS.findall(b"a  b\n c\td \n")
    assert cut == [b"a", b" ", b" b", b"\n", b" c", b"\t", b"d", b" \n"]


def test_own_row_ids_of_documents_are_no_keys(spark):
    docs = spark.createDataFrame([(1, "one", 7), (2, "two", 8), (3, "three", 7), (4, "two", 9)], "doc_id long, text string, row_id long")
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert sorted(tuple(row)[:3] for row in kept.collect()) == [(1, "one", 7), (2, "two", 8), (3, "three", 7)]
    again = corpus_pipeline.drop_near_copies(spark, kept, "")
    assert again.columns == kept.columns == ["doc_id", "text", "row_id", "row_id_"] and again.count() == 3


def test_short_and_unspaced_words_can_be_toxic(spark):
    # "zog" and the two characters stand for toxic words in this test.
    rows = [(i, "a calm day " * 5 + ("zog 天地玄黄宇宙洪荒" if i % 2 else "天地宇宙"), i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.select("doc_id", "toxic"))
    assert {"zog", "玄黄"} <= set(model.weights) and "calm" not in model.weights
    graded = toxicity.grade_texts(docs.select("doc_id", "text"), model)
    assert graded.where(F.col("toxic") != (F.col("doc_id") % 2 == 1)).isEmpty()
