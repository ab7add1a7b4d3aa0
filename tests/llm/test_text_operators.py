"""Text operators against plain Python over small rows made up for the test."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from bidlake.llm import bpe, exact_dedup, lm_scores, near_dedup, packing, pii, quality, sharding, token_counts, toxicity
from bidlake.llm.common import map_texts
from bidlake.llm.tokenizer_files import tokenizer_json

WORDS = [a + b for a in "b k st tr pl".split() for b in "a e i o u an er".split()]


def texts(seed: int, count: int, longest: int = 120) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, longest))) for _ in range(count)]


# Nulls, empty and blank texts, a very long one, repeated rows and columns named like those the operators make.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "word " * 20_000), (6, "one"), (6, "one"), (None, "one"), (None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, "x", "x", 0, True) for i, text in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, found string, n_words int, kept boolean")


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_exact_copies_keep_the_longest_then_the_first(spark):
    rows = [(3, "a b"), (2, "ab"), (1, "a b"), (4, "abc"), (5, None), (6, " ")]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_copies(frame(spark, rows)).collect()}
    assert got == {1: (1, 3, True), 2: (1, 3, False), 3: (1, 3, False), 4: (4, 1, True), 5: (6, 2, False), 6: (6, 2, True)}


def test_exact_copies_with_equal_digests_are_told_apart(spark):
    rows = [(i, text) for i, text in enumerate(["ab", "a b", "cd", "c d", "ef"])]
    got = exact_dedup.mark_copies(frame(spark, rows), digest=lambda content: F.lit("same")).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == [(0, 1, 2), (1, 1, 2), (2, 3, 2), (3, 3, 2), (4, 4, 1)]


def test_near_copies_equal_brute_force(spark):
    rng, base = random.Random(3), texts(3, 40, 90)
    # Groups of edited copies, some larger than a short list.
    rows = list(base)
    for text, copies in zip(base[:8], [30, 25, 3, 2, 2, 1, 1, 1]):
        for _ in range(copies):
            words = text.split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            rows.append(" ".join(words))
    rows += ["one two", "One  two", "", None]
    sets = []
    for text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_copies(frame(spark, list(enumerate(rows)))).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_byte_pairs_equal_the_tokenizers_library():
    content = tokenizer_json("byte_bpe_50k.json")
    own, theirs = bpe.BytePairTokenizer(content), Tokenizer.from_str(content)
    letters = [*" \n\t\x1c\x85\xa0'sltreab<|>.,!019é中😀", "<|endoftext|>", "   ", "aaaa", "'ll", " the"]
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 30)))
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(own.encode(text)) == theirs.decode(ids, skip_special_tokens=False)


def test_token_counts_equal_a_search_over_all_cuts():
    scores = {b" ": -3.0, b"a": -2.0, b"b": -2.5, b" a": -2.2, b"ab": -3.1, b"ba": -3.3, b" ab": -4.0, b"aba": -4.2}
    words = {b" " + "".join(random.Random(i).choices("ab", k=1 + i % 7)).encode() for i in range(200)}
    counts = token_counts.WordCounts(scores)
    counts.learn(words)

    def best(text):
        if not text:
            return 0.0, 0
        return max((scores[text[:n]] + best(text[n:])[0], best(text[n:])[1] + 1) for n in range(1, len(text) + 1) if text[:n] in scores)

    def score(text, tokens):  # the best score with exactly so many tokens
        if not text or not tokens:
            return 0.0 if not text and not tokens else -math.inf
        return max([scores[text[:n]] + score(text[n:], tokens - 1) for n in range(1, len(text) + 1) if text[:n] in scores], default=-math.inf)

    for word in words:
        assert math.isclose(score(word, counts.of[word]), best(word)[0])


def test_word_ids_equal_the_tokenizers_library():
    # Text made up for the test: accents apart from their letters, special tokens in both cases, marks.
    texts = [
        "H\u0331a J\u030cx, <|ENDOFTEXT|> <|endoftext|>, A<|endoftext|>b. DON'T. it's... \u00e9, \u0130I, 12,3. a.b,c?!",
        "'S, rock'n'roll's! ,,, .a. \ufb01x. \u00c5ngstr\u00f6m, \u03a3\u03b1\u03c2, e.\u0301 K, x\u2026, \x1cA\x85b \u00aa \u00bd",
        "",
    ]
    content = tokenizer_json("word_bpe_49k.json")
    plain = Tokenizer.from_str(content)
    ids = [np.frombuffer(own, "<u4").tolist() for own in packing.WordIds(content).encode([text.encode() for text in texts])]
    assert ids == [plain.encode(text, add_special_tokens=False).ids for text in texts]


def test_known_words_are_not_encoded_again_in_another_case_or_with_other_marks():
    content = tokenizer_json("word_bpe_49k.json")
    own = packing.WordIds(content)
    own.encode(["caf\u00e9 rock , .".encode()])
    own.tokenizer = own.letters = None
    [ids] = own.encode(["ROCK. caf\u00e9, Rock".encode()])
    assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_str(content).encode("ROCK. caf\u00e9, Rock", add_special_tokens=False).ids


def test_packing_fills_sequences_without_loss(spark):
    content = tokenizer_json("word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    rows = list(enumerate([*texts(5, 300), *texts(6, 3, 900), "", None]))
    ids = {i: [*library.encode(text or "", add_special_tokens=False).ids, 2] for i, text in rows}
    pieces = packing.pack(frame(spark, rows), content, window=256).collect()
    found, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset, p.start)):
        found.setdefault(p.doc_id, {})[p.start] = np.frombuffer(p.ids, "<u4").tolist()
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert {i: sum((own[s] for s in sorted(own)), []) for i, own in found.items()} == ids
    total = sum(map(len, ids.values()))
    assert max(sequences.values()) <= 256 and len(sequences) * 256 < 1.05 * total


def test_personal_data_is_found_and_masked(spark):
    # All addresses and numbers are made up.
    text = "é a.b@c.de, 1.2.3.4 1.2.3.999 card 4337 1665 9846 4399 or 4337166598464398 +1 (988) 555-2485; IBAN GB82 WEST 1234 5698 7654 32; call 555-123-4567, not 555-123-4567"
    docs = frame(spark, [(1, text), (2, None), (3, "a@b.c " * 3000)])
    spans = {r.doc_id: r.spans for r in pii.find_spans(docs).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in spans[1]] == [
        ("email", "a.b@c.de"), ("ip", "1.2.3.4"), ("card", "4337 1665 9846 4399"), ("phone", "+1 (988) 555-2485"),
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("national_phone", "555-123-4567"), ("national_phone", "555-123-4567"),
    ]
    assert spans[2] == [] and [s.start for s in spans[3]] == list(range(0, 18000, 6))
    masked = {r.doc_id: r.text for r in pii.mask_spans(docs).collect()}
    assert masked[2] is None and masked[3] == "[EMAIL] " * 3000
    assert masked[1] == "é [EMAIL], [IP] 1.2.3.999 card [CARD] or 4337166598464398 [PHONE]; IBAN [IBAN]; call [NATIONAL_PHONE], not [NATIONAL_PHONE]"


def test_words_speak_for_all_numbers_within_reach(spark):
    # All numbers are made up.
    far = "x" * 40
    rows = [
        (1, "Phone: 555-123-4567 or 555-765-4321", "Phone: [NATIONAL_PHONE] or [NATIONAL_PHONE]"),
        (2, "SSN 123-45-6789, 123-45-6788, 123-45-6787, 123-45-6786", "SSN [SOCIAL_SECURITY], [SOCIAL_SECURITY], [SOCIAL_SECURITY], 123-45-6786"),
        (3, f"phone {far} 555-123-4567 555-765-4321", f"phone {far} 555-123-4567 555-765-4321"),
        (4, "555-123-4567 phone 555-765-4321", "555-123-4567 phone [NATIONAL_PHONE]"),
        (5, "tel 555-123-4567 " * 3000, "tel [NATIONAL_PHONE] " * 3000),
    ]
    docs = frame(spark, [row[:2] for row in rows])
    assert {r.doc_id: r.text for r in pii.mask_spans(docs).collect()} == {i: masked for i, _, masked in rows}
    assert {r.doc_id: len(r.spans) for r in pii.find_spans(docs).collect()} == {i: masked.count("[") for i, _, masked in rows}


def test_ibans_end_where_their_country_prescribes(spark):
    # Sample accounts with valid check digits, not real ones.
    ibans = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT611904300234573201", "NO93 8601 1117 947", "GB82 WEST 1234 5698 7654 32", "PL61 1090 1014 0000 0712 1981 2874"]
    behind = ["", ".", " BIC CAIXESBB", " BANK", " A 12", " EUR 1000"]
    rows = list(enumerate(f"IBAN {iban}{after}" for iban in ibans for after in behind))
    spans = {r.doc_id: r.spans for r in pii.find_spans(frame(spark, rows)).collect()}
    assert [[text[s.start : s.end] for s in spans[i] if s.kind == "iban"] for i, text in rows] == [[iban] for iban in ibans for _ in behind]


def test_scores_beat_word_counts_on_held_out_texts(spark):
    rng = random.Random(9)
    follow = {word: rng.sample(WORDS, 3) for word in WORDS}
    rows = []
    for i in range(400):
        words = [rng.choice(WORDS)]
        while len(words) < 60:
            words.append(rng.choice(follow[words[-1]]))
        rows.append((i, " ".join(words), i % 10))
    scored = lm_scores.score(spark.createDataFrame(rows, "doc_id long, text string, part int")).collect()
    counts = Counter(word for i, text, part in rows if part for word in [*text.split(), ""])
    total = sum(counts.values())
    for r in scored:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in [*rows[r.doc_id][1].split(), ""])
        assert math.isclose(base, r.base_score) and r.train_tokens == total and r.n_tokens == 61
    held = [r for r in scored if r.held_out]
    assert len(held) == 40 and sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)


def test_toxic_texts_are_graded(spark):
    rng = random.Random(4)
    rows = []
    for i, text in enumerate(texts(4, 600)):
        toxic = i % 4 == 0
        words = text.split() + rng.choices(["grumbous", "snarlish"], k=rng.choice([1, 5, 12])) * toxic
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 400").select("doc_id", "toxic"))
    held = toxicity.grade_texts(docs.where("doc_id >= 400").select("doc_id", "text"), model).collect()
    assert sum(r.toxic == (r.doc_id % 4 == 0) for r in held) >= 0.98 * len(held)
    assert list(model.thresholds) == sorted(model.thresholds) and {r.grade for r in held} >= {0, 1, 3}


def test_cutoffs_limit_false_rejection():
    assert quality.risk_is_limited(0, 1000, 0.01, 0.001) and not quality.risk_is_limited(0, 100, 0.01, 0.001)
    assert not quality.risk_is_limited(10, 1000, 0.01, 0.05) and not quality.risk_is_limited(0, 0, 0.01, 0.05)


def test_few_labels_suffice_for_cutoffs_in_all_languages(spark):
    # Measures made up for the test: good documents without symbols, junk with many, in languages with many, few and no labels.
    sizes = {"en": 250, "fr": 40, "de": 30, None: 5}
    good = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(i, lang, 100, 500, 0, 0, 0, 5, 10, 0) for i, lang in enumerate(good)]
    rows += [(1000 + i, lang, 100, 500, 60, 0, 0, 5, 10, 0) for i, lang in enumerate([*sizes, "xx"])]
    measured = spark.createDataFrame(rows, f"doc_id long, lang string, {quality.MEASURES}")
    cutoffs = quality.choose_cutoffs(measured, spark.range(len(good)).toDF("doc_id"), "lang")
    assert {r.doc_id for r in measured.where(quality.fails(cutoffs, "lang")).collect()} == {1000, 1001, 1002, 1003, 1004}
    few = quality.choose_cutoffs(measured, spark.range(100).toDF("doc_id"), "lang")
    assert few == {} and measured.where(quality.fails(few, "lang")).count() == 0


def test_small_strata_are_pooled():
    assert quality.pool_strata({"a": 2000, "b": 300, "c": 250, "d": 220}, 0.02, 0.05) == [["a"], ["b"], ["c"], ["d"]]
    assert quality.pool_strata({"a": 2000, "b": 150, "c": 100, None: 3}, 0.02, 0.05) == [["a"], ["b", "c", None]]
    assert quality.pool_strata({"a": 2000, "b": 300, "c": 0}, 0.02, 0.05) == [["a"], ["b", "c"]]


def test_quality_measures():
    words = b"a b c d a b c e\n\na b\na b"  # of the 3-word windows only "a b c" is there twice
    assert quality.measure(words)[:5] == (12, 12, 0, 1, 6)
    assert quality.measure(b"") == (0,) * 8


def test_appended_shards_take_rows_only_into_themselves(spark):
    rows = spark.range(4000).select(sharding.jump_shard(7, "id").alias("a"), sharding.jump_shard(8, "id").alias("b")).collect()
    assert {r.b for r in rows if r.a != r.b} == {7} and 400 < sum(r.b == 7 for r in rows) < 600
    assert min(Counter(r.a for r in rows).values()) > 450


def test_pipeline_drops_rows_not_ids(spark, tmp_path, monkeypatch):
    a, b, c, d, e = (" ".join(random.Random(i).choices(WORDS, k=80)) for i in range(5))
    rows = [
        (1, a), (1, a), (None, a),  # one row loaded twice and a copy without id
        (2, b), (2, "grumbous " + c), (None, "grumbous " + d),  # "grumbous" is the toxic word of this test
        (4, c + " end"), (3, c), (None, c + " more"),
        (5, d), (5, e),
        (None, "one"), (None, "two"),
    ]
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(toxicity, "train", lambda docs, labels: toxicity.SeverityModel({"grum": 10.0}, (3.0,)))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(p.doc_id or 0 for p in packed) == [0, 0, 1, 2, 3, 5, 5]
    assert len({p.row_id for p in packed}) == 7


def test_odd_rows_have_results(spark, odd):
    """Every operator returns one row per input row, whatever the texts, ids and other columns."""
    docs, rows = odd.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), len(ODD)
    content = tokenizer_json("byte_bpe_50k.json")
    empty = docs.limit(0)
    for run in (
        exact_dedup.mark_copies,
        near_dedup.near_copies,
        pii.find_spans,
        quality.measure_texts,
        lambda d: bpe.encode_texts(d, content),
        lambda d: token_counts.count_tokens(d, content),
        lambda d: toxicity.grade_texts(d, toxicity.SeverityModel({"word": 1.0}, (3.0, 5.0))),
        lambda d: lm_scores.score(d.withColumn("part", F.lit(1))),
    ):
        assert run(docs).count() == rows and run(empty).count() == 0
    assert pii.mask_spans(odd).columns == odd.columns and pii.mask_spans(odd).count() == rows
    packed = packing.pack(odd, tokenizer_json("word_bpe_49k.json"))
    assert packed.agg(F.sum("length")).first()[0] == 20_000 + 4 + len(ODD)
    assert packing.pack(empty, tokenizer_json("word_bpe_49k.json")).count() == 0


def test_texts_are_handed_over_in_portions_of_bounded_size(spark):
    docs = spark.range(0, 6, numPartitions=1).select(F.col("id").alias("doc_id"), F.when(F.col("id") > 0, F.repeat(F.lit("word "), 600_000)).alias("text"))
    held = lambda: lambda texts: [(len(text), sum(map(len, texts))) for text in texts]
    rows = map_texts(docs, "own long, together long", held).orderBy("doc_id").collect()
    assert [row["own"] for row in rows] == [0] + 5 * [3_000_000]
    assert max(row["together"] for row in rows) < 7_000_000


def test_many_new_words_are_encoded_like_few():
    own = packing.WordIds(tokenizer_json("word_bpe_49k.json"))
    words = [f"{mark}{''.join(chr(97 + n // 26**i % 26) for i in range(4))}" for n in range(packing.PARTS_AT_ONCE + 5) for mark in ("", "7")]
    expected = own.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids
    assert np.frombuffer(own.encode([" ".join(words).encode()])[0], "<u4").tolist() == expected
