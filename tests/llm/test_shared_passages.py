"""Near copies among documents that share a passage, against a comparison of all pairs."""

import random

from bidlake.llm import near_dedup


def groups_of(texts: list[str]) -> list[int]:
    """The smallest document that each one is linked to, from all pairs."""
    sets = [{tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} for words in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, own in enumerate(sets):
        for j in range(i):
            if 100 * len(own & sets[j]) >= 75 * len(own | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if one == high else one for one in group]
    return group


def test_documents_with_a_common_passage_equal_all_pairs(spark):
    rng = random.Random(11)
    words = lambda count: [f"w{rng.randrange(5000)}" for _ in range(count)]
    passage, texts = words(200), []
    # From a small to nearly the whole part of the text is shared; some rests have copies of their own.
    for rest in (20, 30, 40, 50, 60, 80, 200):
        for _ in range(25):
            own = words(rest)
            texts.append(" ".join(own[: rest // 2] + passage + own[rest // 2 :]))
            if rng.random() < 0.3:
                own[0] = "changed"
                texts.append(" ".join(own[: rest // 2] + passage + own[rest // 2 :]))
    rng.shuffle(texts)
    found = near_dedup.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    want = groups_of(texts)
    assert 20 < len(set(want)) < len(texts)
    assert [row.component_id for row in found.collect()] == want
