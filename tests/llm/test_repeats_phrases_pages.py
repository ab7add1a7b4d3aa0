"""Periodic runs, phrases and page texts against plain Python versions, on small rows that include odd ones."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from bidlake.llm.main_text import extract_texts, main_text
from bidlake.llm.periodic_runs import find_runs, run_report
from bidlake.llm.phrases import half_widths, mine_phrases, shuffle_bits

DOCS = "doc_id long, text string, lang string"


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, period and length of all runs, found by trying every period everywhere."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(6, 4 * period) and i > start:
                found.setdefault((start, i + period), period)
            i += i == start
    return sorted((start, period, end - start) for (start, end), period in found.items())


def repeating_texts(count: int) -> list[str]:
    """Texts made up for this test from few different words, many of them repeated."""
    rng, texts = random.Random(5), []
    for _ in range(count):
        words, letters = [], "abcdefg"[: rng.randint(1, 7)]
        while len(words) < rng.randint(0, 120):
            words += [rng.choice(letters) for _ in range(rng.randint(1, 12))] * rng.choice([1, 1, 2, 4, 5, 17])
            words = words[: len(words) - rng.randint(0, 3)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts


def test_runs_equal_those_of_all_periods(spark):
    texts = ["", None, "a", "x " * 5, "x " * 6, "a b " * 3, "a b " * 4, " c d " * 9, "long " * 30_000, *repeating_texts(800)]
    rows = [(i % 700, text, "en") for i, text in enumerate(texts)]  # some ids occur twice, with different texts
    found = find_runs(spark.createDataFrame([*rows, (None, "e f g " * 5, None)], DOCS)).collect()
    got = sorted((row.doc_id if row.doc_id is not None else -1, [tuple(run) for run in row.runs], row.text) for row in found)
    want = []
    for doc_id, text, _ in [*rows, (-1, "e f g " * 5, None)]:
        words = re.findall(r"[^ \t-\r]+", text or "")
        runs = runs_of(words) if len(words) < 30_000 else [(0, 1, 30_000)]
        dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
        want.append((doc_id, runs, " ".join(word for i, word in enumerate(words) if i not in dropped)))
    assert got == sorted(want)


def test_run_report_names_the_longest_run(spark):
    rows = run_report(spark.createDataFrame([(1, "z " + "a b " * 5 + "c " * 10, None), (2, "no run", None)], DOCS)).orderBy("doc_id").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[0]) == (1, 2, 1, 10, 2, 5000, digest("1,10,2\n11,10,1\n"), digest("z a b c"))
    assert tuple(rows[1]) == (2, 0, None, None, None, None, digest(""), digest("no run"))
    assert run_report(spark.createDataFrame([], DOCS)).isEmpty()


def phrases_of(rows, least: int, best: int) -> list[tuple]:
    """The strongest phrases, by counting all of them in one place."""
    counts, words_of = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            words_of[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, count in counts.items():
        often = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        part = lambda phrase, longer: len(longer) > len(phrase) and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer)))
        ranked = []
        for phrase, a in often.items():
            if any(part(phrase, longer) and 100 * times >= 80 * a for longer, times in often.items()):
                continue
            cuts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
            left, right = min(cuts, key=lambda cut: 2_000_000 * a // sum(cut))
            ranked.append((-(2_000_000 * a // (left + right)), -a, " ".join(phrase).encode(), left, right))
        out += [(lang, i, phrase.decode(), -a, left, right, words_of[lang], -score) for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(out)


def test_phrases_equal_those_counted_in_one_place(spark):
    rng = random.Random(7)
    words = ["New", "York", "city", "of", "the", "é", " ", "Zürich", "a-b", "x"]
    text = lambda: "".join(rng.choice(words[: rng.randint(2, 10)]) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ","]) for _ in range(rng.randint(0, 60)))
    rows = [(i, text(), rng.choice(["en", "en", "de", None])) for i in range(300)]
    rows += [(1, None, "en"), (1, "", "fr"), (None, "only once here", "es"), *[(5, "big apple pie", "en")] * 9]
    docs = spark.createDataFrame(rows, DOCS)
    for least, best in ((4, 2000), (9, 20)):
        assert sorted(tuple(row) for row in mine_phrases(docs, least, best).collect()) == phrases_of(rows, least, best)
    assert mine_phrases(docs, least=10**6).isEmpty()
    assert mine_phrases(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("bits", [1, 7, 16, 32])
def test_shuffled_bits_come_back(bits):
    import numpy as np

    for size in (2, 3, 4):
        widths = half_widths(size, bits)
        halves = [np.random.default_rng(bits).integers(0, 2**64, 500, np.uint64) >> np.uint64(64 - width) for width in widths]
        mixed = shuffle_bits(halves, widths)
        assert all(int(half.max()) < 2**width for half, width in zip(mixed, widths))
        assert all((a == b).all() for a, b in zip(shuffle_bits(mixed, widths, back=True), halves))


LONG = "This sentence is long enough to look like the text of an article and not like a menu. " * 3
# Pages made up for this test, with the text that a reader came for.
PAGES = {
    f"<nav><a href=/>Home</a></nav><article><h1>Title &amp; more</h1><p>Short.<p>{LONG}</article><footer>(c)</footer>": f"Title & more\nShort.\n{LONG.strip()}",
    f"<header><h1>Site</h1></header><div id=mainMenu>Home | News</div><div class=text><h2>A</h2><p>{LONG}</p><p>B</p></div><div class='cookie-notice'>{LONG}</div>": f"A\n{LONG.strip()}\nB",
    f"<form><input><main class=no-sidebar><p>{LONG}</p><ul><li>one<li>two</ul><div class=comments><article>{LONG}</article></div></main></form>": f"{LONG.strip()}\none\ntwo",
    f"<article><p>a<br>b&nbsp; c</p><script>if (a < b) '</p>'</script><style>p {{}}</style><p hidden>no</p><table><tr><td>1<td>2<tr><td>3</table><p>{LONG}<b": f"a b c\n1 2\n3\n{LONG.strip()}",
    "<article><div class=ad>Buy this now, it is very cheap today.</div><p>x</p></article>": "x",
    "plain text": "plain text",
    "<nav>only a menu</nav>": "",
    "<![x[ ]]><!-- <p>no</p> --><p>yes": "yes",
    "": "",
}


def test_main_text_of_pages(spark):
    rows = [(i, "http://page.example", html, "clash") for i, html in enumerate([*PAGES, None])]
    found = extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).orderBy("page_id")
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert [(row.text, row.n_chars) for row in found.collect()] == [(text, len(text)) for text in [*PAGES.values(), ""]]


def test_any_markup_gives_a_text():
    rng = random.Random(1)
    parts = ["<", ">", "<!", "<!--", "<p>", "</p>", "<div class=ad>", "</div>", "<script>", "&#0;", "&#55555;", "x", '"', "=", "<![é", "]]>", "<?", "</", "<td>", "<table>", "<article>"]
    for _ in range(5000):
        main_text("".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))).encode()
    assert main_text("<div>" * 20_000 + "deep") == "deep"
