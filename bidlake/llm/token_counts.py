"""Token counts under a unigram model, computed once per shared word prefix.

A unigram tokenizer cuts a word into the pieces with the largest product of
probabilities. A space before a word belongs to it, and the white space
between words is cut in the same way. The best cut of a prefix does not depend
on what follows, so the distinct words of a batch are visited in the order of
their trie (sorted) and only the letters beyond the prefix shared with the word
before are scored. The token count of each finished word is stored, and the
count of a text is the sum over its words and white space.

Probabilities of the pieces follow Zipf's law by their place in the
vocabulary, which lists frequent pieces first.
"""

from __future__ import annotations

import json
import math
import re
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from bidlake.llm.common import map_texts, read_table, texts_of
from bidlake.llm.tokenizer_files import byte_letters, tokenizer_json

# Words whose counts a task remembers before it starts anew, to bound its memory.
REMEMBERED = 400_000
# A word with the space before it, or white space up to the last character before a word.
WORDS = re.compile(rb" ?[^ \t-\r]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+")


def piece_scores(content: str) -> dict[bytes, float]:
    """Log-probability of each piece of a byte-level vocabulary (a tokenizer file's content in JSON)."""
    letters = byte_letters()
    vocabulary = json.loads(content)["model"]["vocab"]
    total = math.log(sum(1 / (1 + i) for i in vocabulary.values()))
    return {bytes(letters[c] for c in token): -math.log(1 + i) - total for token, i in vocabulary.items()}


class WordCounts:
    """The number of tokens of each word or run of white space."""

    def __init__(self, scores: dict[bytes, float]):
        # Every ending of a piece, with the score of those that are pieces themselves.
        self.endings: dict[bytes, float | None] = {piece[i:]: None for piece in scores for i in range(1, len(piece))}
        self.endings.update(scores)
        self.of: dict[bytes, int] = {}

    def learn(self, words: set[bytes]) -> None:
        """Count the tokens of all `words` not seen before."""
        if len(self.of) > REMEMBERED:
            self.of.clear()
        endings, stop = self.endings, -1
        text = b""
        best, tokens = [0.0], [0]  # of each prefix of `text`
        for word in sorted(words.difference(self.of)):
            before, text = text, word
            shared, most = 0, min(len(before), len(text))
            while shared < most and before[shared] == text[shared]:
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                top, count = -math.inf, 0
                for start in range(end - 1, -1, -1):
                    score = endings.get(text[start:end], stop)
                    if score is None:
                        continue
                    if score == stop:
                        break
                    if best[start] + score >= top:  # of equal cuts the one with the longest last piece
                        top, count = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            self.of[word] = tokens[-1]


@lru_cache(1)
def word_counts(content: str) -> WordCounts:
    """One store of counts per Python process, kept between tasks."""
    return WordCounts(piece_scores(content))


def count_tokens(docs: DataFrame, content: str) -> DataFrame:
    """`docs` with `n_words` and `n_tokens` in place of `text`; both are 0 for a null or empty text.

    White space has tokens, but is no word. Repeated rows are counted each by itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def start():
        counts = word_counts(shared.value)

        def count(texts: list[bytes]):
            # A few hundred texts at a time bound the words held at once.
            for i in range(0, len(texts), 500):
                words = [WORDS.findall(text) for text in texts[i : i + 500]]
                counts.learn(set().union(*words))
                yield from ((len(own) - sum(map(bytes.isspace, own)), sum(map(counts.of.__getitem__, own))) for own in words)

        return count

    return map_texts(docs, "n_words long, n_tokens long", start)


def tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of words and of unigram tokens of every document."""
    return count_tokens(texts_of(read_table(spark, folder, "documents")), tokenizer_json("byte_bpe_50k.json"))
