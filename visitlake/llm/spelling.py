"""Spelling variants: frequent words that differ by one letter, and their main form.

The vocabulary is an acceptor, a state machine with as few states as possible. It is
composed with a machine that makes one edit and with the acceptor again, and the pairs
of words that the whole accepts are near each other. Such pairs share the first or
the last half of their letters. So every half is an initial state of its own, and the
words that go on from there are one partition of the work.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.llm.storage import store

MIN_LETTERS = 5
MIN_COUNT = 3
# Words that one task composes at a time.
BLOCK = 20_000
# Different words counted before they are passed on.
HELD = 500_000

_WORD = re.compile("[a-zÀ-ÿ]+")
# Marks a state in which a word may end.
END = ""


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for runs of Latin letters in ``text``, with A-Z in lower case. Null
    texts have none."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: Counter[str] = Counter()
        for pdf in batches:
            for text in pdf["text"].dropna():
                words.update(_WORD.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                if len(words) > HELD:
                    yield table(words)
                    words.clear()
        yield table(words)

    def table(words: Counter[str]) -> pd.DataFrame:
        return pd.DataFrame([(w, n) for w, n in words.items() if len(w) >= min_letters], columns=["word", "n"])

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def acceptor(words: list[str]) -> dict:
    """The smallest machine for ``words``, which come sorted and once each. A state
    maps letters to states."""
    known: dict[tuple, dict] = {}
    path: list[dict] = [{}]
    before = ""
    for word in [*words, ""]:
        same = 0
        while same < min(len(word), len(before)) and word[same] == before[same]:
            same += 1
        # No later word changes these states, so equal ones become one.
        while len(path) > same + 1:
            state = path.pop()
            path[-1][before[len(path) - 1]] = known.setdefault(tuple((letter, id(to)) for letter, to in state.items()), state)
        path += [{} for _ in word[same:]]
        if word:
            path[-1][END] = None
        before = word
    return path[0]


def _both(one: dict, other: dict) -> Iterator[str]:
    """What both states accept."""
    todo = [("", one, other)]
    while todo:
        read, a, b = todo.pop()
        if END in a and END in b:
            yield read
        todo += [(read + letter, a[letter], b[letter]) for letter in a.keys() & b.keys() if letter]


def near_pairs(start: dict) -> set[tuple[str, str]]:
    """Pairs of accepted words, each once, that one inserted, deleted or replaced
    letter tells apart."""
    found, todo = set(), [("", start)]
    while todo:
        read, state = todo.pop()
        ways = [(letter, to) for letter, to in state.items() if letter]
        for i, (letter, to) in enumerate(ways):
            todo.append((read + letter, to))
            found.update((read + letter + rest, read + rest) for rest in _both(to, state))
            for instead, other in ways[:i]:
                found.update((read + letter + rest, read + instead + rest) for rest in _both(to, other))
    return found


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word, other, other_n`` for all near words in ``words(word, n)``, both ways.
    A half that more than ``block`` words share is dealt in blocks, and each two of
    them are composed by themselves."""
    # Near words are equally long, or one is a letter longer: both have the shorter length here.
    halves = words.select("word", "n", F.expr("""inline(flatten(transform(array(length(word), length(word) - 1), size -> array(
        struct(true as front, size as size, left(word, int(size div 2)) as half),
        struct(false as front, size as size, right(word, int(size - size div 2)) as half)))))"""))
    key = ["front", "size", "half"]
    shared = halves.groupBy(*key).agg(F.count("*").alias("sharing")).where("sharing > 1").select(
        *key, F.ceil(F.col("sharing") / block).cast("int").alias("blocks"))
    dealt = (halves.join(shared, key).withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy(*key, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts"), F.collect_list("own").alias("blocks")))

    def compose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for front, size, half, low, high, own, counts, blocks in pdf[[*key, "low", "high", "words", "counts", "blocks"]].itertuples(index=False):
                about = {word: (n, at) for word, n, at in zip(own, counts, blocks)}
                rests = sorted(word[len(half) :] if front else word[: len(word) - len(half)] for word in about)
                for pair in near_pairs(acceptor(rests)):
                    one, other = (half + rest if front else rest + half for rest in pair)
                    # Each pair counts in one partition only.
                    if min(len(one), len(other)) == size and (front or one[: size // 2] != other[: size // 2]):
                        (n, at), (other_n, other_at) = about[one], about[other]
                        if (at != other_at) == (low != high):
                            out += [(one, other, other_n), (other, one, n)]
            yield pd.DataFrame(out, columns=["word", "other", "other_n"])

    return dealt.where(F.size("words") > 1).mapInPandas(compose, "word string, other string, other_n long")


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms(word, form)``: where the forms lead in the end. Each
    round doubles the steps taken."""
    steps = store(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = store(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("moved")


def spelling_forms(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = 2) -> DataFrame:
    """One row per frequent word of ``docs(text)``: ``word, form, root, n, n_near,
    form_n``. The form is the most frequent near word, the first in code-point order
    among equals, if it is ``ratio`` times as frequent as the word; else null. The root
    is the last of the forms that follow from the word, or the word itself."""
    words = store(word_counts(docs, min_letters, min_count), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    follows = -F.col("best.minus_n") >= ratio * F.col("n")
    found = store(words.join(near, "word", "left").select(
        "word", F.when(follows, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(follows, -F.col("best.minus_n")).alias("form_n")), "near-words")
    return found.join(roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
