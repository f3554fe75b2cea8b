"""Spelling variants against a comparison of all pairs. All words are made up."""

import random
from collections import Counter

import pytest

from visitlake.llm import spelling


def near(one, other):
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    short, long_ = sorted((one, other), key=len)
    return len(long_) - len(short) == 1 and any(long_[:i] + long_[i + 1 :] == short for i in range(len(long_)))


def all_pairs(counts):
    """The forms of every word by comparing it with all others."""
    forms, close = {}, {w: [o for o in counts if near(w, o)] for w in counts}
    for word, own in close.items():
        best = min(own, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 2 * counts[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return sorted((w, forms.get(w), root(w), n, len(close[w]), counts.get(forms.get(w))) for w, n in counts.items())


def test_acceptor_is_small_and_exact():
    words = sorted({a + b + c for a in ("", "x", "yy") for b in "abc" for c in ("ing", "ed")})
    start = spelling.acceptor(words)
    states, todo = {}, [start]
    while todo:
        state = todo.pop()
        if id(state) not in states:
            states[id(state)] = state
            todo += [to for letter, to in state.items() if letter]
    assert sorted(spelling._both(start, start)) == words
    # Start, after x, after y, after a-c, inside "ing" and "ed", and the end.
    assert len(states) == 8


@pytest.mark.parametrize("block", [20_000, 4])
def test_near_words_equal_all_pairs(spark, block):
    rng = random.Random(3)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))): rng.choice([3, 4, 8, 9, 30]) for _ in range(250)} | {"z" * 3000: 3, "z" * 3001: 9}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = Counter((r["word"], r["other"], r["other_n"]) for r in spelling.near_words(words, block).collect())
    assert got == Counter((a, b, counts[b]) for a in counts for b in counts if near(a, b))


def test_forms_and_roots(spark):
    rng = random.Random(4)
    counts = {"straße": 40, "strasse": 3, "house": 50, "hosue": 3, "hous": 24, "houss": 12, "hoss": 6, "mouse": 50, "École": 5, "ecole": 11}
    counts |= {"".join(rng.choice("ka") for _ in range(6)): rng.randint(1, 20) for _ in range(40)}
    text = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(text)
    rows = [(" ".join(text[i : i + 50]).replace("house", "HoUse"), 1) for i in range(0, len(text), 50)] + [(None, 2), ("", 3), ("1 2 漢字", 4)]
    docs = spark.createDataFrame(rows, "text string, word int")
    want = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 4}
    assert sorted(map(tuple, spelling.spelling_forms(docs, min_letters=4).collect())) == all_pairs(want)
    assert spelling.spelling_forms(docs.limit(0)).collect() == []
