"""Removal of repeated byte strings against a plain search. All texts are made up."""

import random

import numpy as np
import pytest

from visitlake.llm import repeated_bytes, suffixes

WORDS = "ka lo mi nu ter vos üx 漢".split()


@pytest.mark.parametrize("letters", [b"ab", b"ab\0\xff"])
def test_suffixes_and_their_common_prefixes(letters):
    rng = random.Random(1)
    for size in [1, 2, *(rng.randint(3, 80) for _ in range(300))]:
        text = bytes(rng.choice(letters) for _ in range(size))
        array = np.frombuffer(text, np.uint8)
        order = suffixes.suffix_array(array, 100)
        padded = [text[i:] + b"\0" * i for i in order]
        assert sorted(order) == list(range(size)) and padded == sorted(padded)
        shared = suffixes.common_prefixes(array, order, 100, block=7)
        for before, at, n in zip(order, order[1:], shared[1:]):
            assert text[before : before + n] == text[at : at + n] and text[before + n :][:1] != text[at + n :][:1]


def plain_search(rows, length):
    """What is left of each text, by looking up every string of ``length`` bytes."""
    seen, out = set(), []
    for doc, text in sorted(rows):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for i in range(len(body) - length + 1):
            if body[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(body[i : i + length])
        out.append((doc, bytes(b for b, g in zip(body, gone) if not g), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))))
    return out


def left(docs, *options):
    return sorted((r["doc_id"], bytes(r["kept"]), r["pieces"]) for r in repeated_bytes.drop_repeated_strings(docs, *options).collect())


@pytest.mark.parametrize("length, common", [(100, 50_000), (100, 2), (20, 3)])
def test_repeated_strings_go(spark, length, common):
    rng = random.Random(2)
    some = lambda most: " ".join(rng.choice(WORDS) for _ in range(rng.randint(1, most)))
    shared = [some(60) for _ in range(10)]
    rows = [(i, "".join(rng.choice(shared) if rng.random() < 0.5 else some(40) for _ in range(rng.randint(0, 8)))) for i in range(80)]
    rows += [(90, "x" * 3000), (91, "x" * 99), (92, "ab" * 700), (93, rows[5][1]), (94, ""), (95, None), (96, "ab" * 50)]
    docs = spark.createDataFrame([(*r, b"", 1) for r in rows], "doc_id long, text string, body binary, doc int")
    assert left(docs, length, common) == plain_search(rows, length)
    assert left(docs.limit(0), length, common) == []


def test_rows_that_share_an_id(spark):
    one, other = "ka " * 10 + "lo mi " * 40, "vos nu " * 60
    docs = spark.createDataFrame([(1, one), (1, one), (2, one), (None, other), (3, other)], "doc_id long, text string")
    got = {(r["doc_id"], len(r["kept"])) for r in repeated_bytes.drop_repeated_strings(docs).collect()}
    first = len(plain_search([(1, one)], 100)[0][1])
    assert got == {(1, first), (2, 0), (3, len(plain_search([(1, other)], 100)[0][1])), (None, 0)}
    # Under one id only one text takes part; the other stays whole.
    docs = spark.createDataFrame([(1, one), (1, other)], "doc_id long, text string")
    got = [(len(r["body"]), len(r["kept"])) for r in repeated_bytes.drop_repeated_strings(docs).collect()]
    assert sum(a == b for a, b in got) == 1
