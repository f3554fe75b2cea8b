"""Text operators on very long texts, short items and tables whose columns have the
names that the operators use inside. All texts and addresses are made up."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitlake.llm import decontamination, line_dedup, personal_data, pieces, simhash, toxicity


def test_many_addresses_in_one_text_take_seconds():
    text = " ".join(f"a{i}@example.com, 10.0.{i % 250}.{i % 199}" for i in range(50_000))
    model = personal_data.SpanModel(np.zeros((len(personal_data.KINDS), personal_data.N_FEATURES)))
    begun = time.time()
    base, spans = model.find(text)
    assert len(base) == 100_000 and spans == sorted(base) and time.time() - begun < 60


def test_short_items_with_edits_are_found_beside_long_ones():
    rng = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyz"
    some = lambda n: "".join(rng.choice(letters) for _ in range(n))
    items = [some(n) for n in range(30, 120, 3)]
    index = decontamination.PassageIndex([*enumerate(items), (99, some(300))])
    missed = 0
    for _ in range(20):
        for i, item in enumerate(items):
            own = list(item)
            for at in rng.sample(range(len(own)), int(min(len(own), decontamination.PIECE) * decontamination.ERROR_SHARE)):
                own[at] = rng.choice(["", rng.choice(letters), own[at] + rng.choice(letters)])
            text = some(rng.randint(0, 200)) + "".join(own) + some(rng.randint(0, 200))
            missed += i not in {item for _, item, _, _ in index.search([text])}
    assert missed == 0


def test_counting_tasks_stay_apart(spark):
    one = [spark.range(10).coalesce(1) for _ in range(5)]
    both = one[0]
    for other in one[1:]:
        both = both.union(other)
    with toxicity.separate_unions(spark):
        assert both.select(F.spark_partition_id()).distinct().count() == 5


NAMES = ["_row", "_key", "_doc_id", "_doc_key", "_kept", "_repeats", "_text_key", "from", "digest", "text_key", "component_id", "print", "removed_chars"]


@pytest.fixture(scope="module")
def clashing(spark):
    line = "ka lo mi nu ter vos " * 10
    texts = [line + "\nfirst", line + "\nsecond", "a\n" * 50 + "z" * 100_000, "b\n" * 50 + "z" * 100_000, None]
    rows = [(i, t, *[f"{n} {i}" for n in NAMES]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in NAMES))


def test_other_columns_survive_line_dedup(clashing):
    got = {r["doc_id"]: r.asDict() for r in line_dedup.drop_repeated_passages(clashing).collect()}
    assert [got[i]["text"] for i in (1, 3, 4)] == ["second", "b\n" * 49 + "b", None]
    assert got[3]["removed_chars"] == 100_001
    assert all(got[i][n] == f"{n} {i}" for i in range(5) for n in NAMES[:-1])


def test_other_columns_survive_near_dedup(clashing):
    got = simhash.keep_one_per_group(clashing).collect()
    assert got and all(r[n] == f"{n} {r['doc_id']}" for r in got for n in NAMES)


def test_words_are_dropped_by_age(monkeypatch):
    monkeypatch.setattr(pieces, "CACHED_WORDS", 3)
    codec = pieces.PieceCodec([(p, -i, False) for i, p in enumerate("▁abc")] + [(f"<0x{i:02X}>", 0, True) for i in range(256)], 0, 1)
    texts = ["a", "b", "c", "aa", "ab", "a", "bb", "cc", "ca", "a"]
    first = [codec.encode(t) for t in texts]
    assert first == [codec.encode(t) for t in texts] and len(codec._words) <= 4 and len(codec._older) <= 4
