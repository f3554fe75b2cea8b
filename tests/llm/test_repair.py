"""Repair of conversations against a search of all edits. All turns are made up."""

import hashlib
import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from visitlake.llm import repair


def search(turns):
    """Price and letters of the best edits, comparing price and then letters."""

    @lru_cache(None)
    def best(at, before, inserts=0):
        follows = "a" if before == "u" else "u"
        ways = [(0, "")] if at == len(turns) and before in ("", "a") else []
        if inserts < 3:
            ways.append((3, "I", at, follows, inserts + 1))
        if at < len(turns):
            role, extra = turns[at][0], 3 * turns[at].endswith("~")
            ways.append((4, "D", at + 1, before))
            if not turns[at].endswith("!"):
                ways.append((3 + extra, "R", at + 1, follows))
                if role == follows or role == "s" and not before:
                    ways.append((extra, "K", at + 1, role))
        done = [way if len(way) == 2 else (way[0] + (rest := best(*way[2:]))[0], way[1] + rest[1]) for way in ways]
        return min(done, default=(10**6, ""))

    return best(0, "")


@pytest.mark.parametrize("block", [256, 3, 1])
def test_best_edits_equal_a_search(block):
    rng = random.Random(5)
    for size in [0, 1, *(rng.randint(2, 14) for _ in range(300))]:
        turns = [rng.choice("suuuaaa-") + rng.choice(["", "", "", "!", "~"]) for _ in range(size)]
        assert repair.best_edits(turns, block) == search(turns)


def test_long_conversations_are_solved_in_blocks():
    price, letters = repair.best_edits(["u", "a"] * 5000 + ["u"])
    assert (price, letters) == (3, "I" .join(["K" * 10001, ""]))


def test_faults_and_repairs(spark):
    rows = [(1, None, "system", "Be kind."), (1, 0, "user", "Hi?"), (1, 1, "assistant", "Yes"), (1, 3, "assistant", "Yes"), (1, 4, "user", " \t"),
            (2, 5, None, None), (3, 0, "user", "Hi?"), (3, 0, "user", "Hi?"), (None, 0, "assistant", "a\nb.")]
    chats = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, at int")
    got = {r["conv_id"]: r for r in repair.repair_conversations(chats).collect()}
    counts = lambda own: tuple(own[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert counts(got[1]) == (1, 1, 1, 1, 1, 11, "KKKDD") and got[1]["sha256"] == sha("system:Be kind.", "user:Hi?", "assistant:Yes")
    assert counts(got[2]) == (0, 1, 0, 0, 0, 4, "D") and got[2]["sha256"] == sha("")
    assert counts(got[3]) == (0, 0, 1, 0, 1, 7, "KDI") and got[3]["sha256"] == sha("user:Hi?", "assistant:")
    assert counts(got[None]) == (0, 0, 0, 0, 0, 3, "IK") and got[None]["sha256"] == sha("user:", "assistant:a\nb.")
    assert repair.repair_conversations(chats.limit(0)).collect() == []


def test_digests_run_across_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "3")
    try:
        turns = spark.range(100).select((F.col("id") % 3).alias("conv_id"), F.floor(F.col("id") / 3).alias("place"), F.lit("user").alias("role"),
                                        F.col("id").cast("string").alias("text"))
        got = {r["conv_id"]: r["sha256"] for r in repair.conversation_digests(turns).collect()}
    finally:
        spark.conf.set(key, before)
    assert got == {c: hashlib.sha256("\n".join(f"user:{i}" for i in range(c, 100, 3)).encode()).hexdigest() for c in range(3)}
