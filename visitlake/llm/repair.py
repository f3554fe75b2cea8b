"""Repair of conversations whose turns are missing, repeated, blank or cut short.

A repaired conversation may open with a system turn, and then user and assistant
alternate, the assistant last. Every edit has a price, and the cheapest edits win; of
equally cheap ones those whose letters come first in ASCII order. Both rules are one
comparison of whole numbers: the high digits of a number hold the price, and the
digits below it the letters from the left, with zeros at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.llm.storage import store

# Delete, insert, keep, change the role. A turn cut short costs extra if it stays.
LETTERS = "DIKR"
DELETE, INSERT, KEEP, CHANGE, CUT_SHORT = 4, 3, 0, 3, 3

# What a conversation may hold so far, and the turn that may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}

# Turns solved at a time: the numbers grow with them.
BLOCK = 256


def cheapest_edits(turns: list[str], ends: set[int]) -> list[tuple[int, str]]:
    """Price and letters of the best edits from each state to one of ``ends``. A turn
    is the initial of its role and ``!`` if it has to go, ``~`` if it is cut short."""
    # Room for a letter each turn, and for more inserts than can be worth their price.
    room = 3 * (3 * len(turns) + 4)
    letters = (1 << room) - 1
    never = 1 << room + 60

    def edit(letter: str, price: int, rest: int) -> int:
        """``rest`` with an edit put before it."""
        return ((rest >> room) + price << room) + (LETTERS.index(letter) + 1 << room - 3) + ((rest & letters) >> 3)

    def or_insert(best: list[int]) -> list[int]:
        for _ in NEXT:
            best = [min(best[at], edit("I", INSERT, best[NEXT[at]])) for at in NEXT]
        return best

    best = or_insert([0 if at in ends else never for at in NEXT])
    for turn in reversed(turns):
        extra = CUT_SHORT * turn.endswith("~")
        now = [edit("D", DELETE, best[at]) for at in NEXT]
        if not turn.endswith("!"):
            for at in NEXT:
                now[at] = min(now[at], edit("R", CHANGE + extra, best[NEXT[at]]))
                if turn[0] == ROLES[NEXT[at]][0]:
                    now[at] = min(now[at], edit("K", KEEP + extra, best[NEXT[at]]))
            if turn[0] == "s":
                now[START] = min(now[START], edit("K", KEEP + extra, best[SYSTEM]))
        best = or_insert(now)
    digits = [f"{own & letters:0{room // 3}o}".rstrip("0") for own in best]
    return [(own >> room, "".join(LETTERS[int(d) - 1] for d in found)) for own, found in zip(best, digits)]


def best_edits(turns: list[str], block: int = BLOCK) -> tuple[int, str]:
    """Price and letters of the best edits of a whole conversation. Long ones are
    solved in blocks, for each pair of states at a block's ends: equally cheap edits
    of one block never begin with each other, so the first letters decide alone."""
    last = (len(turns) - 1) // block * block if turns else 0
    best = cheapest_edits(turns[last:], {START, ASSISTANT})
    for begin in range(last - block, -1, -block):
        ways = [cheapest_edits(turns[begin : begin + block], {end}) for end in NEXT]
        best = [min((way[at][0] + price, way[at][1] + letters) for way, (price, letters) in zip(ways, best)) for at in NEXT]
    return best[START]


def repaired_roles(turns: list[str], letters: str) -> Iterator[tuple[int | None, str | None]]:
    """For each turn that edits leave: its number in ``turns``, none for an insert,
    and its new role, none if it keeps its own."""
    at, place = START, 0
    for letter in letters:
        if letter != "D":
            at = SYSTEM if letter == "K" and turns[place][0] == "s" else NEXT[at]
            yield None if letter == "I" else place, None if letter == "K" else ROLES[at]
        place += letter != "I"


def with_faults(rows: DataFrame) -> DataFrame:
    """``rows(conv_id, turn, role, text)`` with ``at``, which rises in the order of a
    conversation (by turn, nulls first, then role and text), and ``fault``: ``blank``,
    ``duplicate`` of an earlier role and text, ``truncated`` before the closing mark,
    or null. Null roles and texts count as one space. Written once, so that the
    order holds."""
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    plain = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ranges split a long conversation over tasks.
    placed = store(plain.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()),
                   "turns")
    key = [F.col("conv_id"), F.col("role"), F.unhex(F.md5("text")).alias("digest")]
    first = placed.groupBy(*key).agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = placed.select("at", *key).alias("a").join(first.alias("b"), F.expr(
        "a.conv_id <=> b.conv_id and a.role = b.role and a.digest = b.digest and a.at > b.first")).select("at", F.lit(True).alias("seen"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(last == "", "blank").when(F.col("seen"), "duplicate").when(~last.isin(".", "!", "?"), "truncated"))
    return placed.join(later, "at", "left").select(*placed.columns, fault.alias("fault"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of :func:`with_faults`: missing turn numbers as
    ``gaps``, turns of each fault, ``illegal`` neighbours, the price ``cost``, the
    letters ``audit`` and ``left``, the turns that stay (``at`` and ``role``, null where
    nothing changes). A row holds a few bytes for each turn, as its letters do."""
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "!").when(F.col("fault") == "truncated", "~").otherwise("")
    code = F.concat(F.rpad(F.substring("role", 1, 1), 1, "-"), mark)
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    numbers = turns.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    found = turns.groupBy("conv_id").agg(*map(count, ("blank", "duplicate", "truncated")),
                                         F.sort_array(F.collect_list(F.struct("at", code.alias("code")))).alias("turns"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for own in pdf.pop("turns"):
                codes = [t["code"] for t in own]
                cost, audit = best_edits(codes)
                left = [{"at": None if place is None else own[place]["at"], "role": role} for place, role in repaired_roles(codes, audit)]
                out.append((sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:])), cost, audit, left))
            yield pdf.join(pd.DataFrame(out, columns=["illegal", "cost", "audit", "left"], index=pdf.index))

    kind = turns.schema["conv_id"].dataType.simpleString()
    solved = found.mapInPandas(solve, f"conv_id {kind}, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                                      "left array<struct<at: long, role: string>>")
    return solved.alias("s").join(numbers.alias("n"), F.expr("s.conv_id <=> n.conv_id")).select("s.*", "n.gaps")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, role, text``, places from 0.
    Inserted turns have an empty text."""
    left = plans.select("conv_id", F.posexplode("left").alias("place", "own")).select("conv_id", "place", "own.at", F.col("own.role").alias("new"))
    return left.join(turns.select("at", "role", "text"), "at", "left").select(
        "conv_id", "place", F.coalesce("new", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in order, as ``conv_id,
    sha256``. Lines pass through the hash one by one; none are collected."""
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = turns.repartition(parts, "conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state = None, None
        for pdf in batches:
            done = []
            for own, place, line in zip(pdf["conv_id"], pdf["place"], pdf["line"]):
                if place == 0:
                    if state:
                        done.append((conv, state.hexdigest()))
                    conv, state = own, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if state:
            yield pd.DataFrame([(conv, state.hexdigest())], columns=["conv_id", "sha256"])

    return lines.mapInPandas(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """:func:`plan_repairs` of ``rows(conv_id, turn, role, text)`` with ``sha256``, the
    digest of the repaired conversation. Rows without a conversation id are one
    conversation; an empty table gives no rows."""
    turns = with_faults(rows)
    plans = store(plan_repairs(turns), "repairs")
    digests = conversation_digests(repaired_turns(turns, plans))
    empty = F.sha2(F.lit(""), 256)
    return plans.alias("p").join(digests.alias("d"), F.expr("p.conv_id <=> d.conv_id"), "left").select(
        "p.*", F.coalesce("d.sha256", empty).alias("sha256"))
