"""Conversations from reply trees, formatted as chat training text.

Messages point to the message that they answer. Every path from a first message
to a last one is a branch; branches are found by self-joins whose steps double in
length, ranked by the scores of their messages, and each chosen branch is written
as one conversation. A turn is ``<s>role``, a line break, the text and ``</s>``.
Control strings inside a text are split by a backslash after their first
character, and backslashes are doubled, so reading gives back the exact text.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlake.llm.storage import bounded_batches, store

CONTROL = re.compile(r"[<\[](?=/?(?:s>|INST\]))")
TURN = re.compile(r"<s>((?:[^\\\n]|\\.)*)\n(.*?)</s>", re.DOTALL)
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """The text without control strings."""
    return CONTROL.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """One conversation, and the spans in it that a model learns to write: the
    assistant's texts. Null roles and texts count as empty."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head = f"<s>{escape(role or '').replace(chr(10), chr(92) + chr(10))}\n"
        body = escape(text or "")
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, "</s>"]
        at += len(head) + len(body) + 4
    return "".join(out), spans


def parse(conversation: str) -> list[tuple[str, str]]:
    """The turns of a conversation that :func:`render` wrote."""
    return [(unescape(m[1]), unescape(m[2])) for m in TURN.finditer(conversation)]


def thread_messages(rows: DataFrame) -> DataFrame:
    """Messages of plain conversations ``(conv_id, turn, role, text)``, each row
    answering the one before it. Rows are taken by turn, null turns first, equal
    turns by role and text; repeated rows are turns of their own."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = rows.select("conv_id", "turn", "role", "text").withColumn("at", F.row_number().over(order))
    return numbered.select(F.col("conv_id").alias("tree_id"), F.col("at").cast("long").alias("message_id"),
                           F.when(F.col("at") > 1, F.col("at") - 1).cast("long").alias("parent_id"),
                           "role", "text", F.lit(0.0).alias("score"))


def branches(messages: DataFrame) -> DataFrame:
    """``tree_id, leaf_id, message_id, above``: for each message that nobody
    answers, itself and all messages above it, ``above`` counting the steps.

    Step tables reach 1, 2, 4, ... messages up, so a branch of n messages takes
    about 2 log2(n) joins. A message whose parent isn't in its tree is a first
    message. Messages whose answers run in a circle have no first one and are
    left out, with all that answer them."""
    ids = messages.select("tree_id", "message_id", "parent_id").distinct()
    known = ids.select("tree_id", F.col("message_id").alias("parent_id")).distinct()
    step = store(ids.join(known, ["tree_id", "parent_id"]).select("tree_id", "message_id", F.col("parent_id").alias("up")), "steps")
    answered = step.select("tree_id", F.col("up").alias("message_id")).distinct()
    rows = ids.select("tree_id", "message_id").distinct()
    longest = rows.count()
    steps = []
    while (1 << len(steps)) <= longest and not step.isEmpty():
        steps.append(step)
        there = step.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("further"))
        step = store(step.join(there, ["tree_id", "up"]).select("tree_id", "message_id", F.col("further").alias("up")), "steps")
    # A chain longer than the number of messages runs in a circle.
    found = (rows.join(answered, ["tree_id", "message_id"], "left_anti").join(step, ["tree_id", "message_id"], "left_anti")
             .select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("above")))
    for power in reversed(range(len(steps))):
        further = found.join(steps[power], ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("up").alias("message_id"), (F.col("above") + (1 << power)).alias("above"))
        found = store(found.unionByName(further), "branches")
    return found


def format_threads(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One conversation per branch of ``messages(tree_id, message_id, parent_id,
    role, text, score)``: ``tree_id, leaf_id, rank, conversation`` and
    ``learned``, the spans (code points, end exclusive) of assistant texts.

    Branches rank within their tree by mean score, higher first, then by leaf_id;
    ``best`` keeps so many of each tree. Null scores count as 0. Rows that repeat a
    message_id with other content follow each other in the conversation. Messages
    with a null tree_id form one tree, and those of a tree with a null message_id
    count as one message, which nobody can answer."""
    bounded_batches(messages.sparkSession)
    # Joins never match nulls, but they match structs that hold one.
    held = lambda name: F.struct(F.col(name).alias("id"))
    messages = store(messages.select(held("tree_id").alias("tree_id"), held("message_id").alias("message_id"),
                                     F.when(F.col("parent_id").isNotNull(), held("parent_id")).alias("parent_id"),
                                     "role", "text", "score"), "messages")
    path = branches(messages)
    scored = (path.join(messages.select("tree_id", "message_id", "score"), ["tree_id", "message_id"])
              .groupBy("tree_id", "leaf_id").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score")))
    order = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")
    ranked = scored.withColumn("rank", F.row_number().over(order))
    if best is not None:
        ranked = ranked.where(F.col("rank") <= best)
    turns = (path.join(ranked, ["tree_id", "leaf_id"]).join(messages.drop("score"), ["tree_id", "message_id"])
             .groupBy("tree_id", "leaf_id", "rank")
             .agg(F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("at"), "role", "text"))).alias("turns")))
    return turns.select(F.col("tree_id.id").alias("tree_id"), F.col("leaf_id.id").alias("leaf_id"), "rank",
                        _written(F.col("turns.role"), F.col("turns.text")).alias("out")).select("tree_id", "leaf_id", "rank", "out.*")


def _written(roles: Column, texts: Column) -> Column:
    @F.pandas_udf("struct<conversation:string,learned:array<struct<start:int,end:int>>>")
    def write(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        made = [render(list(zip(r, t))) for r, t in zip(roles, texts)]
        return pd.DataFrame({"conversation": [c for c, _ in made],
                             "learned": [[{"start": a, "end": b} for a, b in spans] for _, spans in made]})

    return write(roles, texts)


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of the turns and of the learned texts, read back
    from conversations that :func:`format_threads` wrote; one row each."""

    @F.pandas_udf("struct<n_turns:long,turns_sha256:string,loss_chars:long,loss_sha256:string>")
    def read(texts: pd.Series, learned: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(texts, learned):
            turns = parse(text)
            loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
            all_turns = "".join(f"{role}\n{said}\n" for role, said in turns)
            out.append((len(turns), hashlib.sha256(all_turns.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()))
        return pd.DataFrame(out, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    return conversations.select(F.col("tree_id").alias("conv_id"), read("conversation", "learned").alias("found"),
                                F.length("conversation").cast("long").alias("formatted_chars")).select("conv_id", "found.*", "formatted_chars")
