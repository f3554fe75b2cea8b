"""Near-duplicate documents by SimHash.

The 64-bit fingerprint of a text sums the hashes of its word shingles bit by bit.
Documents whose fingerprints differ in at most ``distance`` bits are linked, and
linked documents form a group. Candidates come from pigeonring filtering: with
the 64 bits in 8 segments on a ring, a pair within the distance has a segment
from which every chain of following segments stays within its proportional share
of the differences. Fingerprints meet only where such a chain can begin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.llm.components import connected_components
from visitlake.llm.storage import bounded_batches, store

SHINGLE = 3
DISTANCE = 3
SEGMENTS = 8
BLOCK = 4096


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash over XXH64 (seed 42) of ``shingle`` words joined by single spaces,
    as a signed 64-bit number. Upper-case ASCII letters count as lower case. A
    text without words, or a null, gives 0."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    plain = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(plain, 42)]
    else:
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = [0, *(ends[:-1] + 1).tolist()]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(plain[a:b], 42) for a, b in zip(starts, ends[shingle - 1 :].tolist())]
    bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = np.array(hashes[i : i + (1 << 14)], ">u8")
        bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes)).view(">i8")[0])


def fingerprint_column(text: Column, shingle: int = SHINGLE) -> Column:
    """:func:`fingerprint` of a text column."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return simhash(text)


def _chain_keys(print_: Column, distance: int) -> Column:
    """Keys under which two fingerprints within ``distance`` (3 at most) meet.

    From its best starting segment a pair agrees in the first two segments and
    differs in one bit at most over the first five, so it agrees in one half of
    the next three as well: 28 equal bits, at 8 starts and for 2 halves."""
    if distance * 5 >= 2 * SEGMENTS or distance * 2 >= SEGMENTS:
        raise ValueError("chains of 8 segments serve distances up to 3")
    keys = []
    for start in range(SEGMENTS):
        turned = F.shiftleft(print_, 8 * start).bitwiseOR(F.shiftrightunsigned(print_, 64 - 8 * start)) if start else print_
        head = F.shiftrightunsigned(turned, 48)
        for half in (0, 1):
            rest = F.shiftrightunsigned(turned, 36 if half == 0 else 24).bitwiseAND(F.lit(4095))
            keys.append(F.lit(2 * start + half).cast("long") * F.lit(1 << 28) + F.shiftleft(head, 12) + rest)
    return F.array(*keys)


def _near(one: np.ndarray, other: np.uint64, distance: int) -> np.ndarray:
    """Which fingerprints are within ``distance`` bits of ``other``."""
    return np.bitwise_count(one ^ other) <= distance


def spanning_links(prints: np.ndarray, distance: int = DISTANCE) -> list[tuple[int, int]]:
    """Links that join whatever is linked among ``prints``, fewer than there are
    fingerprints: each one reached is compared with those not yet reached."""
    links, rest = [], np.arange(len(prints))
    while len(rest):
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            one = todo.pop()
            near = _near(prints[rest], prints[one], distance)
            if near.any():
                links += [(int(one), int(x)) for x in rest[near]]
                todo += rest[near].tolist()
                rest = rest[~near]
    return links


def linked_pairs(prints: DataFrame, distance: int = DISTANCE, block: int = BLOCK) -> DataFrame:
    """Pairs ``a, b`` of nodes that join all linked rows of ``prints(node,
    print)``, with distinct prints. Fingerprints that share a key are compared in
    blocks of about ``block``, each block with each other, so a key of any size
    is spread over tasks and no group outgrows one."""
    keyed = prints.select("node", "print", F.explode(_chain_keys(F.col("print"), distance)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select(
        "key", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    met = (keyed.join(sizes, "key").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
           .agg(F.collect_list(F.struct("node", "print")).alias("rows"))
           .where(F.size("rows") > 1).select(F.col("rows.node").alias("nodes"), F.col("rows.print").alias("prints")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            a, b = [], []
            for nodes, own in zip(pdf["nodes"], pdf["prints"]):
                if len(own) == 2:
                    links = [(0, 1)] if ((int(own[0]) ^ int(own[1])) & (1 << 64) - 1).bit_count() <= distance else []
                else:
                    links = spanning_links(np.asarray(own, np.int64).view(np.uint64), distance)
                a += [nodes[i] for i, _ in links]
                b += [nodes[j] for _, j in links]
            yield pd.DataFrame({"a": a, "b": b}, dtype="int64")

    return met.mapInPandas(compare, "a long, b long").distinct()


def group_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id``, ``print`` and
    ``component_id``, the smallest doc_id that links reach, its own included.

    Rows with a null doc_id are grouped like others but never name a group; a
    group of such rows alone has a null ``component_id``."""
    return _grouped(docs, shingle, distance).select("doc_id", "print", "component_id")


def _grouped(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """:func:`group_near_duplicates` with ``text_key``, a hash of the row's text."""
    bounded_batches(docs.sparkSession)
    prints = store(docs.select("doc_id", F.xxhash64("text").alias("text_key"), fingerprint_column(F.col("text"), shingle).alias("print")),
                   "simhash-prints")
    # Equal fingerprints are one node, so copies cost nothing from here on.
    nodes = store(prints.groupBy("print").agg(F.min("doc_id").alias("first"))
                  .select("print", "first", F.coalesce("first", F.xxhash64("print")).alias("node")), "simhash-nodes")
    groups = connected_components(linked_pairs(nodes, distance))
    # A node that stands for null ids only must not name its group.
    named = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    names = named.groupBy("group").agg(F.min("first").alias("component_id"))
    classes = named.join(names, "group").select("print", "component_id")
    return prints.join(classes, "print").select("doc_id", "text_key", "print", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the
    smallest doc_id stays. Rows of the group that share this id are one document and
    all stay; rows without an id can't be named and stay too. Rows that share an id
    but not their text are judged each by its own group."""
    groups = _grouped(docs.select("doc_id", "text"), shingle, distance)
    extra = groups.where("doc_id <> component_id").select("doc_id", "text_key")
    # Both sides go by a name of their own, whatever columns the table has.
    same = F.expr("own.doc_id = extra.doc_id and xxhash64(own.text) = extra.text_key")
    return docs.alias("own").join(extra.alias("extra"), same, "left_anti").select(docs.columns)
