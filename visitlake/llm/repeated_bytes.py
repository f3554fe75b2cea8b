"""Removal of byte strings that stand at an earlier place too, by suffix sorting.

Every string of ``length`` bytes is looked up. To let tasks work apart, strings are
dealt by their anchor, the least hash of their :data:`GRAM`-byte parts, so equal
strings meet whatever stands around them. Texts are cut into runs of strings with
one anchor; runs whose anchor stands at one place can't repeat and go no further. The others
are sorted by suffixes, and neighbours that share ``length`` bytes are equal strings.

Equal texts are sorted once. An anchor that occurs over :data:`COMMON` times would
outgrow a task, so its strings are compared by their SHA-256 digests instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.llm.storage import bounded_batches, store
from visitlake.llm.suffixes import common_prefixes, suffix_array

LENGTH = 100
# Bytes hashed for an anchor, a power of two.
GRAM = 32
# Occurrences of an anchor that one task sorts.
COMMON = 50_000
# Bytes handled at a time.
BLOCK = 1 << 20
# Runs also end where their start is a multiple of this, so that they stay short.
RUN = 1024


def anchors(text: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """The least hash among the parts of every string of ``length`` bytes, and where
    that part stands. ``text`` has :data:`BLOCK` strings at most."""
    hashes, size = text.astype(np.uint64) + np.uint64(1), 1
    while 2 * size <= min(GRAM, length):
        factor = np.uint64(pow(0x9E3779B97F4A7C15, size, 1 << 64))
        hashes, size = hashes[:-size] * factor + hashes[size:], 2 * size
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    # The place takes the low bits, so the first of equal parts is found.
    places = np.uint64(2 * BLOCK - 1)
    least = hashes & ~places | np.arange(len(hashes), dtype=np.uint64)
    parts, have = length - size + 1, 1
    while have < parts:
        more = min(have, parts - have)
        least, have = np.minimum(least[: len(least) - more], least[more:]), have + more
    at = (least & places).astype(np.int64)
    return hashes[at].view(np.int64), at


def anchored_runs(texts: list[bytes], length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings with one anchor: the text's number, the start of the run's
    first string and of the one after its last, the anchor, and whether the anchor
    stands at several places of the run, which may then hold equal strings."""
    whole = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    begins = ends - [len(t) for t in texts]
    for begin in range(0, len(whole) - length + 1, BLOCK):
        anchor, at = anchors(whole[begin : begin + BLOCK + length - 1], length)
        fresh = np.ones(len(anchor), bool)
        np.not_equal(anchor[1:], anchor[:-1], out=fresh[1:])
        met, last = np.searchsorted(ends, [begin, begin + len(anchor) - 1], "right")
        for i in range(met, last + 1):
            fresh[max(begins[i] - begin, (begins[i] - begin) % RUN) : max(0, ends[i] - begin) : RUN] = True
        first = np.flatnonzero(fresh)
        # A run lasts until the next one or the text's last string.
        own = np.searchsorted(ends, first + begin, "right")
        until = np.minimum(np.append(first[1:], len(anchor)), ends[own] - length + 1 - begin)
        inside = until > first
        first, own, until = first[inside], own[inside], until[inside]
        start = first + begin - begins[own]
        yield own, start, start + until - first, anchor[first], at[first] != at[until - 1]


def earlier_copies(runs: list[tuple[int, int, bytes]], length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """Strings of ``runs`` (document, start, bytes) that start earlier in them too,
    as ``(document, first start, end of starts)``."""
    leads: dict[bytes, tuple[int, int]] = {}
    for doc, start, text in runs:
        leads[text] = min(leads.get(text, (doc, start)), (doc, start))
    for doc, start, text in runs:
        if leads[text] != (doc, start):
            yield doc, start, start + len(text) - length + 1

    joined = np.frombuffer(b"".join(leads), np.uint8)
    sizes = np.array([len(t) for t in leads])
    doc, start = (np.repeat(x, sizes) for x in np.array(list(leads.values()), np.int64).T)
    at = np.arange(len(joined)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = suffix_array(joined, length)
    order = order[(at <= np.repeat(sizes, sizes) - length)[order]]
    same = common_prefixes(joined, order, length) >= length
    group = np.cumsum(~same)
    among = same | np.append(same[1:], False)
    order, group = order[among], group[among]
    order = order[np.lexsort(((start + at)[order], doc[order], group))]
    copies = np.zeros(len(joined) + 1, bool)
    copies[order[1:][group[1:] == group[:-1]]] = True
    first = np.flatnonzero(copies[:-1] & ~(np.append(False, copies[:-2]) & (at > 0)))
    last = np.flatnonzero(copies[:-1] & ~(copies[1:] & (np.append(at[1:], 0) > 0)))
    yield from zip(doc[first].tolist(), (start + at)[first].tolist(), ((start + at)[last] + 1).tolist())


def _find_runs(parts: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for own, start, until, anchor, several in anchored_runs(pdf["body"].tolist(), length):
                yield pd.DataFrame({"doc": pdf["doc"].to_numpy()[own], "start": start.astype(np.int32), "until": until.astype(np.int32),
                                    "anchor": anchor, "several": several})

    return parts.select("doc", "body").mapInPandas(find, "doc long, start int, until int, anchor long, several boolean")


def _sort_runs(groups: DataFrame, length: int) -> DataFrame:
    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for pdf in batches:
            for runs in pdf["runs"]:
                held += [(r["doc"], r["start"], r["body"]) for r in runs]
                size += sum(len(r["body"]) for r in runs)
                if size >= BLOCK:
                    yield pd.DataFrame(earlier_copies(held, length), columns=["doc", "start", "until"])
                    held, size = [], 0
        if held:
            yield pd.DataFrame(earlier_copies(held, length), columns=["doc", "start", "until"])

    return groups.mapInPandas(sort, "doc long, start int, until int")


def repeated_strings(parts: DataFrame, length: int = LENGTH, common: int = COMMON) -> DataFrame:
    """Strings of ``parts(doc, body)`` that start earlier too, by ``doc`` and then by
    place: ``doc, start, until``, where ``until`` ends the range of their starts."""
    runs = _find_runs(parts, length)
    often = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.max("several").alias("several")).where("n > 1 or several")
    often = store(often.select("anchor", (F.col("n") > common).alias("common")), "anchors")
    own = runs.drop("several").join(often, "anchor").groupBy("doc").agg(F.collect_list(F.struct("start", "until", "anchor", "common")).alias("runs"))
    body = lambda start, size: F.substring("body", start + 1, size)
    cut = lambda run: F.struct(run["anchor"].alias("anchor"), run["common"].alias("common"), run["start"].alias("start"),
                               run["until"].alias("until"), body(run["start"], run["until"] - run["start"] + (length - 1)).alias("body"))
    cuts = parts.join(own, "doc").select("doc", F.inline(F.transform("runs", cut)))

    rare = cuts.where("not common").groupBy("anchor").agg(F.collect_list(F.struct("doc", "start", "body")).alias("runs")).select("runs")
    found = _sort_runs(rare, length)
    if often.where("common").isEmpty():
        return found
    each = cuts.where("common").select("doc", "start", "body", F.explode(F.sequence(F.lit(0), F.col("until") - F.col("start") - 1)).alias("at"))
    each = each.select("doc", (F.col("start") + F.col("at")).alias("start"), F.unhex(F.sha2(body(F.col("at"), F.lit(length)), 256)).alias("digest"))
    first = each.groupBy("digest").agg(F.min(F.struct("doc", "start")).alias("first"))
    later = each.join(first, "digest").where(F.struct("doc", "start") != F.col("first"))
    return found.unionByName(later.select("doc", "start", (F.col("start") + 1).alias("until")))


def without_strings(text: bytes, starts: list[tuple[int, int]], length: int = LENGTH) -> tuple[bytes, int]:
    """``text`` without the strings that start in the given ranges, and the number of
    connected pieces removed."""
    kept, pieces, end = [], 0, -1
    done = 0
    for start, until in sorted(starts):
        if start > end:
            kept.append(text[done:start])
            pieces += 1
        end = max(end, until + length - 1)
        done = end
    return b"".join(kept) + text[done:], pieces


def _cut(body: Column, starts: Column, length: int) -> Column:
    @F.pandas_udf("body binary, pieces long")
    def cut(bodies: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        done = [(b, 0) if r is None else without_strings(b, [(x["start"], x["until"]) for x in r], length) for b, r in zip(bodies, ranges)]
        return pd.DataFrame(done, columns=["body", "pieces"])

    return cut(body, starts)


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH, common: int = COMMON) -> DataFrame:
    """``doc_id, body, kept, pieces`` for every row of ``docs(doc_id, text)``: the text
    as UTF-8 bytes, what is left of it, and the number of pieces removed. Bytes go
    that belong to a string of ``length`` bytes which also starts earlier: in a
    document of smaller doc_id, or before in the same one.

    A null text is empty. Null ids come last, and the greatest long is taken for
    null. Rows that share their id and text are one document. If rows share an id but
    not the text, only the text with the least digest takes part, and the others stay
    whole."""
    bounded_batches(docs.sparkSession)
    last = F.lit((1 << 63) - 1)
    texts = docs.select(F.coalesce("doc_id", last).alias("doc"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("body"))
    named = texts.groupBy("doc").agg(F.min(F.md5("body")).alias("digest"))
    leads = named.groupBy("digest").agg(F.min("doc").alias("lead"))
    roles = store(named.join(leads, "digest").select("doc", "digest", (F.col("doc") == F.col("lead")).alias("leads")), "text-roles")
    # All joins of texts are by document alone, so they read one exchange of the texts.
    known = texts.join(roles, "doc")
    takes_part = F.md5("body") == F.col("digest")
    found = repeated_strings(known.select("doc", F.when(F.col("leads") & takes_part, F.col("body")).otherwise(F.lit(b"")).alias("body")), length, common)
    starts = found.groupBy("doc").agg(F.collect_list(F.struct("start", "until")).alias("starts"))
    whole = F.array(F.struct(F.lit(0).alias("start"), (F.length("body") - (length - 1)).alias("until")))
    starts_of = F.when(takes_part, F.when(F.col("leads"), F.col("starts")).when(F.length("body") >= length, whole))
    return known.join(starts, "doc", "left").select(F.nullif("doc", last).alias("doc_id"), "body", _cut(F.col("body"), starts_of, length).alias("left")).select(
        "doc_id", "body", F.col("left.body").alias("kept"), "left.pieces")
