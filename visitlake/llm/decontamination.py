"""Documents that hold benchmark passages, found by q-gram filtering.

Each benchmark text is cut into overlapping pieces of ``PIECE`` characters. If a
document holds a piece with at most ``e`` edits, both share at least
``n + 1 - q (e + 1)`` q-grams, and these lie on nearby diagonals. Shared q-grams
are counted in overlapping diagonal bands; bands that reach the bound are aligned,
within a band, to verify the edits. Texts under ``SHORTEST`` characters must stand in
a document word for word. Letter case and the width of white space don't count.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.llm.codepoints import grams, joined
from visitlake.llm.storage import bounded_batches

Q = 8
PIECE = 100
ERROR_SHARE = 0.08
SHORTEST = 30
BLOCK_CHARS = 4_000_000
WORD = re.compile(r"\w+")


def plain(text: str | None) -> str:
    """Lower case with single spaces; a null counts as empty."""
    return " ".join(text.lower().split()) if text else ""


def edits_within(pattern: str, text: str, most: int, drift: int | None = None) -> int | None:
    """The least number of edits that turn ``pattern`` into some part of ``text``
    near its main diagonal, or None if it takes over ``most``. The part may begin and
    end up to ``drift`` characters, by default ``4 * most``, after the place where it
    would at the start of ``text``."""
    if pattern in text:
        return 0
    width = (4 * most if drift is None else drift) + 1
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = np.concatenate([chars, np.zeros(len(pattern) + width, np.uint32)])
    steps = np.arange(width)
    row = np.zeros(width, np.int64)  # row[d]: pattern[:i] ends at text[i + d]
    for i, c in enumerate(pattern):
        best = row + (chars[i : i + width] != ord(c))
        best[:-1] = np.minimum(best[:-1], row[1:] + 1)
        # Insertions run along the row: a running minimum of cost less distance.
        row = np.minimum.accumulate(best - steps) + steps
        if row.min() > most:
            return None
    return int(row.min())


class PassageIndex:
    """q-grams of a bounded set of benchmark texts."""

    def __init__(self, items: list[tuple[int, str]], q: int = Q) -> None:
        self.q, self.pieces, self.items = q, [], []
        # Short texts by their first word, with its place in them.
        self.short: defaultdict[str, list[tuple[str, int, int]]] = defaultdict(list)
        for item_id, text in items:
            own = plain(text)
            if len(own) < SHORTEST:
                if word := WORD.search(own):
                    self.short[word[0]].append((own, word.start(), item_id))
                continue
            last = max(0, len(own) - PIECE)
            for start in sorted({*range(0, last, PIECE // 2), last}):
                self.pieces.append(own[start : start + PIECE])
                self.items.append(item_id)
        self.sizes = np.array([len(p) for p in self.pieces])
        self.edits = np.floor(self.sizes * ERROR_SHARE).astype(np.int64)
        self.bound = np.maximum(1, self.sizes + 1 - q * (self.edits + 1))
        points, starts = joined(self.pieces, gap=q)
        hashes = grams(points, q)
        piece = np.repeat(np.arange(len(self.pieces)), np.diff(starts))[: len(hashes)]
        offset = np.arange(len(hashes)) - starts[piece]
        whole = offset <= self.sizes[piece] - q
        order = np.argsort(hashes[whole], kind="stable")
        self.hashes, self.piece, self.offset = hashes[whole][order], piece[whole][order], offset[whole][order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.hashes >> np.uint64(42)] = True

    def search_short(self, texts: list[str]) -> list[tuple[int, int, int, int]]:
        """Like :func:`search`, for the short texts: whole words without edits."""
        found: dict[tuple[int, int], int] = {}
        for i, text in enumerate(texts if self.short else []):
            for word in WORD.finditer(text):
                for own, lead, item in self.short.get(word[0], ()):
                    start = word.start() - lead
                    end = start + len(own)
                    whole = not (WORD.match(own[-1]) and WORD.match(text[end : end + 1]))
                    if start >= 0 and whole and text.startswith(own, start):
                        found.setdefault((i, item), start)
        return [(i, item, start, 0) for (i, item), start in found.items()]

    def search(self, texts: list[str]) -> list[tuple[int, int, int, int]]:
        """``text number, item_id, position, edits`` of verified pieces, the first
        one for each text and item; positions count in :func:`plain` text."""
        if not len(self.hashes):
            return []
        points, starts = joined(texts, gap=self.q)
        hashes = grams(points, self.q)
        at = np.flatnonzero(self.seen[hashes >> np.uint64(42)])
        low = np.searchsorted(self.hashes, hashes[at])
        times = np.searchsorted(self.hashes, hashes[at], "right") - low
        at, low, times = at[times > 0], low[times > 0], times[times > 0]
        entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        place, piece = np.repeat(at, times), self.piece[entry]
        diagonal = place - self.offset[entry] + PIECE
        # Bands twice as wide as the drift that edits allow, each half over the next.
        reach = int(self.edits.max()) + 1
        band = diagonal // reach
        keys = np.concatenate([piece * (len(points) + PIECE) + band, piece * (len(points) + PIECE) + band - 1])
        keys = keys[np.concatenate([band, band - 1]) >= 0]
        key, count = np.unique(keys, return_counts=True)
        piece, band = key // (len(points) + PIECE), key % (len(points) + PIECE)
        good = count >= self.bound[piece]
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for p, b in zip(piece[good].tolist(), band[good].tolist()):
            start = b * reach - PIECE
            text = int(np.searchsorted(starts, min(max(start + PIECE // 2, 0), len(points) - 1), "right")) - 1
            for own in {text, int(np.searchsorted(starts, max(start, 0), "right")) - 1}:
                if own >= len(texts) or (own, self.items[p]) in found:
                    continue
                begin = start - int(starts[own])
                part = texts[own][max(0, begin) : max(0, begin + len(self.pieces[p]) + 3 * reach)]
                # A passage at the text's start still needs the whole band.
                part, begin = "\0" * -begin + part, max(0, begin)
                edits = edits_within(self.pieces[p], part, int(self.edits[p]), 3 * reach)
                if edits is not None:
                    found[own, self.items[p]] = (begin, edits)
        return [(text, item, begin, edits) for (text, item), (begin, edits) in sorted(found.items())]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, position, edits`` for every document of ``docs(doc_id,
    text)`` that holds a passage of ``benchmark(item_id, text)``.

    The benchmark is taken in blocks of bounded size, each compared with all
    documents. Passages shorter than a piece must match as a whole, and those under
    :data:`SHORTEST` characters without edits, from word to word. Texts without any
    letter or digit name nothing and are passed over."""
    spark = docs.sparkSession
    bounded_batches(spark)
    items = benchmark.select("item_id", "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    id_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, position long, edits int"
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(PassageIndex([(r["item_id"], r["text"]) for r in own]))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                texts = [plain(t) for t in pdf["text"]]
                hits = index.value.search(texts) + index.value.search_short(texts)
                ids = pdf["doc_id"].tolist()
                yield pd.DataFrame([(ids[t], *rest) for t, *rest in hits], columns=["doc_id", "item_id", "position", "edits"])

        part = docs.select("doc_id", "text").mapInPandas(search, schema)
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage. Rows without
    an id can't be named and stay."""
    found = benchmark_matches(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
