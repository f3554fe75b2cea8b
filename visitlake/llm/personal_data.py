"""Personal data in text: addresses, network addresses, card and phone numbers.

Exact patterns find the plain cases. A semi-Markov conditional random field adds
spans that the patterns miss: it scores whole spans of neighbouring pieces
(groups of digits, words with an at sign) by features of the span as a whole,
and chooses boundaries and kinds together. Its training data are the spans that
the patterns find; pieces that look like a kind but fail its check are left out
of training, since nobody has said what they are.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.llm.storage import bounded_batches

KINDS = ("email", "ip", "card", "phone")
MAX_PIECES = 6
TRAIN_ROWS = 2000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always starts at the first digit of its run, so later ones aren't tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans that meet their kind's pattern and check, and those that only meet
    the pattern."""
    good: list[Span] = []
    failed: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            good.append((start, 0, m.end()))
            free = m.end()
        else:
            free = at + 1
        at = text.find("@", free)
    for kind, pattern, holds in (
        (1, _IP, lambda s: all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in s.split("."))),
        (2, _CARD, lambda s: 12 <= len(d := _digits(s)) <= 19 and luhn(d)),
        (3, _PHONE, lambda s: 9 <= len(_digits(s)) <= 15),
    ):
        for m in pattern.finditer(text):
            (good if holds(m[0]) else failed).append((m.start(), kind, m.end()))
    return sorted(good), failed


# Pieces: words with a digit or an at sign, without punctuation around them.
_ANCHOR = re.compile(r"[0-9@]")
_EDGE = ".,;:!?*#$%&|\"'<>[]{}"


def regions(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of pieces with one character between them at most."""
    run: list[tuple[int, int]] = []
    pos = 0
    while m := _ANCHOR.search(text, pos):
        start, end = m.start(), m.end()
        while start > pos and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        pos = end
        while start < end and text[start] in _EDGE:
            start += 1
        while end > start and text[end - 1] in _EDGE:
            end -= 1
        if run and start > run[-1][1] + 1:
            yield run
            run = []
        run.append((start, end))
    if run:
        yield run


def features(text: str, start: int, end: int, pieces: int) -> np.ndarray:
    """What a span looks like as a whole."""
    span = text[start:end]
    digits = sum(c.isdigit() for c in span)
    letters = sum(c.isalpha() for c in span)
    groups = re.findall("[0-9]+", span)
    local, _, domain = span.partition("@")
    return np.array([
        1.0, pieces - 1, span.count("@") == 1 and bool(local) and "." in domain.strip("."), "@" in span,
        letters > 0, digits == len(span), digits in range(9, 13), digits in range(13, 20), digits > 19, digits < 7,
        len(groups) == 4 and span.count(".") == 3 and all(len(g) <= 3 for g in groups) and letters == 0,
        span.startswith("+"), "(" in span and ")" in span, len(groups) > 1 and letters == 0,
        letters == 0 and digits + sum(c in " ().-+" for c in span) == len(span),
        span.count("(") != span.count(")"),
    ], float)


N_FEATURES = 16


class SpanModel:
    """Weights by kind and feature. A piece outside all spans scores 0."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights

    def spans(self, text: str, pieces: list[tuple[int, int]]) -> list[Span]:
        """The best cut of a run of pieces into spans and plain pieces."""
        n = len(pieces)
        best, back = [0.0] * (n + 1), [(0, -1)] * (n + 1)
        for end in range(1, n + 1):
            best[end], back[end] = best[end - 1], (end - 1, -1)
            for start in range(max(0, end - MAX_PIECES), end):
                scores = self.weights @ features(text, pieces[start][0], pieces[end - 1][1], end - start)
                kind = int(scores.argmax())
                if best[start] + scores[kind] > best[end]:
                    best[end], back[end] = best[start] + float(scores[kind]), (start, kind)
        out = []
        while n:
            start, kind = back[n]
            if kind >= 0:
                out.append((pieces[start][0], kind, pieces[n - 1][1]))
            n = start
        return out[::-1]

    def find(self, text: str | None) -> tuple[list[Span], list[Span]]:
        """Spans by pattern, and all spans. Spans of the model that touch one
        found by pattern are dropped."""
        if not text or not _ANCHOR.search(text):
            return [], []
        base, _ = pattern_spans(text)
        taken = sorted((s, e) for s, _, e in base)
        starts, ends = [s for s, _ in taken], list(accumulate((e for _, e in taken), max))

        def touches(start: int, end: int) -> bool:
            """Whether a span by pattern touches this one: of those that start
            before its end, the last to end does."""
            before = bisect_left(starts, end)
            return before > 0 and ends[before - 1] > start

        more = []
        for run in regions(text):
            run = [p for p in run if not touches(*p)]
            more += [x for x in self.spans(text, run) if not touches(x[0], x[2])]
        return base, sorted(base + more)


def fit(texts: list[str], steps: int = 400) -> SpanModel:
    """Maximum conditional likelihood over all cuts of each run, with a ridge
    penalty, by Adam. Runs that hold a failed match are left out."""
    runs: dict[tuple, list] = {}
    for text in texts:
        good, failed = pattern_spans(text)
        for run in regions(text):
            inside = [x for x in good if run[0][0] <= x[0] and x[2] <= run[-1][1]]
            if len(run) > 40 or any(s < run[-1][1] and run[0][0] < e and not any(a <= s and e <= b for a, _, b in inside)
                                    for s, _, e in failed if e - s > 9):
                continue
            starts, ends = {p[0]: i for i, p in enumerate(run)}, {p[1]: i + 1 for i, p in enumerate(run)}
            truth = {(starts[s], ends[e]): k for s, k, e in inside if s in starts and e in ends}
            segments = [(a, b) for b in range(1, len(run) + 1) for a in range(max(0, b - MAX_PIECES), b)]
            seen = np.array([features(text, run[a][0], run[b - 1][1], b - a) for a, b in segments])
            runs.setdefault((len(run), seen.tobytes(), tuple(sorted(truth.items()))), [0, segments, seen, truth])[0] += 1
    weights = np.zeros((len(KINDS), N_FEATURES))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope = 0.01 * weights
        for (n, _, _), (times, segments, seen, truth) in runs.items():
            scores = np.exp(np.clip(seen @ weights.T, -30, 30))
            total = scores.sum(1)
            ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
            ahead[0] = behind[n] = 1
            for b in range(1, n + 1):
                ahead[b] = ahead[b - 1]
                for i, (a, e) in enumerate(segments):
                    if e == b:
                        ahead[b] += ahead[a] * total[i]
            for a in range(n - 1, -1, -1):
                behind[a] = behind[a + 1]
                for i, (s, e) in enumerate(segments):
                    if s == a:
                        behind[a] += total[i] * behind[e]
            share = np.array([ahead[a] * behind[b] for a, b in segments])[:, None] * scores / ahead[n]
            for i, s in enumerate(segments):
                if s in truth:
                    share[i, truth[s]] -= 1
            slope += (1 + np.log(times)) * share.T @ seen  # rare shapes count too
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights = weights - 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return SpanModel(weights)


def train(docs: DataFrame, rows: int = TRAIN_ROWS) -> SpanModel:
    """Fit on at most ``rows`` runs of pieces from the texts of ``docs``, chosen
    by a hash of the run. Without any, no spans are added to the patterns'."""
    bounded_batches(docs.sparkSession)

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = {text[max(0, run[0][0] - 2) : run[-1][1] + 2] for text in pdf["text"] if text for run in regions(text)}
            yield pd.DataFrame({"run": [x for x in found if len(x) <= 400]}, dtype=object)

    chosen = (docs.select("text").mapInPandas(runs, "run string").distinct()
              .orderBy(F.xxhash64("run"), "run").limit(rows).collect())
    return fit([r["run"] for r in chosen])


def personal_data(text: Column, model: SpanModel) -> Column:
    """``base`` and ``spans``: arrays of ``kind, start, end`` in code points, end
    exclusive, by start and then kind. Null and empty texts have none."""
    schema = "struct<base:array<struct<kind:string,start:int,end:int>>,spans:array<struct<kind:string,start:int,end:int>>>"

    @F.pandas_udf(schema)
    def find(texts: pd.Series) -> pd.DataFrame:
        named = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans]
        found = [model.find(t) for t in texts]
        return pd.DataFrame({"base": [named(b) for b, _ in found], "spans": [named(a) for _, a in found]})

    return find(text)
