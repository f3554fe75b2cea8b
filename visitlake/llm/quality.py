"""Document quality scores by kernel ridge regression.

A text is described by a few statistics (shares of character classes, lengths of
words and lines, repetition). Random Fourier features of them approximate a
Gaussian kernel; the normal equations of a ridge regression are summed over all
labelled documents in parallel; isotonic regression turns its output into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.llm.storage import bounded_batches, store

FEATURES = 192
RIDGE = 1e-3
BINS = 1000
STATISTICS = (
    "log_chars", "log_words", "letters", "digits", "spaces", "upper", "marks", "rare_marks", "word_chars",
    "long_words", "distinct_words", "top_word", "marked_words", "upper_words", "word_repeats", "line_words",
    "distinct_lines", "one_mark", "ascii",
)
_UPPER = np.zeros(256, bool)
_UPPER[ord("A") : ord("Z") + 1] = True


def statistics(text: str | None) -> list[float]:
    """The figures named in :data:`STATISTICS`. Null and empty texts give zeros."""
    if not text:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    size = counts.sum()
    spaces = counts[[9, 10, 11, 12, 13, 32]].sum()
    digits, upper, lower = counts[48:58].sum(), counts[65:91].sum(), counts[97:123].sum()
    wide = counts[128:].sum()
    marks = size - spaces - digits - upper - lower - wide
    usual = counts[[ord(c) for c in ".,'\"-?!:;()"]].sum()
    words = text.split()
    n = max(1, len(words))
    seen: dict[str, int] = {}
    for w in words:
        seen[w] = seen.get(w, 0) + 1
    lines = text.split("\n")
    return [
        np.log1p(len(text)), np.log1p(len(words)), (upper + lower + wide) / size, digits / size, spaces / size,
        upper / max(1, upper + lower), marks / size, (marks - usual) / size, len(text) / n / 10,
        sum(len(w) > 14 for w in seen) / max(1, len(seen)), len(seen) / n, max(seen.values(), default=0) / n,
        sum(c * (not w[-1].isalnum()) for w, c in seen.items()) / n, sum(c * w.isupper() for w, c in seen.items()) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n, np.log1p(n / len(lines)), len(set(lines)) / len(lines),
        sum(c for w, c in seen.items() if not any(x.isalnum() for x in w)) / n, 1 - wide / size,
    ]


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x``, the statistics of its text, for every row."""
    bounded_batches(docs.sparkSession)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "x": [statistics(t) for t in pdf["text"]]})

    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(rows, "doc_id string, x array<double>")


class QualityModel:
    """Scales, random projection, ridge weights and calibration curve."""

    def __init__(self, centre: np.ndarray, scale: np.ndarray, features: int = FEATURES, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        width = len(centre)
        self.centre, self.scale = centre, scale
        self.turn = rng.normal(size=(width, features)) / np.sqrt(width)
        self.phase = rng.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)
        self.curve = (np.array([0.0]), np.array([0.5]))

    def project(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        z = np.clip((x - self.centre) / self.scale, -5, 5) @ self.turn + self.phase
        return np.hstack([np.cos(z) * np.sqrt(2 / len(self.phase)), np.ones((len(x), 1))])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability that the label is 1."""
        return np.interp(self.project(x) @ self.weights, *self.curve)

    def column(self, x: Column) -> Column:
        """The score of a column of statistics."""

        @F.pandas_udf("double")
        def score(rows: pd.Series) -> pd.Series:
            return pd.Series(self.score(np.stack(rows)) if len(rows) else [], dtype=float)

        return score(x)


def isotonic(at: np.ndarray, ones: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve nearest to the shares ``ones / total`` (pool adjacent
    violators), as points to interpolate between. Each pool is drawn towards the
    overall share by one row."""
    mean = ones.sum() / total.sum()
    pools: list[list[float]] = []
    for a, k, n in zip(at, ones, total):
        pools.append([a * n, k, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last)]
    centres = np.array([a / n for a, _, n in pools])
    return centres, np.maximum.accumulate(np.array([(k + mean) / (n + 1) for _, k, n in pools]))


def train(described: DataFrame, labels: DataFrame, ridge: float = RIDGE) -> QualityModel:
    """Fit on every row of ``labels(doc_id, label 0/1)`` that ``described`` (from
    :func:`describe`) has. Null ids and labels are left out; without labels the
    score is 0.5 for all. Each half of the rows is calibrated by weights fitted to
    the other half."""
    rows = store(described.join(labels.where("doc_id is not null and label is not null")
                                .select(F.col("doc_id").cast("string").alias("doc_id"), F.col("label").cast("double").alias("label")),
                                "doc_id").select("x", "label", F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half")), "quality-train")
    width = len(STATISTICS)
    moments = rows.agg(F.count("*"), *[f(F.get("x", F.lit(i))) for i in range(width) for f in (F.avg, F.stddev_pop)]).first()
    if not moments[0]:
        return QualityModel(np.zeros(width), np.ones(width))
    model = QualityModel(np.array(moments[1::2]), np.maximum(np.array(moments[2::2]), 1e-6))
    side = FEATURES + 2

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, side, side))
        for pdf in batches:
            z = np.hstack([model.project(np.stack(pdf["x"])), pdf[["label"]].to_numpy()])
            for half in (0, 1):
                own = z[(pdf["half"] == half).to_numpy()]
                total[half] += own.T @ own
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = (rows.mapInPandas(equations, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
             .orderBy("cell").toPandas())
    halves = cells["value"].to_numpy().reshape(2, side, side)

    def solve(a: np.ndarray) -> np.ndarray:
        penalty = np.eye(side - 1) * max(1.0, a[-2, -2]) * ridge / FEATURES
        penalty[-1, -1] = 1e-9
        return np.linalg.solve(a[:-1, :-1] + penalty, a[:-1, -1])

    crossed = [solve(halves[1]), solve(halves[0])]
    model.weights = solve(halves.sum(0))

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = (model.project(np.stack(pdf["x"])) * np.stack([crossed[h] for h in pdf["half"]])).sum(1)
            yield pd.DataFrame({"bin": np.round(np.clip(out, -1, 2) * BINS).astype(int), "label": pdf["label"]})

    bins = (rows.mapInPandas(binned, "bin int, label double").groupBy("bin")
            .agg(F.sum("label").alias("ones"), F.count("*").alias("n")).orderBy("bin").toPandas())
    model.curve = isotonic(bins["bin"].to_numpy() / BINS, bins["ones"].to_numpy(), bins["n"].to_numpy(float))
    return model
