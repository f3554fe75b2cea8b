"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram of 4, 6, 8 or 10 characters is a feature, present or absent, scaled by its
naive Bayes log-count ratio: how much more often toxic texts hold it than clean
ones. A logistic regression over the scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlake.llm.codepoints import grams, joined
from visitlake.llm.storage import bounded_batches, store

SIZES = (4, 6, 8, 10)
# Hashes are looked up by their first bits before they are searched for.
SCREEN_BITS = 22
FEATURES = 20_000
TRAIN_ROWS = 20_000
# A task counts the n-grams in one slice of all hashes, about so many.
COUNTED = 10_000_000


def _present(texts: Iterable[str | None]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The text number of each position, and each size's hashed n-grams from
    there. Texts are lower-cased, with one space between words and at both ends;
    nulls count as empty."""
    plain = [f" {' '.join(t.lower().split())} " if t else "" for t in texts]
    points, starts = joined(plain, gap=max(SIZES))
    owner = np.repeat(np.arange(len(plain), dtype=np.int32), np.diff(starts))
    known, have, found = None, 0, []
    for size in SIZES:
        known = grams(points, size, known, have)
        have = size
        own = known * np.uint64(0xD6E8FEB86659FD93)
        own[points[: len(own)] == 0] = 0  # from a gap into the next text
        found.append(own)
    return owner, found


def _pairs(owner: np.ndarray, found: list[np.ndarray], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs; a feature is a place in the sorted ``hashes``."""
    shift = np.uint64(64 - SCREEN_BITS)
    seen = np.zeros(1 << SCREEN_BITS, bool)
    seen[hashes >> shift] = True
    width = len(hashes) + 1
    keys = []
    for ids in found:
        at = np.flatnonzero(seen[ids >> shift])
        place = np.searchsorted(hashes, ids[at])
        same = hashes[np.minimum(place, len(hashes) - 1)] == ids[at]
        keys.append(owner[at[same]].astype(np.int64) * width + place[same])
    return np.divmod(np.unique(np.concatenate(keys)), width)


def _counts(batches: Iterator[pd.DataFrame], part: int, parts: int) -> Iterator[pd.DataFrame]:
    """In how many clean and toxic texts n-grams occur, by their full hashes, for
    one of ``parts`` slices of all hashes. N-grams of a single text are left out."""
    first, last = np.uint64(max(1, 2**64 * part // parts)), np.uint64(2**64 * (part + 1) // parts - 1)
    held: list[list[np.ndarray]] = [[np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]]
    for pdf in batches:
        label = pdf["label"].to_numpy()
        owner, found = _present(pdf["text"])
        for ids in found:
            at = np.flatnonzero((ids >= first) & (ids <= last))
            # Equal hashes stay in the order of their texts, so repeats are neighbours.
            at = at[np.argsort(ids[at], kind="stable")]
            ids, text = ids[at], owner[at]
            new = np.ones(len(ids), bool)
            new[1:] = (ids[1:] != ids[:-1]) | (text[1:] != text[:-1])
            toxic = label[text] == 1
            held[0].append(ids[new & ~toxic])
            held[1].append(ids[new & toxic])
    clean, toxic = map(np.concatenate, held)
    hashes, n = np.unique(np.concatenate([clean, toxic]), return_counts=True)
    own, times = np.unique(toxic, return_counts=True)
    of_toxic = np.zeros(len(n), np.int64)
    of_toxic[np.searchsorted(hashes, own)] = times
    some = n > 1
    yield pd.DataFrame({"feature": hashes[some].view(np.int64), "clean": (n - of_toxic)[some], "toxic": of_toxic[some]})


def _descend(texts: list[np.ndarray], ratio: np.ndarray, y: np.ndarray, steps: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression with a small ridge penalty, by Adam on all texts, each
    given as its features. Returns weights by feature and the bias.

    The rarer label counts more, by the root of how much rarer it is: otherwise
    texts with few known marks all fall to the common label."""
    width = len(ratio)
    rarer = np.sqrt((y == 0).sum() / (y == 1).sum())
    importance = np.where(y == 1, max(1, rarer), max(1, 1 / rarer))
    # Some texts at a time, so that no array grows with the training set.
    parts = []
    for at in range(0, len(texts), 1000):
        own = texts[at : at + 1000]
        sizes = np.array([len(t) for t in own])
        parts.append((np.concatenate(own), sizes, np.repeat(np.arange(len(own), dtype=np.int32), sizes),
                      y[at : at + 1000], importance[at : at + 1000]))
    w = np.zeros(width + 1)
    first, second = np.zeros(width + 1), np.zeros(width + 1)
    for t in range(1, steps + 1):
        scaled, slope = w[:width] * ratio, np.zeros(width + 1)
        for ids, sizes, row, truth, weight in parts:
            z = np.bincount(row, scaled[ids], minlength=len(sizes)) + w[width]
            off = weight * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - truth)
            slope[:width] += np.bincount(ids, off[row], minlength=width)
            slope[width] += off.sum()
        slope[:width] *= ratio
        slope /= importance.sum()
        slope[:width] += 1e-3 * w[:width]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w -= 0.05 * first / (1 - 0.9**t) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
    return w[:width] * ratio, float(w[width])


class ToxicityModel:
    """Weights of n-grams, in the order of their sorted ``hashes``."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, bias: float) -> None:
        self.hashes, self.weights, self.bias = hashes, weights, bias

    def score(self, texts: pd.Series) -> np.ndarray:
        """Probability that each text is toxic; nulls count as empty."""
        owner, found = _present(texts)
        row, feature = _pairs(owner, found, self.hashes)
        z = np.bincount(row, self.weights[feature], minlength=len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def column(self, text: Column) -> Column:
        """The score of a text column."""

        @F.pandas_udf(T.DoubleType())
        def score(texts: pd.Series) -> pd.Series:
            return pd.Series(self.score(texts))

        return score(text)


@contextmanager
def separate_unions(spark: SparkSession) -> Iterator[None]:
    """Within this, each part of a union keeps tasks of its own. Otherwise Spark puts
    parts of one task each together into a single task."""
    key = "spark.sql.unionOutputPartitioning"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Fit on ``labels(doc_id, label 0/1)`` and the texts of ``docs``.

    About ``rows`` labelled rows are used if there are more, chosen by a hash of
    their id, so the labels can be sent to all tasks and the features fit the caller. Rows with a
    null id or label are left out. Without both labels present every text scores
    the share of toxic labels, 0 if there are none."""
    spark = docs.sparkSession
    bounded_batches(spark)
    usable = labels.where("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, usable.count()))) < rows)
    texts = store(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .select("label", "text").repartition(8), "toxicity-train")
    sizes = texts.groupBy("label").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("chars")).collect()
    n = {r["label"]: r["n"] for r in sizes}
    if not n.get(0) or not n.get(1):
        share = (n.get(1, 0) + 1e-6) / (sum(n.values()) + 2e-6) if n else 1e-6
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))

    # The statistic that compares two shares ranks the features.
    share = lambda label: (F.col(("clean", "toxic")[label]) + 1) / F.lit(n[label] + 2.0)
    mean = (F.col("clean") + F.col("toxic") + 2) / F.lit(n[0] + n[1] + 4.0)
    # Each task reads all training texts, so no n-gram has to be sent to another one.
    parts = len(SIZES) * sum(r["chars"] or 0 for r in sizes) // COUNTED + 1
    counts = [texts.coalesce(1).mapInPandas(lambda batches, part=part: _counts(batches, part, parts), "feature long, clean long, toxic long")
              for part in range(parts)]
    best = (reduce(DataFrame.unionByName, counts)
            .select("feature", F.log(share(1) / share(0)).alias("ratio"),
                    (F.abs(share(1) - share(0)) / F.sqrt(mean * (1 - mean + 1e-9))).alias("weight"))
            .orderBy(F.desc("weight"), "feature").limit(FEATURES))
    with separate_unions(spark):
        best = best.toPandas()
    hashes = best["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    hashes, ratio = hashes[order], best["ratio"].to_numpy()[order]

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            owner, found = _present(pdf["text"])
            row, feature = _pairs(owner, found, hashes)
            cuts = np.searchsorted(row, np.arange(len(pdf) + 1))
            own = [feature[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pd.DataFrame({"label": pdf["label"], "features": own})

    seen = texts.mapInPandas(features, "label int, features binary").toPandas()
    weights, bias = _descend([np.frombuffer(b, np.int32) for b in seen["features"]], ratio, seen["label"].to_numpy())
    return ToxicityModel(hashes, weights, bias)
