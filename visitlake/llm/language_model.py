"""A hidden Markov language model over all documents.

Words are counted over the whole corpus. The most frequent ones are symbols of
their own; every other word belongs to one of a fixed number of classes, by its
last letters, and has a share of its class from its count. Baum-Welch training
fits hidden states to the symbol sequences: each round, expected counts are
summed over all partitions. A text's probability is that of its symbols, by the
scaled forward recursion, times its words' shares of their classes.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.llm.storage import bounded_batches, store

STATES = 6
SYMBOLS = 2048
CLASSES = 64
ROUNDS = 4
# Words that make up at least one in so many tokens are held by every task, so
# there are at most as many; other words are looked up by a join.
KNOWN_SHARE = 200_000
BLOCK = 128
# About so many texts are looked at for the first guess of the states.
FIRST_TEXTS = 300
COUNTED_WORDS = 400_000


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, upper-case ASCII letters as lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_class(word: bytes) -> int:
    """The class of a word that isn't a symbol of its own."""
    return zlib.crc32(word[-2:]) % CLASSES


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (bytes) and ``n`` over all texts. The end of a text is counted as
    the empty word; null texts count as empty."""
    bounded_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        give = lambda: pa.record_batch([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(tokens(text))
            seen[b""] += batch.num_rows
            if len(seen) > COUNTED_WORDS:
                yield give()
                seen.clear()
        yield give()

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _blocks(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Symbol sequences cut to rows of :data:`BLOCK`, filled up with -1, and the
    text of each row."""
    rows = [-(-len(t) // BLOCK) for t in texts]
    out = np.full((sum(rows), BLOCK), -1, np.int32)
    at = 0
    for text, n in zip(texts, rows):
        out[at : at + n].reshape(-1)[: len(text)] = text
        at += n
    return out, np.repeat(np.arange(len(texts)), rows)


class HiddenMarkovModel:
    """Start, transition and emission probabilities; emissions by symbol and state."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> None:
        self.start, self.move, self.emit = start, move, emit

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """The exact log10 probability of each symbol sequence.

        Each block's recursion runs from every state at once, so that blocks of all
        texts advance together; then the blocks of a text are chained."""
        blocks, owner = _blocks(texts)
        emit = np.vstack([self.emit, np.ones(len(self.start))])  # -1: nothing is emitted
        ahead = np.broadcast_to(np.eye(len(self.start)), (len(blocks), *self.move.shape)).copy()
        scale = np.zeros(len(blocks))
        first = np.ones(len(blocks), bool)
        first[1:] = owner[1:] != owner[:-1]
        for t in range(BLOCK):
            on = blocks[:, t] >= 0
            moved = ahead @ self.move
            if t == 0:
                moved[first] = ahead[first]
            ahead = np.where(on[:, None, None], moved, ahead) * emit[blocks[:, t]][:, None, :]
            if t % 16 == 15:
                size = ahead.max((1, 2))
                ahead /= size[:, None, None]
                scale += np.log10(size)
        out = np.zeros(len(texts))
        state = self.start
        for i, text in enumerate(owner):
            state = (self.start if first[i] else state) @ ahead[i]
            total = state.sum()
            out[text] += np.log10(total) + scale[i]
            state = state / total
        return out

    def expected(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected start, transition and emission counts. Blocks of long texts are
        taken as sequences of their own, starting from the model's long-run states."""
        blocks, owner = _blocks(texts)
        n, k = len(blocks), len(self.start)
        emit = np.vstack([self.emit, np.ones(k)])
        first = np.ones(n, bool)
        first[1:] = owner[1:] != owner[:-1]
        usual = np.linalg.matrix_power(self.move, 64)[0]
        seen = emit[blocks]
        ahead, scale = np.empty((BLOCK, n, k)), np.empty((BLOCK, n))
        now = np.where(first[:, None], self.start, usual)
        for t in range(BLOCK):
            now = (now if t == 0 else now @ self.move) * seen[:, t]
            scale[t] = now.sum(1)
            now = now / scale[t][:, None]
            ahead[t] = now
        behind = np.ones((n, k))
        moves, emitted = np.zeros((k, k)), np.zeros((len(self.emit), k))
        where, weight = [], []
        for t in range(BLOCK - 1, -1, -1):
            on = blocks[:, t] >= 0
            here = ahead[t] * behind
            here *= on[:, None] / here.sum(1)[:, None]
            where.append(np.where(on, blocks[:, t], 0))
            weight.append(here)
            if t:
                back = seen[:, t] * behind / scale[t][:, None]
                moves += (ahead[t - 1] * on[:, None]).T @ back
                behind = np.where(on[:, None], back @ self.move.T, behind)
        symbols, shares = np.concatenate(where), np.concatenate(weight)
        for state in range(k):
            emitted[:, state] = np.bincount(symbols, shares[:, state], minlength=len(self.emit))
        return weight[-1][first].sum(0), moves * self.move, emitted


def _unlike(texts: list[np.ndarray], size: int, states: int) -> np.ndarray:
    """Symbol counts of ``states`` texts that are as unlike each other as can be,
    each next one being the farthest from those before it."""
    shares = np.array([np.sqrt(np.bincount(t, minlength=size) / len(t)) for t in texts])
    order = [int(np.argmax([len(t) for t in texts]))]
    near = shares @ shares[order[0]]
    while len(order) < states:
        order.append(int(np.argmin(near)))
        near = np.maximum(near, shares @ shares[order[-1]])
    return shares[order].T ** 2


def _fit(symbols: DataFrame, counts: np.ndarray, states: int, rounds: int) -> HiddenMarkovModel:
    """Baum-Welch over ``symbols(symbols)``; ``counts`` are the symbols' totals. The
    states begin as the words of a few unlike texts, and tend to last."""
    share = lambda a, axis=None: a / a.sum(axis, keepdims=axis is not None)
    usual = share(counts + 0.5)[:, None]
    long = symbols.where(F.length("symbols") >= 2 * BLOCK)
    first = [np.frombuffer(r["symbols"], np.uint16) for r in
             long.where(F.pmod(F.xxhash64("symbols"), F.lit(max(1, long.count()))) < FIRST_TEXTS).limit(2 * FIRST_TEXTS).collect()]
    emit = 0.5 * usual + 0.5 * _unlike(first, len(counts), states) if first else np.repeat(usual, states, 1)
    model = HiddenMarkovModel(share(np.ones(states)), share(np.eye(states) * 9 * states + 1, 1), emit)
    cuts = np.cumsum([states, states * states])

    for _ in range(rounds):
        def expect(batches: Iterator[pd.DataFrame], model: HiddenMarkovModel = model) -> Iterator[pd.DataFrame]:
            total = 0
            for pdf in batches:
                total = total + np.concatenate([x.ravel() for x in model.expected([np.frombuffer(s, np.uint16) for s in pdf["symbols"]])])
            if np.ndim(total):
                yield pd.DataFrame({"cell": np.arange(len(total)), "value": total})

        cells = symbols.mapInPandas(expect, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
        total = np.zeros(cuts[-1] + model.emit.size)
        total[cells["cell"]] = cells["value"]
        start, move, emit = np.split(total, cuts)
        # A little weight everywhere keeps every sequence possible.
        model = HiddenMarkovModel(share(start + 0.1), share(move.reshape(states, states) + 0.1, 1),
                                  share(emit.reshape(-1, states) + 0.01, 0))
    return model


def score_texts(docs: DataFrame, learn: Column, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` by a model of the rows where
    ``learn`` holds.

    Returns ``doc_id, held_out`` (not learned from), ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    add-one word frequencies) and ``score`` (log10 probability by the model). The
    end of a text is a token. Null texts count as empty."""
    bounded_batches(docs.sparkSession)
    counts = store(count_words(docs.where(learn)), "lm-words")
    size = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    distinct, total = size[0], size[1]
    known = [(bytes(r["word"]), r["n"]) for r in counts.where(F.col("n") * KNOWN_SHARE >= total).collect()]
    known.sort(key=lambda own: (-own[1], own[0]))
    symbol = {word: i for i, (word, _) in enumerate(known[:SYMBOLS])}
    symbol.setdefault(b"", len(symbol))
    count_of = dict(known)

    # Totals of the classes, without the words that are symbols of their own.
    class_of = F.crc32(F.expr("substring(word, greatest(length(word) - 1, 1), 2)")) % CLASSES
    rows = counts.groupBy(class_of.alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    class_n, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in rows:
        class_n[r["class"]], class_words[r["class"]] = r["n"], r["words"]
    for word in symbol:
        if word in count_of:
            class_n[word_class(word)] -= count_of[word]
            class_words[word_class(word)] -= 1
    class_size = class_n + class_words + 1
    base_size = total + distinct + 1

    schema = ("row long, doc_id string, held_out boolean, n_tokens long, n_known long, base double, shares double, "
              "symbols binary, rare array<binary>")

    if b"" not in count_of:  # nothing was learned from
        known.append((b"", 0))
    place = {word: i for i, (word, _) in enumerate(known)}
    seen = np.array([n for _, n in known], float)
    own_class = np.array([word_class(word) for word, _ in known])
    code = np.array([symbol.get(word, len(symbol) + c) for (word, _), c in zip(known, own_class)], np.uint16)
    base = np.log10((seen + 1) / base_size)
    share = np.where(code < len(symbol), 0.0, np.log10((seen + 1) / class_size[own_class]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            out = []
            for doc_id, text, out_of in zip(*(c.to_pylist() for c in batch.columns)):
                words = tokens(text)
                words.append(b"")
                at = np.array([place.get(w, -1) for w in words])
                codes, unknown = code[at], np.flatnonzero(at < 0)
                rare = [words[i] for i in unknown.tolist()]
                codes[unknown] = [len(symbol) + word_class(w) for w in rare]
                at = at[at >= 0]
                out.append((row, doc_id, out_of, len(words), int((seen[at] > 0).sum()), base[at].sum(), share[at].sum(), codes.tobytes(), rare))
                row += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*out), types)], names)

    names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "shares", "symbols", "rare"]
    types = [pa.int64(), pa.string(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.binary())]
    coded = store(docs.select(F.col("doc_id").cast("string"), "text", (~F.coalesce(learn, F.lit(False))).alias("held_out"))
                  .mapInArrow(encode, schema), "lm-coded")

    totals = np.zeros(len(symbol) + CLASSES)
    for word, at in symbol.items():
        totals[at] = count_of.get(word, 0)
    totals[len(symbol) :] = class_n
    model = _fit(coded.where(~F.col("held_out")).select("symbols"), totals, states, rounds)

    @F.pandas_udf("double")
    def forward(symbols: pd.Series) -> pd.Series:
        return pd.Series(model.log10([np.frombuffer(s, np.uint16) for s in symbols]))

    # The rarer words' counts; frequent ones, which could crowd a task, are known.
    sizes = F.array(*map(F.lit, class_size.tolist()))
    rare = (coded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .withColumn("n", F.coalesce("n", F.lit(0)))
            .groupBy("row").agg(F.sum((F.col("n") > 0).cast("long")).alias("rare_known"),
                                F.sum(F.log10((F.col("n") + 1) / F.lit(float(base_size)))).alias("rare_base"),
                                F.sum(F.log10((F.col("n") + 1) / F.get(sizes, class_of.cast("int")))).alias("rare_shares")))
    added = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return (coded.drop("rare").withColumn("path", forward("symbols")).drop("symbols").join(rare, "row", "left")
            .select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "held_out", "n_tokens",
                    added("n_known", "rare_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                    added("base", "rare_base").alias("base_score"),
                    (F.col("path") + added("shares", "rare_shares")).alias("score")))
