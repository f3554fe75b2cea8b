"""Byte-pair encoding with a SentencePiece model, and decoding.

Equals the sentencepiece library's result without replaying its merges. An
automaton over the vocabulary finds the longest piece at each position; a piece
may follow another only if merging the two from scratch gives them back; where
none fits, the encoder steps back and marks the position as failed. Since no
piece spans the end of a word, texts are encoded word by word, and words met
before are looked up.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from visitlake.llm.storage import bounded_batches

SPACE = "▁"
# Words kept in each of two generations; words not met for a while go first.
CACHED_WORDS = 400_000
# A run of letters, or of other characters, with the spaces before it. Line
# breaks are words of their own. MIXED finds pieces that such a cut would break.
_DIGITS = r"\d_²³¹¼½¾⁰-₉"
WORD = re.compile(rf"{SPACE}*[^\W{_DIGITS}]+|{SPACE}*(?:[^\w{SPACE}\n]+|[{_DIGITS}]+)+|{SPACE}+|\n")
MIXED = re.compile(rf"[^\W{_DIGITS}](?:\W|[{_DIGITS}])|(?:[^\w{SPACE}]|[{_DIGITS}])[^\W{_DIGITS}]|[^{SPACE}]{SPACE}|\n")


class PieceCodec:
    """Encoder and decoder over a vocabulary of ``(piece, score, is_byte)`` by id.

    Holds for byte-pair models with byte fallback, without text normalization,
    that put a space before each text and keep all spaces, and whose pieces don't
    mix letters with other characters, but for spaces in front."""

    def __init__(self, pieces: list[tuple[str, float, bool]], begin: int, end: int) -> None:
        self.pieces, self.begin, self.end = pieces, begin, end

    @classmethod
    def from_file(cls, path: str) -> PieceCodec:
        """Read a model file; raises ValueError if it is of another kind."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = lambda i: not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        pieces = [(model.id_to_piece(i) if plain(i) or model.is_byte(i) else "", model.get_score(i), model.is_byte(i))
                  for i in range(model.get_piece_size())]
        odd = [p for p, _, byte in pieces if not byte and MIXED.search(p)]
        probe = " A  Äﬁ "
        if odd or sum(b for _, _, b in pieces) != 256 or model.decode(model.encode(probe)) != probe:
            raise ValueError(f"{path} isn't a byte-pair model of the supported kind")
        return cls(pieces, model.bos_id(), model.eos_id())

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("pieces", "begin", "end")}

    @cached_property
    def _ids(self) -> dict[str, int]:
        return {p: i for i, (p, _, byte) in enumerate(self.pieces) if p and not byte}

    @cached_property
    def _bytes(self) -> dict[int, int]:
        return {int(p[3:5], 16): i for i, (p, _, byte) in enumerate(self.pieces) if byte}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece in self._ids:
            found.add_word(piece, piece)
        found.make_automaton()
        return found

    @cached_property
    def _fits(self) -> dict[tuple[str, str], bool]:
        return {}

    @cached_property
    def _words(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def _older(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def _plain(self) -> list[bytes]:
        """What each id stands for in a text."""
        return [bytes([int(p[3:5], 16)]) if byte else p.replace(SPACE, " ").encode() for p, _, byte in self.pieces]

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging: the best-scored pair of
        neighbours that forms a piece is joined, the leftmost if several are, until
        none is left."""
        parts = list(text)
        while True:
            best = None
            for i in range(len(parts) - 1):
                at = self._ids.get(parts[i] + parts[i + 1])
                if at is not None and (best is None or self.pieces[at][1] > best[0]):
                    best = (self.pieces[at][1], i)
            if best is None:
                return parts
            parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]

    def _fit(self, left: str, right: str) -> bool:
        known = self._fits.get((left, right))
        if known is None:
            if len(self._fits) > CACHED_WORDS:
                self._fits.clear()
            known = self._fits[left, right] = self.merge(left + right) == [left, right]
        return known

    def split(self, word: str) -> list[str]:
        """The pieces of one word; characters outside the vocabulary stay alone."""
        # Runs of spaces are merged among equals, where neighbours don't decide.
        if SPACE * 2 in word:
            return self.merge(word)
        n = len(word)
        ends: list[list[str] | None] = [None] * n
        for last, piece in self._automaton.iter(word):
            start = last - len(piece) + 1
            if ends[start] is None:
                ends[start] = [piece]
            else:
                ends[start].append(piece)  # from short to long
        known = self._fits
        failed = 0  # bit i: a dead end. Each prefix has one valid split, so no other way there can help
        out: list[str] = []
        tried: list[int] = []
        at, choice, before = 0, None, None
        while at < n:
            options = ends[at] or (word[at],)
            choice = len(options) - 1 if choice is None else choice - 1
            while choice >= 0:
                piece = options[choice]
                if not (failed and failed >> (at + len(piece)) & 1):
                    fits = before is None or known.get((before, piece))
                    if fits or fits is None and self._fit(before, piece):
                        break
                choice -= 1
            if choice >= 0:
                out.append(piece)
                tried.append(choice)
                at += len(piece)
                choice, before = None, piece
            else:
                failed |= 1 << at
                at -= len(out.pop())
                choice, before = tried.pop(), out[-1] if out else None
        return out

    def _encoded(self, word: str) -> bytes:
        known = self._older.get(word)
        if known is None:
            ids: list[int] = []
            for piece in self.split(word):
                own = self._ids.get(piece)
                ids += [own] if own is not None else [self._bytes[b] for b in piece.encode("utf-8", "surrogatepass")]
            known = b"".join(i.to_bytes(4, "little") for i in ids)
        if len(word) < 64:
            if len(self._words) > CACHED_WORDS:
                self._older.clear()
                self._older.update(self._words)
                self._words.clear()
            self._words[word] = known
        return known

    def encode(self, text: str | None) -> bytes:
        """Ids of a text between begin and end id, as little-endian 32-bit
        numbers. A null counts as empty; an empty text has the two ids only."""
        words = WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
        known, encoded = self._words.get, self._encoded
        inner = b"".join([known(w) or encoded(w) for w in words])
        return self.begin.to_bytes(4, "little") + inner + self.end.to_bytes(4, "little")

    def decode(self, ids: bytes) -> str:
        """The text of :meth:`encode`'s ids. The space before the text is dropped,
        control ids are skipped, and broken byte runs become U+FFFD."""
        plain = self._plain
        text = b"".join([plain[i] for i in memoryview(ids).cast("I")]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def encode_and_decode(spark: SparkSession, text: Column, codec: PieceCodec) -> Column:
    """``ids`` (little-endian 32-bit numbers) and ``decoded`` of a text column."""
    bounded_batches(spark)
    shared = spark.sparkContext.broadcast(codec)  # a worker keeps it, with the words it knows, from task to task

    @F.pandas_udf("struct<ids:binary,decoded:string>")
    def both(texts: pd.Series) -> pd.DataFrame:
        codec = shared.value
        ids = [codec.encode(t) for t in texts]
        return pd.DataFrame({"ids": ids, "decoded": [codec.decode(i) for i in ids]})

    return both(text)


def digests(spark: SparkSession, text: Column, codec: PieceCodec) -> Column:
    """``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of a text column, made
    where the text is encoded so that the ids needn't leave the task."""
    bounded_batches(spark)
    shared = spark.sparkContext.broadcast(codec)

    @F.pandas_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def summed(texts: pd.Series) -> pd.DataFrame:
        codec, out = shared.value, []
        for t in texts:
            ids = codec.encode(t)
            out.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return summed(text)
