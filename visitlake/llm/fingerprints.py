"""Document fingerprints by winnowing.

A text is cut into words, every run of ``gram`` neighbouring words is hashed,
and from each window of ``window`` neighbouring hashes the smallest is kept,
the rightmost one if several are equal. Two texts that share a run of
``gram + window - 1`` words are certain to share a kept hash, at positions that
point to the common passage. Everything is Spark column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 3
WINDOW = 4

# A kept hash and its position share one 63-bit number: 32 bits of hash above
# 31 bits that fall as the position rises, so that the least number of a window
# is the least hash, and of equal hashes the rightmost.
_LAST = 2**31 - 1

# Words end at white space. In a run of over 24 characters without any, each
# further character is a word of its own, so unspaced scripts are covered too.
_WORD_ENDS = r"\s+|(?<=\S{24})"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _marks(grams: Column) -> Column:
    return F.transform(
        grams, lambda gram, at: F.shiftleft(gram.cast("long").bitwiseAND(F.lit(2**32 - 1)), 31) + (F.lit(_LAST) - at))


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The kept ``(hash, position)`` numbers of a text, in text order.

    A text of fewer than ``gram`` words is one gram; a null text counts as
    empty, and an empty text has one gram as well, so every text has a
    fingerprint and equal texts have equal ones."""
    words = F.split(F.coalesce(text, F.lit("")), _WORD_ENDS)

    def grams(word: Column) -> Column:
        size = F.size(word)
        return F.when(size <= gram, F.array(F.hash(F.array_join(word, " ")))).otherwise(
            F.transform(F.sequence(F.lit(0), F.greatest(size - gram, F.lit(0))),
                        lambda at: F.hash(*[F.get(word, at + i) for i in range(gram)])))

    def kept(marks: Column) -> Column:
        # Every full window's least mark; a short text has a single window.
        windows = F.greatest(F.size(marks) - window + 1, F.lit(1))
        return F.array_distinct(F.transform(
            F.sequence(F.lit(0), windows - 1),
            lambda at: F.least(*[F.get(marks, at + i) for i in range(window)])))

    return _with(_with(_with(words, grams), _marks), kept)


def hashes(marks: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(marks, lambda mark: F.shiftright(mark, 31)))


def positions(marks: Column) -> Column:
    """Word positions of the kept grams, from 0."""
    return F.transform(marks, lambda mark: F.lit(_LAST) - mark.bitwiseAND(F.lit(_LAST)))


def as_text(marks: Column) -> Column:
    """A fingerprint as ``position:hash`` pairs, the hash in hex."""
    return F.array_join(F.transform(marks, lambda mark: F.concat(
        (F.lit(_LAST) - mark.bitwiseAND(F.lit(_LAST))).cast("string"), F.lit(":"), F.hex(F.shiftright(mark, 31)))), " ")


def likeness(one: Column, other: Column) -> Column:
    """Share of hashes in common, 0 to 1 (Dice); ``one`` and ``other`` come from
    :func:`hashes`. A missing side gives 0."""
    return F.coalesce(2.0 * F.size(F.array_intersect(one, other)) / (F.size(one) + F.size(other)), F.lit(0.0))
