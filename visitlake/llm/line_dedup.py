"""Removal of passages that repeat across documents, whole lines at a time.

A passage is a run of lines of ``min_chars`` characters or more. From every line
the shortest passage that starts there is looked up, and the shortest one that
ends there. A longer passage that stands in two places consists of such shortest
ones, its first and last lines included, so it is found as a whole, whatever
stands around it and however short its lines are. Passages are compared by 128
bits of their SHA-256 digest; all but the first copy, by doc_id and position, are
repeats, and the lines of repeats are removed. Short common lines stay. Blank
lines don't count: they neither part a passage nor tell two copies apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.llm.storage import store

MIN_CHARS = 160


def _with(value: Column, use) -> Column:
    return F.element_at(F.transform(F.array(value), use), 1)


def chunks(text: Column) -> Column:
    """The text's lines in order; joined by line breaks they give the text again.
    A null text has none, an empty one has one empty line."""
    return F.split(text, "\n")


def passages(text: Column, min_chars: int = MIN_CHARS) -> Column:
    """The shortest passages that start or end at each line: ``from`` and ``to``,
    the numbers of their first and last lines, and ``digest``."""
    filled = lambda lines: F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda at: F.get(lines, at).rlike(r"\S"))
    # A long line stands for itself by its digest, since short lines before it each repeat it.
    short = lambda line: F.when(F.length(line) > max(min_chars, 256), F.rpad(F.sha2(line, 512), max(min_chars, 128), "-")).otherwise(line)
    found = _with(chunks(text), lambda lines: _with(filled(lines), lambda own: _with(
        F.array_join(F.transform(own, lambda at: short(F.get(lines, at))), "\n"), lambda body: _shortest(body, own, min_chars))))
    return F.when(text.isNotNull(), found)


def _shortest(text: Column, filled: Column, min_chars: int) -> Column:
    """:func:`passages` of a text without blank lines; ``filled`` are the numbers
    that its lines have in the whole text."""
    # One match at each line's start; its group is empty if too little text follows.
    shortest = F.lit(rf"(?<![^\n])(?=((?s:.{{{min_chars}}})[^\n]*)?)")
    last = F.size(filled) - 1
    span = lambda first, end: (F.get(filled, first).alias("from"), F.get(filled, end).alias("to"))
    breaks = lambda own: F.length(own) - F.length(F.translate(own, "\n", ""))
    digest = lambda own: F.unhex(F.substring(F.sha2(own, 256), 1, 32)).alias("digest")

    def starting(own: Column, at: Column) -> Column:
        return F.when(own != "", F.struct(*span(at, at + breaks(own)), digest(own)))

    def ending(own: Column, at: Column) -> Column:
        """``own`` is written backwards. If it is too short without its last line,
        it is also the shortest passage that starts where it does."""
        rest = F.length(own) - F.instr(own, "\n")
        return F.when((F.instr(own, "\n") > 0) & (rest >= min_chars),
                      F.struct(*span(last - at - breaks(own), last - at), digest(F.reverse(own))))

    both = F.concat(F.transform(F.regexp_extract_all(text, shortest, F.lit(1)), starting),
                    F.transform(F.regexp_extract_all(F.reverse(text), shortest, F.lit(1)), ending))
    return F.filter(both, lambda own: own.isNotNull())


def repeats(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Places ``_doc_id, _doc_key, from, to`` of passages that stand at an earlier
    place too, earlier by doc_id and then by position. ``_doc_key`` tells rows with
    equal doc_id apart by their text; repeated rows count as one document."""
    places = store(docs.select(F.col("doc_id").alias("_doc_id"), F.xxhash64("text").alias("_doc_key"),
                               F.inline(passages(F.col("text"), min_chars))), "passages")
    place = F.struct("_doc_id", "_doc_key", "from")
    often = places.groupBy("digest").agg(F.count("*").alias("_n")).where("_n > 1").select("digest")
    shared = places.join(often, "digest", "left_semi")
    first = shared.groupBy("digest").agg(F.min(place).alias("_first"))
    return shared.join(first, "digest").where(~place.eqNullSafe(F.col("_first"))).select("_doc_id", "_doc_key", "from", "to")


def drop_repeated_passages(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The same rows and columns with repeated passages cut out of ``text``, and
    ``removed_chars`` beside them. Every document stays, if need be with an
    empty text; null texts stay null. ``docs`` needs ``doc_id`` and ``text``."""
    found = repeats(docs.select("doc_id", "text"), min_chars).groupBy("_doc_id", "_doc_key").agg(F.collect_list(F.struct("from", "to")).alias("_repeats"))
    # Other columns travel as one value, so their names can't clash. One row per
    # document at most is found, so the long side of the join isn't widened.
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("_row")
    joined = docs.select("doc_id", "text", rest).join(
        found, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_doc_key")), "left")

    def kept(lines: Column) -> Column:
        """The text without the lines of repeats."""
        repeated = F.flatten(F.transform("_repeats", lambda own: F.sequence(own["from"], own["to"])))
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), repeated)
        return F.array_join(F.transform(left, lambda at: F.get(lines, at)), "\n")

    text = F.when(F.col("_repeats").isNull(), F.col("text")).otherwise(_with(chunks(F.col("text")), kept))
    kept_text = joined.select("_row", "text", text.alias("_kept"))
    removed = F.coalesce(F.length("text") - F.length("_kept"), F.lit(0)).cast("long").alias("removed_chars")
    own = [F.col("_kept").alias("text") if c == "text" else F.col("_row").getField(c).alias(c) for c in docs.columns if c != "removed_chars"]
    return kept_text.select(*own, removed)
