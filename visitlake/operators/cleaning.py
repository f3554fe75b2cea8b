"""From report text lines to typed visit rows.

Input lines are ``source_file, line_no, value``. A pair ``(source_file,
line_no)`` delivered twice is the same line, so copies are dropped first; the
rest is a projection and a filter with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.functions.report import (
    COUNTER_COLUMNS,
    DATE_COLUMNS,
    REPORT_COLUMNS,
    is_blank,
    is_header_fields,
    parse_counter,
    parse_report_timestamp,
    split_fields,
    strip_line_end,
    unquote,
)

LINE_KEY = ["source_file", "line_no"]
VISIT_COLUMNS = LINE_KEY + REPORT_COLUMNS
VISIT_SCHEMA = ("source_file string, line_no long, email string, jk string, badmail string, baja string, fecha_envio timestamp, "
                "fecha_open timestamp, opens int, opens_virales int, fecha_click timestamp, clicks int, clicks_virales int, "
                "links string, ips string, navegadores string, plataformas string")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(source_file, line_no)``.

    Copies of a line carry equal text, so a plain ``distinct`` over the three
    columns is exact; it runs as a hash aggregate that drops copies on each
    task before the shuffle.
    """
    return lines.select(*LINE_KEY, "value").distinct()


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (no trailing CR), ``fields`` (raw, quote-aware split),
    ``is_blank`` and ``is_header`` to each line."""
    text = strip_line_end("value")
    return (
        lines.withColumn("text", text)
        .withColumn("fields", split_fields("text"))
        .withColumn("is_blank", is_blank("text"))
        .withColumn("is_header", ~F.col("is_blank") & is_header_fields("fields", "text"))
    )


def typed_columns(strings: dict[str, F.Column]) -> list[F.Column]:
    """Type report fields given as text: dates and counters parsed, the rest kept."""
    out = []
    for name in REPORT_COLUMNS:
        c = strings[name]
        if name in DATE_COLUMNS:
            c = parse_report_timestamp(c)
        elif name in COUNTER_COLUMNS:
            c = parse_counter(c)
        out.append(c.alias(name))
    return out


def with_field_strings(classified: DataFrame) -> DataFrame:
    """Add the fifteen report fields as text columns, unquoted, empty as NULL.

    Each field is projected once, so later rules read a column instead of
    repeating the split and unquote expressions. Quotes are removed from the whole
    array, and only in lines that have any: fifteen copies of the unquoting
    rules make a method too long for the Java compiler, which is then interpreted.
    """
    keep = classified.columns
    plain = F.when(F.col("text").contains('"'), F.transform("fields", unquote)).otherwise(F.col("fields"))
    return classified.select(*keep, plain.alias("_plain")).select(
        *keep, *[F.nullif(F.get("_plain", i), F.lit("")).alias(name) for i, name in enumerate(REPORT_COLUMNS)]
    )


def data_lines(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Classified non-blank, non-header lines."""
    src = distinct_lines(lines) if dedupe else lines
    classified = classify_lines(src)
    return classified.where(~F.col("is_blank") & ~F.col("is_header"))


def clean_visits(lines: DataFrame, dedupe: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Typed visits, one row per data line.

    Headers (first field ``email`` ignoring case, quotes, spaces and byte-order
    mark) and blank lines are dropped; trailers and other odd lines stay as data.
    Fields split on commas outside quotes; the first fifteen fill the columns,
    missing ones are NULL and an empty field is NULL. Dates and counters that do
    not follow the report rules become NULL.

    If only some ``columns`` are asked for, copies of a line are dropped after
    parsing, so the lines' text isn't shuffled.

    Each visit is made by a generator, because Spark moves later filters below a
    projection, where they would split and type the line again for every use.
    """
    d = with_field_strings(data_lines(lines, dedupe and columns is None))
    typed = d.select(*LINE_KEY, *typed_columns({name: F.col(name) for name in REPORT_COLUMNS}))
    some = typed.select(F.inline(F.array(F.struct(*LINE_KEY, *(REPORT_COLUMNS if columns is None else columns)))))
    return some.distinct() if dedupe and columns is not None else some


def clean_visits_compat(lines: DataFrame) -> DataFrame:
    """Compatibility cleaning, as the first version of the load did it: drop
    any line containing ``email`` and split on every comma, ignoring quotes.

    Lines keep their carriage returns and quotes, empty pieces stay empty
    strings, and missing pieces are NULL. Dates and counters use the normal
    typing rules on the pieces.
    """
    src = distinct_lines(lines).where(~F.col("value").contains("email"))
    pieces = F.split(F.col("value"), ",", -1)
    strings = {name: F.get(pieces, i) for i, name in enumerate(REPORT_COLUMNS)}
    return src.select(*LINE_KEY, *typed_columns(strings))


def dedupe_visits(visits: DataFrame) -> DataFrame:
    """Collapse repeated visits: one row per distinct combination of the fifteen
    typed columns (NULL equal to NULL), with ``copias`` and the first file.

    The grouping pre-aggregates on each task, so a visit delivered many times
    is combined before the shuffle.
    """
    return visits.groupBy(*REPORT_COLUMNS).agg(
        F.count(F.lit(1)).alias("copias"), F.min("source_file").alias("primer_archivo")
    )


def preview(df: DataFrame, rows: int = 10) -> DataFrame:
    """A small sample for a quick look; which rows is not defined."""
    return df.limit(rows)
