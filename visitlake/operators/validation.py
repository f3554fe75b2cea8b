"""Layout and record validation of report text lines, and the load audit.

A file is accepted when it has exactly one header, that header names the
expected fields in order, and no non-blank line precedes it. A data line is
rejected for a bad layout (its file is rejected or it does not hold exactly
fifteen fields), a bad address, a bad date or a bad number.

The per-file verdict is one aggregate row per file. It is joined back to the
lines on ``source_file``; adaptive execution broadcasts it while it is small
and otherwise splits a file that holds a large share of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.functions.report import (
    DATE_COLUMNS,
    HEADER_START,
    REPORT_COLUMNS,
    REPORT_HEADER,
    header_token,
    is_blank,
    is_header_fields,
    split_fields,
    strip_line_end,
)
from visitlake.operators.cleaning import LINE_KEY, classify_lines, distinct_lines, typed_columns, with_field_strings
from visitlake.operators.joins import join_small
from visitlake.operators.quality import record_reasons

LAYOUT_COLUMNS = [
    "source_file",
    "lineas",
    "encabezados",
    "filas_datos",
    "filas_ancho_invalido",
    "encabezado_valido",
    "archivo_aceptado",
]


def expected_header(layout_columns: DataFrame | list[str] | None) -> list[str]:
    """Header names in position order from the layout table (fifteen rows of
    configuration, read once on the driver), or a given list of names."""
    if layout_columns is None:
        return list(REPORT_HEADER)
    if isinstance(layout_columns, (list, tuple)):
        return list(layout_columns)
    rows = layout_columns.select("position", "header_name").orderBy("position").collect()
    return [r.header_name for r in rows]


def _header_matches_expr(fields: F.Column, names: list[str]) -> F.Column:
    stripped = F.transform(fields, lambda f: F.lower(header_token(f)))
    wanted = F.array(*[F.lit(n.lower()) for n in names])
    return F.coalesce(stripped == wanted, F.lit(False))


def _header_matches(fields: str, names: list[str]) -> F.Column:
    return _header_matches_expr(F.col(fields), names)


def checked_lines(lines: DataFrame, header_names: list[str], dedupe: bool = True) -> DataFrame:
    """Distinct classified lines with ``header_ok`` and ``width_ok`` flags."""
    src = distinct_lines(lines) if dedupe else lines
    c = classify_lines(src)
    width = len(header_names)
    return c.withColumn("header_ok", F.col("is_header") & _header_matches("fields", header_names)).withColumn(
        "width_ok", F.size("fields") == width
    )


def file_verdict(lines: DataFrame, header_names: list[str]) -> DataFrame:
    """Per file, whether its layout is accepted: exactly one header, valid,
    with no non-blank line before it.

    Only header candidates are split, so this pass costs one anchored regular
    expression per data line; bad widths are judged per line elsewhere. Copies
    of a line carry equal text and every aggregate here ignores repeats, so the
    lines need no de-duplication first and only small per-file partial results
    are shuffled.
    """
    text = strip_line_end("value")
    light = lines.select("source_file", "line_no", text.alias("text")).withColumn("is_blank", is_blank("text"))
    candidate = ~F.col("is_blank") & F.col("text").rlike(HEADER_START)
    fields = split_fields("text")
    is_header = candidate & is_header_fields(fields)
    header_ok = is_header & _header_matches_expr(fields, header_names)
    flagged = light.select("source_file", "line_no", "is_blank", is_header.alias("is_header"), header_ok.alias("header_ok"))
    header_line = F.when(F.col("is_header"), F.col("line_no"))
    agg = flagged.groupBy("source_file").agg(
        F.count_distinct(header_line).alias("_headers"),
        F.min(header_line).alias("_first_header_line"),
        F.min_by("header_ok", header_line).alias("_first_header_ok"),
        F.min(F.when(~F.col("is_blank"), F.col("line_no"))).alias("_first_text"),
    )
    accepted = (
        (F.col("_headers") == 1)
        & F.coalesce(F.col("_first_header_ok"), F.lit(False))
        & (F.col("_first_text") == F.col("_first_header_line"))
    )
    return agg.select("source_file", F.coalesce(accepted, F.lit(False)).alias("archivo_aceptado"))


def file_layout(checked: DataFrame) -> DataFrame:
    """One layout verdict per file from checked lines.

    Repeated copies of a line carry equal text, so the lines are reduced to
    distinct narrow per-line flags (no text) before counting: only those flags
    are shuffled, never the line text.
    """
    flags = checked.select(
        "source_file", "line_no", "is_blank", "is_header", "header_ok", "width_ok"
    ).distinct()
    data = ~F.col("is_blank") & ~F.col("is_header")
    header_line = F.when(F.col("is_header"), F.col("line_no"))
    agg = flags.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lineas"),
        F.count_if("is_header").alias("encabezados"),
        F.count_if(data).alias("filas_datos"),
        F.count_if(data & ~F.col("width_ok")).alias("filas_ancho_invalido"),
        F.min(header_line).alias("_first_header_line"),
        F.min_by("header_ok", header_line).alias("_first_header_ok"),
        F.min(F.when(~F.col("is_blank"), F.col("line_no"))).alias("_first_text"),
    )
    valid = F.coalesce(F.col("_first_header_ok"), F.lit(False))
    accepted = (
        (F.col("encabezados") == 1) & valid & (F.col("_first_text") == F.col("_first_header_line"))
    )
    return agg.select(
        "source_file",
        "lineas",
        "encabezados",
        "filas_datos",
        "filas_ancho_invalido",
        valid.alias("encabezado_valido"),
        F.coalesce(accepted, F.lit(False)).alias("archivo_aceptado"),
    )


def validate_layout(lines: DataFrame, layout_columns: DataFrame | None = None) -> DataFrame:
    """Per file: line, header and data counts, bad widths and the verdict."""
    return file_layout(checked_lines(lines, expected_header(layout_columns), dedupe=False))


def validated_lines(lines: DataFrame, layout_columns: DataFrame | list[str] | None = None, dedupe: bool = True,
                    keep_text: bool = False, verdict: DataFrame | None = None) -> DataFrame:
    """Every data line with its typed visit columns, raw text and reasons.

    Columns: ``source_file, line_no, value``, the fifteen typed visit columns,
    ``aceptada`` and ``motivos``; with ``keep_text`` also the fifteen fields
    as text, named ``txt_<field>``. ``verdict`` may pass a precomputed
    :func:`file_verdict`. Consumers that split accepted from rejected lines
    should store this result once and filter the stored copy.

    Each line is judged before a generator, because Spark moves later filters below
    a projection, where they would judge it again.
    """
    names = expected_header(layout_columns)
    src = distinct_lines(lines) if dedupe else lines
    checked = checked_lines(src, names, dedupe=False)
    if verdict is None:
        verdict = file_verdict(lines, names)
    ok = verdict.select("source_file", F.col("archivo_aceptado").alias("_file_ok"))
    data = join_small(checked.where(~F.col("is_blank") & ~F.col("is_header")), ok, "source_file", "left")
    strings = with_field_strings(data)
    layout_ok = F.coalesce(F.col("_file_ok"), F.lit(False)) & F.col("width_ok")
    text = {name: F.col(f"txt_{name}") for name in REPORT_COLUMNS}
    typed = strings.select(*LINE_KEY, "value", layout_ok.alias("_layout_ok"), *typed_columns({name: F.col(name) for name in REPORT_COLUMNS}),
                           *[F.col(name).alias(f"txt_{name}") for name in REPORT_COLUMNS])
    reasons = record_reasons(text, F.col("_layout_ok"), {name: F.col(name) for name in DATE_COLUMNS})
    judged = typed.withColumn("motivos", reasons).withColumn("aceptada", F.size("motivos") == 0)
    columns = [*LINE_KEY, "value", *REPORT_COLUMNS, "aceptada", "motivos", *[f"txt_{n}" for n in REPORT_COLUMNS if keep_text]]
    return judged.select(F.inline(F.array(F.struct(*columns))))


def validate_records(lines: DataFrame, layout_columns: DataFrame | None = None) -> DataFrame:
    """Accepted or rejected per data line, with every reason that holds."""
    return validated_lines(lines, layout_columns).select(*LINE_KEY, "email", "aceptada", "motivos")


def rejection_reasons(validated: DataFrame) -> DataFrame:
    """Rejected lines and files per reason (accepted lines have no reasons)."""
    exploded = validated.select("source_file", F.explode("motivos").alias("motivo"))
    return exploded.groupBy("motivo").agg(
        F.count(F.lit(1)).alias("lineas"), F.count_distinct("source_file").alias("archivos")
    )


def load_audit(validated: DataFrame, layout: DataFrame, load_id: int | None, load_date) -> DataFrame:
    """The load log entries of one load: per file, lines read, accepted,
    rejected and a status (``RECHAZADO``, ``CON_ERRORES`` or ``OK``).

    ``layout`` lists every file of the load, so a file without data lines still
    gets an entry.
    """
    counts = validated.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("filas_leidas"),
        F.count_if("aceptada").alias("filas_aceptadas"),
        F.count_if(~F.col("aceptada")).alias("filas_rechazadas"),
    )
    files = layout.select("source_file", "archivo_aceptado")
    j = files.join(counts, "source_file", "left")
    zero = F.lit(0).cast("bigint")
    status = (
        F.when(~F.col("archivo_aceptado"), F.lit("RECHAZADO"))
        .when(F.coalesce(F.col("filas_rechazadas"), zero) > 0, F.lit("CON_ERRORES"))
        .otherwise(F.lit("OK"))
    )
    return j.select(
        F.lit(load_id).cast("bigint").alias("load_id"),
        F.lit(load_date).cast("date").alias("load_date"),
        "source_file",
        F.coalesce(F.col("filas_leidas"), zero).alias("filas_leidas"),
        F.coalesce(F.col("filas_aceptadas"), zero).alias("filas_aceptadas"),
        F.coalesce(F.col("filas_rechazadas"), zero).alias("filas_rechazadas"),
        status.alias("estado"),
    )
