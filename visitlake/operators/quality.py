"""Error rules over CSV report rows, as the published error reports define them,
and the per-row validation that decides what is loaded.

All rules are row-local filters and projections: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.functions.report import (
    COUNTER_COLUMNS,
    DATE_COLUMNS,
    DETAIL_COLUMNS,
    REPORT_COLUMNS,
    STATUS_COLUMNS,
    is_present,
    is_strict_number,
    is_valid_email,
    parse_report_timestamp,
    utc_wall_clock,
)

REASONS = ["bad_layout", "bad_email", "bad_date", "bad_number"]


def _any(conds: list[F.Column]) -> F.Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def _missing(name: str) -> F.Column:
    c = F.col(name)
    return F.coalesce(c.isNull() | (c == F.lit("")), F.lit(False))


def incomplete_rule() -> F.Column:
    """Any field other than the address is NULL or empty."""
    return _any([_missing(c) for c in REPORT_COLUMNS[1:]])


def status_rule(hard_column: str = "jk") -> F.Column:
    """A status marker is NULL or empty, or ``hard_column`` holds ``HARD``."""
    hard = F.coalesce(F.col(hard_column) == F.lit("HARD"), F.lit(False))
    return _any([_missing(c) for c in STATUS_COLUMNS] + [hard])


def sentinel_rule() -> F.Column:
    """A status or date field is empty text, a counter is ``0`` or a detail is ``-``.

    Comparisons are exact; NULL matches nothing.
    """
    empty = [F.col(c) == F.lit("") for c in STATUS_COLUMNS + DATE_COLUMNS]
    zero = [F.col(c) == F.lit("0") for c in COUNTER_COLUMNS]
    dash = [F.col(c) == F.lit("-") for c in DETAIL_COLUMNS]
    return _any(empty + zero + dash)


def incomplete_rows(rows: DataFrame) -> DataFrame:
    return rows.where(incomplete_rule())


def status_error_rows(rows: DataFrame, hard_column: str = "jk") -> DataFrame:
    return rows.where(status_rule(hard_column))


def sentinel_rows(rows: DataFrame) -> DataFrame:
    return rows.where(sentinel_rule())


def as_error_columns(rows: DataFrame, *keep: str) -> DataFrame:
    """The error table layout: ``email`` then the other fields suffixed ``_error``,
    after the columns to ``keep``."""
    return rows.select(*keep, "email", *[F.col(c).alias(f"{c}_error") for c in REPORT_COLUMNS[1:]])


def error_table(rows: DataFrame, *keep: str) -> DataFrame:
    """Report rows caught by the placeholder rule, in the error table layout."""
    return as_error_columns(sentinel_rows(rows), *keep)


def record_reasons(strings: dict[str, F.Column], layout_ok: F.Column | None = None,
                   dates: dict[str, F.Column] | None = None) -> F.Column:
    """The array of rejection reasons, in fixed order, for one row of text fields.

    A date or counter that is NULL, empty or ``-`` is missing, which is allowed.
    ``dates`` may pass the date fields already parsed.
    """
    dates = dates or {c: parse_report_timestamp(strings[c]) for c in DATE_COLUMNS}
    bad_email = ~is_valid_email(strings["email"])
    bad_date = _any([is_present(strings[c]) & dates[c].isNull() for c in DATE_COLUMNS])
    bad_number = _any([is_present(strings[c]) & ~is_strict_number(strings[c]) for c in COUNTER_COLUMNS])
    flags = [
        F.when(bad_email, F.lit("bad_email")),
        F.when(bad_date, F.lit("bad_date")),
        F.when(bad_number, F.lit("bad_number")),
    ]
    if layout_ok is not None:
        flags.insert(0, F.when(~layout_ok, F.lit("bad_layout")))
    return F.array_compact(F.array(*flags))


def validate_csv_records(rows: DataFrame) -> DataFrame:
    """Mark every CSV row accepted or rejected, with its reasons."""
    reasons = record_reasons({c: F.col(c) for c in REPORT_COLUMNS})
    return rows.withColumn("motivos", reasons).select(
        *rows.columns, (F.size("motivos") == 0).alias("aceptada"), "motivos"
    )


def quality_summary(rows: DataFrame) -> DataFrame:
    """Per delivered file: rows and how many each rule selects."""
    rejected = F.size(record_reasons({c: F.col(c) for c in REPORT_COLUMNS})) > 0
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(incomplete_rule()).alias("incompletas"),
        F.count_if(status_rule()).alias("estado"),
        F.count_if(sentinel_rule()).alias("centinela"),
        F.count_if(rejected).alias("rechazadas"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over a ``visit_rows`` view) for the rules.
# ---------------------------------------------------------------------------

_FIELDS = REPORT_COLUMNS

_SENTINEL_SQL = " OR ".join(
    [f"{c} = ''" for c in STATUS_COLUMNS + DATE_COLUMNS]
    + [f"{c} = '0'" for c in COUNTER_COLUMNS]
    + [f"{c} = '-'" for c in DETAIL_COLUMNS]
)
_INCOMPLETE_SQL = " OR ".join(f"({c} IS NULL OR {c} = '')" for c in _FIELDS[1:])
_STATUS_SQL = " OR ".join(f"({c} IS NULL OR {c} = '')" for c in STATUS_COLUMNS) + " OR jk = 'HARD'"


def _present_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} NOT IN ('', '-'))"


_BAD_EMAIL_SQL = (
    "(email IS NULL OR NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}'))"
)
_BAD_DATE_SQL = "(" + " OR ".join(
    f"({_present_sql(c)} AND NOT coalesce(regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
    f"AND try_strptime({c}, '%d/%m/%Y %H:%M') IS NOT NULL, false))"
    for c in DATE_COLUMNS
) + ")"
_BAD_NUMBER_SQL = "(" + " OR ".join(
    f"({_present_sql(c)} AND NOT regexp_full_match({c}, '[0-9]{{1,9}}'))" for c in COUNTER_COLUMNS
) + ")"
_REASONS_SQL = (
    f"list_filter([CASE WHEN {_BAD_EMAIL_SQL} THEN 'bad_email' END, CASE WHEN {_BAD_DATE_SQL} THEN 'bad_date' END, "
    f"CASE WHEN {_BAD_NUMBER_SQL} THEN 'bad_number' END], lambda x: x IS NOT NULL)"
)

ERROR_TABLE_SQL = (
    "SELECT email, " + ", ".join(f"{c} AS {c}_error" for c in _FIELDS[1:]) + f" FROM visit_rows WHERE {_SENTINEL_SQL}"
)

INCOMPLETE_ROWS_SQL = f"SELECT * FROM visit_rows WHERE {_INCOMPLETE_SQL}"

STATUS_ERROR_ROWS_SQL = f"SELECT * FROM visit_rows WHERE {_STATUS_SQL}"

VALIDATE_CSV_RECORDS_SQL = (
    f"SELECT *, len(motivos) = 0 AS aceptada FROM (SELECT *, {_REASONS_SQL} AS motivos FROM visit_rows)"
)
VALIDATE_CSV_RECORDS_SQL = (
    "SELECT " + ", ".join(_FIELDS) + ", source_file, aceptada, motivos FROM (" + VALIDATE_CSV_RECORDS_SQL + ")"
)

QUALITY_SUMMARY_SQL = (
    "SELECT source_file, count(*) AS filas, "
    f"count(*) FILTER (WHERE {_INCOMPLETE_SQL}) AS incompletas, "
    f"count(*) FILTER (WHERE {_STATUS_SQL}) AS estado, "
    f"count(*) FILTER (WHERE {_SENTINEL_SQL}) AS centinela, "
    f"count(*) FILTER (WHERE len({_REASONS_SQL}) > 0) AS rechazadas "
    "FROM visit_rows GROUP BY source_file"
)


def late_rows(visits: DataFrame, delivered: F.Column) -> DataFrame:
    """Rows sent in a calendar month before their file's delivery month, per
    file and months of delay (``meses_retraso`` >= 1). Copies of a line count once;
    only those of late rows are looked for, so the other rows aren't shuffled."""
    sent = utc_wall_clock("fecha_envio")
    months = (F.year(delivered) * 12 + F.month(delivered)) - (F.year(sent) * 12 + F.month(sent))
    late = visits.select("source_file", "line_no", months.alias("meses_retraso")).where(F.col("meses_retraso") >= 1).distinct()
    return late.groupBy("source_file", "meses_retraso").agg(F.count(F.lit(1)).alias("filas"))


def opens_before_send(visits: DataFrame) -> DataFrame:
    """Visits whose open time precedes their send time, with the gap in minutes.
    Copies of a line give one row."""
    gap = (F.unix_seconds(F.col("fecha_envio")) - F.unix_seconds(F.col("fecha_open"))) / 60
    return visits.where(F.col("fecha_open") < F.col("fecha_envio")).select(
        "source_file", "line_no", "email", "fecha_envio", "fecha_open", gap.cast("bigint").alias("minutos_antes")
    ).distinct()
