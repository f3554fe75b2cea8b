"""Expressions that read, type and judge the fields of a visit report.

A report is comma-separated text with one header line. Fields that hold a
comma or a quote are wrapped in double quotes, and a doubled quote inside a
quoted stretch stands for one quote. The expressions below implement those
rules with Java regular expressions evaluated by Spark, so a line is split and
typed in the same generated code that scans it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fifteen report fields in report order, under the names this library uses.
REPORT_COLUMNS = [
    "email",
    "jk",
    "badmail",
    "baja",
    "fecha_envio",
    "fecha_open",
    "opens",
    "opens_virales",
    "fecha_click",
    "clicks",
    "clicks_virales",
    "links",
    "ips",
    "navegadores",
    "plataformas",
]

# The header line of a report file, field by field, in report order.
REPORT_HEADER = [
    "email",
    "jk",
    "Badmail",
    "Baja",
    "Fecha envio",
    "Fecha open",
    "Opens",
    "Opens virales",
    "Fecha click",
    "Clicks",
    "Clicks virales",
    "Links",
    "IPs",
    "Navegadores",
    "Plataformas",
]

STATUS_COLUMNS = ["jk", "badmail", "baja"]
DATE_COLUMNS = ["fecha_envio", "fecha_open", "fecha_click"]
COUNTER_COLUMNS = ["opens", "opens_virales", "clicks", "clicks_virales"]
DETAIL_COLUMNS = ["links", "ips", "navegadores", "plataformas"]

# Day-first timestamp layout used by every date field of the report.
REPORT_DATE_FORMAT = "dd/MM/yyyy HH:mm"

# An address is accepted when it wholly matches this pattern.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}\z"

# One field: quoted stretches (a doubled quote stays inside) and unquoted
# characters other than comma and quote. Possessive quantifiers keep the Java
# matcher from backtracking or recursing deeply on long URLs.
_QUOTED = r'"(?:[^"]++|"")*+(?:"|\z)'
_FIELD_PATTERN = r',((?:' + _QUOTED + r'|[^",]++)*+)'
_QUOTED_CONTENT = r'"((?:[^"]++|"")*+)(?:"|\z)'

_DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
_STRICT_NUMBER = r"^[0-9]{1,9}\z"
# White space around a counter: the characters Java regular expressions call \s.
_WHITE_SPACE = " \t\n\x0b\f\r"
_HEADER_NOISE = r'^[\s"\x{FEFF}]+|[\s"\x{FEFF}]+\z'
# A line that may be a header starts with optional noise and then `email`.
HEADER_START = r'^[\s"\x{FEFF}]*(?i:email)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_end(line: Column | str) -> Column:
    """Drop one trailing carriage return left by CRLF files."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one holding only white space."""
    return _col(line).rlike(r"^\s*\z")


def split_fields(line: Column | str) -> Column:
    """Split a line on commas that lie outside double quotes.

    The fields keep their quotes; :func:`unquote` removes them. An empty line
    yields one empty field. The line is read with a leading comma so that
    every match consumes its separator and no field is ever an empty match.
    Lines without a quote need no such care.
    """
    c = _col(line)
    quoted = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_FIELD_PATTERN), 1)
    return F.when(c.contains('"'), quoted).otherwise(F.split(c, ",", -1))


def unquote(raw_field: Column | str) -> Column:
    """Remove the quoting of one raw field; a doubled quote becomes one quote."""
    c = _col(raw_field)
    inner = F.regexp_replace(c, _QUOTED_CONTENT, "$1")
    return F.when(c.contains('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)


def field(fields: Column | str, index: int) -> Column:
    """The unquoted field at ``index`` (0-based), NULL when absent or empty."""
    return F.nullif(unquote(F.get(_col(fields), index)), F.lit(""))


def header_token(raw_field: Column | str) -> Column:
    """A raw field without byte-order marks, surrounding spaces or quotes."""
    return F.regexp_replace(_col(raw_field), _HEADER_NOISE, "")


def is_header_fields(fields: Column | str, line: Column | str | None = None) -> Column:
    """True when the first field reads ``email`` once noise and case are ignored.

    With ``line`` given, only lines that start like a header (noise, then
    ``email`` in any case) have their split fields examined, so the common data
    line costs one anchored regular expression.
    """
    first = F.get(_col(fields), 0)
    exact = F.coalesce(F.lower(header_token(first)) == F.lit("email"), F.lit(False))
    if line is None:
        return exact
    return F.when(_col(line).rlike(HEADER_START), exact).otherwise(F.lit(False))


def parse_counter(text: Column | str) -> Column:
    """Read a counter: optionally signed ASCII digits within 32-bit range.

    Surrounding white space is ignored; anything else gives NULL.
    """
    trimmed = F.btrim(_col(text), F.lit(_WHITE_SPACE))
    return F.when(trimmed.rlike(_SIGNED_DIGITS), trimmed.try_cast("int"))


def parse_report_timestamp(text: Column | str) -> Column:
    """Read ``dd/MM/yyyy HH:mm`` as a UTC instant; NULL unless it names a real minute.

    The parts are put in ISO order, since a cast reads that much faster than a date
    pattern is applied."""
    c = _col(text)
    dash = F.lit("-")
    iso = F.concat(c.substr(7, 4), dash, c.substr(4, 2), dash, c.substr(1, 2), c.substr(11, 6), F.lit(":00Z"))
    return F.when(c.rlike(_DATE_SHAPE), iso.try_cast("timestamp"))


def is_present(text: Column | str) -> Column:
    """A date or counter counts as given unless NULL, empty or the ``-`` marker."""
    return F.coalesce(~_col(text).isin("", "-"), F.lit(False))


def is_valid_email(text: Column | str) -> Column:
    """True when the whole text is a plausible address (no trimming)."""
    return F.coalesce(_col(text).rlike(EMAIL_PATTERN), F.lit(False))


def is_strict_number(text: Column | str) -> Column:
    """True for one to nine ASCII digits and nothing else."""
    return F.coalesce(_col(text).rlike(_STRICT_NUMBER), F.lit(False))


def click_segment(clicks: Column | str) -> Column:
    """Interest segment by clicks: 10 or more high, 5 to 9 medium, else low."""
    c = _col(clicks)
    return (
        F.when(c >= 10, F.lit("Alto interés"))
        .when(c >= 5, F.lit("Interés medio"))
        .otherwise(F.lit("Bajo interés"))
    )


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, whatever the session time zone."""
    local = _col(ts).cast("timestamp_ntz")
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), local)


def parse_utc_timestamp(text: Column | str, pattern: str) -> Column:
    """Parse text written in UTC with a datetime pattern; NULL when it does not fit."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit(pattern + "X"))


def utc_text(ts: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format an instant as UTC text with a datetime pattern."""
    return F.date_format(utc_wall_clock(ts), pattern)
