"""Readers for report files, landed tables, logs and folder listings.

All readers return lazy DataFrames. Text files are read with ``\\n`` as the only
line separator so carriage returns and other bytes survive exactly; line
numbers are rebuilt from split offsets without funnelling a file through one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlake.functions.report import COUNTER_COLUMNS, DATE_COLUMNS, REPORT_COLUMNS, REPORT_HEADER
from visitlake.operators.joins import join_small


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_path(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read any file-based table by path (Parquet by default)."""
    return spark.read.format(fmt).options(**options).load(path)


def number_lines(raw: DataFrame, group_col: str | None = None) -> DataFrame:
    """Give each text row its 1-based line number within its file, or within
    ``group_col`` when the lines of several files form one sequence (files
    of a group are taken in path order).

    ``raw`` must come straight from a text scan carrying ``_path`` (file path),
    ``_block`` (split start offset) and ``_row_id`` (a monotonically increasing
    id taken right after the scan). Rows of one split are consecutive within
    one task, so their position is ``_row_id`` minus the split's first id; the
    lines of earlier splits and earlier files of the group are added as an
    offset. Only one small row per split is aggregated and joined back (as a
    broadcast while the split count is within bounds), so a large file is
    numbered by many tasks in parallel.
    """
    keys = [group_col] if group_col else []
    splits = raw.groupBy(*keys, "_path", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row_id").alias("_first_id")
    )
    earlier = (
        Window.partitionBy(*(keys or ["_path"]))
        .orderBy("_path", "_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    numbered = join_small(raw, splits.drop("_lines"), [*keys, "_path", "_block"])
    return numbered.withColumn(
        "line_no", (F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1).cast("bigint")
    ).drop("_path", "_block", "_row_id", "_first_id", "_offset")


def scan_text(spark: SparkSession, path: str | list[str], **options: str) -> DataFrame:
    """Scan text files into ``value`` plus the file and split columns that
    :func:`number_lines` needs, and ``file_name``."""
    reader = spark.read.option("lineSep", "\n").options(**options)
    paths = [path] if isinstance(path, str) else list(path)
    df = reader.text(paths)
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row_id"),
    )


def read_report_lines(spark: SparkSession, path: str | list[str], **options: str) -> DataFrame:
    """Read report text files as ``source_file, line_no, value``.

    ``source_file`` is the file name, ``line_no`` the 1-based line within the
    file and ``value`` the line without its ``\\n`` (a CR of a CRLF file stays).
    """
    raw = scan_text(spark, path, **options).withColumnRenamed("file_name", "source_file")
    return number_lines(raw).select("source_file", "line_no", "value")


def report_string_schema(names: list[str] | None = None) -> T.StructType:
    """All-string schema for the fifteen report fields."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in (names or REPORT_COLUMNS)])


# Reader options for CSV written by this library or by any RFC 4180 writer:
# no trimming, doubled quotes inside quoted fields, quoted line breaks kept.
# An unquoted empty field is NULL and a quoted empty field is empty text (the
# NUL null marker never matches a real field, so only empty fields are NULL).
CSV_READ_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "multiLine": "true",
    "mode": "PERMISSIVE",
}
# Report rows never span lines, so several tasks can share a large file.
ONE_LINE_ROWS = {"multiLine": "false", "lineSep": "\n"}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | str | None = None,
    *,
    header: bool = True,
    infer: bool = False,
    **options: str,
) -> DataFrame:
    """Read comma-separated files.

    With a ``schema`` the columns are taken by position; without one the names
    come from the header (or ``_c0``...) and every column is text unless
    ``infer`` asks Spark to infer types from the data.
    """
    opts = dict(CSV_READ_OPTIONS)
    opts.update({"header": str(header).lower(), "inferSchema": str(infer).lower()})
    opts.update(options)
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_report_csv_strings(spark: SparkSession, path: str | list[str], **options: str) -> DataFrame:
    """Read report CSV files with their header, all fifteen fields as text,
    plus ``source_file`` taken from the file name."""
    df = read_csv(spark, path, report_string_schema(), header=True, **{**ONE_LINE_ROWS, **options})
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def read_report_csv_typed(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the first eleven report fields with dates and counters typed.

    The text is read first and typed with the report rules, so an unreadable
    value becomes NULL while the rest of its row is kept.
    """
    from visitlake.functions.report import parse_counter, parse_report_timestamp

    raw = read_csv(spark, path, report_string_schema(), header=True, **ONE_LINE_ROWS).select(*REPORT_COLUMNS)
    cols = []
    for name in REPORT_COLUMNS[:11]:
        if name in DATE_COLUMNS:
            cols.append(parse_report_timestamp(name).alias(name))
        elif name in COUNTER_COLUMNS:
            cols.append(parse_counter(name).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def read_report_csv_full(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read all fifteen report fields; counters as integers, dates as text."""
    from visitlake.functions.report import parse_counter

    raw = read_csv(spark, path, report_string_schema(), header=True, **ONE_LINE_ROWS).select(*REPORT_COLUMNS)
    return raw.select(
        *[parse_counter(c).alias(c) if c in COUNTER_COLUMNS else F.col(c) for c in REPORT_COLUMNS]
    )


def read_report_csv_inferred(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read report CSV files with names from the header and inferred types.

    Inference costs an extra pass over the files; the day-first dates stay text.
    """
    return read_csv(spark, path, header=True, infer=True, **ONE_LINE_ROWS)


def read_report_csv_headerless(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read report CSV files without header handling: columns ``_c0``.. ``_c14``
    and the header lines as ordinary rows."""
    names = [f"_c{i}" for i in range(len(REPORT_HEADER))]
    return read_csv(spark, path, report_string_schema(names), header=False, **ONE_LINE_ROWS).select(*names)


def read_commit_log(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read commit-history JSON-lines files under one nested schema covering
    every record kind, with the log file name, its table folder and the line.

    ``value`` holds the raw line so a truncated line keeps its row.
    """
    from visitlake.operators.logs import COMMIT_SCHEMA

    raw = scan_text(spark, path).withColumn("_file", F.col("_path"))
    numbered = number_lines(raw)
    return numbered.select(
        F.regexp_replace(F.col("_file"), "(/_delta_log)?/[^/]*$", "").alias("table_path"),
        F.col("file_name").alias("log_file"),
        F.col("line_no").cast("int").alias("line_no"),
        "value",
        F.from_json("value", COMMIT_SCHEMA).alias("record"),
    )


def list_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """List files under ``path`` as a table of ``path, length, modificationTime``.

    The listing runs as a Spark scan and never loads file contents. The
    binary-file source skips empty files and names starting with ``_`` or
    ``.``, so those do not appear.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", "length", "modificationTime")
