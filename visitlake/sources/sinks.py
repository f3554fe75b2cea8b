"""Writers for files, catalog tables, SQL scripts, JSON lines, backups,
dated snapshots, logs and JDBC databases.

Writers never collect rows: every export is a distributed write. Replacing
one load or one date overwrites a folder of its own, so a rerun replaces what it
wrote before and nothing else.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.functions.report import utc_text
from visitlake.sources.readers import CSV_READ_OPTIONS

# CSV writer options that keep every value exact: no trimming, RFC 4180 quote
# doubling, empty text written as "" and NULL as an empty field.
CSV_WRITE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

def write_path(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", partition_by=None, **options):
    """Write a table to a path in any file format. Overwriting replaces the whole
    table, also partitions that ``df`` doesn't have."""
    w = df.write.format(fmt).mode(mode).options(**{"partitionOverwriteMode": "static", **options})
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    w.save(path)


def write_load(df: DataFrame, path: str, load_id: int) -> None:
    """Replace what one load stored at ``path``, also by nothing; other loads'
    rows are kept. ``df`` comes without the load's number, which names its folder."""
    write_path(df, f"{path}/load_id={load_id}")


def read_loads(spark: SparkSession, path: str) -> DataFrame:
    """All rows that :func:`write_load` stored, with ``load_id``. No load may be
    written meanwhile; loads that overlap keep their attempts apart instead."""
    stored = spark.read.parquet(path)
    return stored.select(F.col("load_id").cast("bigint").alias("load_id"), *[c for c in stored.columns if c != "load_id"])


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",", mode: str = "overwrite",
              partition_by=None, **options):
    """Write CSV that reads back exactly with :func:`read_csv_exact`."""
    opts = dict(CSV_WRITE_OPTIONS, sep=sep, header=str(header).lower())
    opts.update(options)
    w = df.write.mode(mode).options(**opts)
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    w.csv(path)


def read_csv_exact(spark: SparkSession, path: str, schema=None, header: bool = True, sep: str = ",") -> DataFrame:
    """Read CSV written by :func:`write_csv`, NULL and empty text kept apart."""
    reader = spark.read.options(**dict(CSV_READ_OPTIONS, sep=sep, header=str(header).lower()))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_table(df: DataFrame, name: str, mode: str = "overwrite", fmt: str = "parquet", partition_by=None):
    """Create, replace or append to a catalog table."""
    w = df.write.format(fmt).mode(mode)
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    w.saveAsTable(name)


def sql_literal(c: F.Column, kind: str) -> F.Column:
    """A SQL literal for a value: quoted text with quotes doubled, UTC
    timestamp text, a plain decimal number, or ``NULL``."""
    if kind == "string":
        lit = F.concat(F.lit("'"), F.replace(c, F.lit("'"), F.lit("''")), F.lit("'"))
    elif kind == "timestamp":
        lit = F.concat(F.lit("'"), utc_text(c, "yyyy-MM-dd HH:mm:ss"), F.lit("'"))
    else:
        lit = c.cast("string")
    return F.coalesce(lit, F.lit("NULL"))


def insert_statements(df: DataFrame, table: str, key: str | None = None) -> DataFrame:
    """One ``INSERT INTO`` statement per row, as column ``sentencia``."""
    kinds = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cols = ", ".join(df.columns)
    values = [sql_literal(F.col(n), k) for n, k in kinds.items()]
    stmt = F.concat(
        F.lit(f"INSERT INTO {table} ({cols}) VALUES ("),
        F.concat_ws(", ", *values),
        F.lit(");"),
    )
    keep = [key] if key else []
    return df.select(*keep, stmt.alias("sentencia"))


# Database types of a table's columns.
SQL_TYPES = {"string": "VARCHAR", "timestamp": "TIMESTAMP", "bigint": "BIGINT", "int": "INTEGER", "date": "DATE", "double": "DOUBLE"}


def batch_rows(df: DataFrame, key: str) -> DataFrame:
    """Each row as the values of a prepared statement: ``valores`` as text, with
    timestamps in UTC, and the database types ``tipos``, both in column order.
    A NULL stays a NULL element."""
    kinds = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    values = [utc_text(F.col(n), "yyyy-MM-dd HH:mm:ss") if k == "timestamp" else F.col(n).cast("string") for n, k in kinds.items()]
    return df.select(key, F.array(*values).alias("valores"), F.array(*[F.lit(SQL_TYPES[k]) for k in kinds.values()]).alias("tipos"))


def write_sql_script(df: DataFrame, table: str, path: str, key: str | None = None) -> DataFrame:
    """Export rows as text files of ``INSERT`` statements; returns the statements."""
    statements = insert_statements(df, table, key)
    statements.select("sentencia").write.mode("overwrite").text(path)
    return statements


def json_lines(df: DataFrame, key: str | None = None) -> DataFrame:
    """Each row as one JSON object (NULL fields left out, timestamps ISO-8601
    with offset), as column ``json``."""
    obj = F.to_json(F.struct(*df.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"})
    keep = [key] if key else []
    return df.select(*keep, obj.alias("json"))


def write_json_lines(df: DataFrame, path: str, key: str | None = None) -> DataFrame:
    """Export rows as JSON-lines text files; returns the objects."""
    objs = json_lines(df, key)
    objs.select("json").write.mode("overwrite").text(path)
    return objs


def append_errors(messages: DataFrame, path: str) -> None:
    """Append ``logged_at, mensaje_error`` rows to the CSV error log; earlier
    files of the log are never rewritten."""
    write_csv(messages.select("logged_at", "mensaje_error"), path, header=True, mode="append")


def read_error_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV error log back, both columns as text."""
    return read_csv_exact(spark, path, "logged_at string, mensaje_error string", header=True)


def write_backup(lines: DataFrame, path: str, load_date, load_id: int = 1, attempt: int = 0) -> None:
    """Gzip-compressed copy of report lines under ``load_date=/load_id=/attempt=/source_file=``.

    Writing an attempt again on the same date replaces its copy and no other."""
    _write_lines(lines, ["source_file"], f"{path}/load_date={load_date}/load_id={load_id}/attempt={attempt}", "static")


def write_backups(lines: DataFrame, path: str) -> None:
    """:func:`write_backup` for many attempts at once; ``lines`` have their
    ``load_date``, ``load_id`` and ``attempt``. Writing a file of an attempt again
    replaces its copy and no other."""
    _write_lines(lines, ["load_date", "load_id", "attempt", "source_file"], path, "dynamic")


def _write_lines(lines: DataFrame, folders: list[str], path: str, overwrite: str) -> None:
    """Write lines as gzip text, with a folder for each value of ``folders``.

    Each stored line is ``<line_no>\t<original line>``: the number keeps the
    copy restorable whatever the file layout, and the original bytes (carriage
    returns, byte-order marks, quotes, blank lines) follow untouched. Lines are
    range-partitioned by file and number, so a large report file is written by
    several tasks in order.
    """
    parts = max(1, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    order = [*folders, "line_no"]
    ordered = lines.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    stored = F.concat(F.col("line_no").cast("string"), F.lit("\t"), F.col("value")).alias("value")
    (
        ordered.select(*folders, stored)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite)
        .option("compression", "gzip")
        .option("lineSep", "\n")
        .partitionBy(*folders)
        .text(path)
    )


def read_backup(spark: SparkSession, path: str, attempts: Collection[tuple] | None = None) -> DataFrame:
    """Read a backup written by :func:`write_backup`. With ``attempts``, each as
    ``(load_date, load_id, attempt)``, no other files are read."""
    folders = [path] if attempts is None else [f"{path}/load_date={day}/load_id={load}/attempt={own}" for day, load, own in attempts]
    schema = "value string, load_date string, load_id long, attempt long, source_file string"
    raw = spark.read.schema(schema).option("basePath", path).option("lineSep", "\n").text(folders)
    tab = F.instr(F.col("value"), "\t")
    return raw.select(
        F.col("load_date").cast("date").alias("load_date"),
        "load_id",
        "attempt",
        F.col("source_file").cast("string").alias("source_file"),
        F.substring(F.col("value"), F.lit(1), tab - 1).cast("bigint").alias("line_no"),
        F.col("value").substr(tab + 1, F.length("value")).alias("value"),
    )


def write_snapshot(df: DataFrame, path: str, version_date) -> None:
    """Store ``df`` as the version dated ``version_date``; rewriting a date
    replaces only that version."""
    write_path(df, f"{path}/fecha_version={version_date}")


def read_snapshot(spark: SparkSession, path: str, as_of) -> DataFrame:
    """The latest version dated on or before ``as_of`` (no rows if none).

    Only the small partition listing is consulted to pick the version; the
    data read is pruned to that one partition.
    """
    versions = spark.read.parquet(path)
    day = F.lit(as_of).cast("date")
    latest = versions.select("fecha_version").where(F.col("fecha_version") <= day).agg(
        F.max("fecha_version").alias("fecha_version")
    )
    return versions.join(latest, "fecha_version", "left_semi")


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None,
               batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Publish a table to a relational database through JDBC.

    ``partitions`` caps concurrent connections; each task inserts in batches.
    """
    out = df.coalesce(partitions) if partitions else df
    opts = {"batchsize": str(batch_size), "truncate": "true"}
    opts.update(properties or {})
    out.write.mode(mode).options(**opts).jdbc(url, table)
