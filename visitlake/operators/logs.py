"""The published tables' commit history and the job error log.

Commit history lines are JSON objects with one top-level key naming the record
kind. They are parsed with one fixed nested schema that covers every kind, so
no schema inference pass is needed and a truncated line simply parses to NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


_STR = T.StringType()
_MAP = T.MapType(T.StringType(), T.StringType())

# One schema for every record kind of the commit history.
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField(
            "commitInfo",
            T.StructType(
                [
                    T.StructField("timestamp", T.LongType()),
                    T.StructField("operation", _STR),
                    T.StructField("operationParameters", _MAP),
                    T.StructField("operationMetrics", _MAP),
                    T.StructField("isBlindAppend", T.BooleanType()),
                    T.StructField("isolationLevel", _STR),
                    T.StructField("readVersion", T.LongType()),
                    T.StructField("engineInfo", _STR),
                    T.StructField("txnId", _STR),
                    T.StructField("userId", _STR),
                    T.StructField("userName", _STR),
                    T.StructField("notebook", T.StructType([T.StructField("notebookId", _STR)])),
                    T.StructField("clusterId", _STR),
                ]
            ),
        ),
        T.StructField(
            "protocol",
            T.StructType(
                [
                    T.StructField("minReaderVersion", T.IntegerType()),
                    T.StructField("minWriterVersion", T.IntegerType()),
                    T.StructField("readerFeatures", T.ArrayType(_STR)),
                    T.StructField("writerFeatures", T.ArrayType(_STR)),
                ]
            ),
        ),
        T.StructField(
            "metaData",
            T.StructType(
                [
                    T.StructField("id", _STR),
                    T.StructField("name", _STR),
                    T.StructField("description", _STR),
                    T.StructField("format", T.StructType([T.StructField("provider", _STR), T.StructField("options", _MAP)])),
                    T.StructField("schemaString", _STR),
                    T.StructField("partitionColumns", T.ArrayType(_STR)),
                    T.StructField("configuration", _MAP),
                    T.StructField("createdTime", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "add",
            T.StructType(
                [
                    T.StructField("path", _STR),
                    T.StructField("partitionValues", _MAP),
                    T.StructField("size", T.LongType()),
                    T.StructField("modificationTime", T.LongType()),
                    T.StructField("dataChange", T.BooleanType()),
                    T.StructField("stats", _STR),
                    T.StructField("tags", _MAP),
                ]
            ),
        ),
        T.StructField(
            "remove",
            T.StructType(
                [
                    T.StructField("path", _STR),
                    T.StructField("deletionTimestamp", T.LongType()),
                    T.StructField("dataChange", T.BooleanType()),
                    T.StructField("extendedFileMetadata", T.BooleanType()),
                    T.StructField("partitionValues", _MAP),
                    T.StructField("size", T.LongType()),
                ]
            ),
        ),
    ]
)


def parse_commit_lines(log: DataFrame) -> DataFrame:
    """Parse commit history rows ``table_path, log_file, line_no, value``.

    Adds ``version`` (the number in the log file name), ``accion`` (the single
    top-level key of a valid one-key object, else NULL) and ``rec`` (the record
    under :data:`COMMIT_SCHEMA`, NULL for invalid lines).
    """
    keys = F.json_object_keys("value")
    rec = F.from_json("value", COMMIT_SCHEMA, {"mode": "PERMISSIVE"})
    return log.select(
        "table_path",
        "log_file",
        F.regexp_extract("log_file", r"^([0-9]+)", 1).try_cast("bigint").alias("version"),
        "line_no",
        F.when(F.size(keys) == 1, F.get(keys, 0)).alias("accion"),
        F.when(keys.isNotNull(), rec).alias("rec"),
    )


def scan_commit_records(log: DataFrame) -> DataFrame:
    """One row per history line: version, record kind and, for data-file
    records, the file path and size."""
    p = parse_commit_lines(log)
    is_file = F.col("accion").isin("add", "remove")
    path = F.coalesce(F.col("rec.add.path"), F.col("rec.remove.path"))
    size = F.coalesce(F.col("rec.add.size"), F.col("rec.remove.size"))
    return p.select(
        "table_path",
        "version",
        "line_no",
        "accion",
        F.when(is_file, path).alias("ruta"),
        F.when(is_file, size).alias("tamano"),
    )


def table_history(log: DataFrame) -> DataFrame:
    """Per table and version: commit time, operation, mode, files added and
    removed, and rows written."""
    p = parse_commit_lines(log)
    info = F.when(F.col("accion") == "commitInfo", F.col("rec.commitInfo"))
    agg = p.groupBy("table_path", "log_file", "version").agg(
        F.max_by(info, F.when(info.isNotNull(), F.col("line_no"))).alias("_ci"),
        F.count_if(F.col("accion") == "add").alias("archivos_agregados"),
        F.count_if(F.col("accion") == "remove").alias("archivos_eliminados"),
    )
    ci = F.col("_ci")
    return agg.select(
        "table_path",
        "version",
        F.timestamp_millis(ci.getField("timestamp")).alias("fecha"),
        ci.getField("operation").alias("operacion"),
        F.element_at(ci.getField("operationParameters"), F.lit("mode")).alias("modo"),
        "archivos_agregados",
        "archivos_eliminados",
        F.element_at(ci.getField("operationMetrics"), F.lit("numOutputRows")).try_cast("bigint").alias("filas_escritas"),
    )


def table_file_versions(log: DataFrame) -> DataFrame:
    """When each data file was part of a table: one row per time that it entered,
    with the version that added it and the one that removed it, NULL if it is still
    there. The files of version v are those with ``version_desde <= v`` and
    ``version_hasta`` NULL or above v.

    Within a version, removals come before additions. Adding a file that is there
    and removing one that isn't change nothing. Lines that are no valid JSON are
    left out; :func:`unreadable_versions` lists them."""
    p = parse_commit_lines(log).where(F.col("accion").isin("add", "remove"))
    added = F.when(F.col("accion") == "add", F.col("rec.add"))
    events = (
        p.withColumn("archivo", F.coalesce("rec.add.path", "rec.remove.path")).where("archivo IS NOT NULL")
        .groupBy("table_path", "archivo", "version")
        .agg(F.min_by(F.struct(added.getField("size").alias("size"), added.getField("stats").alias("stats")),
                      F.when(added.isNotNull(), F.col("line_no"))).alias("_add"),
             F.bool_or(F.col("accion") == "add").alias("_entra"),
             F.bool_or(F.col("accion") == "remove").alias("_sale"))
    )
    file = Window.partitionBy("table_path", "archivo")
    there = F.coalesce(F.lag("_entra").over(file.orderBy("version")), F.lit(False))
    later = file.orderBy(F.desc("version")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        events.withColumn("_estaba", there)
        .withColumn("version_hasta", F.min(F.when(F.col("_sale"), F.col("version"))).over(later))
        .where(F.col("_entra") & (F.col("_sale") | ~F.col("_estaba")))
        .select("table_path", "archivo", F.col("version").alias("version_desde"), "version_hasta",
                F.col("_add.size").alias("tamano"),
                F.get_json_object("_add.stats", "$.numRecords").try_cast("bigint").alias("filas"))
    )


def unreadable_versions(log: DataFrame) -> DataFrame:
    """Versions whose log holds lines that are no valid JSON, with their number.
    The files of such a version, and of later ones, may be incomplete."""
    bad = parse_commit_lines(log).where(F.col("rec").isNull())
    return bad.groupBy("table_path", "version").agg(F.count_distinct("log_file", "line_no").alias("lineas_ilegibles"))


_ISO_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z\z"
_PLAIN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def log_day(logged_at: str = "logged_at") -> F.Column:
    """UTC day of an error-log time written either as ISO-8601 with ``Z`` or
    as ``yyyy-MM-dd HH:mm:ss``; NULL for anything else."""
    c = F.col(logged_at)
    iso = F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))
    plain = F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))
    ok = (c.rlike(_ISO_Z) & iso.isNotNull()) | (c.rlike(_PLAIN) & plain.isNotNull())
    return F.when(ok, F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def error_log_summary(log: DataFrame) -> DataFrame:
    """Per UTC day: messages, distinct messages, stack traces and empty messages.

    Header rows read back as data are ignored.
    """
    header = (F.col("logged_at") == "timestamp") & (F.col("mensaje_error") == "mensaje_error")
    rows = log.where(~F.coalesce(header, F.lit(False)))
    return rows.groupBy(log_day().alias("dia")).agg(
        F.count(F.lit(1)).alias("mensajes"),
        F.count_distinct("mensaje_error").alias("mensajes_distintos"),
        F.count_if(F.col("mensaje_error").contains("\n") | F.col("mensaje_error").contains("\r")).alias("con_traza"),
        F.count_if(F.col("mensaje_error").isNull()).alias("nulos"),
    )


def log_stamp(run_at) -> str:
    """Error-log time text ``yyyy-MM-ddTHH:mm:ss.SSSZ`` of a UTC run time."""
    if isinstance(run_at, str):
        run_at = dt.datetime.fromisoformat(run_at)
    if run_at.tzinfo is not None:
        run_at = run_at.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return run_at.strftime("%Y-%m-%dT%H:%M:%S.") + f"{run_at.microsecond // 1000:03d}Z"


def rejection_messages(validated: DataFrame, run_at) -> DataFrame:
    """One error-log row per rejected line: ``file:line: reasons``."""
    return validated.where(~F.col("aceptada")).select(
        F.lit(log_stamp(run_at)).alias("logged_at"),
        F.concat(
            F.col("source_file"), F.lit(":"), F.col("line_no").cast("string"), F.lit(": "),
            F.array_join("motivos", ","),
        ).alias("mensaje_error"),
    )


# Reference SQL (DuckDB dialect, over an ``error_log`` view) for the daily summary.
ERROR_LOG_SUMMARY_SQL = (
    "SELECT CASE "
    "WHEN regexp_full_match(logged_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z') "
    "AND try_strptime(substr(logged_at, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL THEN CAST(substr(logged_at, 1, 10) AS DATE) "
    "WHEN regexp_full_match(logged_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(logged_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(logged_at, 1, 10) AS DATE) "
    "END AS dia, count(*) AS mensajes, count(DISTINCT mensaje_error) AS mensajes_distintos, "
    "count(*) FILTER (WHERE contains(mensaje_error, chr(10)) OR contains(mensaje_error, chr(13))) AS con_traza, "
    "count(*) FILTER (WHERE mensaje_error IS NULL) AS nulos FROM error_log "
    "WHERE NOT (coalesce(logged_at = 'timestamp', false) AND coalesce(mensaje_error = 'mensaje_error', false)) "
    "GROUP BY 1"
)
