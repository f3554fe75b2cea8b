"""The landing-folder listing and the load control log (bitácora).

A report file is a non-empty file named ``report_YYYYMMDD_N.txt`` or
``visitas_YYYYMMDD_N.csv``. A file's latest attempt is its log row with the
greatest start time, ties to the greatest log id; it is found with one
``max(struct(...))`` aggregate per file name, which combines on every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_FILE_PATTERN = r"^report_[0-9]{8}_[0-9]+[.]txt\z|^visitas_[0-9]{8}_[0-9]+[.]csv\z"


def is_report_file(name: str = "file_name", size: str = "byte_size") -> F.Column:
    return F.coalesce((F.col(size) > 0) & F.col(name).rlike(REPORT_FILE_PATTERN), F.lit(False))


def _status_is(value: str) -> F.Column:
    return F.coalesce(F.upper(F.trim(F.col("status"))) == F.lit(value), F.lit(False))


def latest_attempts(load_log: DataFrame) -> DataFrame:
    """Per file name: latest status, and whether any attempt was OK."""
    latest = F.max(F.struct("started_at", "log_id", "status"))
    return load_log.groupBy("file_name").agg(
        latest.getField("status").alias("ultimo_estado"),
        F.bool_or(_status_is("OK")).alias("cargado"),
    )


def pending_files(delivered: DataFrame, load_log: DataFrame) -> DataFrame:
    """Listed report files whose latest attempt is missing or not OK."""
    files = delivered.where(is_report_file())
    j = files.join(latest_attempts(load_log), "file_name", "left")
    ok = F.coalesce(F.upper(F.trim(F.col("ultimo_estado"))) == F.lit("OK"), F.lit(False))
    return j.where(~ok).select("file_id", "folder", "file_name", "modified_at", "ultimo_estado")


def purge_candidates(delivered: DataFrame, load_log: DataFrame) -> DataFrame:
    """Listed report files whose name was loaded OK at least once."""
    loaded = load_log.where(_status_is("OK")).select("file_name").distinct()
    files = delivered.where(is_report_file())
    return files.join(loaded, "file_name", "left_semi").select("file_id", "folder", "file_name", "byte_size")


def load_log_report(load_log: DataFrame) -> DataFrame:
    """Per file name: attempts, failures, latest status, first start, last end,
    and whether it was ever loaded."""
    latest = F.max(F.struct("started_at", "log_id", "status"))
    return load_log.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("intentos"),
        F.count_if(_status_is("ERROR")).alias("intentos_fallidos"),
        F.upper(F.trim(latest.getField("status"))).alias("ultimo_estado"),
        F.min("started_at").alias("primer_inicio"),
        F.max("finished_at").alias("ultimo_fin"),
        F.coalesce(F.bool_or(_status_is("OK")), F.lit(False)).alias("cargado"),
    )


def load_reconciliation(delivered: DataFrame, load_log: DataFrame, lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per report file name found anywhere: its copies in the landing folders and
    whether these differ in size, whether an attempt loaded it, its rows in
    ``loaded(source_file)``, and whether all three agree that it is there.

    Each source is reduced to one row per name before they meet."""
    parts = [
        delivered.groupBy("file_name").agg(F.count("*").alias("copias"), (F.min("byte_size") != F.max("byte_size")).alias("difieren")),
        load_log.groupBy("file_name").agg(F.bool_or(_status_is("OK")).alias("cargado")),
        lines.select(F.col("source_file").alias("file_name")).distinct(),
        loaded.groupBy(F.col("source_file").alias("file_name")).agg(F.count("*").alias("filas")),
    ]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    found = lambda name: F.coalesce(F.bool_or(name), F.lit(False))
    names = every.where(F.col("file_name").rlike(REPORT_FILE_PATTERN)).groupBy("file_name").agg(
        count("copias"), found("difieren").alias("copias_difieren"), found("cargado").alias("cargado"), count("filas"))
    return names.withColumn("cuadra", (F.col("copias") > 0) & F.col("cargado") & (F.col("filas") > 0))


def file_inventory(delivered: DataFrame) -> DataFrame:
    """Per folder: files, bytes, empty files, report files and latest change."""
    return delivered.groupBy("folder").agg(
        F.count(F.lit(1)).alias("archivos"),
        F.sum("byte_size").cast("bigint").alias("bytes"),
        F.count_if(F.col("byte_size") == 0).alias("archivos_vacios"),
        F.count_if(is_report_file()).alias("archivos_reporte"),
        F.max("modified_at").alias("ultimo_cambio"),
    )


def inventory_from_listing(listing: DataFrame, root: str) -> DataFrame:
    """Shape a :func:`visitlake.sources.readers.list_files` result like a
    delivered-files table: folder relative to ``root``, name, size and time."""
    rel = F.regexp_replace(F.col("path"), "^.*?" + root.rstrip("/").replace(".", "[.]") + "/?", "")
    return listing.select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_replace(rel, "/?[^/]*\\z", "").alias("folder"),
        F.regexp_extract(F.col("path"), "([^/]*)\\z", 1).alias("file_name"),
        F.col("length").alias("byte_size"),
        F.col("modificationTime").alias("modified_at"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over ``delivered_files`` and ``load_log``).
# ---------------------------------------------------------------------------

_REPORT_FILE_SQL = (
    "(byte_size > 0 AND (regexp_full_match(file_name, 'report_[0-9]{8}_[0-9]+[.]txt') "
    "OR regexp_full_match(file_name, 'visitas_[0-9]{8}_[0-9]+[.]csv')))"
)
_LATEST_SQL = (
    "SELECT file_name, status AS ultimo_estado FROM (SELECT file_name, status, row_number() OVER "
    "(PARTITION BY file_name ORDER BY started_at DESC, log_id DESC) AS rn FROM load_log) WHERE rn = 1"
)

FILE_INVENTORY_SQL = (
    "SELECT folder, count(*) AS archivos, CAST(sum(byte_size) AS BIGINT) AS bytes, "
    "count(*) FILTER (WHERE byte_size = 0) AS archivos_vacios, "
    f"count(*) FILTER (WHERE {_REPORT_FILE_SQL}) AS archivos_reporte, max(modified_at) AS ultimo_cambio "
    "FROM delivered_files GROUP BY folder"
)

PENDING_FILES_SQL = (
    "SELECT f.file_id, f.folder, f.file_name, f.modified_at, l.ultimo_estado "
    f"FROM (SELECT * FROM delivered_files WHERE {_REPORT_FILE_SQL}) f "
    f"LEFT JOIN ({_LATEST_SQL}) l ON f.file_name = l.file_name "
    "WHERE l.ultimo_estado IS NULL OR upper(trim(l.ultimo_estado)) <> 'OK'"
)

PURGE_CANDIDATES_SQL = (
    f"SELECT file_id, folder, file_name, byte_size FROM delivered_files WHERE {_REPORT_FILE_SQL} "
    "AND file_name IN (SELECT file_name FROM load_log WHERE upper(trim(status)) = 'OK')"
)

LOAD_LOG_REPORT_SQL = (
    "SELECT g.file_name, intentos, intentos_fallidos, upper(trim(l.ultimo_estado)) AS ultimo_estado, "
    "primer_inicio, ultimo_fin, cargado FROM (SELECT file_name, count(*) AS intentos, "
    "count(*) FILTER (WHERE upper(trim(status)) = 'ERROR') AS intentos_fallidos, "
    "min(started_at) AS primer_inicio, max(finished_at) AS ultimo_fin, "
    "coalesce(bool_or(upper(trim(status)) = 'OK'), false) AS cargado FROM load_log GROUP BY file_name) g "
    f"JOIN ({_LATEST_SQL}) l ON g.file_name = l.file_name"
)
