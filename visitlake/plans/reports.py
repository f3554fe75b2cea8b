"""Report jobs over a folder of Parquet tables.

Each job takes the Spark session and the folder holding the tables
(``report_lines``, ``visit_rows``, ``delivered_files``, ``load_log``,
``visitor_base``, ``error_log``, ``commit_log``, ``layout_columns``), runs one
operator chain and returns its result as a lazy DataFrame. Jobs that publish
something write it under the lake root (see :mod:`visitlake.lake`) and return
what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake import lake
from visitlake.operators import campaigns, cleaning, contacts, control, logs, quality, stats, validation, visitors
from visitlake.sources import sinks
from visitlake.sources.readers import read_report_lines, read_table

# Reference date used when a run passes none: the close of the February 2025
# reporting period.
DEFAULT_AS_OF = dt.date(2025, 2, 15)
# Load number and date given to a load run that passes none.
DEFAULT_LOAD_ID = 1
DEFAULT_LOAD_DATE = dt.date(2025, 2, 15)
# First day to forecast when a run passes none.
DEFAULT_CUTOFF = dt.date(2024, 6, 30)
# Run time stamped on error-log entries when a run passes none.
DEFAULT_RUN_AT = dt.datetime(2025, 2, 15, 6, 0, 0)


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_lines")


def visit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "visit_rows")


def layout_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "layout_columns")


# What the visitor table and the monthly counts are made from.
VISITOR_FIELDS = ["email", "fecha_open", "opens"]


def visits(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Typed visits of every report line, without validation."""
    return cleaning.clean_visits(report_lines(spark, tables_dir), columns=columns)


# --- cleaning -------------------------------------------------------------


def clean_visits(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Typed visits stored in the silver layer as Parquet, with a CSV copy
    carrying a header; returns the stored Parquet read back."""
    out = lake.layer(spark, lake.SILVER, "visitas_limpias", root)
    typed = visits(spark, tables_dir)
    sinks.write_path(typed, out, "parquet")
    stored = spark.read.parquet(out)
    sinks.write_csv(stored, out + "_csv", header=True)
    return stored


def clean_report_files(spark: SparkSession, landing: str | list[str], root: str | None = None) -> DataFrame:
    """Typed visits of report text files read line by line with their file
    names, stored in the silver layer as Parquet with a CSV copy; returns the
    stored Parquet read back."""
    out = lake.layer(spark, lake.SILVER, "visitas_archivos", root)
    typed = cleaning.clean_visits(read_report_lines(spark, landing))
    sinks.write_path(typed, out, "parquet")
    stored = spark.read.parquet(out)
    sinks.write_csv(stored, out + "_csv", header=True)
    return stored


def clean_visits_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_visits_compat(report_lines(spark, tables_dir))


def campaign_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.campaign_performance(visits(spark, tables_dir, campaigns.CAMPAIGN_FIELDS))


def visitor_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.visitor_cohorts(visits(spark, tables_dir, VISITOR_FIELDS))


def contact_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contacts.contact_profile(visits(spark, tables_dir, contacts.PROFILE_FIELDS))


def mailed_after_unsubscribe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contacts.mailed_after_unsubscribe(visits(spark, tables_dir, contacts.MAILING_FIELDS))


def mailing_pressure(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    return contacts.mailing_pressure(visits(spark, tables_dir, contacts.MAILING_FIELDS), days)


def open_forecast(spark: SparkSession, tables_dir: str, cutoff: dt.date = DEFAULT_CUTOFF, root: str | None = None) -> DataFrame:
    """Open forecasts for the mailings from ``cutoff`` on. The mailings are stored in
    the silver layer first, since the forecast reads them twice."""
    out = lake.layer(spark, lake.SILVER, "envios", root)
    sinks.write_path(contacts.mailings(visits(spark, tables_dir, contacts.MAILING_FIELDS)), out, "parquet")
    return contacts.open_forecast(spark.read.parquet(out), cutoff)


def link_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contacts.link_performance(visits(spark, tables_dir, contacts.LINK_FIELDS))


def dedupe_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedupe_visits(visits(spark, tables_dir))


def preview_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.preview(visits(spark, tables_dir), 10)


# --- visitor table --------------------------------------------------------


def visitor_table(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The visitor table over all report lines (not published)."""
    return visitors.visitor_summary(visits(spark, tables_dir, VISITOR_FIELDS), as_of)


def visitor_summary(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None,
                    view: str = "visitante") -> DataFrame:
    """The visitor table over every report line (no validation), replaced in
    the gold layer and registered as a view. The validated visitor table is
    the one the medallion load publishes."""
    out = lake.layer(spark, lake.GOLD, "visitante_reportes", root)
    sinks.write_path(visitor_table(spark, tables_dir, as_of), out, "parquet")
    stored = spark.read.parquet(out)
    stored.createOrReplaceTempView(view)
    return stored


def visitor_summary_compat(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return visitors.visitor_summary(visits(spark, tables_dir, VISITOR_FIELDS), as_of, compat=True)


def monthly_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.monthly_visits(visits(spark, tables_dir, VISITOR_FIELDS))


def delivery_date(source_file: str = "source_file") -> F.Column:
    """Delivery day named in a report file name (``..._YYYYMMDD_N.ext``)."""
    return F.try_to_date(F.regexp_extract(F.col(source_file), r"_([0-9]{8})_", 1), "yyyyMMdd")


def visitor_history_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = visits(spark, tables_dir, VISITOR_FIELDS).withColumn("fecha_carga", delivery_date())
    return visitors.history_by_load(v, "fecha_carga")


def visitor_upsert(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None,
                   database: str = "gold", table: str = "visitante_publicado",
                   buckets: int = 64) -> DataFrame:
    """Merge the new reports into the previously published visitor table and
    replace the published table with the result.

    The published table is stored bucketed by address, so the next merge
    reads it co-located with the join key and only the new summary is
    shuffled. The first merge starts from the ``visitor_base`` table.
    """
    base = read_table(spark, tables_dir, "visitor_base")
    merged = merge_into_published(spark, base, visitor_table(spark, tables_dir, as_of), root, database, table, buckets)
    return merged


def merge_into_published(spark: SparkSession, base: DataFrame, new: DataFrame, root: str | None = None,
                         database: str = "gold", table: str = "visitante_publicado",
                         buckets: int = 64) -> DataFrame:
    """Merge ``new`` into ``base`` and publish the result as a bucketed table.

    The merge is written to a staging table first, because a table cannot be
    replaced while it is being read; the staged result then replaces the
    published table. Returns the published table.
    """
    from visitlake.sources import catalog

    catalog.ensure_database(spark, database, lake.lake_root(spark, root) + "/databases")
    merged = visitors.upsert_visitors(base, new)
    staging = f"{table}_nuevo"
    catalog.publish_bucketed(merged, database, staging, "email", buckets)
    catalog.publish_bucketed(spark.table(f"{database}.{staging}"), database, table, "email", buckets)
    return spark.table(f"{database}.{table}")


def sql_insert_export(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """The visitor table as ``INSERT`` statements, also written as text files."""
    table = visitor_table(spark, tables_dir, as_of).select(*visitors.VISITOR_COLUMNS)
    out = lake.layer(spark, lake.GOLD, "visitante_sql", root)
    sinks.write_sql_script(table, "visitante", out, key="email")
    return sinks.insert_statements(table, "visitante", key="email")


def export_visitors_json(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """The visitor table as JSON objects, also written as JSON-lines files."""
    table = visitor_table(spark, tables_dir, as_of).select(*visitors.VISITOR_COLUMNS)
    out = lake.layer(spark, lake.GOLD, "visitante_json", root)
    sinks.write_json_lines(table, out, key="email")
    return sinks.json_lines(table, key="email")


def visitor_batch_rows(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The visitor table as rows of a prepared database batch, to check types and
    NULLs without a database."""
    return sinks.batch_rows(visitor_table(spark, tables_dir, as_of).select(*visitors.VISITOR_COLUMNS), key="email")


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows sent one or more calendar months before their file's delivery
    month, per file and months of delay."""
    lines = report_lines(spark, tables_dir)
    return quality.late_rows(cleaning.clean_visits(lines, dedupe=False, columns=["fecha_envio"]), delivery_date())


def opens_before_send(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits whose open time precedes the send time."""
    fields = ["email", "fecha_envio", "fecha_open"]
    return quality.opens_before_send(cleaning.clean_visits(report_lines(spark, tables_dir), dedupe=False, columns=fields))


# --- error rules over CSV rows ---------------------------------------------


def error_table(spark: SparkSession, tables_dir: str, root: str | None = None, view: str = "errores") -> DataFrame:
    """The error table: registered as a view and exported pipe-delimited with a
    header line; returns the exported rows read back."""
    errors = quality.error_table(visit_rows(spark, tables_dir))
    errors.createOrReplaceTempView(view)
    out = lake.layer(spark, lake.GOLD, "errores_csv", root)
    sinks.write_csv(spark.table(view), out, header=True, sep="|")
    return sinks.read_csv_exact(spark, out, errors.schema, header=True, sep="|")


def errors_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.incomplete_rows(visit_rows(spark, tables_dir))


def errors_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.status_error_rows(visit_rows(spark, tables_dir))


def validate_csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_csv_records(visit_rows(spark, tables_dir))


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_summary(visit_rows(spark, tables_dir))


# --- statistics ------------------------------------------------------------


def stats_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.row_count(visit_rows(spark, tables_dir))


def stats_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.averages(visit_rows(spark, tables_dir))


def stats_distinct_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.distinct_emails(visit_rows(spark, tables_dir))


def stats_badmail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.badmail_count(visit_rows(spark, tables_dir))


def stats_email_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.email_frequency(visit_rows(spark, tables_dir))


def stats_zero_opens_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.zero_opens_pct(visit_rows(spark, tables_dir))


def stats_click_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.click_segments(visit_rows(spark, tables_dir))


def stats_top_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.top_email(visit_rows(spark, tables_dir))


def top_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.top_emails(visit_rows(spark, tables_dir), 10)


def stats_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.stats_summary(visit_rows(spark, tables_dir))


def stats_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.stats_by_file(visit_rows(spark, tables_dir))


def visitor_click_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.visitor_click_segments(visit_rows(spark, tables_dir))


def suppression_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.suppression_list(visit_rows(spark, tables_dir))


def approx_distinct_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_distinct_emails(visit_rows(spark, tables_dir))


def approx_top_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_top_emails(visit_rows(spark, tables_dir))


# --- validation of report lines -------------------------------------------


def validate_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_layout(report_lines(spark, tables_dir), layout_columns(spark, tables_dir))


def validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validated_lines(report_lines(spark, tables_dir), layout_columns(spark, tables_dir))


def validate_records(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Accepted or rejected per data line. Lines are validated once and stored
    in the silver layer partitioned by outcome: accepted typed visits on one
    side, rejected lines with raw text and reasons (the quarantine) on the
    other. Returns the verdicts read back from that store."""
    out = lake.layer(spark, lake.SILVER, "validacion", root)
    sinks.write_path(validated(spark, tables_dir), out, "parquet", partition_by="aceptada")
    stored = spark.read.parquet(out).withColumn("aceptada", F.col("aceptada").cast("boolean"))
    return stored.select("source_file", "line_no", "email", "aceptada", "motivos")


def accepted_visits(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Accepted typed visits stored by :func:`validate_records`."""
    stored = spark.read.parquet(lake.layer(spark, lake.SILVER, "validacion", root))
    return stored.where(F.col("aceptada").cast("boolean")).select(*cleaning.VISIT_COLUMNS)


def quarantined_lines(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Rejected lines stored by :func:`validate_records`, with raw text and reasons."""
    stored = spark.read.parquet(lake.layer(spark, lake.SILVER, "validacion", root))
    return stored.where(~F.col("aceptada").cast("boolean")).select("source_file", "line_no", "value", "motivos")


def rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.rejection_reasons(validated(spark, tables_dir))


def load_audit(spark: SparkSession, tables_dir: str, load_id: int = DEFAULT_LOAD_ID,
               load_date=DEFAULT_LOAD_DATE, root: str | None = None) -> DataFrame:
    """The load's log entries, appended to the load log; rerunning a load
    replaces its own entries. Returns this load's entries read back."""
    raw = report_lines(spark, tables_dir)
    names = validation.expected_header(layout_columns(spark, tables_dir))
    verdict = validation.file_verdict(raw, names)
    checked = validation.validated_lines(raw, names, verdict=verdict)
    entries = validation.load_audit(checked, verdict, load_id, load_date)
    out = lake.layer(spark, lake.GOLD, "bitacora_cargas", root)
    sinks.write_load(entries.drop("load_id"), out, load_id)
    return sinks.read_loads(spark, out).where(F.col("load_id") == load_id).select(*entries.columns)


def error_log_with_rejections(spark: SparkSession, log_path: str, tables_dir: str, run_at=DEFAULT_RUN_AT) -> DataFrame:
    """Append one message per rejected report line to the CSV error log at
    ``log_path`` and return the whole log read back."""
    messages = logs.rejection_messages(validated(spark, tables_dir), run_at)
    sinks.append_errors(messages, log_path)
    return sinks.read_error_log(spark, log_path)


# --- landing folder and load control log ----------------------------------


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return control.pending_files(read_table(spark, tables_dir, "delivered_files"), read_table(spark, tables_dir, "load_log"))


def purge_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return control.purge_candidates(read_table(spark, tables_dir, "delivered_files"), read_table(spark, tables_dir, "load_log"))


def load_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return control.load_log_report(read_table(spark, tables_dir, "load_log"))


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each report file is in the landing folders, in the load log and
    among the loaded rows."""
    loaded = visits(spark, tables_dir, []).select("source_file").unionByName(visit_rows(spark, tables_dir).select("source_file"))
    return control.load_reconciliation(read_table(spark, tables_dir, "delivered_files"), read_table(spark, tables_dir, "load_log"),
                                       report_lines(spark, tables_dir), loaded)


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return control.file_inventory(read_table(spark, tables_dir, "delivered_files"))


# --- logs ------------------------------------------------------------------


def scan_commit_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.scan_commit_records(read_table(spark, tables_dir, "commit_log"))


def table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.table_history(read_table(spark, tables_dir, "commit_log"))


def table_file_versions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The data files of every table version. Versions whose log has unreadable
    lines are reported beside it, in the gold layer."""
    log = read_table(spark, tables_dir, "commit_log")
    sinks.write_path(logs.unreadable_versions(log), lake.layer(spark, lake.GOLD, "versiones_ilegibles", root), "parquet")
    return logs.table_file_versions(log)


def error_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.error_log_summary(read_table(spark, tables_dir, "error_log"))
