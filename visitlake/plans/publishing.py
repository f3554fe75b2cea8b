"""Loading CSV reports into catalog tables and publishing the gold tables.

* ``load_statistics``: CSV report files to a queryable statistics table whose
  column names have spaces and commas replaced by ``_``.
* ``stage_and_promote``: headerless landing into a staging table, positional
  naming, header removal by content and an idempotent append to a target
  table partitioned by load.
* ``convert``: any file format to any other without touching values.
* ``publish_presentation``: the presentation database with the visitor,
  error and statistics tables.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake import lake
from visitlake.functions.report import REPORT_COLUMNS, REPORT_HEADER
from visitlake.operators import quality
from visitlake.operators.visitors import as_date
from visitlake.sources import catalog, sinks
from visitlake.sources.readers import read_csv, read_report_csv_headerless
from visitlake.plans import reports

PRESENTATION = "presentation"
# What a folder name has in place of a missing value.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def sanitize_names(names: list[str]) -> list[str]:
    """Replace spaces and commas in column names by ``_``, keeping case.

    Two names that collide after the replacement are an error.
    """
    out = [re.sub(r"[ ,]", "_", n) for n in names]
    seen: dict[str, str] = {}
    for before, after in zip(names, out):
        if after in seen:
            raise ValueError(f"columns {seen[after]!r} and {before!r} both become {after!r}")
        seen[after] = before
    return out


def sanitize_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*sanitize_names(df.columns))


def statistics_frame(rows: DataFrame) -> DataFrame:
    """Report rows under the sanitized header names, all text."""
    names = sanitize_names(REPORT_HEADER)
    return rows.select(*[F.col(c).alias(n) for c, n in zip(REPORT_COLUMNS, names)])


def load_statistics(spark: SparkSession, csv_path: str, database: str = "estadisticas", table: str = "estadistica",
                    path: str | None = None, location_root: str | None = None) -> DataFrame:
    """Read CSV report files with their header (all text), sanitize the
    column names, replace the managed table ``database.table`` and the same
    table at ``path``; returns the managed table read back."""
    df = sanitize_columns(read_csv(spark, csv_path, header=True, recursiveFileLookup="true"))
    catalog.ensure_database(spark, database, location_root)
    catalog.publish(df, database, table)
    if path:
        sinks.write_path(spark.table(f"{database}.{table}"), path, "parquet")
    return spark.table(f"{database}.{table}")


def _is_header() -> F.Column:
    return F.coalesce(F.lower(F.trim(F.col("email"))) == F.lit("email"), F.lit(False))


def stage_and_promote(spark: SparkSession, csv_path: str, load_id: int, database: str = "staging",
                      staging: str = "visitas_staging", target: str = "visitas",
                      location_root: str | None = None) -> DataFrame:
    """Land headerless CSV files in ``staging``, name the columns by position,
    drop header rows by content and put the rows in ``target`` as load
    ``load_id``. Promoting the same load again replaces its rows, also by none."""
    catalog.ensure_database(spark, database, location_root)
    landed = read_report_csv_headerless(spark, csv_path)
    staged_name = f"{database}.{staging}"
    catalog.publish(landed, database, staging)
    named = spark.table(staged_name).toDF(*REPORT_COLUMNS)
    rows = named.where(~_is_header())
    target_name = f"{database}.{target}"
    if not spark.catalog.tableExists(target_name):
        rows.limit(0).withColumn("load_id", F.lit(load_id).cast("bigint")).write.format("parquet").partitionBy("load_id").saveAsTable(target_name)
    spark.sql(f"INSERT OVERWRITE TABLE {target_name} PARTITION (load_id = {int(load_id)}) SELECT * FROM {{rows}}", rows=rows)
    return spark.table(target_name)


def append_report_rows(rows: DataFrame, path: str, load_date) -> None:
    """Append the rows of one day's reports, without header rows, to the table at
    ``path``, which :func:`read_report_rows` reads. Each day has a folder of its own,
    so files of earlier days are neither touched nor listed."""
    day = NO_DATE if load_date is None else as_date(load_date)
    sinks.write_path(rows.where(~_is_header()).select(*REPORT_COLUMNS), f"{path}/fecha_carga={day}", mode="append")


def read_report_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all days that :func:`append_report_rows` stored, with ``fecha_carga``."""
    return spark.read.schema(", ".join(f"{c} string" for c in REPORT_COLUMNS) + ", fecha_carga date").parquet(path)


def convert(spark: SparkSession, src: str, src_format: str, dst: str, dst_format: str, schema=None) -> DataFrame:
    """Rewrite a table in another file format, values unchanged; returns the
    written copy read back. CSV is written and read with exact options."""
    if src_format == "csv":
        df = sinks.read_csv_exact(spark, src, schema, header=True)
    else:
        df = spark.read.format(src_format).load(src)
    if dst_format == "csv":
        sinks.write_csv(df, dst, header=True)
        return sinks.read_csv_exact(spark, dst, df.schema, header=True)
    sinks.write_path(df, dst, dst_format)
    return spark.read.format(dst_format).load(dst)


def publish_presentation(spark: SparkSession, tables_dir: str, as_of=reports.DEFAULT_AS_OF,
                         root: str | None = None, database: str = PRESENTATION) -> DataFrame:
    """Create the presentation database if missing and replace its tables
    ``visitante``, ``errores`` and ``estadistica``. Returns per table the row
    count read back from the database, also if a session view has the table's name."""
    catalog.ensure_database(spark, database, lake.lake_root(spark, root) + "/databases")
    rows = reports.visit_rows(spark, tables_dir)
    catalog.publish(reports.visitor_table(spark, tables_dir, as_of), database, "visitante")
    catalog.publish(quality.error_table(rows), database, "errores")
    catalog.publish(statistics_frame(rows), database, "estadistica")
    counts = " UNION ALL ".join(
        f"SELECT '{database}' AS database, '{t}' AS table_name, count(*) AS filas FROM `{database}`.{t}"
        for t in ("visitante", "errores", "estadistica")
    )
    return catalog.in_database(spark, database, counts)


def list_published(spark: SparkSession, tables_dir: str, database: str = PRESENTATION) -> DataFrame:
    """Tables of the presentation database, publishing them first if needed."""
    publish_presentation(spark, tables_dir, database=database)
    return catalog.list_tables(spark, database)


def describe_published(spark: SparkSession, tables_dir: str, database: str = PRESENTATION) -> DataFrame:
    """Columns of the published gold tables, publishing them first if needed."""
    publish_presentation(spark, tables_dir, database=database)
    parts = [catalog.describe_columns(spark, database, t) for t in ("visitante", "errores", "estadistica")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_jdbc(spark: SparkSession, tables_dir: str, url: str, table: str = "visitante",
                 properties: dict[str, str] | None = None, as_of=reports.DEFAULT_AS_OF,
                 partitions: int = 8) -> DataFrame:
    """Replace the database table ``table`` at the JDBC ``url`` with the
    visitor table and return the database table read back.

    The write truncates and refills the table, so running it twice leaves one
    copy of each row; ``partitions`` caps the concurrent connections.
    """
    visitors = reports.visitor_table(spark, tables_dir, as_of)
    sinks.write_jdbc(visitors, url, table, "overwrite", properties, partitions=partitions)
    return spark.read.jdbc(url, table, properties=properties or {})
