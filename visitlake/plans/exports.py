"""Report rows and visits published through each plain sink and read back,
and the SQL-over-a-view statistics of the typed visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlake import lake
from visitlake.operators import paging
from visitlake.plans import reports
from visitlake.sources import catalog, sinks

# Statistics over the typed visits registered as the view ``visitas``.
VISITS_VIEW_STATS_SQL = """
SELECT count(*) AS total_filas,
       avg(opens) AS promedio_opens,
       avg(clicks) AS promedio_clicks,
       count(DISTINCT email) AS num_correos_unicos
FROM visitas
"""


def sql_over_view(spark: SparkSession, tables_dir: str, view: str = "visitas") -> DataFrame:
    """Register the typed visits as a view and query it with Spark SQL."""
    reports.visits(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(VISITS_VIEW_STATS_SQL.replace("FROM visitas", f"FROM {view}"))


def offset_rows(spark: SparkSession, tables_dir: str, offset: int = 1) -> DataFrame:
    """Typed visits in file and line order without the first ``offset`` rows."""
    return paging.page(reports.visits(spark, tables_dir), ["source_file", "line_no"], offset=offset)


def sink_parquet(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Report rows replaced as Parquet at a path, read back."""
    out = lake.layer(spark, lake.SILVER, "visitas_parquet", root)
    sinks.write_path(reports.visit_rows(spark, tables_dir), out, "parquet", "overwrite")
    return spark.read.parquet(out)


def sink_csv(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Report rows replaced as CSV with a header, read back exactly."""
    rows = reports.visit_rows(spark, tables_dir)
    out = lake.layer(spark, lake.SILVER, "visitas_csv", root)
    sinks.write_csv(rows, out, header=True)
    return sinks.read_csv_exact(spark, out, rows.schema, header=True)


def sink_table_overwrite(spark: SparkSession, tables_dir: str, root: str | None = None,
                         database: str = "process", table: str = "visitas") -> DataFrame:
    """Report rows replacing a managed catalog table, read back by name."""
    catalog.ensure_database(spark, database, lake.lake_root(spark, root) + "/databases")
    catalog.publish(reports.visit_rows(spark, tables_dir), database, table)
    return spark.table(f"{database}.{table}")
