"""Publishing tables in a database of the session catalog, and looking at
what was published."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, name: str, location_root: str | None = None,
                    properties: dict[str, str] | None = None) -> None:
    """Create the database if missing, with its own new storage folder under
    ``location_root`` so a catalog that forgot it never meets old files."""
    if spark.catalog.databaseExists(name):
        return
    sql = f"CREATE DATABASE IF NOT EXISTS {_quote(name)}"
    if location_root:
        sql += f" LOCATION '{location_root.rstrip('/')}/{name}-{uuid.uuid4().hex[:8]}.db'"
    if properties:
        props = ", ".join(f"'{k}'='{v}'" for k, v in properties.items())
        sql += f" WITH DBPROPERTIES ({props})"
    spark.sql(sql)


def publish(df: DataFrame, database: str, table: str, fmt: str = "parquet") -> None:
    """Replace ``database.table`` with ``df``."""
    df.write.format(fmt).mode("overwrite").saveAsTable(f"{_quote(database)}.{_quote(table)}")


def publish_bucketed(df: DataFrame, database: str, table: str, key: str, buckets: int,
                     fmt: str = "parquet") -> None:
    """Replace ``database.table`` with ``df`` bucketed and sorted by ``key``.

    Later joins and aggregations on ``key`` read the table already
    partitioned, so only the other side of a join is shuffled.
    """
    (
        df.write.format(fmt)
        .mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .saveAsTable(f"{_quote(database)}.{_quote(table)}")
    )


def in_database(spark: SparkSession, database: str, sql: str) -> DataFrame:
    """Run ``sql`` with ``database`` as current database, then restore the old one.

    The result is materialised lazily, so it keeps fully qualified table
    references resolved at analysis time.
    """
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        df = spark.sql(sql)
        df.schema  # resolve names while the database is current
        return df
    finally:
        spark.catalog.setCurrentDatabase(previous)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Tables and views of ``database``: name and whether it is a session view."""
    shown = spark.sql(f"SHOW TABLES IN {_quote(database)}")
    return shown.where(F.col("namespace") == database).select(
        F.lit(database).alias("database"),
        F.col("tableName").alias("table_name"),
        F.col("isTemporary").alias("es_temporal"),
    )


def describe_columns(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Columns of one table: name, 0-based position and Spark SQL type name."""
    described = spark.sql(f"DESCRIBE TABLE {_quote(database)}.{_quote(table)}")
    cols = described.where(~F.col("col_name").startswith("#") & (F.col("col_name") != ""))
    indexed = cols.withColumn("_i", F.monotonically_increasing_id())
    from pyspark.sql import Window

    return indexed.select(
        F.lit(table).alias("table_name"),
        "col_name",
        (F.row_number().over(Window.orderBy("_i")) - 1).cast("int").alias("posicion"),
        "data_type",
    )
