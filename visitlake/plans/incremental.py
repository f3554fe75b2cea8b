"""Daily incremental loads, per-load partial results and dated versions.

``ingest_reports`` discovers new report files with a Structured Streaming file
source run as one bounded ``availableNow`` trigger: the checkpoint remembers
which files were taken, a restarted run resumes where it stopped, and each
micro-batch is one load whose outputs are replaced as a unit if the batch is
replayed. A file whose name an earlier load already took (a re-delivery in
another folder) is skipped, and copies of one file in the same batch collapse
into one, since a name and line number always carry the same text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake import lake
from visitlake.operators import cleaning, validation, visitors
from visitlake.plans import medallion
from visitlake.plans.reports import DEFAULT_AS_OF, VISITOR_FIELDS, delivery_date
from visitlake.sources import sinks
from visitlake.sources.readers import number_lines, read_table
from visitlake.streaming.triggers import run_available


# Report files, and not what an unfinished transfer leaves behind.
REPORT_FILES = "report_[0-9]*[0-9].txt"
# Loads of the ingest are numbered from here, apart from those run by hand.
FIRST_LOAD_ID = 1_000_000_000


def _text_stream(spark: SparkSession, landing: str, clean_source: str = "off", archive_dir: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    reader = reader.option("pathGlobFilter", REPORT_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if clean_source != "off":
        reader = reader.option("cleanSource", clean_source)
        if archive_dir:
            reader = reader.option("sourceArchiveDir", archive_dir)
    stream = reader.load(landing)
    return stream.select(
        "value",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def numbered_batch(batch: DataFrame) -> DataFrame:
    """Lines of one micro-batch of the text stream with line numbers."""
    raw = batch.withColumn("_row_id", F.monotonically_increasing_id())
    return number_lines(raw).select("source_file", "line_no", "value")


def ingest_reports(
    spark: SparkSession,
    landing: str,
    root: str | None = None,
    *,
    layout_columns: DataFrame | None = None,
    as_of=None,
    load_date=None,
    clean_source: str = "off",
    archive_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Load report text files under ``landing`` that no earlier run loaded.

    ``clean_source`` is ``off`` (default), ``archive`` (move loaded files to
    ``archive_dir``) or ``delete``; Spark applies it to files of completed
    batches. ``max_batches`` bounds how many loads this run performs (with
    ``max_files_per_trigger`` files each); the rest waits for the next run.
    Returns the silver visits of every load.
    """
    as_of = as_of or dt.date.today()
    load_date = load_date or dt.date.today()
    ckpt = f"{lake.lake_root(spark, root)}/_checkpoints/ingest"
    layout = validation.expected_header(layout_columns)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_id = FIRST_LOAD_ID + batch_id
        lines = numbered_batch(batch)
        lines = lines.join(medallion.loaded_files(spark, root, except_load=load_id), "source_file", "left_anti")
        medallion.run_load(spark, lines, load_id, load_date, as_of, layout, root)

    stream = _text_stream(spark, landing, clean_source, archive_dir, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", ckpt)
    run_available(writer, max_batches)
    return medallion.silver_visits(spark, root)


# ---------------------------------------------------------------------------
# Per-load partials and dated versions of the visitor table
# ---------------------------------------------------------------------------


def partials_path(spark: SparkSession, root: str | None = None) -> str:
    return lake.layer(spark, lake.SILVER, "parciales_por_fecha", root)


def store_load_partials(spark: SparkSession, visits: DataFrame, root: str | None = None) -> None:
    """Store partials of visits that carry their load's ``fecha_carga``, in place of
    all that was stored before. Each date is written by as few tasks as its size
    needs: otherwise every task writes a file for every date."""
    per = visitors.monthly_partials(visits, "fecha_carga")
    sinks.write_path(per.hint("rebalance", "fecha_carga"), partials_path(spark, root), partition_by="fecha_carga")


def refresh_visitors(spark: SparkSession, as_of, root: str | None = None, up_to=None) -> DataFrame:
    """The visitor table rolled up from stored partials of loads up to ``up_to``."""
    partials = spark.read.parquet(partials_path(spark, root))
    if up_to is not None:
        partials = partials.where(F.col("fecha_carga") <= F.lit(up_to).cast("date"))
    return visitors.roll_up(partials, as_of)


def visitor_incremental(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Replay the report files as daily loads (one per delivery date) and
    return the visitor table refreshed after the last one.

    Every load's partials come only from its own files; storing them for all
    loads is one distributed job partitioned by load date. The refreshed table
    is replaced in the gold layer.
    """
    lines = read_table(spark, tables_dir, "report_lines")
    v = cleaning.clean_visits(lines, columns=VISITOR_FIELDS).withColumn("fecha_carga", delivery_date())
    store_load_partials(spark, v, root)
    table = refresh_visitors(spark, as_of, root)
    out = lake.layer(spark, lake.GOLD, "visitante_incremental", root)
    sinks.write_path(table, out)
    return spark.read.parquet(out)


def store_versions(spark: SparkSession, tables_dir: str, root: str | None = None) -> tuple[str, list[dt.date]]:
    """Store the visitor table of every delivery date, over the files up to that date
    and as of it, in place of all earlier versions. Each date keeps only the rows that
    changed on it. Returns the path and the dates."""
    lines = read_table(spark, tables_dir, "report_lines")
    v = cleaning.clean_visits(lines, columns=VISITOR_FIELDS).withColumn("fecha_carga", delivery_date())
    store_load_partials(spark, v, root)
    days = sorted(r.d for r in lines.select(delivery_date().alias("d")).where("d is not null").distinct().collect())
    path = lake.layer(spark, lake.GOLD, "visitante_cambios", root)
    changes = visitors.table_changes(spark.read.parquet(partials_path(spark, root)), days)
    sinks.write_path(changes.hint("rebalance", "desde"), path, partition_by="desde")
    return path, days


def _stored_changes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{visitors.VISITOR_SCHEMA}, desde date").parquet(path)


def snapshot_as_of(spark: SparkSession, tables_dir: str, read_date=dt.date(2024, 6, 30),
                   root: str | None = None) -> DataFrame:
    """Store the versions of the visitor table and read the one in force on
    ``read_date``: for each address its last change up to that version."""
    path, days = store_versions(spark, tables_dir, root)
    version = F.lit(max((d for d in days if d <= visitors.as_date(read_date)), default=None)).cast("date")
    last = _stored_changes(spark, path).where(F.col("desde") <= version).groupBy("email").agg(
        F.max_by(F.struct(*visitors.VISITOR_COLUMNS[1:]), "desde").alias("row"))
    return last.select(version.alias("fecha_version"), "email", "row.*")


def visitor_validity(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The full history of the visitor table: every row with the dates between
    which it was in force."""
    path, _ = store_versions(spark, tables_dir, root)
    return visitors.validity(_stored_changes(spark, path))
