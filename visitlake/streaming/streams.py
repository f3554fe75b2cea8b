"""Streaming versions of the visitor table, the load log and the error table.

All three read a landing folder as a Structured Streaming file source and keep
their progress in a checkpoint under the lake root, so a stopped query resumes
where it left off. Each ``run_*`` function processes what is available
(``availableNow``) and returns the published result read back; a scheduler can
call it again whenever new files land.

* visitor table: each micro-batch holds whole files and stores their partial
  aggregates; the table is rolled up from them once per run.
* load log: the files' entries are stored per micro-batch.
  In both, a replayed batch replaces what it stored, and a file whose name an
  earlier batch had is passed over, wherever it was delivered again.
* error table: a stateless filter into the exactly-once Parquet file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlake import lake
from visitlake.functions.report import REPORT_COLUMNS
from visitlake.operators import cleaning, quality, validation, visitors
from visitlake.plans.incremental import REPORT_FILES, numbered_batch
from visitlake.sources import sinks
from visitlake.streaming.triggers import run_available

VISIT_ROW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in REPORT_COLUMNS + ["source_file"]]
)


def _checkpoint(spark: SparkSession, name: str, root: str | None) -> str:
    return f"{lake.lake_root(spark, root)}/_checkpoints/{name}"


def report_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Report text files as a stream of ``source_file, value`` plus the split
    columns used to number lines inside a micro-batch."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    reader = reader.option("pathGlobFilter", REPORT_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing).select(
        "value",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def _new_lines(batch: DataFrame, batch_id: int, names_path: str) -> DataFrame:
    """Numbered lines of the files that no earlier batch had; copies of a file
    within the batch count once. The names are stored first."""
    spark = batch.sparkSession
    lines = cleaning.distinct_lines(numbered_batch(batch))
    sinks.write_load(lines.select("source_file").distinct(), names_path, batch_id)
    before = sinks.read_loads(spark, names_path).where(F.col("load_id") < batch_id).select("source_file").distinct()
    return lines.join(before, "source_file", "left_anti")


def run_visitor_stream(spark: SparkSession, landing: str, as_of, root: str | None = None,
                       max_files_per_trigger: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Keep the visitor table current while report files arrive."""
    out = lake.layer(spark, lake.GOLD, "visitante_stream", root)
    partials = lake.layer(spark, lake.SILVER, "parciales_stream", root)

    def store(batch: DataFrame, batch_id: int) -> None:
        lines = _new_lines(batch, batch_id, f"{partials}_archivos")
        sinks.write_load(visitors.monthly_partials(cleaning.clean_visits(lines)), partials, batch_id)

    writer = (
        report_line_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", _checkpoint(spark, "visitante_stream", root))
    )
    run_available(writer, max_batches)
    sinks.write_path(visitors.roll_up(sinks.read_loads(spark, partials), as_of), out)
    return spark.read.parquet(out)


def run_load_audit_stream(spark: SparkSession, landing: str, root: str | None = None,
                          layout_columns: DataFrame | None = None, load_date=None,
                          max_files_per_trigger: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Write one load log entry per report file as files arrive; the batch id
    is the load number."""
    out = lake.layer(spark, lake.GOLD, "bitacora_stream", root)
    names = validation.expected_header(layout_columns)

    def audit(batch: DataFrame, batch_id: int) -> None:
        lines = _new_lines(batch, batch_id, f"{out}_archivos")
        verdict = validation.file_verdict(lines, names)
        checked = validation.validated_lines(lines, names, dedupe=False, verdict=verdict)
        day = load_date if load_date is not None else F.current_date()
        sinks.write_load(validation.load_audit(checked, verdict, batch_id, day).drop("load_id"), out, batch_id)

    writer = (
        report_line_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(audit)
        .option("checkpointLocation", _checkpoint(spark, "bitacora_stream", root))
    )
    run_available(writer, max_batches)
    return sinks.read_loads(spark, out).select(
        "load_id", "load_date", "source_file", "filas_leidas", "filas_aceptadas", "filas_rechazadas", "estado"
    )


def run_error_table_stream(spark: SparkSession, landing: str, root: str | None = None, fmt: str = "parquet",
                           max_files_per_trigger: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Append placeholder-rule error rows as CSV report rows arrive.

    ``landing`` holds report rows (``fmt`` files with the fifteen fields and
    ``source_file``). The Parquet file sink records each batch in its own log,
    so a restart neither drops nor repeats rows.
    """
    out = lake.layer(spark, lake.GOLD, "errores_stream", root)
    reader = spark.readStream.schema(VISIT_ROW_SCHEMA).format(fmt).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    errors = quality.error_table(reader.load(landing))
    writer = (
        errors.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", _checkpoint(spark, "errores_stream", root))
    )
    run_available(writer, max_batches)
    return spark.read.parquet(out)
