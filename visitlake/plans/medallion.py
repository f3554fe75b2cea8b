"""One load from raw report lines to the published layers.

Layers under the lake root. Attempts of loads are stored batch by batch, in folders of
their own in every layer, and the log of attempts says which of them are in force (see
:mod:`visitlake.plans.attempts`), so a load takes effect in all layers at once:

* ``bronze/lineas``            raw lines with file name and line number
* ``silver/lineas_validadas``  every data line with typed columns and reasons:
  accepted lines are the silver visits and rejected ones the quarantine
* ``silver/parciales``         partial visitor aggregates, in address buckets
* ``gold/visitante``           the visitor table, in the same buckets
* ``gold/estadistica``         report statistics of the load
* ``gold/errores``             placeholder-rule error rows of the load
* ``gold/bitacora``            load log entries, one per file
* ``backup``                   gzip copy of the lines by load date and file

A load rewrites only the buckets of the visitor table whose addresses it touches.
The folders of attempts no longer in force stay until their owner removes them.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake import lake
from visitlake.functions.report import REPORT_COLUMNS
from visitlake.operators import cleaning, quality, stats, validation, visitors
from visitlake.plans import attempts
from visitlake.plans.reports import VISITOR_FIELDS
from visitlake.sources import sinks
from visitlake.sources.readers import read_table

VISIT_COLUMNS = cleaning.VISIT_COLUMNS
LINE_SCHEMA = "source_file string, line_no long, value string"
VALIDATED_SCHEMA = f"{cleaning.VISIT_SCHEMA}, value string, aceptada boolean, motivos array<string>"
AUDIT_SCHEMA = "load_date date, source_file string, filas_leidas long, filas_aceptadas long, filas_rechazadas long, estado string"

# Address buckets of a lake. A new number needs a new lake.
BUCKETS = 32
# Loads may overlap, but the visitor table covers all of them: one at a time
# brings it up to date and comes into force.
_PUBLISHING = threading.Lock()


def paths(spark: SparkSession, root: str | None = None) -> dict[str, str]:
    """Locations of every output of a load."""
    base = lake.lake_root(spark, root)
    return {
        "bronze": f"{base}/bronze/lineas",
        "validated": f"{base}/silver/lineas_validadas",
        "partials": f"{base}/silver/parciales",
        "compacted": f"{base}/silver/parciales_compactados",
        "folded": f"{base}/silver/cargas_compactadas",
        "visitors": f"{base}/gold/visitante",
        "statistics": f"{base}/gold/estadistica",
        "errors": f"{base}/gold/errores",
        "audit": f"{base}/gold/bitacora",
        "backup": f"{base}/backup",
    }


def _in_force(spark: SparkSession, name: str, schema: str, root: str | None) -> DataFrame:
    return attempts.read_attempts(spark, paths(spark, root)[name], attempts.in_force(spark, root), schema)


def bronze_lines(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Raw report lines of every load."""
    return _in_force(spark, "bronze", LINE_SCHEMA, root)


def silver_visits(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Accepted typed visits of every load."""
    return _in_force(spark, "validated", VALIDATED_SCHEMA, root).where(F.col("aceptada")).select(*VISIT_COLUMNS)


def quarantine(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Rejected lines of every load with raw text and reasons."""
    return _in_force(spark, "validated", VALIDATED_SCHEMA, root).where(~F.col("aceptada")).select(
        "load_id", "source_file", "line_no", "value", "motivos"
    )


def audit_log(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Load log entries of every load."""
    return _in_force(spark, "audit", AUDIT_SCHEMA, root)


def backup_lines(spark: SparkSession, root: str | None = None) -> DataFrame:
    """The compressed copies of every load's lines, read back."""
    path = paths(spark, root)["backup"]
    now = spark.createDataFrame([own[:2] for own in attempts.in_force(spark, root)], attempts.OWN_SCHEMA)
    if not lake.exists(spark, path):
        return spark.createDataFrame([], f"load_id long, attempt long, load_date date, {LINE_SCHEMA}")
    return sinks.read_backup(spark, path).join(F.broadcast(now), ["load_id", "attempt"])


def loaded_files(spark: SparkSession, root: str | None = None, except_load: int | None = None) -> DataFrame:
    """Names of files an earlier load already took in (any status)."""
    return audit_log(spark, root).where(~F.col("load_id").eqNullSafe(F.lit(except_load))).select("source_file").distinct()


def run_load(
    spark: SparkSession,
    lines: DataFrame,
    load_id: int,
    load_date,
    as_of,
    layout_columns: DataFrame | list[str] | None = None,
    root: str | None = None,
    dedupe: bool = True,
    attempt: int | None = None,
    written: Callable[[str], None] | None = None,
) -> DataFrame:
    """Run one load of report lines ``source_file, line_no, value`` through
    every layer and return the gold visitor table read back.

    All layers change together when the attempt ends; if it fails, none does.
    ``written`` is called with the name of each layer once that is written, and may
    raise an error to stop the load."""
    own = (load_id, attempts.next_attempt() if attempt is None else attempt)
    after = (lambda layer, batch: written(layer)) if written else _go_on
    with attempts.logged(spark, [own], root) as batch:
        store_all_layers(batch, attempts.of_attempt(lines, *own), load_date, as_of, layout_columns, root, dedupe, after)
    return visitor_table(spark, root)


def _go_on(layer: str, batch: attempts.Batch) -> None:
    """Stop no attempt."""


def store_all_layers(
    batch: attempts.Batch,
    deliveries: DataFrame,
    load_date,
    as_of,
    layout_columns: DataFrame | list[str] | None = None,
    root: str | None = None,
    dedupe: bool = True,
    written: Callable[[str, attempts.Batch], None] = _go_on,
) -> None:
    """Run a batch of attempts through every layer, the visitor table last.

    ``deliveries`` have the ``load_id`` and ``attempt`` of each line. ``load_date`` is one
    date or a date for each load. ``written`` is called with the name of each layer once
    that is written, and with the batch, of which it may stop some attempts."""
    store_load(batch, deliveries, load_date, layout_columns, root, dedupe, written=written)
    batch.held.enter_context(_PUBLISHING)
    while batch.running:
        running = set(batch.running)
        batch.buckets, batch.as_of = store_visitors(batch, as_of, root), visitors.as_date(as_of)
        written("visitors", batch)
        if batch.running == running:
            return


def store_load(
    batch: attempts.Batch,
    deliveries: DataFrame,
    load_date,
    layout_columns: DataFrame | list[str] | None = None,
    root: str | None = None,
    dedupe: bool = True,
    reports: bool = True,
    written: Callable[[str, attempts.Batch], None] = _go_on,
) -> None:
    """Store a batch of attempts in every layer but the visitor table, which
    covers all loads. Without ``reports`` only the lines, the validated lines and the
    load log are kept."""
    spark = batch.spark
    p = {name: batch.folder(path) for name, path in paths(spark, root).items()}

    def store(name: str, rows: DataFrame) -> None:
        sinks.write_path(batch.still_running(rows), p[name])
        written(name, batch)

    src = attempts.with_own_files(deliveries)
    store("bronze", attempts.with_plain_files(cleaning.distinct_lines(src) if dedupe else src))
    stored = batch.still_running(spark.read.schema(f"{attempts.OWN_SCHEMA}, {LINE_SCHEMA}").parquet(p["bronze"]))
    bronze = attempts.with_own_files(stored)
    dates = load_date if isinstance(load_date, dict) else {load_id: load_date for load_id, _ in batch.running}
    dates = [(*own, visitors.as_date(dates[own[0]])) for own in batch.running]
    dated = F.broadcast(spark.createDataFrame(dates, f"{attempts.OWN_SCHEMA}, load_date date"))

    names = validation.expected_header(layout_columns)
    verdict = validation.file_verdict(bronze, names)
    checked = validation.validated_lines(bronze, names, dedupe=False, keep_text=reports, verdict=verdict)
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        keep = [c for c in checked.columns if not c.startswith("txt_")]
        store("validated", attempts.with_plain_files(checked.select(*keep)))
        audit = validation.load_audit(checked, verdict, None, None).drop("load_id", "load_date")
        store("audit", attempts.with_plain_files(audit).join(dated, attempts.OWN))
        if not reports:
            return

        own = [F.col(f"source_file.{c}").alias(c) for c in attempts.OWN]
        text = lambda rows: rows.select(*own, *[F.col(f"txt_{c}").alias(c) for c in REPORT_COLUMNS])
        store("errors", quality.error_table(text(checked), *attempts.OWN))
        accepted = checked.where(F.col("aceptada"))
        store_partials(batch, attempts.with_plain_files(accepted.select(*VISIT_COLUMNS)), root)
        written("partials", batch)
        # A load without an accepted line has its statistics, too.
        measured = text(accepted).groupBy(*attempts.OWN).agg(*stats.summary_measures())
        store("statistics", dated.drop("load_date").join(measured, attempts.OWN, "left").fillna(0, stats.COUNTS))
    finally:
        checked.unpersist()

    copies, backup = batch.still_running(stored), paths(spark, root)["backup"]
    if len(dates) == 1:
        load_id, attempt, day = dates[0]
        sinks.write_backup(copies, backup, day, load_id, attempt)
    else:
        sinks.write_backups(copies.join(dated, attempts.OWN), backup)
    written("backup", batch)


def _write_buckets(rows: DataFrame, path: str) -> None:
    """Write ``rows`` by ``cubeta``; large buckets are split over files."""
    sinks.write_path(rows.hint("rebalance", "cubeta"), path, partition_by="cubeta")


def store_partials(batch: attempts.Batch, visits: DataFrame, root: str | None = None) -> None:
    """Store the partial visitor aggregates of each attempt of a batch."""
    bucket = F.pmod(F.xxhash64("email"), F.lit(BUCKETS)).cast("int")
    partials = visitors.monthly_partials(batch.still_running(visits), *attempts.OWN).withColumn("cubeta", bucket)
    _write_buckets(partials, batch.folder(paths(batch.spark, root)["partials"]))


def _partials(spark: SparkSession, loads: set[tuple[int, int, int]], root: str | None) -> DataFrame:
    """Partials of the given attempts. Those that the last compaction folded are
    read from there, unless one of them is no longer asked for."""
    p = paths(spark, root)
    schema = f"{visitors.PARTIAL_SCHEMA}, cubeta int"
    columns = [*visitors.PARTIAL_COLUMNS, "cubeta"]
    if lake.exists(spark, p["folded"]):
        lists = spark.read.schema(f"{attempts.OWN_SCHEMA}, batch long, version long").parquet(p["folded"])
        last = lists.join(lists.agg(F.max("version").alias("version")), "version").collect()
        folded = {(r["load_id"], r["attempt"], r["batch"]) for r in last}
        if last and folded <= loads:
            later = attempts.read_attempts(spark, p["partials"], loads - folded, schema)
            old = spark.read.schema(schema).parquet(f"{p['compacted']}/version={last[0]['version']}")
            return later.select(*columns).unionByName(old.select(*columns))
    return attempts.read_attempts(spark, p["partials"], loads, schema).select(*columns)


def visitor_table_from_partials(spark: SparkSession, as_of, root: str | None = None) -> DataFrame:
    """The visitor table rolled up from the partials of all loads."""
    return visitors.roll_up(_partials(spark, attempts.in_force(spark, root), root), as_of)


def store_visitors(batch: attempts.Batch, as_of, root: str | None = None) -> list[int]:
    """Bring the visitor table up to date with a batch about to come into force,
    and return the buckets written: those with addresses of its attempts or of those
    they replace. In a new month all of them, since the period counts change."""
    spark = batch.spark
    p = paths(spark, root)
    day = visitors.as_date(as_of)
    before, new = attempts.in_force(spark, root), {(*own, batch.number) for own in batch.running}
    # A later attempt of the same load may have ended before.
    loads = {own[0]: own for own in sorted(before | new)}
    rows = _partials(spark, set(loads.values()), root)
    last = attempts.read_log(spark, root).where(f"estado = '{attempts.DONE}' and cubetas is not null").agg(F.max_by("corte", "momento")).first()[0]
    if last and (last.year, last.month) == (day.year, day.month):
        own = {load_id for load_id, _ in batch.running}
        changed = new | {x for x in before if x[0] in own}
        touched = attempts.read_attempts(spark, p["partials"], changed, f"{visitors.PARTIAL_SCHEMA}, cubeta int").select("cubeta").distinct()
        buckets = sorted(r["cubeta"] for r in touched.collect())
        rows = rows.where(F.col("cubeta").isin(buckets))
    else:
        buckets = list(range(BUCKETS))
    _write_buckets(visitors.roll_up(rows, day, "cubeta"), batch.folder(p["visitors"]))
    return buckets


def visitor_table(spark: SparkSession, root: str | None = None) -> DataFrame:
    """The gold visitor table: each bucket as the last batch that wrote it left it."""
    log = attempts.read_log(spark, root).where((F.col("estado") == attempts.DONE) & F.col("cubetas").isNotNull())
    batches = log.groupBy("batch").agg(F.max("momento").alias("momento"), F.first("cubetas").alias("cubetas"))
    last = batches.select("batch", "momento", F.explode("cubetas").alias("cubeta")).groupBy("cubeta").agg(
        F.max_by("batch", "momento").alias("batch")).select("batch", "cubeta").collect()
    if not last:
        return spark.createDataFrame([], visitors.VISITOR_SCHEMA)
    path = paths(spark, root)["visitors"]
    table = spark.read.option("basePath", path).schema(f"{visitors.VISITOR_SCHEMA}, batch long, cubeta int").parquet(
        *[f"{path}/batch={number}" for number in sorted({r["batch"] for r in last})])
    parts = spark.createDataFrame(last, "batch long, cubeta int")
    return table.join(F.broadcast(parts), ["batch", "cubeta"]).select(*visitors.VISITOR_COLUMNS)


def compact_partials(spark: SparkSession, through_load: int, root: str | None = None) -> None:
    """Fold the partials of loads up to ``through_load`` into one table, so a
    refresh reads one row per address and month for that history plus the
    partials of later loads. The loads' own partials stay. The list of folded loads
    is written last and puts the new table in force."""
    p = paths(spark, root)
    old = {own for own in attempts.in_force(spark, root) if own[0] <= through_load}
    if not old:
        return
    version = attempts.next_attempt()
    _write_buckets(visitors.fold(_partials(spark, old, root), "cubeta"), f"{p['compacted']}/version={version}")
    folded = spark.createDataFrame(list(old), f"{attempts.OWN_SCHEMA}, batch long")
    sinks.write_path(folded.coalesce(1), f"{p['folded']}/version={version}")


def layer_rows(spark: SparkSession, root: str | None = None) -> DataFrame:
    """For each load and layer the attempt in force and the rows that readers find:
    ``load_id, capa, attempt, filas``. A load without a good attempt has none."""
    validated = _in_force(spark, "validated", VALIDATED_SCHEMA, root)
    layers = {"bronce": bronze_lines(spark, root), "plata": validated.where("aceptada"), "cuarentena": validated.where("not aceptada"),
              "respaldo": backup_lines(spark, root)}
    counts = None
    for name, rows in layers.items():
        own = rows.groupBy("load_id").agg(F.count("*").alias("filas")).withColumn("capa", F.lit(name))
        counts = own if counts is None else counts.unionByName(own)
    every = attempts.attempt_log(spark, root).groupBy("load_id").agg(
        F.max(F.when(F.col("estado") == attempts.DONE, F.col("attempt"))).alias("attempt"))
    return (every.withColumn("capa", F.explode(F.array(*map(F.lit, layers)))).join(counts, ["load_id", "capa"], "left")
            .select("load_id", "capa", "attempt", F.coalesce("filas", F.lit(0)).alias("filas")))


def restore_from_backup(spark: SparkSession, backup: str, until, layout_columns: DataFrame | list[str] | None = None,
                        root: str | None = None) -> DataFrame:
    """Run every load of a backup again that is dated ``until`` or earlier, into the
    lake at ``root``, and return the visitor table as of that date. Nothing but the
    backup is read, and it stays as it is.

    Of each load the last attempt backed up counts. A load whose copy can't be read
    is logged as an error and left out, and the others go on. Restoring again replaces
    what was restored."""
    names = validation.expected_header(layout_columns)
    day = visitors.as_date(until)
    # The folder names tell the loads, so the files themselves aren't read here.
    files = spark.read.format("binaryFile").load(backup).where(F.col("load_date").cast("date") <= F.lit(day))
    last = F.max(F.struct("attempt", F.col("load_date").cast("date").alias("load_date"))).alias("last")
    copies = {r["load_id"]: r["last"] for r in files.groupBy("load_id").agg(last).collect()}
    dates = {load_id: copy["load_date"] for load_id, copy in copies.items()}

    def run(batch: attempts.Batch) -> None:
        own = [(copies[load_id]["load_date"], load_id, copies[load_id]["attempt"]) for load_id, _ in batch.running]
        lines = sinks.read_backup(spark, backup, own).withColumn("attempt", F.lit(attempt))
        store_all_layers(batch, lines, dates, day, names, root)

    attempt = attempts.next_attempt()
    if copies:
        attempts.run_together(spark, [(load_id, attempt) for load_id in copies], run, root)
    return visitor_table(spark, root)


def medallion_load(
    spark: SparkSession,
    tables_dir: str,
    as_of=dt.date(2025, 2, 15),
    load_id: int = 1,
    load_date=dt.date(2025, 2, 15),
    root: str | None = None,
) -> DataFrame:
    """Load every report line of the ``report_lines`` table as one load."""
    lines = read_table(spark, tables_dir, "report_lines")
    layout_columns = read_table(spark, tables_dir, "layout_columns")
    return run_load(spark, lines, load_id, load_date, as_of, layout_columns, root)


def backup_compressed(spark: SparkSession, tables_dir: str, load_date=dt.date(2025, 2, 15),
                      load_id: int = 1, root: str | None = None) -> DataFrame:
    """Gzip copy of the report lines of one load on one date, read back."""
    out = paths(spark, root)["backup"]
    lines = cleaning.distinct_lines(read_table(spark, tables_dir, "report_lines"))
    sinks.write_backup(lines, out, load_date, load_id)
    back = sinks.read_backup(spark, out).where((F.col("load_date") == F.lit(load_date).cast("date")) & (F.col("load_id") == load_id))
    return back.drop("load_id", "attempt")


def load_reruns(spark: SparkSession, tables_dir: str, load_date=dt.date(2025, 2, 15), root: str | None = None) -> DataFrame:
    """Run every attempt of ``load_deliveries`` as a load and return the load log:
    per load and file of its last run, the lines read, accepted and rejected,
    beside the rows that the stores hold for the file afterwards."""
    root = root or lake.fresh_dir(spark, "recargas")
    deliveries = read_table(spark, tables_dir, "load_deliveries")
    names = validation.expected_header(read_table(spark, tables_dir, "layout_columns"))

    def run(batch: attempts.Batch, lines: DataFrame) -> None:
        store_load(batch, lines, load_date, names, root, reports=False)

    attempts.replay(deliveries, attempts.attempts_in(deliveries), run, root)
    stored = _in_force(spark, "validated", VALIDATED_SCHEMA, root).groupBy("load_id", "source_file").agg(
        F.count_if("aceptada").alias("guardadas"), F.count_if(~F.col("aceptada")).alias("en_cuarentena"))
    # A full join, so that stored rows which no log entry explains would show.
    log = audit_log(spark, root).join(stored, ["load_id", "source_file"], "full")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(f"filas_{name}")
    return log.select("load_id", "source_file", "attempt", "filas_leidas", "filas_aceptadas", "filas_rechazadas", "estado",
                      count("guardadas"), count("en_cuarentena"))


def visitor_compaction(spark: SparkSession, tables_dir: str, as_of=dt.date(2025, 2, 15), root: str | None = None) -> DataFrame:
    """The visitor table over each load's last run in ``load_deliveries``, with the
    older half of the loads compacted after their first runs, before the other
    loads and all reruns, and everything compacted at the end."""
    root = root or lake.fresh_dir(spark, "compactacion")
    deliveries = read_table(spark, tables_dir, "load_deliveries")
    runs = attempts.attempts_in(deliveries)
    loads = sorted({load_id for load_id, _ in runs})
    older = loads[: len(loads) // 2]
    # Of the attempts of a load, the last one put in is the first.
    firsts = dict(sorted(runs, reverse=True))
    first = {(load_id, firsts[load_id]) for load_id in older}

    def run(batch: attempts.Batch, lines: DataFrame) -> None:
        visits = cleaning.clean_visits(attempts.with_own_files(lines), columns=VISITOR_FIELDS)
        store_partials(batch, attempts.with_plain_files(visits), root)

    compact_partials(spark, 0, root)
    attempts.replay(deliveries, first, run, root)
    compact_partials(spark, max(older, default=0), root)
    attempts.replay(deliveries, [x for x in runs if x not in first], run, root)
    compact_partials(spark, max(loads, default=0), root)
    return visitor_table_from_partials(spark, as_of, root)
