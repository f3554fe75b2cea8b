"""Loads, incremental ingest and streams, checked against batch results."""

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from visitlake.operators import quality, validation, visitors
from visitlake.plans import incremental, medallion, reports
from visitlake.streaming import streams

AS_OF = dt.date(2025, 2, 15)


def _render(data_root, name, folder) -> list[str]:
    """Write report_lines as one text file per source file; return paths in
    delivery order."""
    rows = pq.read_table(f"{data_root}/{name}/report_lines.parquet").to_pylist()
    files: dict[str, dict[int, str]] = {}
    for r in rows:
        files.setdefault(r["source_file"], {})[r["line_no"]] = r["value"]
    os.makedirs(folder, exist_ok=True)
    paths = []
    for f in sorted(files, key=lambda n: (n.split("_")[1], n)):
        p = os.path.join(folder, f)
        with open(p, "w", encoding="utf-8", newline="") as out:
            for n in sorted(files[f]):
                out.write(files[f][n] + "\n")
        paths.append(p)
    return paths


def _move(paths, landing):
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        shutil.move(p, os.path.join(landing, os.path.basename(p)))


def _accepted_lines(spark, d):
    v = validation.validated_lines(reports.report_lines(spark, d), reports.layout_columns(spark, d))
    return v.where("aceptada")


def test_medallion_load_is_visitor_table_of_accepted_lines(spark, data_root, root):
    d = f"{data_root}/odd"
    first = medallion.medallion_load(spark, d, AS_OF, root=root).count()
    again = medallion.medallion_load(spark, d, AS_OF, root=root)
    want = visitors.visitor_summary(_accepted_lines(spark, d).drop("value", "aceptada", "motivos"), AS_OF)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, want.collect()))
    assert first == again.count()
    lines = reports.report_lines(spark, d).dropDuplicates(["source_file", "line_no"]).count()
    assert medallion.bronze_lines(spark, root).count() == lines
    audit = medallion.audit_log(spark, root).collect()
    assert all(a.filas_aceptadas + a.filas_rechazadas == a.filas_leidas for a in audit)
    stored = medallion.silver_visits(spark, root).count() + medallion.quarantine(spark, root).count()
    assert stored == sum(a.filas_leidas for a in audit)
    backup = medallion.backup_lines(spark, root).count()
    assert backup == lines


def test_ingest_loads_each_line_once_across_runs(spark, data_root, root, tmp_path):
    d = f"{data_root}/sf0.001"
    files = _render(data_root, "sf0.001", str(tmp_path / "rendered"))
    landing = str(tmp_path / "landing")
    layout = reports.layout_columns(spark, d)
    kw = dict(layout_columns=layout, as_of=AS_OF, load_date=AS_OF)
    _move(files[:1], landing + "/raw")
    incremental.ingest_reports(spark, landing, root, **kw)
    _move(files[1:], landing + "/raw")
    incremental.ingest_reports(spark, landing, root, max_files_per_trigger=1, max_batches=1, **kw)
    os.makedirs(landing + "/raw/reenvios", exist_ok=True)
    shutil.copy(os.path.join(landing, "raw", os.path.basename(files[0])), landing + "/raw/reenvios/")
    incremental.ingest_reports(spark, landing, root, **kw)
    silver = incremental.ingest_reports(spark, landing, root, **kw)
    got = silver.collect()
    want = _accepted_lines(spark, d).drop("value", "aceptada", "motivos").collect()
    assert len({(r.source_file, r.line_no) for r in got}) == len(got)
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_streams_match_batch_results(spark, data_root, root, tmp_path):
    d = f"{data_root}/sf0.001"
    files = _render(data_root, "sf0.001", str(tmp_path / "rendered"))
    landing = str(tmp_path / "landing")
    _move(files[-1:], landing)
    streams.run_visitor_stream(spark, landing, AS_OF, root, max_files_per_trigger=1, max_batches=1)
    _move(files[:-1], landing)
    table = streams.run_visitor_stream(spark, landing, AS_OF, root)
    want = reports.visitor_table(spark, d, AS_OF)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, want.collect()))

    log = streams.run_load_audit_stream(spark, landing, root, reports.layout_columns(spark, d), AS_OF)
    batch = reports.load_audit(spark, d, 1, AS_OF, root=root)
    cols = ["source_file", "filas_leidas", "filas_aceptadas", "filas_rechazadas", "estado"]
    assert sorted(map(tuple, log.select(cols).collect())) == sorted(map(tuple, batch.select(cols).collect()))


def test_error_stream_is_the_error_table(spark, data_root, root, tmp_path):
    d = f"{data_root}/odd"
    rows = reports.visit_rows(spark, d)
    staged = str(tmp_path / "staged")
    rows.withColumn("g", F.col("source_file")).write.partitionBy("g").parquet(staged)
    parts = sorted(
        os.path.join(dp, f) for dp, _, fs in os.walk(staged) for f in fs if f.endswith(".parquet")
    )
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    for i, p in enumerate(reversed(parts)):
        shutil.copy(p, os.path.join(landing, f"part_{i}.parquet"))
        if i == 0:
            streams.run_error_table_stream(spark, landing, root, max_files_per_trigger=1, max_batches=1)
    got = streams.run_error_table_stream(spark, landing, root)
    want = quality.error_table(rows)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_incremental_visitor_table_and_snapshots(spark, data_root, root):
    d = f"{data_root}/sf0.01"
    inc = incremental.visitor_incremental(spark, d, AS_OF, root=root)
    full = reports.visitor_table(spark, d, AS_OF)
    assert sorted(map(tuple, inc.collect())) == sorted(map(tuple, full.collect()))
    read_date = dt.date(2024, 6, 30)
    snap = incremental.snapshot_as_of(spark, d, read_date, root=root).collect()
    days = sorted(
        r.d for r in reports.report_lines(spark, d).select(reports.delivery_date().alias("d")).distinct().collect()
    )
    chosen = max((x for x in days if x <= read_date), default=None)
    if chosen is None:
        assert snap == []
        return
    v = reports.visits(spark, d).where(reports.delivery_date() <= F.lit(chosen))
    want = visitors.visitor_summary(v, chosen)
    assert {r.fecha_version for r in snap} == {chosen}
    assert sorted(tuple(r)[1:] for r in snap) == sorted(map(tuple, want.collect()))


def test_bounded_run_stops_when_nothing_is_left(spark, data_root, root, tmp_path):
    files = _render(data_root, "sf0.001", str(tmp_path / "rendered"))
    landing = str(tmp_path / "landing")
    _move(files, landing)
    table = streams.run_visitor_stream(spark, landing, AS_OF, root, max_files_per_trigger=1, max_batches=50)
    want = reports.visitor_table(spark, f"{data_root}/sf0.001", AS_OF)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, want.collect()))


def test_ingest_can_archive_loaded_files(spark, data_root, root, tmp_path):
    files = _render(data_root, "sf0.001", str(tmp_path / "rendered"))
    landing = str(tmp_path / "landing")
    archive = str(tmp_path / "archivo")
    layout = reports.layout_columns(spark, f"{data_root}/sf0.001")
    kw = dict(layout_columns=layout, as_of=AS_OF, load_date=AS_OF, clean_source="archive", archive_dir=archive)
    _move(files[:1], landing)
    incremental.ingest_reports(spark, landing, root, **kw)
    _move(files[1:], landing)
    incremental.ingest_reports(spark, landing, root, **kw)
    incremental.ingest_reports(spark, landing, root, **kw)
    archived = [f for _, _, fs in os.walk(archive) for f in fs]
    assert os.path.basename(files[0]) in archived
    audit = medallion.audit_log(spark, root)
    assert audit.select("source_file").distinct().count() == len(files) == audit.count()


def test_clean_report_files_equals_clean_visits_of_the_table(spark, data_root, root, tmp_path):
    _render(data_root, "sf0.001", str(tmp_path / "rendered"))
    got = reports.clean_report_files(spark, str(tmp_path / "rendered"), root).collect()
    want = reports.visits(spark, f"{data_root}/sf0.001").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_compacted_partials_give_the_same_visitor_table(spark, data_root, root):
    d = f"{data_root}/sf0.01"
    lines = reports.report_lines(spark, d).withColumn("d", reports.delivery_date())
    days = sorted(r.d for r in lines.select("d").distinct().collect())
    layout = reports.layout_columns(spark, d)
    for i, day in enumerate(days):
        if i == 1:
            medallion.compact_partials(spark, 0, root)
        medallion.run_load(spark, lines.where(F.col("d") == day).drop("d"), i, AS_OF, AS_OF, layout, root)
    later = spark.read.parquet(medallion.paths(spark, root)["partials"]).where("load_id > 0").count()
    assert later > 0
    got = medallion.visitor_table_from_partials(spark, AS_OF, root)
    full = medallion.run_load(spark, lines.drop("d"), 99, AS_OF, AS_OF, layout, root + "_full")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, full.collect()))


def test_history_of_the_visitor_table(spark, data_root, root):
    d = f"{data_root}/sf0.01"
    rows = incremental.visitor_validity(spark, d, root=root).collect()
    days = sorted(r.d for r in reports.report_lines(spark, d).select(reports.delivery_date().alias("d")).distinct().collect())
    visits = reports.visits(spark, d).withColumn("d", reports.delivery_date()).persist()
    for day in days:
        table = visitors.visitor_summary(visits.where(F.col("d") <= F.lit(day)), day)
        # Exactly one row of each address is in force.
        now = [(r["email"], *r[3:]) for r in rows if r["desde"] <= day and (r["hasta"] is None or r["hasta"] > day)]
        assert sorted(now) == sorted(map(tuple, table.collect()))
    visits.unpersist()
    own = {}
    for r in sorted(rows, key=lambda r: (r["email"], r["desde"])):
        before = own.get(r["email"])
        assert before is None or before["hasta"] == r["desde"] and tuple(before)[3:] != tuple(r)[3:]
        own[r["email"]] = r
