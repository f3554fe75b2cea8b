"""Jobs run again, with fewer, mended or newly landed files. The report lines
are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from visitlake.functions.report import REPORT_HEADER
from visitlake.operators import validation, visitors
from visitlake.plans import incremental, medallion, publishing, reports
from visitlake.sources import readers, sinks
from visitlake.streaming import streams

DAY = dt.date(2024, 2, 1)
HEADER = ",".join(REPORT_HEADER)


def row(email, opens=1):
    return f"{email},ok,,NO,01/01/2024 08:00,02/01/2024 09:00,{opens},0,-,0,0,-,-,-,-"


def lines(spark, files):
    rows = [(name, i, text) for name, texts in files.items() for i, text in enumerate([HEADER, *texts], 1)]
    return spark.createDataFrame(rows, "source_file string, line_no long, value string")


def land(folder, name, *texts):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join([HEADER, *texts]) + "\n" if texts else "")


def totals(table):
    return {r["email"]: r["visitasTotales"] for r in table.collect()}


def test_a_rerun_replaces_all_that_the_load_wrote(spark, root):
    name = "report_20240101_000001.txt"
    run = lambda *texts, load=1: medallion.run_load(spark, lines(spark, {name: texts}), load, DAY, DAY, root=root)
    run(row("a@x.com"), "broken")
    assert medallion.quarantine(spark, root).count() == 1
    assert totals(run(row("a@x.com"), row("b@x.com"))) == {"a@x.com": 1, "b@x.com": 1}
    assert medallion.quarantine(spark, root).count() == 0
    assert totals(run("broken")) == {} and medallion.silver_visits(spark, root).count() == 0
    assert medallion.backup_lines(spark, root).count() == 2


def test_compaction_follows_reruns_and_empty_input(spark, root):
    run = lambda load, *texts: medallion.run_load(spark, lines(spark, {f"report_2024010{load}_000001.txt": texts}), load, DAY, DAY, root=root)
    run(1, row("a@x.com", 2))
    medallion.compact_partials(spark, 0, root)
    assert totals(run(2, row("a@x.com", 3))) == {"a@x.com": 5}
    medallion.compact_partials(spark, 2, root)
    assert totals(run(3, row("b@x.com"))) == {"a@x.com": 5, "b@x.com": 1}
    assert totals(run(1, row("a@x.com", 10))) == {"a@x.com": 13, "b@x.com": 1}
    medallion.compact_partials(spark, 3, root)
    assert totals(medallion.visitor_table_from_partials(spark, DAY, root)) == {"a@x.com": 13, "b@x.com": 1}


def test_ingest_survives_empty_bad_and_unfinished_files(spark, root, tmp_path):
    folder = tmp_path / "landing"
    load = lambda **kw: incremental.ingest_reports(spark, str(folder), root, as_of=DAY, load_date=DAY, **kw)
    land(folder, "report_20240101_000001.txt")
    land(folder, "report_20240102_000001.txt", "broken")
    land(folder, "report_20240103_000001.txt.part", row("part@x.com"))
    assert load().count() == 0
    land(folder, "report_20240104_000001.txt", row("a@x.com"))
    land(folder / "again", "report_20240104_000001.txt", row("a@x.com"))
    assert [r["email"] for r in load().collect()] == ["a@x.com"]
    for i in range(4):
        land(folder, f"report_2024020{i + 1}_000001.txt", row(f"{i}@x.com"))
    assert load(max_files_per_trigger=1, max_batches=2).count() == 3
    assert load(max_files_per_trigger=1, max_batches=2).count() == 5


def test_streams_count_a_file_once_wherever_it_lands(spark, root, tmp_path):
    folder = tmp_path / "landing"
    for _ in range(2):
        land(folder, "report_20240101_000001.txt", row("a@x.com", 2))
        assert totals(streams.run_visitor_stream(spark, str(tmp_path / "landing"), DAY, root)) == {"a@x.com": 2}
        assert streams.run_load_audit_stream(spark, str(tmp_path / "landing"), root, load_date=DAY).count() == 1
        folder = folder / "again"


def test_new_files_are_read_in_the_same_session(spark, tmp_path):
    for i in (1, 2):
        land(tmp_path / "in", f"report_2024010{i}_000001.txt", row(f"{i}@x.com"))
        assert readers.read_report_lines(spark, str(tmp_path / "in")).count() == 2 * i


def test_large_csv_files_are_shared_by_tasks(spark, tmp_path):
    land(tmp_path / "csv", "visitas_20240101_000001.csv", *[row(f"{i}@x.com") for i in range(5000)])
    key, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set(key, "64k")
    try:
        table = readers.read_report_csv_full(spark, str(tmp_path / "csv"))
        assert table.select(F.spark_partition_id()).distinct().count() > 3
        assert table.select("email").distinct().count() == table.count() == 5000
    finally:
        spark.conf.set(key, before)


def test_visitor_table_shuffles_no_line_text(spark, data_root):
    plan = reports.visitor_table(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    dealt = [x for x in plan.split("\n") if "Exchange hashpartitioning" in x]
    assert len(dealt) == 2 and not any("value#" in x for x in dealt), dealt


def test_an_emptied_load_leaves_no_promoted_rows(spark, tmp_path):
    database = f"promoted_{tmp_path.name.replace('-', '_')}"
    count = lambda load: publishing.stage_and_promote(spark, str(tmp_path / "in"), load, database=database, location_root=str(tmp_path / "db")).count()
    land(tmp_path / "in", "visitas_1.csv", row("a@x.com"), row("b@x.com"))
    assert (count(1), count(2), count(1)) == (2, 4, 4)
    (tmp_path / "in" / "visitas_1.csv").write_text(HEADER + "\n")
    spark.catalog.clearCache()
    assert count(1) == 2


def test_filters_on_visits_split_no_line_again(spark, data_root):
    d = f"{data_root}/sf0.001"
    for job in (reports.mailing_pressure, reports.mailed_after_unsubscribe, reports.contact_profile, reports.late_rows, reports.opens_before_send):
        plan = job(spark, d)._jdf.queryExecution().optimizedPlan().toString()
        # Once for the fields and once to tell a header.
        assert 1 <= plan.count("regexp_extract_all(") <= 2, job.__name__


def test_filters_on_validated_lines_judge_no_line_again(spark, data_root):
    lines = reports.report_lines(spark, f"{data_root}/sf0.001")
    accepted = validation.validated_lines(lines).where("aceptada").select("source_file", "line_no")
    plan = accepted._jdf.queryExecution().optimizedPlan().toString()
    # The address rule stands once: no filter repeats it.
    assert plan.count("@[A-Za-z0-9.-]+") == 1


def test_partials_of_a_date_are_written_together(spark, root):
    day = lambda n: dt.date(2024, 1, 1 + n)
    rows = [(f"p{i}@example.com", dt.datetime(2024, 1, 1, 10), 1, day(i % 5)) for i in range(500)]
    visits = spark.createDataFrame(rows, "email string, fecha_open timestamp, opens int, fecha_carga date").repartition(8)
    incremental.store_load_partials(spark, visits, root)
    stored = spark.read.parquet(incremental.partials_path(spark, root))
    assert stored.count() == 500 and len(stored.inputFiles()) == 5


def test_more_partials_are_dealt_to_more_tasks(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    rows = [(f"p{i}@example.com", 2024, 1, dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10), 1, 1, days[0]) for i in range(60)]
    partials = spark.createDataFrame(rows, f"{visitors.PARTIAL_SCHEMA}, fecha_carga date")
    few, many = (visitors.table_changes(partials, days, per_task=n) for n in (1000, 5))
    assert many.rdd.getNumPartitions() == 12 > few.rdd.getNumPartitions()
    assert sorted(few.collect()) == sorted(many.collect()) and few.count() == 120
