"""Paging, the commit-log reader and the visitor-table merge."""

import datetime as dt
import json

from pyspark.sql import functions as F

from visitlake.operators import logs, paging, visitors
from visitlake.sources import readers


def test_page_offset_and_limit(spark):
    df = spark.range(1000).withColumn("k", (F.col("id") * 7919) % 1000)
    assert [r.k for r in paging.page(df, ["k"], limit=5).collect()] == [0, 1, 2, 3, 4]
    assert sorted(r.k for r in paging.page(df, ["k"], limit=3, offset=10).collect()) == [10, 11, 12]
    rest = paging.page(df, ["k"], offset=1)
    assert rest.count() == 999 and rest.where("k = 0").count() == 0


def test_commit_log_files_read_with_one_schema(spark, tmp_path):
    folder = tmp_path / "tabla" / "_delta_log"
    folder.mkdir(parents=True)
    # Made-up commit history: every record kind and a truncated last line.
    lines = [
        json.dumps({"commitInfo": {"timestamp": 1700000000000, "operation": "WRITE",
                                   "operationParameters": {"mode": "Append"},
                                   "operationMetrics": {"numOutputRows": "12"}}}),
        json.dumps({"protocol": {"minReaderVersion": 1, "minWriterVersion": 2}}),
        json.dumps({"add": {"path": "part-0.parquet", "size": 10, "stats": "{\"numRecords\":12}"}}),
        json.dumps({"remove": {"path": "part-old.parquet", "size": 9}}),
        '{"add": {"path": "part-1.par',
    ]
    (folder / "00000000000000000003.json").write_text("\n".join(lines) + "\n")
    df = readers.read_commit_log(spark, str(folder))
    rows = sorted(df.collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in rows] == [1, 2, 3, 4, 5]
    assert rows[0].record.commitInfo.operation == "WRITE"
    assert rows[4].record is None or rows[4].record.add is None
    hist = logs.table_history(df.select("table_path", "log_file", "line_no", "value")).collect()
    assert len(hist) == 1
    h = hist[0]
    assert (h.version, h.operacion, h.modo, h.archivos_agregados, h.archivos_eliminados, h.filas_escritas) == (
        3, "WRITE", "Append", 1, 1, 12)
    assert h.fecha == dt.datetime.fromtimestamp(1700000000, dt.timezone.utc).replace(tzinfo=None)


def test_upsert_merges_base_and_new(spark):
    base = spark.createDataFrame(
        [
            ("a@x.com", dt.datetime(2023, 1, 1), "2023-06-01 10:00:00", 5),
            ("b@x.com", dt.datetime(2023, 2, 1), None, None),
            ("A@x.com", dt.datetime(2022, 1, 1), "not a date", 1),
        ],
        "email string, fecha_primera_visita timestamp, fecha_ultima_visita string, visitas_totales bigint",
    )
    new = spark.createDataFrame(
        [
            ("a@x.com", dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), 3, 2, 1),
            ("c@x.com", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2), None, 1, 0),
        ],
        "email string, fechaPrimeraVisita timestamp, fechaUltimaVisita timestamp, visitasTotales bigint, "
        "visitasAnioActual bigint, visitasMesActual bigint",
    )
    got = {r.email: tuple(r)[1:] for r in visitors.upsert_visitors(base, new).collect()}
    assert got["a@x.com"] == (dt.datetime(2023, 1, 1), dt.datetime(2024, 2, 1), 8, 2, 1)
    assert got["b@x.com"] == (dt.datetime(2023, 2, 1), dt.datetime(2023, 2, 1), None, 0, 0)
    assert got["A@x.com"] == (dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 1), 1, 0, 0)
    assert got["c@x.com"] == (dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2), None, 1, 0)
    again = {r.email: tuple(r)[1:] for r in visitors.upsert_visitors(base, new).collect()}
    assert again == got


def test_join_small_sees_new_rows_and_broadcasts(spark, tmp_path):
    from visitlake.operators import joins

    big, path = spark.range(5000).withColumn("k", F.col("id") % 50), str(tmp_path / "small")
    for rows in (50, 20):
        spark.range(rows).select(F.col("id").alias("k")).write.mode("overwrite").parquet(path)
        joined = joins.join_small(big, spark.read.parquet(path), "k")
        assert joined.count() == 100 * rows
        assert "Broadcast" in joined._jdf.queryExecution().executedPlan().toString()


def test_published_visitor_table_merges_without_shuffling_it(spark, data_root, root):
    from visitlake.plans import reports

    d = f"{data_root}/sf0.001"
    first = reports.visitor_upsert(spark, d, root=root, database="t_pub", buckets=4)
    before = {r.email: tuple(r)[1:] for r in first.collect()}
    published = spark.table("t_pub.visitante_publicado")
    new = reports.visitor_table(spark, d)
    merged = visitors.upsert_visitors(published, new)
    merged.write.format("noop").mode("overwrite").save()
    lines = merged._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "visitante_publicado" in line)
    assert "Exchange" not in lines[scan - 1]
    again = reports.merge_into_published(spark, published, new.limit(0), root, "t_pub", "visitante_publicado", 4)
    after = {r.email: tuple(r)[1:] for r in again.collect()}
    assert set(after) == set(before)
    assert all(after[e][:3] == before[e][:3] for e in before)


def test_folder_listing_feeds_the_inventory(spark, tmp_path):
    from visitlake.operators import control

    # Made-up landing folders: report files, an empty file and a leftover.
    (tmp_path / "raw" / "reenvios").mkdir(parents=True)
    (tmp_path / "raw" / "report_20250101_000001.txt").write_text("email,jk\n")
    (tmp_path / "raw" / "reenvios" / "report_20250101_000001.txt").write_text("email,jk\n")
    (tmp_path / "raw" / "visitas_20250102_000002.csv").write_text("")
    (tmp_path / "demo").mkdir()
    (tmp_path / "demo" / "report_20250103_000003.txt.tmp").write_text("x\n")
    listing = readers.list_files(spark, str(tmp_path))
    delivered = control.inventory_from_listing(listing, str(tmp_path))
    names = sorted((r.folder, r.file_name, r.byte_size) for r in delivered.collect())
    assert ("raw", "report_20250101_000001.txt", 9) in names
    assert ("raw/reenvios", "report_20250101_000001.txt", 9) in names
    assert ("demo", "report_20250103_000003.txt.tmp", 2) in names
    inv = {r.folder: (r.archivos, r.archivos_reporte) for r in control.file_inventory(delivered).collect()}
    assert inv["raw"] == (1, 1) and inv["raw/reenvios"] == (1, 1) and inv["demo"] == (1, 0)


def test_in_database_resolves_names_and_restores_current(spark, tmp_path):
    from visitlake.sources import catalog

    catalog.ensure_database(spark, "t_db", str(tmp_path))
    catalog.publish(spark.range(3).withColumnRenamed("id", "a"), "t_db", "x")
    before = spark.catalog.currentDatabase()
    df = catalog.in_database(spark, "t_db", "SELECT count(*) AS n FROM x")
    assert spark.catalog.currentDatabase() == before
    assert df.first().n == 3
    listed = {r.table_name: r.es_temporal for r in catalog.list_tables(spark, "t_db").collect()}
    assert listed == {"x": False}
    cols = [(r.col_name, r.posicion, r.data_type) for r in catalog.describe_columns(spark, "t_db", "x").collect()]
    assert cols == [("a", 0, "bigint")]


def test_lake_root_precedence(spark):
    from visitlake import lake

    assert lake.lake_root(spark, "/data/lake/") == "/data/lake"
    ckpt = lake.checkpoint_dir(spark)
    assert ckpt and lake.lake_root(spark).startswith(ckpt.rstrip("/"))
    spark.conf.set(lake.LAKE_ROOT_SETTING, "/data/other")
    try:
        assert lake.lake_root(spark) == "/data/other"
        assert lake.layer(spark, lake.GOLD, "visitante") == "/data/other/gold/visitante"
    finally:
        spark.conf.unset(lake.LAKE_ROOT_SETTING)
    assert lake.fresh_dir(spark, "x") != lake.fresh_dir(spark, "x")
