"""Round trips through every writer, with awkward values."""

import datetime as dt
import json

from visitlake.operators import visitors
from visitlake.plans import publishing
from visitlake.sources import readers, sinks

# Made-up rows for the round trips: quotes, separators, accents, spaces,
# line breaks, NULL next to empty text and a long value.
AWKWARD = [
    ("ana@example.com", ' lead, "quoted" ', "naïve|pipe", "x" * 5000),
    (None, "", "back\\slash", "line\nbreak"),
    ("", None, " ", "crlf\r\nend"),
    ("José@ejemplo.com", "１２", "1e3", ";a;b;"),
]
SCHEMA = "a string, b string, c string, d string"


def test_csv_round_trip_is_exact(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    out = str(tmp_path / "csv")
    sinks.write_csv(df, out, header=True)
    back = sinks.read_csv_exact(spark, out, df.schema, header=True)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_pipe_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    out = str(tmp_path / "pipe")
    sinks.write_csv(df, out, header=True, sep="|")
    back = sinks.read_csv_exact(spark, out, df.schema, header=True, sep="|")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_convert_csv_parquet_csv(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    sinks.write_csv(df, str(tmp_path / "in"), header=True)
    publishing.convert(spark, str(tmp_path / "in"), "csv", str(tmp_path / "pq"), "parquet", schema=df.schema)
    back = publishing.convert(spark, str(tmp_path / "pq"), "parquet", str(tmp_path / "out"), "csv")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_backup_round_trip_keeps_bytes_and_line_numbers(spark, tmp_path):
    # Made-up report lines: BOM, CR, quotes, blank lines and a long line.
    values = ["﻿email,jk", "a@x.com,ok\r", "", "  ", '"q,""x""",y', "z" * 20000]
    rows = [("f1.txt", i + 1, v) for i, v in enumerate(values)] + [("f2.txt", i + 1, v) for i, v in enumerate(values[::-1])]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, value string")
    out = str(tmp_path / "backup")
    sinks.write_backup(lines, out, dt.date(2025, 2, 15))
    sinks.write_backup(lines, out, dt.date(2025, 2, 15))
    back = sinks.read_backup(spark, out).collect()
    assert sorted((r.source_file, r.line_no, r.value) for r in back) == sorted(rows)
    assert {r.load_date for r in back} == {dt.date(2025, 2, 15)}


def test_text_reader_numbers_lines_across_splits(spark, tmp_path):
    path = tmp_path / "report_20250101_000001.txt"
    lines = [f"line {i}," + "x" * (i % 50) for i in range(20000)]
    path.write_text("\n".join(lines) + "\n")
    prev = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = readers.read_report_lines(spark, str(path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", prev)
    assert sorted((r.line_no, r.value) for r in got) == [(i + 1, v) for i, v in enumerate(lines)]


def test_snapshot_reads_latest_version_on_or_before(spark, tmp_path):
    out = str(tmp_path / "snap")
    for day, n in [(dt.date(2024, 1, 1), 1), (dt.date(2024, 3, 1), 2), (dt.date(2024, 2, 1), 3)]:
        sinks.write_snapshot(spark.range(n).withColumnRenamed("id", "v"), out, day)
    sinks.write_snapshot(spark.range(5).withColumnRenamed("id", "v"), out, dt.date(2024, 2, 1))
    assert sinks.read_snapshot(spark, out, dt.date(2024, 2, 15)).count() == 5
    assert sinks.read_snapshot(spark, out, dt.date(2024, 1, 31)).count() == 1
    assert sinks.read_snapshot(spark, out, dt.date(2023, 12, 31)).count() == 0


def _visitor_rows(spark):
    return spark.createDataFrame(
        [
            ("o'brien@example.com", dt.datetime(2025, 2, 1, 10, 0), dt.datetime(2025, 2, 3, 9, 5), 7, 2, 1),
            ("plain@example.com", dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 0, 0), None, 0, 0),
        ],
        "email string, fechaPrimeraVisita timestamp, fechaUltimaVisita timestamp, visitasTotales bigint, "
        "visitasAnioActual bigint, visitasMesActual bigint",
    ).select(*visitors.VISITOR_COLUMNS)


def test_sql_insert_statements(spark, tmp_path):
    table = _visitor_rows(spark)
    out = str(tmp_path / "sql")
    got = {r.email: r.sentencia for r in sinks.write_sql_script(table, "visitante", out, key="email").collect()}
    cols = "email, fechaPrimeraVisita, fechaUltimaVisita, visitasTotales, visitasAnioActual, visitasMesActual"
    assert got["o'brien@example.com"] == (
        f"INSERT INTO visitante ({cols}) VALUES ('o''brien@example.com', '2025-02-01 10:00:00', "
        "'2025-02-03 09:05:00', 7, 2, 1);"
    )
    assert got["plain@example.com"].endswith("'2024-01-01 00:00:00', NULL, 0, 0);")
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(got.values())


def test_json_lines_read_back(spark, tmp_path):
    table = _visitor_rows(spark)
    objs = {r.email: json.loads(r.json) for r in sinks.write_json_lines(table, str(tmp_path / "j"), "email").collect()}
    a = objs["o'brien@example.com"]
    assert a["visitasTotales"] == 7
    assert dt.datetime.fromisoformat(a["fechaPrimeraVisita"]) == dt.datetime(2025, 2, 1, 10, 0, tzinfo=dt.timezone.utc)
    assert "visitasTotales" not in objs["plain@example.com"]


def test_error_log_append_never_rewrites(spark, tmp_path):
    log = str(tmp_path / "log")
    # Made-up log lines, including a multi-line stack trace and a header read as data.
    first = spark.createDataFrame(
        [("2025-01-01T00:00:00.000Z", "boom\n\tat x.y(Z.java:1)"), ("timestamp", "mensaje_error"), (None, None)],
        "logged_at string, mensaje_error string",
    )
    sinks.write_csv(first, log, header=True)
    sinks.append_errors(spark.createDataFrame([("t", "m")], "logged_at string, mensaje_error string"), log)
    back = sorted((tuple(r) for r in sinks.read_error_log(spark, log).collect()), key=str)
    assert back == sorted([tuple(r) for r in first.collect()] + [("t", "m")], key=str)


def test_sanitize_names_rejects_collisions():
    assert publishing.sanitize_names(["Fecha envio", "a,b", "IPs"]) == ["Fecha_envio", "a_b", "IPs"]
    try:
        publishing.sanitize_names(["a b", "a_b"])
    except ValueError:
        pass
    else:
        raise AssertionError("collision not detected")


def test_statistics_and_promotion_tables(spark, tmp_path):
    rows = spark.createDataFrame(
        [("email", "jk", "Badmail"), ("a@x.com", " ok", None), ("a@x.com", " ok", None)], "c0 string, c1 string, c2 string"
    ).toDF("email", "jk", "Badmail")
    csv = str(tmp_path / "csv")
    sinks.write_csv(rows, csv, header=True)
    stats_tbl = publishing.load_statistics(spark, csv, "t_stats", "estadistica", str(tmp_path / "st"), str(tmp_path))
    assert sorted(stats_tbl.collect(), key=str) == sorted(rows.collect(), key=str)
    assert spark.read.parquet(str(tmp_path / "st")).count() == 3


def test_same_report_name_in_two_folders_is_numbered_per_file(spark, tmp_path):
    lines = ["email,jk", "a@x.com,ok", "b@x.com,ok"]
    for folder in ("raw", "raw/reenvios"):
        (tmp_path / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / folder / "report_20250101_000001.txt").write_text("\n".join(lines) + "\n")
    got = readers.read_report_lines(spark, [str(tmp_path / "raw"), str(tmp_path / "raw" / "reenvios")]).collect()
    assert sorted((r.line_no, r.value) for r in got) == sorted([(i + 1, v) for i, v in enumerate(lines)] * 2)


def test_csv_strings_reader_and_table_append(spark, tmp_path):
    from visitlake.functions.report import REPORT_HEADER

    folder = tmp_path / "csv"
    folder.mkdir()
    # Made-up report file with a quoted comma and an empty field.
    line = 'a@x.com,ok,,NO,01/02/2025 08:00,-,0,0,-,0,0,-,"1.2.3.4,5.6.7.8",Chrome,Linux'
    (folder / "visitas_20250201_000001.csv").write_text(",".join(REPORT_HEADER) + "\n" + line + "\n")
    rows = readers.read_report_csv_strings(spark, str(folder)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.email, r.badmail, r.ips, r.source_file) == ("a@x.com", None, "1.2.3.4,5.6.7.8", "visitas_20250201_000001.csv")
    df = spark.createDataFrame([(1, "x")], "k int, v string")
    sinks.write_table(df, "default.t_append", mode="overwrite")
    sinks.write_table(df, "default.t_append", mode="append")
    assert spark.table("default.t_append").count() == 2
