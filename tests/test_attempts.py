"""Loads tried more than once: the attempt log, reruns, compaction, and whether
files, log and rows agree."""

import collections
import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from tests import rules
from visitlake.plans import medallion, publishing, reports
from visitlake.plans.reports import DEFAULT_AS_OF

HEADER = ",".join(rules.HEADER)


@pytest.fixture()
def deliveries_dir(data_root, tmp_path):
    """Tables with three loads that were run more than once."""
    source = f"{data_root}/sf0.001"
    duckdb.sql(f"COPY (FROM '{source}/load_deliveries.parquet' WHERE load_id IN (1, 5, 11)) TO '{tmp_path}/load_deliveries.parquet'")
    duckdb.sql(f"COPY (FROM '{source}/layout_columns.parquet') TO '{tmp_path}/layout_columns.parquet'")
    return str(tmp_path)


def _last_runs(data_dir):
    """Lines of each load's greatest attempt, by load."""
    rows = duckdb.sql(f"""SELECT load_id, attempt, source_file, line_no, value FROM '{data_dir}/load_deliveries.parquet'
                          QUALIFY attempt = max(attempt) OVER (PARTITION BY load_id)""").fetchall()
    loads = collections.defaultdict(list)
    for load_id, attempt, *line in rows:
        loads[load_id, attempt].append(tuple(line))
    return loads


def _lines(spark, *emails):
    # Made-up report rows.
    rows = [HEADER, *[f"{e},ok,,NO,01/01/2024 08:00,02/01/2024 09:00,1,0,-,0,0,-,-,-,-" for e in emails]]
    return spark.createDataFrame([("report_20240101_1.txt", i, v) for i, v in enumerate(rows, 1)],
                                 "source_file string, line_no long, value string")


def test_reruns_replace_what_their_load_stored(spark, deliveries_dir, root):
    want = []
    for (load_id, attempt), lines in _last_runs(deliveries_dir).items():
        verdicts, layout = rules.validate_records(lines), rules.layout(lines)
        for name, verdict in layout.items():
            own = [bool(r) for (f, _), r in verdicts.items() if f == name]
            bad, good = sum(own), len(own) - sum(own)
            state = "RECHAZADO" if not verdict["archivo_aceptado"] else "CON_ERRORES" if bad else "OK"
            want.append((load_id, name, attempt, len(own), good, bad, state, good, bad))
    assert sorted(map(tuple, medallion.load_reruns(spark, deliveries_dir, root=root).collect())) == sorted(want)


def test_compaction_never_changes_the_visitor_table(spark, deliveries_dir, root):
    visits = [v for lines in _last_runs(deliveries_dir).values() for v in rules.clean_visits(lines)]
    got = {r[0]: (r[1].replace(tzinfo=dt.timezone.utc), r[2].replace(tzinfo=dt.timezone.utc), *r[3:])
           for r in medallion.visitor_compaction(spark, deliveries_dir, root=root).collect()}
    assert got == rules.visitor_summary(visits, DEFAULT_AS_OF)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_files_log_and_rows_are_reconciled(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    table = lambda name, columns: duckdb.sql(f"SELECT {columns} FROM '{data_dir}/{name}.parquet'").fetchall()
    sizes, loaded = collections.defaultdict(list), set()
    for name, size in table("delivered_files", "file_name, byte_size"):
        sizes[name].append(size)
    log = table("load_log", "file_name, status")
    loaded = {name for name, status in log if status.strip(" ").upper() == "OK"}
    lines = table("report_lines", "source_file, line_no, value")
    rows = collections.Counter(v["source_file"] for v in rules.clean_visits(lines))
    rows.update(name for name, in table("visit_rows", "source_file"))
    names = {*sizes, *rows, *(name for name, _ in log), *(f for f, _, _ in lines)}
    is_report = rules.re.compile(r"report_[0-9]{8}_[0-9]+\.txt|visitas_[0-9]{8}_[0-9]+\.csv").fullmatch
    want = [(n, len(sizes[n]), len(set(sizes[n])) > 1, n in loaded, rows[n], bool(sizes[n]) and n in loaded and rows[n] > 0)
            for n in names if is_report(n)]
    assert sorted(map(tuple, reports.load_reconciliation(spark, data_dir).collect())) == sorted(want)


def test_rows_are_appended_without_headers(spark, tmp_path):
    # Made-up report rows, one of them a repeated header.
    out = str(tmp_path / "table")
    for day, emails in enumerate([["a@x.com", " Email "], ["email"], [None, "a@x.com"]], 1):
        rows = spark.createDataFrame([(e, *[""] * 14) for e in emails], ", ".join(f"{c} string" for c in rules.COLUMNS))
        publishing.append_report_rows(rows, out, dt.date(2024, 1, day))
    got = [(r["email"], r["jk"], r["fecha_carga"].day) for r in spark.read.parquet(out).collect()]
    assert sorted(got, key=str) == sorted([("a@x.com", "", 1), (None, "", 3), ("a@x.com", "", 3)], key=str)


def test_an_append_has_a_folder_of_its_own(spark, tmp_path):
    # Made-up report rows; the last day isn't known.
    out, days = str(tmp_path / "table"), [dt.date(2024, 1, 1), dt.date(2024, 1, 2), None]
    for n, day in enumerate(days, 1):
        rows = spark.createDataFrame([("a@x.com", *[None] * 14)] * n, ", ".join(f"{c} string" for c in rules.COLUMNS))
        publishing.append_report_rows(rows, out, day)
    assert sorted(p.name for p in (tmp_path / "table").iterdir()) == [
        "fecha_carga=2024-01-01", "fecha_carga=2024-01-02", "fecha_carga=__HIVE_DEFAULT_PARTITION__"]
    got = publishing.read_report_rows(spark, out)
    assert got.columns == [*rules.COLUMNS, "fecha_carga"]
    assert collections.Counter(r["fecha_carga"] for r in got.collect()) == dict(zip(days, [1, 2, 3]))


def test_batch_rows_hold_all_values_as_text(spark, data_root):
    data_dir = f"{data_root}/odd"
    table = {r["email"]: r for r in reports.visitor_table(spark, data_dir).collect()}
    batch = reports.visitor_batch_rows(spark, data_dir).collect()
    assert len(batch) == len(table)
    for r in batch:
        want = [None if v is None else str(v) for v in (table[r["email"]][c] for c in (
            "email", "fechaPrimeraVisita", "fechaUltimaVisita", "visitasTotales", "visitasAnioActual", "visitasMesActual"))]
        assert r["valores"] == want and r["tipos"] == ["VARCHAR", "TIMESTAMP", "TIMESTAMP", "BIGINT", "BIGINT", "BIGINT"]


LAYERS = ["bronze", "validated", "audit", "errors", "partials", "statistics", "backup", "visitors"]


def test_a_load_that_stops_after_any_layer_changes_none(spark, root):
    def state():
        layers = medallion.layer_rows(spark, root).collect()
        return sorted(map(tuple, layers)), sorted(map(tuple, medallion.visitor_table(spark, root).collect())), medallion.audit_log(spark, root).collect()

    run = lambda *emails, load=1, **kw: medallion.run_load(spark, _lines(spark, *emails), load, DEFAULT_AS_OF, DEFAULT_AS_OF, root=root, **kw)
    assert sorted(r["email"] for r in run("a@x.com", "b@x.com").collect()) == ["a@x.com", "b@x.com"]
    before, seen = state(), []

    def stop(layer):
        seen.append(layer)
        if len(seen) == at:
            raise ValueError(layer)

    for at in range(1, len(LAYERS) + 1):
        seen.clear()
        with pytest.raises(ValueError):
            run("a@x.com", "c@x.com", written=stop)
        assert seen == LAYERS[:at] and state() == before
    assert sorted(r["email"] for r in run("c@x.com").collect()) == ["c@x.com"]


def test_overlapping_loads_read_each_other_safely(spark, root):
    with ThreadPoolExecutor(4) as pool:
        runs = [pool.submit(medallion.run_load, spark, _lines(spark, "all@x.com", f"{load}@x.com"), load, DEFAULT_AS_OF, DEFAULT_AS_OF, root=root)
                for load in (1, 2, 3, 1, 2, 3)]
        reads = [pool.submit(lambda: medallion.silver_visits(spark, root).count()) for _ in range(6)]
        assert all(r.result() is not None for r in [*runs, *reads])
    table = {r["email"]: r["visitasTotales"] for r in medallion.visitor_table(spark, root).collect()}
    assert table == {"all@x.com": 3, "1@x.com": 1, "2@x.com": 1, "3@x.com": 1}


RUNS = [(1, 1), (1, 4), (2, 1), (3, 2), (4, 1), (4, 2)]


def _most_attempts(data_dir):
    return duckdb.sql(f"SELECT max(n) FROM (SELECT count(DISTINCT attempt) n FROM '{data_dir}/load_deliveries.parquet' GROUP BY load_id)").fetchall()[0][0]
