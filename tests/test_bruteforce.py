"""Queries without reference SQL, checked against plain Python over the same
tables."""

import collections
import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from tests import rules
from visitlake.plans import reports


def _table(data_root, scale, name):
    return pq.read_table(f"{data_root}/{scale}/{name}.parquet").to_pylist()


def _lines(data_root, scale):
    return [(r["source_file"], r["line_no"], r["value"]) for r in _table(data_root, scale, "report_lines")]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approximate_counts(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    rows = _table(data_root, scale, "visit_rows")
    freq = collections.Counter(r["email"] for r in rows if r["email"] is not None)
    est = reports.approx_distinct_emails(spark, d).first().num_correos_unicos_aprox
    assert abs(est - len(freq)) <= 0.05 * len(freq)
    n = sum(freq.values())
    top = {r.email: r.frecuencia_aprox for r in reports.approx_top_emails(spark, d).collect()}
    assert len(top) <= 10
    for e, f in top.items():
        assert abs(f - freq[e]) <= 0.005 * n
    tenth = sorted(freq.values(), reverse=True)[min(9, len(freq) - 1)]
    for e, f in freq.items():
        if f > tenth + 0.01 * n:
            assert e in top


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_monthly_visits_and_dedupe(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    visits = rules.clean_visits(_lines(data_root, scale))
    months = collections.defaultdict(lambda: [0, set(), None])
    for v in visits:
        if v["email"] is None or v["fecha_open"] is None:
            continue
        m = months[(v["fecha_open"].year, v["fecha_open"].month)]
        m[0] += 1
        m[1].add(v["email"])
        if v["opens"] is not None:
            m[2] = (m[2] or 0) + v["opens"]
    got = {(r.anio, r.mes): (r.visitas, r.visitantes, r.aperturas) for r in reports.monthly_visits(spark, d).collect()}
    assert got == {k: (a, len(b), c) for k, (a, b, c) in months.items()}

    copies = collections.Counter(tuple(v[c] for c in rules.COLUMNS) for v in visits)
    dedup = reports.dedupe_visits(spark, d).collect()
    assert len(dedup) == len(copies)
    assert sum(r.copias for r in dedup) == len(visits)
    for r in dedup:
        key = tuple(
            (getattr(r, c).replace(tzinfo=dt.timezone.utc) if c in rules.DATES and getattr(r, c) else getattr(r, c))
            for c in rules.COLUMNS
        )
        assert copies[key] == r.copias


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_rejection_reasons(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    verdicts = rules.validate_records(_lines(data_root, scale))
    lines = collections.Counter()
    files = collections.defaultdict(set)
    for (f, _), reasons in verdicts.items():
        for m in reasons:
            lines[m] += 1
            files[m].add(f)
    got = {r.motivo: (r.lineas, r.archivos) for r in reports.rejection_reasons(spark, d).collect()}
    assert got == {m: (lines[m], len(files[m])) for m in lines}


def _json_or_none(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_commit_history(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    log = _table(data_root, scale, "commit_log")
    got = {(r.table_path, r.version, r.line_no): r for r in reports.scan_commit_json(spark, d).collect()}
    assert len(got) == len({(r["table_path"], r["log_file"], r["line_no"]) for r in log})
    versions = collections.defaultdict(lambda: {"add": 0, "remove": 0, "info": None})
    for r in log:
        obj = _json_or_none(r["value"])
        version = int(r["log_file"].split(".")[0])
        g = got[(r["table_path"], version, r["line_no"])]
        kind = next(iter(obj)) if obj is not None and len(obj) == 1 else None
        assert g.accion == kind
        if kind in ("add", "remove"):
            assert (g.ruta, g.tamano) == (obj[kind].get("path"), obj[kind].get("size"))
        else:
            assert (g.ruta, g.tamano) == (None, None)
        v = versions[(r["table_path"], version)]
        if kind in ("add", "remove"):
            v[kind] += 1
        if kind == "commitInfo":
            v["info"] = obj["commitInfo"]
    hist = {(r.table_path, r.version): r for r in reports.table_history(spark, d).collect()}
    assert set(hist) == set(versions)
    for k, v in versions.items():
        h = hist[k]
        assert (h.archivos_agregados, h.archivos_eliminados) == (v["add"], v["remove"])
        info = v["info"] or {}
        assert h.operacion == info.get("operation")
        assert h.modo == (info.get("operationParameters") or {}).get("mode")
        rows = (info.get("operationMetrics") or {}).get("numOutputRows")
        assert h.filas_escritas == (int(rows) if rows is not None else None)
        if "timestamp" in info:
            assert h.fecha == dt.datetime.fromtimestamp(info["timestamp"] / 1000, dt.timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_late_rows_and_opens_before_send(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    visits = rules.clean_visits(_lines(data_root, scale))
    late = collections.Counter()
    early = {}
    for v in visits:
        digits = v["source_file"].split("_")[1] if v["source_file"].count("_") >= 2 else ""
        sent = v["fecha_envio"]
        if sent is not None and len(digits) == 8 and digits.isdigit():
            months = (int(digits[:4]) * 12 + int(digits[4:6])) - (sent.year * 12 + sent.month)
            if months >= 1:
                late[(v["source_file"], months)] += 1
        if sent is not None and v["fecha_open"] is not None and v["fecha_open"] < sent:
            early[(v["source_file"], v["line_no"])] = int((sent - v["fecha_open"]).total_seconds() // 60)
    got = {(r.source_file, r.meses_retraso): r.filas for r in reports.late_rows(spark, d).collect()}
    assert got == dict(late)
    got = {(r.source_file, r.line_no): r.minutos_antes for r in reports.opens_before_send(spark, d).collect()}
    assert got == early


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_load_audit(spark, data_root, scale, tmp_path):
    d = f"{data_root}/{scale}"
    lines = _lines(data_root, scale)
    layout = rules.layout(lines)
    verdicts = rules.validate_records(lines)
    want = {}
    for f, info in layout.items():
        mine = [r for (g, _), r in verdicts.items() if g == f]
        rejected = sum(1 for r in mine if r)
        status = "RECHAZADO" if not info["archivo_aceptado"] else ("CON_ERRORES" if rejected else "OK")
        want[f] = (len(mine), len(mine) - rejected, rejected, status)
    got = reports.load_audit(spark, d, 5, dt.date(2025, 2, 15), root=str(tmp_path / "lake")).collect()
    assert {r.source_file: (r.filas_leidas, r.filas_aceptadas, r.filas_rechazadas, r.estado) for r in got} == want
    assert {(r.load_id, r.load_date) for r in got} == {(5, dt.date(2025, 2, 15))}


def test_error_log_append(spark, data_root, tmp_path):
    from visitlake.sources import sinks

    d = f"{data_root}/odd"
    existing = spark.read.parquet(f"{d}/error_log.parquet")
    log = str(tmp_path / "log")
    sinks.write_csv(existing, log, header=True)
    run_at = dt.datetime(2025, 2, 15, 6, 0, 0)
    got = reports.error_log_with_rejections(spark, log, d, run_at).collect()
    verdicts = rules.validate_records(_lines(data_root, "odd"))
    added = [("2025-02-15T06:00:00.000Z", f"{f}:{n}: {','.join(r)}") for (f, n), r in verdicts.items() if r]
    want = [(r["logged_at"], r["mensaje_error"]) for r in _table(data_root, "odd", "error_log")] + added

    def key(t):
        return tuple((x is None, x or "") for x in t)

    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_backup_job_keeps_every_distinct_line(spark, data_root, tmp_path):
    from visitlake.plans import medallion

    got = medallion.backup_compressed(spark, f"{data_root}/odd", dt.date(2025, 2, 15), root=str(tmp_path / "lake"))
    want = sorted(rules.distinct_lines(_lines(data_root, "odd")))
    rows = got.collect()
    assert {r.load_date for r in rows} == {dt.date(2025, 2, 15)}
    assert sorted((r.source_file, r.line_no, r.value) for r in rows) == want


def test_typed_csv_reader(spark, data_root, tmp_path):
    from visitlake.functions.report import REPORT_COLUMNS, REPORT_HEADER
    from visitlake.sources import readers, sinks

    rows = spark.read.parquet(f"{data_root}/odd/visit_rows.parquet")
    named = rows.select(*[rows[c].alias(h) for c, h in zip(REPORT_COLUMNS, REPORT_HEADER)], "source_file")
    out = str(tmp_path / "csv")
    sinks.write_csv(named, out, header=True, partition_by="source_file")
    got = readers.read_report_csv_typed(spark, out + "/*/*.csv").collect()
    want = []
    for r in _table(data_root, "odd", "visit_rows"):
        want.append(tuple(
            rules.report_time(r[c]) if c in rules.DATES else rules.counter(r[c]) if c in rules.COUNTERS else r[c]
            for c in rules.COLUMNS[:11]
        ))

    def norm(row):
        return tuple(v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in row)

    def key(t):
        return tuple((x is None, str(x)) for x in t)

    assert sorted((norm(tuple(r)) for r in got), key=key) == sorted(want, key=key)


def test_statistics_table_equals_report_rows(spark, data_root, tmp_path):
    from visitlake.functions.report import REPORT_COLUMNS, REPORT_HEADER
    from visitlake.plans import publishing
    from visitlake.sources import sinks

    rows = spark.read.parquet(f"{data_root}/odd/visit_rows.parquet")
    named = rows.select(*[rows[c].alias(h) for c, h in zip(REPORT_COLUMNS, REPORT_HEADER)], "source_file")
    out = str(tmp_path / "csv")
    sinks.write_csv(named, out, header=True, partition_by="source_file")
    table = publishing.load_statistics(spark, out, "t_estadisticas", "estadistica", str(tmp_path / "st"), str(tmp_path))
    assert table.columns == publishing.sanitize_names(REPORT_HEADER)
    want = [tuple(r[c] for c in REPORT_COLUMNS) for r in _table(data_root, "odd", "visit_rows")]

    def key(t):
        return tuple((x is None, x or "") for x in t)

    assert sorted(map(tuple, table.collect()), key=key) == sorted(want, key=key)


def test_stage_and_promote_is_idempotent(spark, data_root, tmp_path):
    from visitlake.functions.report import REPORT_COLUMNS, REPORT_HEADER
    from visitlake.plans import publishing
    from visitlake.sources import sinks

    rows = spark.read.parquet(f"{data_root}/odd/visit_rows.parquet")
    named = rows.select(*[rows[c].alias(h) for c, h in zip(REPORT_COLUMNS, REPORT_HEADER)], "source_file")
    out = str(tmp_path / "csv")
    sinks.write_csv(named, out, header=True, partition_by="source_file")
    publishing.stage_and_promote(spark, out, 1, database="t_staging", location_root=str(tmp_path))
    target = publishing.stage_and_promote(spark, out, 1, database="t_staging", location_root=str(tmp_path))
    got = [tuple(r[c] for c in REPORT_COLUMNS) for r in target.collect()]
    want = [
        tuple(r[c] for c in REPORT_COLUMNS)
        for r in _table(data_root, "odd", "visit_rows")
        if r["email"] is None or r["email"].strip(" ").lower() != "email"
    ]

    def key(t):
        return tuple((x is None, x or "") for x in t)

    assert sorted(got, key=key) == sorted(want, key=key)


def test_format_conversion_is_exact_on_report_rows(spark, data_root, tmp_path):
    from visitlake.plans import publishing
    from visitlake.sources import sinks

    rows = spark.read.parquet(f"{data_root}/odd/visit_rows.parquet")
    sinks.write_csv(rows, str(tmp_path / "in"), header=True)
    publishing.convert(spark, str(tmp_path / "in"), "csv", str(tmp_path / "pq"), "parquet", schema=rows.schema)
    back = publishing.convert(spark, str(tmp_path / "pq"), "parquet", str(tmp_path / "out"), "csv")
    want = [tuple(r.values()) for r in _table(data_root, "odd", "visit_rows")]

    def key(t):
        return tuple((x is None, x or "") for x in t)

    assert sorted(map(tuple, back.collect()), key=key) == sorted(want, key=key)
