"""Cleaning, visitor table and validation over the project tables, checked
against plain-Python implementations of the same rules."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import rules
from visitlake.operators import cleaning, quality, validation, visitors
from visitlake.plans import reports

AS_OF = dt.date(2025, 2, 15)


def _lines(data_root, name):
    t = pq.read_table(f"{data_root}/{name}/report_lines.parquet").to_pylist()
    return [(r["source_file"], r["line_no"], r["value"]) for r in t]


def _utc(t):
    return t.replace(tzinfo=dt.timezone.utc) if t is not None else None


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_clean_visits_matches_rules(spark, data_root, name):
    got = reports.visits(spark, f"{data_root}/{name}").collect()
    want = rules.clean_visits(_lines(data_root, name))
    assert len(got) == len(want)
    by_key = {(r.source_file, r.line_no): r for r in got}
    for w in want:
        g = by_key[(w["source_file"], w["line_no"])]
        for c in rules.COLUMNS:
            v = getattr(g, c)
            v = _utc(v) if c in rules.DATES else v
            assert v == w[c], (w["source_file"], w["line_no"], c)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_visitor_summary_matches_rules(spark, data_root, name):
    got = reports.visitor_table(spark, f"{data_root}/{name}", AS_OF).collect()
    want = rules.visitor_summary(rules.clean_visits(_lines(data_root, name)), AS_OF)
    assert {r.email for r in got} == set(want)
    for r in got:
        first, last, total, year, month = want[r.email]
        assert (_utc(r.fechaPrimeraVisita), _utc(r.fechaUltimaVisita)) == (first, last)
        assert (r.visitasTotales, r.visitasAnioActual, r.visitasMesActual) == (total, year, month)
        assert r.fechaPrimeraVisita <= r.fechaUltimaVisita and r.visitasMesActual <= r.visitasAnioActual


def test_visitor_summary_compat_keeps_first_version_defects(spark, data_root):
    d = f"{data_root}/odd"
    good = {r.email: r for r in reports.visitor_table(spark, d, AS_OF).collect()}
    compat = reports.visitor_summary_compat(spark, d, AS_OF).collect()
    for r in compat:
        g = good[r.email]
        assert r.fechaUltimaVisita == _utc(g.fechaPrimeraVisita).strftime("%Y-%m-%d %H:%M:%S")
        assert r.visitasAnioActual == (g.visitasAnioActual or None)
        assert r.visitasMesActual >= g.visitasMesActual


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_layout_and_records_match_rules(spark, data_root, name):
    d = f"{data_root}/{name}"
    lines = _lines(data_root, name)
    want_layout = rules.layout(lines)
    got_layout = {r.source_file: r.asDict() for r in reports.validate_layout(spark, d).collect()}
    assert set(got_layout) == set(want_layout)
    for f, w in want_layout.items():
        for k, v in w.items():
            assert got_layout[f][k] == v, (f, k)
    want = rules.validate_records(lines)
    got = validation.validate_records(reports.report_lines(spark, d), reports.layout_columns(spark, d)).collect()
    assert len(got) == len(want)
    for r in got:
        assert list(r.motivos) == want[(r.source_file, r.line_no)], (r.source_file, r.line_no)
        assert r.aceptada == (not r.motivos)


def test_incremental_partials_equal_full_recomputation(spark, data_root):
    d = f"{data_root}/sf0.01"
    v = reports.visits(spark, d).withColumn("fecha_carga", reports.delivery_date())
    per_load = [
        visitors.monthly_partials(v.where(F.col("fecha_carga") == day))
        for day in [r.fecha_carga for r in v.select("fecha_carga").distinct().collect()]
    ]
    union = per_load[0]
    for p in per_load[1:]:
        union = union.unionByName(p)
    for as_of in [AS_OF, dt.date(2023, 9, 30), dt.date(2026, 1, 1)]:
        rolled = sorted(map(tuple, visitors.roll_up(union, as_of).collect()))
        full = sorted(map(tuple, visitors.visitor_summary(v, as_of).collect()))
        assert rolled == full


def test_history_by_load_laws(spark, data_root):
    d = f"{data_root}/sf0.01"
    hist = reports.visitor_history_by_load(spark, d).collect()
    final = {r.email: r for r in reports.visitor_table(spark, d, AS_OF).collect()}
    last = {}
    for r in sorted(hist, key=lambda r: (r.email, r.fecha_carga)):
        prev = last.get(r.email)
        if prev is not None:
            assert r.fechaPrimeraVisita <= prev.fechaPrimeraVisita
            assert r.fechaUltimaVisita >= prev.fechaUltimaVisita
        last[r.email] = r
    assert set(last) == set(final)
    for e, r in last.items():
        f = final[e]
        assert (r.fechaPrimeraVisita, r.fechaUltimaVisita, r.visitasTotales) == (
            f.fechaPrimeraVisita, f.fechaUltimaVisita, f.visitasTotales)


def test_compat_cleaning_drops_lines_with_email(spark, data_root):
    d = f"{data_root}/odd"
    lines = rules.distinct_lines(_lines(data_root, "odd"))
    got = cleaning.clean_visits_compat(reports.report_lines(spark, d)).collect()
    assert len(got) == sum(1 for _, _, v in lines if "email" not in v)
    for r in got:
        assert r.email is not None


def test_compat_cleaning_matches_rules(spark, data_root):
    lines = rules.distinct_lines(_lines(data_root, "odd"))
    want = {}
    for f, n, v in lines:
        if "email" in v:
            continue
        pieces = v.split(",")
        row = {}
        for i, c in enumerate(rules.COLUMNS):
            p = pieces[i] if i < len(pieces) else None
            row[c] = rules.report_time(p) if c in rules.DATES else rules.counter(p) if c in rules.COUNTERS else p
        want[(f, n)] = row
    got = cleaning.clean_visits_compat(reports.report_lines(spark, f"{data_root}/odd")).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r.source_file, r.line_no)]
        for c in rules.COLUMNS:
            v = getattr(r, c)
            assert (_utc(v) if c in rules.DATES else v) == w[c], (r.source_file, r.line_no, c)


def test_late_and_early_rows_of_copied_lines_count_once(spark):
    sent, opened = dt.datetime(2024, 1, 5, 8), dt.datetime(2024, 1, 5, 7)
    rows = [("a", 1, "ana@example.com", sent, opened)] * 2 + [("a", 2, "ana@example.com", sent, opened), ("a", 3, None, None, None)]
    visits = spark.createDataFrame(rows, "source_file string, line_no long, email string, fecha_envio timestamp, fecha_open timestamp")
    late = quality.late_rows(visits, F.lit(dt.date(2024, 3, 1))).collect()
    assert [tuple(r) for r in late] == [("a", 2, 2)]
    assert sorted((r.line_no, r.minutos_antes) for r in quality.opens_before_send(visits).collect()) == [(1, 60), (2, 60)]


def test_quotes_are_removed_once_for_a_line(spark):
    lines = spark.createDataFrame([("a", 1, '"x ""y""",ok,"a,b",,'), ("a", 2, "x,ok,,")], "source_file string, line_no long, value string")
    fields = cleaning.with_field_strings(cleaning.data_lines(lines))
    assert sorted(tuple(r) for r in fields.select("email", "jk", "badmail", "baja").collect()) == [("x", "ok", None, None), ('x "y"', "ok", "a,b", None)]
    plan = fields.select(*rules.COLUMNS)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") < len(rules.COLUMNS)
