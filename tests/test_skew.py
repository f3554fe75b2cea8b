"""A hot address and a hot file, each with a third of the lines."""

import datetime as dt

from tests import rules
from visitlake.operators import cleaning, validation, visitors

AS_OF = dt.date(2025, 2, 15)
HEADER = ",".join(rules.HEADER)


def _make_lines(n=9000):
    # Made-up report lines: a control mailbox on every third line, one large
    # file holding a third of the lines, repeated copies and a few bad rows.
    files = {"report_20250101_000001.txt": [HEADER], "report_20250102_000002.txt": [HEADER],
             "report_20250103_000003.txt": [HEADER]}
    names = list(files)
    for i in range(n):
        email = "buzon.control@example.com" if i % 3 == 0 else f"user{i % 400}@example.com"
        day = 1 + i % 28
        opened = "-" if i % 5 == 0 else f"{day:02d}/02/2025 10:{i % 60:02d}"
        opens = "x" if i % 97 == 0 else str(i % 4)
        line = f"{email},ok,SOFT,NO,{day:02d}/01/2025 08:00,{opened},{opens},0,-,1,0,-,-,-,-"
        target = names[0] if i % 3 == 1 else names[1 + i % 2]
        files[target].append(line)
    rows = []
    for f, lines in files.items():
        rows += [(f, n + 1, v) for n, v in enumerate(lines)]
    return rows + rows[:500]


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_address_and_hot_file(spark):
    rows = _make_lines()
    lines = spark.createDataFrame(rows, "source_file string, line_no long, value string")
    table = visitors.visitor_summary(cleaning.clean_visits(lines), AS_OF)
    want = rules.visitor_summary(rules.clean_visits(rows), AS_OF)
    got = {r.email: (r.fechaPrimeraVisita.replace(tzinfo=dt.timezone.utc), r.fechaUltimaVisita.replace(tzinfo=dt.timezone.utc),
                     r.visitasTotales, r.visitasAnioActual, r.visitasMesActual) for r in table.collect()}
    assert got == want
    plan = _plan(table)
    assert "partial_min" in plan and "partial_count" in plan

    checked = validation.validated_lines(lines)
    assert checked.count() == len(rules.validate_records(rows))
    assert "BroadcastHashJoin" in _plan(checked)
