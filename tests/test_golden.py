"""A nine-row report with hand-computed results, and plan-shape guards."""

import datetime as dt

from visitlake.operators import cleaning, visitors
from visitlake.plans import reports

# Made-up report: first versus last visit, February in two years, sum versus
# count, a never-opened row, no visit this year, an address containing
# "email", a bad address with an impossible date and a non-numeric counter, a
# quoted comma, and a short row.
GOLDEN = """email,jk,Badmail,Baja,Fecha envio,Fecha open,Opens,Opens virales,Fecha click,Clicks,Clicks virales,Links,IPs,Navegadores,Plataformas
ana@example.com,ok,SOFT,NO,01/02/2024 08:00,03/02/2024 09:00,2,1,03/02/2024 09:05,10,1,https://example.com/a,192.0.2.1,Chrome,Linux
ana@example.com,ok,,NO,05/01/2025 08:00,06/01/2025 10:00,1,0,-,0,0,-,192.0.2.1,Chrome,Linux
ana@example.com,ok,SOFT,NO,10/02/2025 08:00,11/02/2025 11:30,3,1,11/02/2025 11:35,5,1,https://example.com/b,192.0.2.1,Firefox,Linux
bo@example.com,,HARD,,10/02/2025 08:00,-,0,0,-,0,0,-,-,-,-
cy@example.com,HARD,SOFT,SI,01/06/2024 08:00,02/06/2024 12:00,4,1,02/06/2024 12:01,9,1,https://example.com/a,192.0.2.3,Safari,iOS
di@email.example.com,ok,SOFT,NO,10/02/2025 08:00,12/02/2025 07:00,1,1,12/02/2025 07:01,4,1,https://example.com/a,192.0.2.4,Chrome,Android
not-an-address,ok,SOFT,NO,31/02/2025 08:00,13/02/2025 07:00,x,1,,1,1,https://example.com/a,192.0.2.5,Chrome,Linux
ed@example.com,ok,SOFT,NO,10/02/2025 08:00,14/02/2025 07:00,1,1,14/02/2025 07:01,1,1,https://example.com/a,"192.0.2.6,192.0.2.7",Chrome,Linux
fa@example.com,ok,SOFT"""

AS_OF = dt.date(2025, 2, 15)


def _lines(spark):
    rows = [("report_20250215_000001.txt", i + 1, v) for i, v in enumerate(GOLDEN.split("\n"))]
    return spark.createDataFrame(rows, "source_file string, line_no long, value string")


def _t(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


def test_golden_visitor_table(spark):
    table = visitors.visitor_summary(cleaning.clean_visits(_lines(spark)), AS_OF)
    got = {r.email: tuple(r)[1:] for r in table.collect()}
    assert got == {
        "ana@example.com": (_t("2024-02-03 09:00"), _t("2025-02-11 11:30"), 6, 2, 1),
        "cy@example.com": (_t("2024-06-02 12:00"), _t("2024-06-02 12:00"), 4, 0, 0),
        "di@email.example.com": (_t("2025-02-12 07:00"), _t("2025-02-12 07:00"), 1, 1, 1),
        "ed@example.com": (_t("2025-02-14 07:00"), _t("2025-02-14 07:00"), 1, 1, 1),
        "not-an-address": (_t("2025-02-13 07:00"), _t("2025-02-13 07:00"), None, 1, 1),
    }


def test_golden_visitor_table_compat(spark):
    table = visitors.visitor_summary(cleaning.clean_visits(_lines(spark)), AS_OF, compat=True)
    got = {r.email: tuple(r)[1:] for r in table.collect()}
    assert got["ana@example.com"] == (_t("2024-02-03 09:00"), "2024-02-03 09:00:00", 6, 2, 2)
    assert got["cy@example.com"] == (_t("2024-06-02 12:00"), "2024-06-02 12:00:00", 4, None, 0)


def test_golden_cleaning_keeps_quoted_comma_and_short_row(spark):
    rows = {r.line_no: r for r in cleaning.clean_visits(_lines(spark)).collect()}
    assert len(rows) == 9
    assert rows[9].ips == "192.0.2.6,192.0.2.7" and rows[9].navegadores == "Chrome"
    assert (rows[10].email, rows[10].baja, rows[10].fecha_envio, rows[10].plataformas) == (
        "fa@example.com", None, None, None)
    assert rows[8].fecha_envio is None and rows[8].opens is None and rows[8].fecha_click is None
    compat = cleaning.clean_visits_compat(_lines(spark)).collect()
    assert len(compat) == 8


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_visitor_table_plan_has_no_python_and_no_join(spark, data_root):
    plan = _plan(reports.visitor_table(spark, f"{data_root}/sf0.001", AS_OF))
    assert "Python" not in plan and "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_cleaning_plan_has_one_shuffle(spark, data_root):
    plan = _plan(reports.visits(spark, f"{data_root}/sf0.001"))
    assert "Python" not in plan and "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_statistics_read_only_needed_columns(spark, data_root):
    plan = _plan(reports.stats_badmail(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<badmail:string>" in plan
