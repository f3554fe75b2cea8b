"""Values, not only columns, of the readers, previews and published tables."""

import csv
import datetime as dt

from visitlake.functions.report import COUNTER_COLUMNS, REPORT_COLUMNS, REPORT_HEADER
from visitlake.operators import campaigns, quality
from visitlake.plans import exports, publishing, reports
from visitlake.sources import readers

# Made-up report rows.
ROWS = [
    ["a@x.com", "ok", "", "NO", "01/01/2024 08:00", "02/01/2024 09:00", "3", "0", "-", "1", "0", "http://x/a", "1.2.3.4, 5.6.7.8", "Firefox", "-"],
    ["b@x.com", "HARD", "HARD", "SI", "01/01/2024 08:00", "-", "0", "12", "-", "0", "0", "-", "-", '"odd"', "Linux"],
]


def _write(folder, rows):
    folder.mkdir()
    with open(folder / "visitas.csv", "w", newline="") as out:
        csv.writer(out, lineterminator="\n").writerows([REPORT_HEADER, *rows])
    return str(folder)


def test_full_and_inferred_readers(spark, tmp_path):
    path = _write(tmp_path / "clean", ROWS)
    want = [[int(v) if c in COUNTER_COLUMNS else v or None for c, v in zip(REPORT_COLUMNS, r)] for r in ROWS]
    assert list(map(list, readers.read_report_csv_full(spark, path).orderBy("email").collect())) == want
    inferred = readers.read_report_csv_inferred(spark, path)
    assert inferred.columns == REPORT_HEADER and list(map(list, inferred.orderBy("email").collect())) == want
    dirty = _write(tmp_path / "dirty", [*ROWS, ["c@x.com", *[""] * 5, "x", *[""] * 8]])
    assert readers.read_report_csv_full(spark, dirty).where("email = 'c@x.com'").first()["opens"] is None
    assert readers.read_report_csv_inferred(spark, dirty).where("email = 'c@x.com'").first()["Opens"] == "x"


def test_view_statistics_and_preview(spark, data_root):
    d = f"{data_root}/odd"
    visits = [tuple(r) for r in reports.visits(spark, d).collect()]
    known = lambda name: [r[2 + REPORT_COLUMNS.index(name)] for r in visits if r[2 + REPORT_COLUMNS.index(name)] is not None]
    mean = lambda values: sum(values) / len(values)
    got = exports.sql_over_view(spark, d).first()
    assert (got[0], got[3]) == (len(visits), len(set(known("email"))))
    assert abs(got[1] - mean(known("opens"))) < 1e-9 and abs(got[2] - mean(known("clicks"))) < 1e-9
    some = [tuple(r) for r in reports.preview_visits(spark, d).collect()]
    assert len(some) == len(set(some)) == 10 and set(some) <= set(visits)


def test_published_tables(spark, data_root, tmp_path):
    d, database = f"{data_root}/sf0.001", "published_values"
    rows = reports.visit_rows(spark, d)
    tables = {"visitante": reports.visitor_table(spark, d), "errores": quality.error_table(rows), "estadistica": publishing.statistics_frame(rows)}
    counts = publishing.publish_presentation(spark, d, root=str(tmp_path), database=database).collect()
    assert sorted(map(tuple, counts)) == sorted((database, name, table.count()) for name, table in tables.items())
    key = lambda r: tuple(map(str, r))
    for name, table in tables.items():
        assert sorted(map(tuple, spark.table(f"{database}.{name}").collect()), key=key) == sorted(map(tuple, table.collect()), key=key)
    assert sorted(map(tuple, publishing.list_published(spark, d, database).collect())) == [(database, n, False) for n in sorted(tables)]
    described = sorted(map(tuple, publishing.describe_published(spark, d, database).collect()))
    assert described == sorted((n, c, i, kind) for n, table in tables.items() for i, (c, kind) in enumerate(table.dtypes))


def test_cohorts_take_months_in_utc(spark):
    at = dt.datetime(2024, 2, 1, 2, tzinfo=dt.timezone.utc)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    try:
        visits = spark.createDataFrame([("a@x.com", at)], "email string, fecha_open timestamp")
        assert campaigns.visitor_cohorts(visits).first()["cohorte"] == dt.date(2024, 2, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
