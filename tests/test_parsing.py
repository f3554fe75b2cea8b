"""Field splitting, unquoting and typing rules against plain-Python statements."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import rules
from visitlake.functions import report as R

ODD_LINES = [
    "",
    "   ",
    "a,b,,c",
    'x,"q,uo",y',
    'x,"a""b",y',
    'x,a"b,c',
    'x,"unterminated,y',
    '""',
    '"",""',
    ",,,",
    '﻿"EMAIL" ,jk',
    ' "email"',
    "https://example.com/x?utm=" + "a" * 5000 + ",end",
    '"' + "b" * 3000 + '""' + "c" * 3000 + '",z',
]


def _spark_split(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    out = df.select(
        "i",
        R.split_fields("s").alias("raw"),
        F.transform(R.split_fields("s"), lambda f: R.unquote(f)).alias("fields"),
        R.is_blank("s").alias("blank"),
        R.is_header_fields(R.split_fields("s")).alias("header"),
    )
    return {r.i: r for r in out.collect()}


def test_split_matches_state_machine_on_odd_lines(spark):
    got = _spark_split(spark, ODD_LINES)
    for i, line in enumerate(ODD_LINES):
        assert list(got[i].raw) == rules.split_raw(line), line[:40]
        assert list(got[i].fields) == rules.split_fields(line), line[:40]
        assert got[i].blank == rules.is_blank(line)
        assert got[i].header == (rules.header_token(rules.split_raw(line)[0]).lower() == "email")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet='ab ,"\r\t﻿', max_size=30), min_size=1, max_size=25))
def test_split_matches_state_machine_on_random_lines(spark, lines):
    got = _spark_split(spark, lines)
    for i, line in enumerate(lines):
        assert list(got[i].fields) == rules.split_fields(line), repr(line)
        assert got[i].blank == rules.is_blank(line), repr(line)


COUNTERS = ["0", "7", " 12 ", "+3", "-1", "007", "1.5", "x", "", "NaN", "1e3", "4294967296", "2147483647",
            "-2147483648", "2147483648", "１２", "\t5\r", "5 5", None]
DATES = ["24/09/2023 16:44", "31/02/2024 10:00", "8/2/2024 18:30", "2024-02-11 08:00", "11/02/2024 08:00:00",
         "29/02/2024 23:59", "29/02/2023 23:59", "01/01/2024 24:00", "01/13/2024 10:00", " 01/01/2024 10:00",
         "-", "", None]


def test_counter_and_date_rules(spark):
    df = spark.createDataFrame([(c,) for c in COUNTERS], "c string")
    got = [r.v for r in df.select(R.parse_counter("c").alias("v")).collect()]
    assert got == [rules.counter(c) for c in COUNTERS]
    df = spark.createDataFrame([(d,) for d in DATES], "d string")
    got = [r.v for r in df.select(R.parse_report_timestamp("d").alias("v")).collect()]
    want = [rules.report_time(d) for d in DATES]
    assert [g.replace(tzinfo=dt.timezone.utc) if g else None for g in got] == want


def test_email_and_number_rules(spark):
    values = ["ana@example.com", " ana@example.com", "a at b.com", "a@@b.com", "a@b", "josé@x.com", "a@b.co", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.ok for r in df.select(R.is_valid_email("v").alias("ok")).collect()]
    assert got == [v is not None and bool(rules.EMAIL.fullmatch(v)) for v in values]
    nums = ["1", "123456789", "1234567890", "01", "-1", "+1", " 1", "", None]
    df = spark.createDataFrame([(v,) for v in nums], "v string")
    got = [r.ok for r in df.select(R.is_strict_number("v").alias("ok")).collect()]
    assert got == [v is not None and v.isascii() and v.isdigit() and 1 <= len(v) <= 9 for v in nums]


def test_utc_text_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 2, 11, 11, 30),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    try:
        stamp = df.select(R.parse_report_timestamp(F.lit("11/02/2025 11:30")).alias("p"))
        text = stamp.select(R.utc_text("p").alias("x")).first().x
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert text == "2025-02-11 11:30:00"
