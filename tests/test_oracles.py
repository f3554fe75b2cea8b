"""Statistics, rule and load-control queries compared with their reference
SQL run by DuckDB over the same Parquet tables."""

import datetime as dt
import math

import duckdb
import pytest

from visitlake.operators import control, logs, quality, stats
from visitlake.plans import reports

TABLES = ["visit_rows", "delivered_files", "load_log", "error_log"]

CASES = {
    "stats_row_count": (reports.stats_row_count, stats.ROW_COUNT_SQL),
    "stats_averages": (reports.stats_averages, stats.AVERAGES_SQL),
    "stats_distinct_emails": (reports.stats_distinct_emails, stats.DISTINCT_EMAILS_SQL),
    "stats_badmail": (reports.stats_badmail, stats.BADMAIL_SQL),
    "stats_email_frequency": (reports.stats_email_frequency, stats.EMAIL_FREQUENCY_SQL),
    "stats_zero_opens_pct": (reports.stats_zero_opens_pct, stats.ZERO_OPENS_PCT_SQL),
    "stats_click_segments": (reports.stats_click_segments, stats.CLICK_SEGMENTS_SQL),
    "stats_top_email": (reports.stats_top_email, stats.TOP_EMAIL_SQL),
    "top_emails": (reports.top_emails, stats.TOP_EMAILS_SQL),
    "stats_summary": (reports.stats_summary, stats.SUMMARY_SQL),
    "stats_by_file": (reports.stats_by_file, stats.BY_FILE_SQL),
    "visitor_click_segments": (reports.visitor_click_segments, stats.VISITOR_CLICK_SEGMENTS_SQL),
    "suppression_list": (reports.suppression_list, stats.SUPPRESSION_LIST_SQL),
    "error_table": (reports.error_table, quality.ERROR_TABLE_SQL),
    "errors_incomplete": (reports.errors_incomplete, quality.INCOMPLETE_ROWS_SQL),
    "errors_status": (reports.errors_status, quality.STATUS_ERROR_ROWS_SQL),
    "validate_csv_records": (reports.validate_csv_records, quality.VALIDATE_CSV_RECORDS_SQL),
    "quality_summary": (reports.quality_summary, quality.QUALITY_SUMMARY_SQL),
    "file_inventory": (reports.file_inventory, control.FILE_INVENTORY_SQL),
    "pending_files": (reports.pending_files, control.PENDING_FILES_SQL),
    "purge_candidates": (reports.purge_candidates, control.PURGE_CANDIDATES_SQL),
    "load_log_report": (reports.load_log_report, control.LOAD_LOG_REPORT_SQL),
    "error_log_summary": (reports.error_log_summary, logs.ERROR_LOG_SUMMARY_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_query_matches_reference_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{scale}"
    df = job(spark, data_dir)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    cols, want = _duck(data_dir, sql)
    assert df.columns == cols
    assert got == sorted(want, key=_key)
