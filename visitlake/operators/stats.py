"""Report statistics over CSV report rows (all fields as text).

Counters are read with the report counter rule before averaging or
comparing. Every statistic is a single aggregate with partial aggregation on
each task, so the frequent addresses never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlake.functions.report import click_segment, parse_counter


def _opens() -> F.Column:
    return parse_counter("opens")


def _clicks() -> F.Column:
    return parse_counter("clicks")


# Those of the summary measures that are 0 where there are no rows.
COUNTS = ["total_filas", "num_correos_unicos", "total_badmail"]


def summary_measures() -> list[F.Column]:
    """The report statistics, as aggregate columns."""
    n = F.count(F.lit(1))
    zero = F.count_if(_opens() == 0)
    return [
        n.alias("total_filas"),
        F.avg(_opens()).alias("promedio_opens"),
        F.avg(_clicks()).alias("promedio_clicks"),
        F.count_distinct("email").alias("num_correos_unicos"),
        F.count("badmail").alias("total_badmail"),
        F.try_divide(zero.cast("double") * F.lit(100.0), n.cast("double")).alias("porcentaje_opens_0"),
    ]


def stats_summary(rows: DataFrame) -> DataFrame:
    """All statistics in one row."""
    return rows.agg(*summary_measures())


def stats_by_file(rows: DataFrame) -> DataFrame:
    """The statistics per delivered file."""
    return rows.groupBy("source_file").agg(*summary_measures())


def row_count(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("total_filas"))


def averages(rows: DataFrame) -> DataFrame:
    return rows.agg(F.avg(_opens()).alias("promedio_opens"), F.avg(_clicks()).alias("promedio_clicks"))


def distinct_emails(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count_distinct("email").alias("num_correos_unicos"))


def badmail_count(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count("badmail").alias("total_badmail"))


def zero_opens_pct(rows: DataFrame) -> DataFrame:
    n = F.count(F.lit(1)).cast("double")
    zero = F.count_if(_opens() == 0).cast("double")
    return rows.agg(F.try_divide(zero * F.lit(100.0), n).alias("porcentaje_opens_0"))


def email_frequency(rows: DataFrame) -> DataFrame:
    """Rows per address; NULL is a group of its own."""
    return rows.groupBy("email").agg(F.count(F.lit(1)).alias("frecuencia"))


def click_segments(rows: DataFrame) -> DataFrame:
    """Rows per interest segment of the clicks counter."""
    return rows.groupBy(click_segment(_clicks()).alias("segmento")).agg(
        F.count(F.lit(1)).alias("cantidad_clientes")
    )


def _frequency_order() -> list[F.Column]:
    return [F.col("frecuencia").desc(), F.col("email").asc_nulls_last()]


def top_emails(rows: DataFrame, k: int = 10, ranked: bool = True) -> DataFrame:
    """The ``k`` most frequent addresses, ties broken by address with NULL last.

    Spark plans ordering plus limit as a per-task top-k merged once, so no full
    sort runs. ``rango`` is the position in that order.
    """
    top = email_frequency(rows).orderBy(*_frequency_order()).limit(k)
    if not ranked:
        return top
    w = Window.orderBy(*_frequency_order())
    return top.select(F.row_number().over(w).alias("rango"), "email", "frecuencia")


def top_email(rows: DataFrame) -> DataFrame:
    """The single most frequent address."""
    return top_emails(rows, 1, ranked=False)


def visitor_click_segments(rows: DataFrame) -> DataFrame:
    """Segment per address from its total clicks, so segments count customers."""
    per = rows.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.coalesce(F.sum(_clicks()), F.lit(0)).cast("bigint").alias("clicks_totales")
    )
    return per.withColumn("segmento", click_segment("clicks_totales"))


def suppression_list(rows: DataFrame) -> DataFrame:
    """Addresses with a hard status or an unsubscribe in any row (exact text)."""
    per = rows.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.coalesce(F.bool_or(F.col("jk") == "HARD"), F.lit(False)).alias("rebote"),
        F.coalesce(F.bool_or(F.col("baja") == "SI"), F.lit(False)).alias("baja"),
    )
    return per.where(F.col("rebote") | F.col("baja"))


def approx_distinct_emails(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses; repeats do not bias it."""
    return rows.agg(F.approx_count_distinct("email", rsd).cast("double").alias("num_correos_unicos_aprox"))


def approx_top_emails(rows: DataFrame, k: int = 10, support: float = 0.005) -> DataFrame:
    """Frequent addresses with their counts, in memory bounded by ``1/support``.

    A frequent-items sketch (Karp, Schenker and Papadimitriou) keeps at most
    ``1/support`` candidate addresses per task and returns every address above
    ``support`` of the rows. Those few candidates are then counted exactly in
    one more scan, joined as a broadcast whose size the sketch bounds, and the
    ``k`` largest are kept. Any address that beats the ``k``-th largest by more
    than ``support`` of the rows is a candidate, so it is reported.
    """
    present = rows.select("email").where(F.col("email").isNotNull())
    candidates = present.stat.freqItems(["email"], support).select(
        F.explode("email_freqItems").alias("email")
    )
    counted = (
        present.join(F.broadcast(candidates), "email", "left_semi")
        .groupBy("email")
        .agg(F.count(F.lit(1)).cast("double").alias("frecuencia_aprox"))
    )
    return counted.orderBy(F.col("frecuencia_aprox").desc(), F.col("email")).limit(k)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over a ``visit_rows`` view) stating what each
# statistic returns; the tests compare the Spark results with it.
# ---------------------------------------------------------------------------

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _counter_sql(col: str) -> str:
    t = f"trim({col}, {_WS})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


_SEGMENT_SQL = (
    "CASE WHEN {c} >= 10 THEN 'Alto interés' WHEN {c} >= 5 THEN 'Interés medio' ELSE 'Bajo interés' END"
)

_MEASURES_SQL = f"""count(*) AS total_filas,
  avg({_counter_sql('opens')}) AS promedio_opens,
  avg({_counter_sql('clicks')}) AS promedio_clicks,
  count(DISTINCT email) AS num_correos_unicos,
  count(badmail) AS total_badmail,
  CAST(100.0 * count(*) FILTER (WHERE {_counter_sql('opens')} = 0) AS DOUBLE) / nullif(count(*), 0) AS porcentaje_opens_0"""

ROW_COUNT_SQL = "SELECT count(*) AS total_filas FROM visit_rows"

AVERAGES_SQL = (
    f"SELECT avg({_counter_sql('opens')}) AS promedio_opens, avg({_counter_sql('clicks')}) AS promedio_clicks "
    "FROM visit_rows"
)

DISTINCT_EMAILS_SQL = "SELECT count(DISTINCT email) AS num_correos_unicos FROM visit_rows"

BADMAIL_SQL = "SELECT count(badmail) AS total_badmail FROM visit_rows"

EMAIL_FREQUENCY_SQL = "SELECT email, count(*) AS frecuencia FROM visit_rows GROUP BY email"

ZERO_OPENS_PCT_SQL = (
    f"SELECT CAST(100.0 * count(*) FILTER (WHERE {_counter_sql('opens')} = 0) AS DOUBLE) / nullif(count(*), 0) "
    "AS porcentaje_opens_0 FROM visit_rows"
)

CLICK_SEGMENTS_SQL = (
    f"SELECT {_SEGMENT_SQL.format(c='c')} AS segmento, count(*) AS cantidad_clientes "
    f"FROM (SELECT {_counter_sql('clicks')} AS c FROM visit_rows) GROUP BY 1"
)

TOP_EMAIL_SQL = (
    "SELECT email, count(*) AS frecuencia FROM visit_rows GROUP BY email "
    "ORDER BY frecuencia DESC, email ASC NULLS LAST LIMIT 1"
)

TOP_EMAILS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY frecuencia DESC, email ASC NULLS LAST) AS INTEGER) AS rango, "
    "email, frecuencia FROM (SELECT email, count(*) AS frecuencia FROM visit_rows GROUP BY email "
    "ORDER BY frecuencia DESC, email ASC NULLS LAST LIMIT 10)"
)

SUMMARY_SQL = f"SELECT {_MEASURES_SQL} FROM visit_rows"

BY_FILE_SQL = f"SELECT source_file, {_MEASURES_SQL} FROM visit_rows GROUP BY source_file"

VISITOR_CLICK_SEGMENTS_SQL = (
    f"SELECT email, clicks_totales, {_SEGMENT_SQL.format(c='clicks_totales')} AS segmento FROM ("
    f"SELECT email, CAST(coalesce(sum({_counter_sql('clicks')}), 0) AS BIGINT) AS clicks_totales "
    "FROM visit_rows WHERE email IS NOT NULL GROUP BY email)"
)

SUPPRESSION_LIST_SQL = (
    "SELECT email, rebote, baja FROM (SELECT email, coalesce(bool_or(jk = 'HARD'), false) AS rebote, "
    "coalesce(bool_or(baja = 'SI'), false) AS baja FROM visit_rows WHERE email IS NOT NULL GROUP BY email) "
    "WHERE rebote OR baja"
)
