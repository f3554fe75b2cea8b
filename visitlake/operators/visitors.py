"""The visitor table and the aggregates that keep it current.

Per address: first and last open, total opens, and opens in the year and the
month of a reference date ``as_of``. Everything is one ``groupBy("email")``
with conditional counts, so a frequent address is combined on every task
before the single shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlake.functions.report import parse_utc_timestamp, utc_text, utc_wall_clock

VISITOR_COLUMNS = [
    "email",
    "fechaPrimeraVisita",
    "fechaUltimaVisita",
    "visitasTotales",
    "visitasAnioActual",
    "visitasMesActual",
]


def as_date(value: dt.date | dt.datetime | str) -> dt.date:
    """Accept a date, a datetime or ISO text for a reference date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def opened(visits: DataFrame) -> DataFrame:
    """Visits with an address and an open time."""
    return visits.where(F.col("email").isNotNull() & F.col("fecha_open").isNotNull())


def with_open_period(visits: DataFrame) -> DataFrame:
    """Add ``anio`` and ``mes`` of the open time, read in UTC."""
    wall = utc_wall_clock("fecha_open")
    return visits.withColumn("anio", F.year(wall)).withColumn("mes", F.month(wall))


def _opened_flag() -> F.Column:
    return F.col("email").isNotNull() & F.col("fecha_open").isNotNull()


def visitor_summary(visits: DataFrame, as_of, compat: bool = False) -> DataFrame:
    """The visitor table over typed visits.

    Only rows with an address and an open time count. That condition is
    folded into the aggregates rather than applied as a filter, so the
    optimizer has no filter to push below the parsing projection.
    Rows after ``as_of`` still count for first, last and total. With
    ``compat`` the first version of the table is reproduced, defects included: the last visit is the first visit
    as text, an empty year count is NULL and the month count ignores the year.
    """
    day = as_date(as_of)
    v = with_open_period(visits.withColumn("_ok", _opened_flag()))
    ok = F.col("_ok")
    in_year = ok & (F.col("anio") == day.year)
    in_month = F.col("mes") == day.month
    first = F.min(F.when(ok, F.col("fecha_open")))
    total = F.sum(F.when(ok, F.col("opens"))).cast("bigint")
    if not compat:
        agg = v.groupBy("email").agg(
            first.alias("fechaPrimeraVisita"),
            F.max(F.when(ok, F.col("fecha_open"))).alias("fechaUltimaVisita"),
            total.alias("visitasTotales"),
            F.count_if(in_year).alias("visitasAnioActual"),
            F.count_if(in_year & in_month).alias("visitasMesActual"),
        )
        return agg.where(F.col("fechaPrimeraVisita").isNotNull())
    agg = v.groupBy("email").agg(
        first.alias("fechaPrimeraVisita"),
        total.alias("visitasTotales"),
        F.count_if(in_year).alias("_year"),
        F.count_if(ok & in_month).alias("visitasMesActual"),
    )
    return agg.where(F.col("fechaPrimeraVisita").isNotNull()).select(
        "email",
        "fechaPrimeraVisita",
        utc_text("fechaPrimeraVisita").alias("fechaUltimaVisita"),
        "visitasTotales",
        F.nullif(F.col("_year"), F.lit(0)).alias("visitasAnioActual"),
        "visitasMesActual",
    )


def monthly_visits(visits: DataFrame) -> DataFrame:
    """Visits, distinct visitors and opens per calendar month of the open time.

    Rows without an address or open time are left out through the aggregates
    (their month is NULL or they are not counted), not through a filter.
    """
    v = with_open_period(visits.withColumn("_ok", _opened_flag()))
    ok = F.col("_ok")
    agg = v.groupBy("anio", "mes").agg(
        F.count_if(ok).alias("visitas"),
        F.count_distinct(F.when(ok, F.col("email"))).alias("visitantes"),
        F.sum(F.when(ok, F.col("opens"))).cast("bigint").alias("aperturas"),
    )
    return agg.where(F.col("visitas") > 0)


# ---------------------------------------------------------------------------
# Per-load partial results. A load stores, per address and calendar month of
# the open, the min and max open, the opens sum and the row count. Any later
# refresh rolls the partials up for its own reference date, so period counts
# never go stale and late rows need no special handling.
# ---------------------------------------------------------------------------

PARTIAL_COLUMNS = ["email", "anio", "mes", "primera", "ultima", "aperturas", "filas"]
PARTIAL_SCHEMA = "email string, anio int, mes int, primera timestamp, ultima timestamp, aperturas long, filas long"
VISITOR_SCHEMA = ("email string, fechaPrimeraVisita timestamp, fechaUltimaVisita timestamp, visitasTotales long, "
                  "visitasAnioActual long, visitasMesActual long")


def monthly_partials(visits: DataFrame, *keys: str) -> DataFrame:
    """Per ``(*keys, email, anio, mes)``: min and max open, opens sum and rows
    of the opened visits."""
    v = with_open_period(visits.withColumn("_ok", _opened_flag()))
    ok = F.col("_ok")
    agg = v.groupBy(*keys, "email", "anio", "mes").agg(
        F.min(F.when(ok, F.col("fecha_open"))).alias("primera"),
        F.max(F.when(ok, F.col("fecha_open"))).alias("ultima"),
        F.sum(F.when(ok, F.col("opens"))).cast("bigint").alias("aperturas"),
        F.count_if(ok).alias("filas"),
    )
    return agg.where(F.col("filas") > 0)


def fold(partials: DataFrame, *keys: str) -> DataFrame:
    """Partials of many loads as one row per address and month."""
    return partials.groupBy(*keys, "email", "anio", "mes").agg(
        F.min("primera").alias("primera"),
        F.max("ultima").alias("ultima"),
        F.sum("aperturas").cast("bigint").alias("aperturas"),
        F.sum("filas").cast("bigint").alias("filas"),
    )


def roll_up(partials: DataFrame, as_of, *keys: str) -> DataFrame:
    """The visitor table from stored partials; equal to :func:`visitor_summary`
    over the visits the partials came from. With ``keys`` there is one table for
    each of their values, and ``as_of`` may name a date column among them."""
    day = F.col(as_of) if as_of in keys else F.lit(as_date(as_of))
    in_year = F.col("anio") == F.year(day)
    in_month = in_year & (F.col("mes") == F.month(day))
    return partials.groupBy(*keys, "email").agg(
        F.min("primera").alias("fechaPrimeraVisita"),
        F.max("ultima").alias("fechaUltimaVisita"),
        F.sum("aperturas").cast("bigint").alias("visitasTotales"),
        F.coalesce(F.sum(F.when(in_year, F.col("filas"))), F.lit(0)).cast("bigint").alias("visitasAnioActual"),
        F.coalesce(F.sum(F.when(in_month, F.col("filas"))), F.lit(0)).cast("bigint").alias("visitasMesActual"),
    )


def _period_turns(days: list[dt.date]) -> list[tuple[int, int, dt.date]]:
    """``(year, month, day)``: the days among ``days`` on which counts of that month's
    visits start or cease to belong to the current month or year."""
    turns = set()
    for year in {d.year for d in days}:
        for month in range(1, 13):
            tests = (lambda d: (d.year, d.month) == (year, month), lambda d: (d.year, d.month) > (year, month),
                     lambda d: d.year == year, lambda d: d.year > year)
            turns |= {(year, month, min(filter(test, days))) for test in tests if any(map(test, days))}
    return sorted(turns)


# Partials whose addresses one task sorts, about: its memory then doesn't grow with the table.
PARTIALS_PER_TASK = 200_000


def table_changes(partials: DataFrame, days: list[dt.date], load_date_col: str = "fecha_carga",
                  per_task: int = PARTIALS_PER_TASK) -> DataFrame:
    """The visitor table of each of ``days`` as changes: an address has a row, with
    ``desde``, for each day on which its values differ from those of the day before.

    The table of a day is :func:`roll_up` of the loads up to it, as of it. ``days``
    hold every load date. An address is looked at only on days with a load of its own
    and on those where a period of its visits begins or ends. ``partials`` should be
    stored, since they are counted first to deal the addresses to enough tasks."""
    spark = partials.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-partials.count() // per_task))
    stored = partials.withColumn("desde", F.col(load_date_col).cast("date")).where("desde is not null").select("desde", *PARTIAL_COLUMNS)
    turns = F.broadcast(spark.createDataFrame(_period_turns(days), "anio int, mes int, desde date"))
    looked = stored.select("email", "desde").unionByName(stored.drop("desde").join(turns, ["anio", "mes"]).select("email", "desde")).distinct()
    looked = looked.select("email", "desde", F.year("desde").alias("anio"), F.month("desde").alias("mes"), F.lit(0).cast("bigint").alias("filas"),
                           F.lit(True).alias("look"))
    until = lambda *keys: Window.partitionBy("email", *keys).orderBy("desde").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    states = stored.unionByName(looked, allowMissingColumns=True).repartition(tasks, "email").select(
        "email", "desde", "look",
        F.min("primera").over(until()).alias("fechaPrimeraVisita"),
        F.max("ultima").over(until()).alias("fechaUltimaVisita"),
        F.sum("aperturas").over(until()).cast("bigint").alias("visitasTotales"),
        F.sum("filas").over(until("anio")).cast("bigint").alias("visitasAnioActual"),
        F.sum("filas").over(until("anio", "mes")).cast("bigint").alias("visitasMesActual"),
    ).where("look and fechaPrimeraVisita is not null")
    values = F.struct(*VISITOR_COLUMNS[1:])
    before = F.lag(values).over(Window.partitionBy("email").orderBy("desde"))
    return states.withColumn("same", values.eqNullSafe(before)).where("not same").select("desde", *VISITOR_COLUMNS)


def validity(changes: DataFrame) -> DataFrame:
    """:func:`table_changes` with ``hasta``, the day from which another row holds;
    null for the rows in force."""
    following = F.lead("desde").over(Window.partitionBy("email").orderBy("desde"))
    return changes.select("email", "desde", following.alias("hasta"), *VISITOR_COLUMNS[1:])


def history_by_load(visits: DataFrame, load_date_col: str = "fecha_carga") -> DataFrame:
    """Running first visit, last visit and total per address after each load
    that touched it.

    Visits are first reduced to one row per ``(load, email)``; the running
    values are a window over that small table, partitioned by address, so a
    frequent address contributes one row per load rather than one per visit.
    """
    ok = F.col("_ok")
    per_load = visits.withColumn("_ok", _opened_flag()).groupBy(load_date_col, "email").agg(
        F.min(F.when(ok, F.col("fecha_open"))).alias("_min"),
        F.max(F.when(ok, F.col("fecha_open"))).alias("_max"),
        F.sum(F.when(ok, F.col("opens"))).cast("bigint").alias("_sum"),
    ).where(F.col("_min").isNotNull())
    upto = Window.partitionBy("email").orderBy(load_date_col).rowsBetween(Window.unboundedPreceding, 0)
    return per_load.select(
        load_date_col,
        "email",
        F.min("_min").over(upto).alias("fechaPrimeraVisita"),
        F.max("_max").over(upto).alias("fechaUltimaVisita"),
        F.sum("_sum").over(upto).cast("bigint").alias("visitasTotales"),
    )


def upsert_visitors(base: DataFrame, new: DataFrame) -> DataFrame:
    """Merge a freshly computed visitor table into the published one.

    Addresses match by exact text. First visit is the least and last visit the
    greatest of what both sides know (the stored last visit may be text); totals
    add up; period counts come from the new table only, since stored ones are
    stale.
    """
    last = F.col("fecha_ultima_visita")
    if base.schema["fecha_ultima_visita"].dataType.typeName() == "string":
        last = parse_utc_timestamp(last, "yyyy-MM-dd HH:mm:ss")
    b = base.select(
        "email",
        F.col("fecha_primera_visita").alias("_b_first"),
        last.alias("_b_last"),
        F.col("visitas_totales").alias("_b_total"),
    )
    n = new.select(
        "email",
        F.col("fechaPrimeraVisita").alias("_n_first"),
        F.col("fechaUltimaVisita").alias("_n_last"),
        F.col("visitasTotales").alias("_n_total"),
        F.col("visitasAnioActual").alias("_n_year"),
        F.col("visitasMesActual").alias("_n_month"),
    )
    j = b.join(n, "email", "full_outer")
    total = F.when(
        F.col("_b_total").isNull() & F.col("_n_total").isNull(), F.lit(None).cast("bigint")
    ).otherwise(F.coalesce(F.col("_b_total"), F.lit(0)) + F.coalesce(F.col("_n_total"), F.lit(0)))
    return j.select(
        "email",
        F.least("_b_first", "_n_first").alias("fecha_primera_visita"),
        F.greatest("_b_last", "_b_first", "_n_last").alias("fecha_ultima_visita"),
        total.cast("bigint").alias("visitas_totales"),
        F.coalesce(F.col("_n_year"), F.lit(0)).cast("bigint").alias("visitas_anio_actual"),
        F.coalesce(F.col("_n_month"), F.lit(0)).cast("bigint").alias("visitas_mes_actual"),
    )
