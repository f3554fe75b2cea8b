"""People behind the addresses: what they were sent, what they opened and clicked.

A person is an address without surrounding spaces, in lower case; accents count.
A mailing is everything a person was sent at one ``fecha_envio``. Visits without
an address or a send time belong to no mailing. Several copies of a visit make
one mailing, so repeated lines change none of the figures per mailing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

MAILING_FIELDS = ["email", "fecha_envio", "fecha_open", "baja"]
PROFILE_FIELDS = [*MAILING_FIELDS, "jk", "plataformas"]
LINK_FIELDS = ["email", "fecha_click", "links"]

_PERIOD = 30 * 86400


def person(email: Column | str = "email") -> Column:
    """The person an address belongs to; NULL if it is NULL or only spaces."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def _of_person() -> WindowSpec:
    return Window.partitionBy("email")


def _unsubscribed() -> Column:
    return F.coalesce(F.lower(F.trim("baja")).isin("si", "sí"), F.lit(False))


def _sent(visits: DataFrame) -> DataFrame:
    return visits.where(person().isNotNull() & F.col("fecha_envio").isNotNull())


def mailings(visits: DataFrame) -> DataFrame:
    """One row per person and send time: ``primera_apertura``, NULL if it was never
    opened, and ``baja``, whether it shows that the person unsubscribed."""
    return _sent(visits).groupBy(person().alias("email"), "fecha_envio").agg(
        F.min("fecha_open").alias("primera_apertura"), F.bool_or(_unsubscribed()).alias("baja"))


def contact_profile(visits: DataFrame) -> DataFrame:
    """One row per person: spellings of the address, mailings sent and opened, those
    sent since the last opened one, last open, the platform seen in most mailings
    (the smallest text on a tie), and whether an address bounced or unsubscribed.

    Mailings are counted per person and period of 30 days first, so a mailbox with
    a large share of all visits is spread over tasks. Only its sums per period,
    spelling and platform meet in one."""
    platform = F.lower("plataformas")
    seen = _sent(visits).groupBy(
        person().alias("email"), F.floor(F.unix_seconds("fecha_envio") / _PERIOD).alias("periodo"), "fecha_envio",
        F.col("email").alias("escrito"), F.when(platform != "-", platform).alias("plataforma"),
    ).agg(F.max("fecha_open").alias("abierto"), F.bool_or(F.coalesce(F.col("jk") == "HARD", F.lit(False))).alias("rebote"),
          F.bool_or(_unsubscribed()).alias("baja"))
    # A mailing has a row per spelling and platform; one of them counts for it.
    mailing = Window.partitionBy("email", "periodo", "fecha_envio")
    per_platform = Window.partitionBy("email", "periodo", "fecha_envio", "plataforma")
    opened = F.when(F.col("abierto").isNotNull(), F.col("fecha_envio"))
    marked = (
        seen.withColumn("_ultimo", F.max(opened).over(Window.partitionBy("email", "periodo")))
        .withColumn("_abierto", F.max(opened).over(mailing).isNotNull())
        .withColumn("_una", F.row_number().over(mailing.orderBy("escrito")) == 1)
        .withColumn("_vista", F.row_number().over(per_platform.orderBy("escrito")) == 1)
    )
    since = F.col("_ultimo").isNull() | (F.col("fecha_envio") > F.col("_ultimo"))
    periods = marked.groupBy("email", "periodo", "escrito", "plataforma").agg(
        F.count_if("_una").alias("envios"), F.count_if(F.col("_una") & F.col("_abierto")).alias("abiertos"),
        F.count_if(F.col("_una") & since).alias("despues"), F.count_if("_vista").alias("vistas"),
        F.max("_ultimo").alias("ultimo"), F.max("abierto").alias("abierto"), F.bool_or("rebote").alias("rebote"),
        F.bool_or("baja").alias("baja"))
    dated = (
        periods.withColumn("_vistas", F.sum("vistas").over(Window.partitionBy("email", "plataforma")))
        .withColumn("_periodo", F.max(F.when(F.col("ultimo").isNotNull(), F.col("periodo"))).over(_of_person()))
    )
    unopened = F.when(F.col("periodo") < F.col("_periodo"), 0).otherwise(F.col("despues"))
    usual = F.min(F.when(F.col("plataforma").isNotNull(), F.struct(-F.col("_vistas"), "plataforma")))
    return dated.groupBy("email").agg(
        F.count_distinct("escrito").alias("escrituras"), F.sum("envios").alias("envios"), F.sum("abiertos").alias("abiertos"),
        F.sum(unopened).alias("sin_abrir"), F.max("abierto").alias("ultima_apertura"),
        usual.getField("plataforma").alias("plataforma"), F.bool_or("rebote").alias("rebote"), F.bool_or("baja").alias("baja"))


def mailed_after_unsubscribe(visits: DataFrame) -> DataFrame:
    """People who were sent mailings later than the first one that shows them as
    unsubscribed: that date, the number of later mailings and the last of them.
    A later report that says otherwise doesn't undo it."""
    left = F.min(F.when(F.col("baja"), F.col("fecha_envio"))).over(_of_person())
    return (
        mailings(visits).withColumn("fecha_baja", left).where("fecha_envio > fecha_baja")
        .groupBy("email", "fecha_baja")
        .agg(F.count("*").alias("envios_posteriores"), F.max("fecha_envio").alias("ultimo_envio"))
    )


def mailing_pressure(visits: DataFrame, days: int = 7) -> DataFrame:
    """Share of mailings opened, by the number of mailings that the same person was
    sent in the ``days`` times 24 hours before."""
    by_time = _of_person().orderBy(F.unix_seconds("fecha_envio"))
    # Two running counts cost the same for any number of days; a sliding one doesn't.
    earlier = lambda seconds: F.count("*").over(by_time.rangeBetween(Window.unboundedPreceding, -seconds))
    return (
        mailings(visits).withColumn("previos", earlier(1) - earlier(days * 86400 + 1))
        .groupBy("previos")
        .agg(F.count("*").alias("envios"), F.count("primera_apertura").alias("abiertos"))
        .withColumn("tasa_apertura", F.col("abiertos") / F.col("envios"))
    )


def open_forecast(sent: DataFrame, cutoff: dt.date) -> DataFrame:
    """How likely each mailing sent from ``cutoff`` (00:00 UTC) on is to be opened.

    ``sent`` comes from :func:`mailings` and is read twice, so it should be stored.
    A person's share of opened mailings is drawn towards the common share, as if
    ``weight`` more mailings with that share had been sent. The weight comes from
    how much people differ beyond chance; from 100 mailings on, it is at most a
    tenth of the person's own. Share and weight are learned from people with fewer
    than 100 mailings, if there are any, so that one busy mailbox can't set them.
    Opens after ``cutoff`` are not used. Without any earlier mailing the forecast
    is NULL."""
    start = F.timestamp_seconds(F.lit(int(dt.datetime(cutoff.year, cutoff.month, cutoff.day, tzinfo=dt.timezone.utc).timestamp())))
    known = sent.where(F.col("fecha_envio") < start).groupBy("email").agg(
        F.count("*").alias("n"), F.count_if(F.col("primera_apertura") < start).alias("k"))
    usual_people = known.groupBy((F.col("n") >= 100).alias("often")).agg(
        F.count("*").alias("people"), F.sum("n").alias("n"), F.sum("k").alias("k"),
        F.sum(F.col("n") * F.col("n").cast("double")).alias("nn"),
        F.sum(F.col("k") * F.col("k").cast("double") / F.col("n")).alias("kk")).orderBy("often").drop("often").first()
    later = sent.where(F.col("fecha_envio") >= start).select("email", "fecha_envio", F.col("primera_apertura").isNotNull().alias("abierto"))
    if usual_people is None:
        return later.withColumn("probabilidad", F.lit(None).cast("double"))
    share = (usual_people["k"] + 0.5) / (usual_people["n"] + 1)
    weight = _prior_weight(**usual_people.asDict())
    n, k = F.coalesce("n", F.lit(0)), F.coalesce("k", F.lit(0))
    drawn = F.when(n >= 100, F.least(F.lit(weight), n / 10)).otherwise(F.lit(weight))
    return later.join(known, "email", "left").select(
        "email", "fecha_envio", "abierto", ((k + drawn * share) / (n + drawn)).alias("probabilidad"))


def _prior_weight(people: int, n: int, k: int, nn: float, kk: float) -> float:
    """Mailings' worth of the common share, from the spread of people's own shares
    (the moment estimate of a beta-binomial model), between 1 and 10,000."""
    common = k / n
    spare = n - nn / n - (people - 1)
    if common in (0, 1) or spare <= 0:
        return 10_000.0
    spread = (kk - n * common**2) / (common * (1 - common))
    alike = (spread - (people - 1)) / spare
    return min(max(1 / max(alike, 1e-9) - 1, 1.0), 10_000.0)


def link_performance(visits: DataFrame) -> DataFrame:
    """Visits and people per link, with the first and last click of those visits.

    ``links`` holds links separated by ``;``. Each is cut where tracking parameters
    begin, at its first ``?``, ``&`` or ``#``. A visit counts once per link."""
    named = F.filter(F.transform(F.split("links", ";"), lambda link: F.trim(link)), lambda link: link != "-")
    pages = F.array_distinct(F.transform(named, lambda link: F.regexp_extract(link, "^[^?&#]*", 0)))
    return (
        visits.select(person().alias("persona"), "fecha_click", F.explode(pages).alias("enlace"))
        .where("enlace <> ''")
        .groupBy("enlace")
        .agg(F.count("*").alias("filas"), F.count_distinct("persona").alias("personas"),
             F.min("fecha_click").alias("primer_clic"), F.max("fecha_click").alias("ultimo_clic"))
    )
