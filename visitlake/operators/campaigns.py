"""How mailings did, and whether visitors come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlake.functions.report import utc_wall_clock

CAMPAIGN_FIELDS = ["fecha_envio", "fecha_open", "fecha_click", "jk", "baja"]


def campaign_performance(visits: DataFrame) -> DataFrame:
    """One row per send time, which stands for a mailing: rows sent, opened,
    clicked, bounced and unsubscribed, both rates, and the median minutes from
    sending to opening. Rows without a send time are left out."""
    share = lambda part: F.col(part) / F.col("enviados")
    gap = (F.unix_seconds("fecha_open") - F.unix_seconds("fecha_envio")) / 60
    return (
        visits.where(F.col("fecha_envio").isNotNull())
        .groupBy("fecha_envio")
        .agg(
            F.count("*").alias("enviados"),
            F.count("fecha_open").alias("abiertos"),
            F.count("fecha_click").alias("con_clic"),
            F.count_if(F.col("jk") == "HARD").alias("rebotes"),
            F.count_if(F.col("baja") == "SI").alias("bajas"),
            F.median(gap).alias("minutos_mediana"),
        )
        .select("fecha_envio", "enviados", "abiertos", "con_clic", "rebotes", "bajas",
                share("abiertos").alias("tasa_apertura"), share("con_clic").alias("tasa_clic"), "minutos_mediana")
    )


def visitor_cohorts(visits: DataFrame) -> DataFrame:
    """Per month of first visit and months since: how many of those visitors came
    that month, and their share. Months are those of UTC. An address is reduced to one row per month before
    its first month is looked up."""
    months = (
        visits.where(F.col("email").isNotNull() & F.col("fecha_open").isNotNull())
        .select("email", F.trunc(utc_wall_clock("fecha_open"), "month").alias("mes")).distinct()
    )
    dated = months.withColumn("cohorte", F.min("mes").over(Window.partitionBy("email")))
    meses = (F.year("mes") - F.year("cohorte")) * 12 + F.month("mes") - F.month("cohorte")
    counts = dated.groupBy("cohorte", meses.cast("int").alias("meses")).agg(F.count("*").alias("visitantes"))
    size = F.max(F.when(F.col("meses") == 0, F.col("visitantes"))).over(Window.partitionBy("cohorte"))
    return counts.withColumn("tamano", size).withColumn("retencion", F.col("visitantes") / F.col("tamano"))
