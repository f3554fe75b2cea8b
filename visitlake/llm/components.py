"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.llm.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """``node, group`` for every node in ``links(a, b)``; ``group`` is the smallest
    node that its links reach.

    Each round hooks all neighbours of a node to their smallest one, first the
    larger neighbours and then the smaller ones, until nothing changes; the
    number of links never grows. Rounds rise with the logarithm of the longest
    path. Null ends are dropped."""
    links = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        links = store(links.join(least, "a").select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                                    F.col("root").alias("b")).where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("group")).unionByName(roots)
