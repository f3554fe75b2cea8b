"""Joining a large table to a small one whose size isn't known beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame

from visitlake import lake


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` with ``small``, which is written to a new folder under the lake
    root first. Spark then knows its size in bytes: it broadcasts a small one, so
    the large side stays where it is, and shuffles and splits a large one."""
    spark = big.sparkSession
    path = lake.fresh_dir(spark, "join")
    small.write.parquet(path)
    return big.join(spark.read.schema(small.schema).parquet(path), on, how)
