"""Ordered pages of a DataFrame without moving it through one task.

``orderBy(...).limit(n)`` is planned as a per-task top-n merged once, so a
page costs one scan and a bounded merge. An offset is applied to that bounded
top set, never to the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def page(df: DataFrame, order_by: list[Column | str], limit: int | None = None, offset: int = 0) -> DataFrame:
    """Rows ``offset`` to ``offset + limit`` of ``df`` in a total ``order_by``.

    Without ``limit`` the rows after the first ``offset`` are returned in order: the
    first ``offset`` rows (a bounded top set) are found with a top-n and
    removed with an anti-join on the ordering columns, which must identify a
    row.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if limit is not None:
        top = df.orderBy(*keys).limit(offset + limit)
        if offset == 0:
            return top
        ranked = top.withColumn("_pos", F.row_number().over(Window.orderBy(*keys)))
        return ranked.where(F.col("_pos") > offset).drop("_pos")
    if offset == 0:
        return df.orderBy(*keys)
    names = [c for c in order_by if isinstance(c, str)]
    if len(names) != len(order_by):
        raise ValueError("an offset without a limit needs the ordering given as column names")
    first = df.select(*[F.col(n).alias(f"_{n}") for n in names]).orderBy(*[f"_{n}" for n in names]).limit(offset)
    same = [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in names]
    return df.join(first, same, "left_anti").orderBy(*keys)
