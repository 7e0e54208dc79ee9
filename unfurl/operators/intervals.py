"""Counting overlapping intervals without comparing pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_overlaps(df: DataFrame, keys: list[str], first: str, last: str, output: str) -> DataFrame:
    """Add ``output``: how many other rows with equal ``keys`` have an interval that shares a point with the row's.

    Intervals include both ends, and ``first`` is never above ``last``. A row
    overlaps all that began by its end, but for those that had ended before it
    began. Both numbers are running sums over the distinct ends of a key, so
    the work grows with the rows even when one key holds most of them. Rows with
    a null key or end are left out.
    """
    ends = df.select(*keys, F.explode(F.array(
        F.struct(F.col(first).alias("at"), F.lit(1).alias("begun"), F.lit(0).alias("ended")),
        F.struct(F.col(last).alias("at"), F.lit(0).alias("begun"), F.lit(1).alias("ended")),
    )).alias("e")).groupBy(*keys, "e.at").agg(F.sum("e.begun").alias("begun"), F.sum("e.ended").alias("ended"))
    in_order = Window.partitionBy(*keys).orderBy("at")
    until, before = in_order.rowsBetween(Window.unboundedPreceding, 0), in_order.rowsBetween(Window.unboundedPreceding, -1)
    sums = ends.select(
        *keys, F.col("at"), F.sum("begun").over(until).alias("__begun"), F.coalesce(F.sum("ended").over(before), F.lit(0)).alias("__ended")
    )
    begun = sums.select(*keys, F.col("at").alias(last), "__begun")
    ended = sums.select(*keys, F.col("at").alias(first), "__ended")
    joined = df.join(begun, [*keys, last]).join(ended, [*keys, first])
    return joined.select(*df.columns, (F.col("__begun") - F.col("__ended") - 1).alias(output))
