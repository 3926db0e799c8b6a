"""Interval join: pairs of rows with the same key whose time spans overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def overlapping(left: DataFrame, right: DataFrame, key: str, left_span: tuple[str, str], right_span: tuple[str, str], days: int = 7) -> DataFrame:
    """Each pair that shares more than an instant, once, with ``overlap_seconds`` (rounded down).

    Both sides are cut into periods of ``days`` and joined on key and period, so only rows
    near each other in time meet, and a common key is spread over all periods. A pair
    that meets in several periods is kept in the one in which its overlap begins. Spans
    without start or end, and null keys, match nothing. Except ``key``, the sides'
    columns must have different names.
    """

    def period(time: Column) -> Column:
        return F.floor(F.unix_seconds(time) / F.lit(days * 86400)).cast("long")

    def cut(rows: DataFrame, span: tuple[str, str]) -> DataFrame:
        start, end = (F.col(name) for name in span)
        return rows.filter(start < end).withColumn("__period", F.explode(F.sequence(period(start), period(end))))

    start = F.greatest(left_span[0], right_span[0])
    end = F.least(left_span[1], right_span[1])
    joined = cut(left, left_span).join(cut(right, right_span), [key, "__period"])
    shared = F.floor((F.unix_micros(end) - F.unix_micros(start)) / 1_000_000).cast("long")
    return joined.filter((start < end) & (F.col("__period") == period(start))).withColumn("overlap_seconds", shared).drop("__period")
