"""Row numbers and running totals over a whole table without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 12


def running_totals(df: DataFrame, key: str, totals: dict[str, Column], within: tuple[str, ...] = ()) -> DataFrame:
    """Add exclusive running totals in order of a hash of ``key`` and the other columns.

    ``totals`` maps new column names to the long values to add up. Totals start
    at 0 for each value of the ``within`` columns. The hash spreads the rows
    evenly over 4096 buckets for each such value: their sums are added up
    first, then each bucket runs on from the sum before it. So a value of
    ``within`` that holds most rows is still spread over all buckets.
    """
    others = [c for c in df.columns if c != key and c not in within]
    kept = df.columns
    hashed = df.withColumns(
        {"__hash": F.xxhash64(F.lit(1), F.col(key), *others)}
        | {f"__add_{name}": value.cast("long") for name, value in totals.items()}
    ).withColumn("__bucket", F.shiftrightunsigned("__hash", 64 - _BUCKET_BITS).cast("int"))
    place = [*within, "__bucket"]
    sums = hashed.groupBy(*place).agg(*[F.sum(f"__add_{name}").alias(f"__sum_{name}") for name in totals])
    before = Window.partitionBy(*within).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(
        *[F.col(c).alias(f"__of_{i}") for i, c in enumerate(place)],
        *[F.coalesce(F.sum(f"__sum_{name}").over(before), F.lit(0)).alias(f"__base_{name}") for name in totals],
    )
    same = [hashed[c].eqNullSafe(bases[f"__of_{i}"]) for i, c in enumerate(place)]
    condition = same[0]
    for more in same[1:]:
        condition &= more
    inside = (
        Window.partitionBy(*place)
        .orderBy("__hash", key, *others)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return hashed.join(bases, condition).select(
        *kept,
        *[
            (F.col(f"__base_{name}") + F.coalesce(F.sum(f"__add_{name}").over(inside), F.lit(0))).alias(name)
            for name in totals
        ],
    )


def number_rows(df: DataFrame, key: str) -> DataFrame:
    """Add ``row_number``, from 0, in order of the hash of ``key`` over the whole table."""
    return running_totals(df, key, {"row_number": F.lit(1)})
