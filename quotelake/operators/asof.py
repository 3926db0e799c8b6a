"""As-of join: for every row, what was last known of its key before its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(
    rows: DataFrame, known: DataFrame, key: str, time: str, values: list[str], prefix: str = "last_", period: str = "day"
) -> DataFrame:
    """Add the ``time`` and ``values`` of the last row of ``known`` with the same key and an earlier time.

    An equal time is not earlier. Of known rows that share key and time the greatest
    ``values`` count, so repeats change nothing. Both sides are merged in one sort for each
    key and ``period``; what earlier periods knew comes from a window over one row per key and
    period. So no task holds a whole key, however common. Rows with a null key or time stay, with nulls.
    """
    said = F.struct(F.col(time).alias("__at"), *values)
    news = known.filter(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, time).agg(F.max(F.struct(*values)).alias("__v"))
    news = news.select(key, time, *[F.col(f"__v.{v}").alias(v) for v in values]).select(key, time, said.alias("__known"))
    asked = rows.select(F.col(key), F.col(time), F.struct(*rows.columns).alias("__row"))
    merged = asked.unionByName(news, allowMissingColumns=True).withColumn("__period", F.date_trunc(period, time)).repartition(key, "__period")
    # at an equal time, rows come before news
    order = Window.partitionBy(key, "__period").orderBy(time, F.col("__known").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    here = merged.withColumn("__here", F.last("__known", ignorenulls=True).over(order)).filter("__row IS NOT NULL")
    last = merged.groupBy(key, "__period").agg(F.max("__known").alias("__last"))
    earlier = Window.partitionBy(key).orderBy("__period").rowsBetween(Window.unboundedPreceding, -1)
    before = last.select(key, "__period", F.max("__last").over(earlier).alias("__before"))
    found = F.coalesce("__here", "__before")
    return here.join(before, [key, "__period"], "left").select(
        "__row.*", found["__at"].alias(f"{prefix}{time}"), *[found[v].alias(f"{prefix}{v}") for v in values]
    )
