"""Merging new versions of keyed rows into the current state.

Every rule is one grouped ``max_by`` per key, a partial aggregate: each map
task keeps only its best candidate per key, so a hot key costs one row per
task in the shuffle, and the result does not depend on how the new rows
were split into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = "_order"
STATE_SOURCE = 0
MESSAGE_SOURCE = 1


def with_order(rows: DataFrame, source: int, version: str = "process_date") -> DataFrame:
    """Attach the merge order: version, source (messages beat state), arrival."""
    has_pos = "msg_time" in rows.columns
    arrival = (
        F.struct(F.col("msg_time"), F.col("msg_partition"), F.col("msg_offset"))
        if has_pos
        else F.struct(
            F.lit(None).cast("timestamp").alias("msg_time"),
            F.lit(None).cast("int").alias("msg_partition"),
            F.lit(None).cast("bigint").alias("msg_offset"),
        )
    )
    order = F.struct(
        F.col(version).alias("version"),
        F.lit(source).alias("source"),
        arrival.alias("arrival"),
    )
    return rows.withColumn(ORDER, order)


def _by_version(c: str = ORDER) -> Column:
    return F.col(c)


def _by_arrival(c: str = ORDER) -> Column:
    return F.struct(F.col(f"{c}.source"), F.col(f"{c}.arrival"))


def merge_current(
    state: DataFrame | None,
    new_rows: DataFrame,
    key: str,
    columns: list[str],
    rule: str = "version",
) -> DataFrame:
    """One row per key over state and new rows (both carrying ``_order``).

    ``rule='version'``: the version with the greatest order wins whole (the
    greatest process_date, then a message over a state entry, then the later
    arrival). ``rule='fields'``: each column keeps its value from the latest
    version where it is non-null. ``rule='arrival'``: the last to arrive
    wins whole, whatever its process_date (state entries arrived first).
    The result keeps the winner's ``_order`` for the next merge.
    """
    candidates = new_rows.select(*columns, ORDER)
    if state is not None:
        candidates = state.select(*columns, ORDER).unionByName(candidates)
    others = [c for c in columns if c != key]
    if rule == "version":
        best = F.max_by(F.struct(*others, ORDER), _by_version())
        merged = candidates.groupBy(key).agg(best.alias("_best"))
        return merged.select(key, *[F.col(f"_best.{c}").alias(c) for c in others], F.col(f"_best.{ORDER}").alias(ORDER))
    if rule == "arrival":
        best = F.max_by(F.struct(*others, ORDER), _by_arrival())
        merged = candidates.groupBy(key).agg(best.alias("_best"))
        return merged.select(key, *[F.col(f"_best.{c}").alias(c) for c in others], F.col(f"_best.{ORDER}").alias(ORDER))
    if rule == "fields":
        order = _by_version()
        aggs = [F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in others]
        aggs.append(F.max(order).alias(ORDER))
        return candidates.groupBy(key).agg(*aggs)
    raise ValueError("rule must be 'version', 'fields' or 'arrival'")


def with_state_key(rows: DataFrame, namespace: str, key: str) -> DataFrame:
    """Add ``_key``: the store's key for the row, ``<namespace>:<key value>``."""
    return rows.withColumn("_key", F.concat(F.lit(f"{namespace}:"), F.col(key)))
