"""Latest version per key: the snapshot rule of the processed table.

``rank() == 1`` and ``row_number() == 1`` over a window are planned by Spark
as a partial ``WindowGroupLimit`` before the shuffle and a final one after
it, so each map task sends only its local latest rows per key. A hot key
therefore costs no more shuffle than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__latest_rank"


def latest_per_key(
    rows: DataFrame,
    keys: list[str] | str,
    order: list[str] | str,
    ties: str = "all",
) -> DataFrame:
    """Keep each key's rows with the greatest ``order`` value.

    ``ties='all'`` keeps every tied row (rank); ``ties='first'`` keeps one of
    them (row_number). Null order values sort last, so they survive only in a
    key without a non-null value; null keys form one group.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    if ties == "all":
        ranked = rows.withColumn(_RANK, F.rank().over(window))
    elif ties == "first":
        ranked = rows.withColumn(_RANK, F.row_number().over(window))
    else:
        raise ValueError("ties must be 'all' or 'first'")
    return ranked.where(F.col(_RANK) == 1).drop(_RANK)
