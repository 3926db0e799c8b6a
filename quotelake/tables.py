"""Loading the lake's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Compute the frame's columns once before any later filter looks at them.

    The optimizer pushes a filter below the projections that define the
    columns it tests, substituting their definitions. For a filter on a
    verdict derived from a parsed JSON message that means re-parsing the
    message for every field the verdict reads. Passing the row through a
    one-element ``inline`` generator keeps the filter above the computed
    columns; the generator is code-generated and adds no shuffle.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
