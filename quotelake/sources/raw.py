"""The raw zone: an append-only Parquet history, one directory per key value.

Layout: ``<root>/batch=<batch id>/<partition_by>_dir=<value>/part-*.parquet``. The batch comes
first, as a commit then makes one new parent directory, not one for each key value.
The files hold the key too, as a directory name can't tell an empty text from
null. Each append names its batch; an append is a dynamic partition overwrite of
the ``(batch, value)`` directories it touches, so replaying a batch replaces
its own files and never duplicates rows. Batches appended together share a
directory per key value, as a file for each would hold few rows; their rows name
their batch. Readers scan the root with the contract's schema.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.contract import Contract

BATCH = "batch"
#: Names the batch of each row where batches were appended together.
ROW_BATCH = "_row_batch"


def append_raw(
    rows: DataFrame,
    root: str,
    batch: str | None,
    partition_by: str = "papel",
) -> None:
    """Append typed rows as batch ``batch``, or as many batches when ``batch``
    is None and the rows carry a ``batch`` column.

    Rows are rebalanced by the partition column before writing, so each
    directory gets few files while adaptive execution splits a hot key over
    several writers. A batch appended again replaces itself if it comes the same
    way, alone or among others, and then with the same columns.
    """
    folder = f"{partition_by}_dir"
    staged = rows.withColumn(folder, F.nullif(F.col(partition_by).cast("string"), F.lit("")))
    if batch is None:
        batch = f"together-{hashlib.sha1(repr(sorted(rows.columns)).encode()).hexdigest()[:8]}"
        staged = staged.withColumn(ROW_BATCH, F.col(BATCH).cast("string")).drop(BATCH)
        staged = staged.unionByName(_other_batches(staged, root, batch, folder))
    overwrite_partitions(staged.withColumn(BATCH, F.lit(batch)).hint("rebalance", folder), root, BATCH, folder)


def _other_batches(staged: DataFrame, root: str, directory: str, folder: str) -> DataFrame:
    """Stored rows of the directories that ``staged`` falls into, without the batches it brings again."""
    spark = staged.sparkSession
    if not zone_exists(spark, root):
        return staged.limit(0)
    stored = spark.read.schema(StructType([*staged.schema.fields]).add(BATCH, "string")).parquet(root)
    stored = stored.filter(F.col(BATCH) == directory).drop(BATCH)
    for column, kind in ((folder, "left_semi"), (ROW_BATCH, "left_anti")):
        brought = staged.select(F.col(column).alias("_brought")).distinct()
        stored = stored.join(brought, stored[column].eqNullSafe(brought["_brought"]), kind)
    return stored


def replace_batch(rows: DataFrame, root: str, batch: str) -> None:
    """Write rows as batch ``batch`` of a folder, instead of what an earlier attempt left."""
    overwrite_partitions(rows.withColumn(BATCH, F.lit(batch)), root, BATCH)


def overwrite_partitions(rows: DataFrame, root: str, *directories: str) -> None:
    """Replace those partitions of a folder that ``rows`` have values of; all others stay."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*directories).parquet(root)


def read_raw(spark: SparkSession, root: str, contract: Contract, batches: bool = False) -> DataFrame:
    """The whole history with the contract's names and types, and the ``batch`` of each row if asked.

    A contract column missing from older files reads as null; columns that
    are not in the contract are not returned.
    """
    schema, names = contract.nullable_schema(), contract.names
    if batches:
        schema, names = schema.add(BATCH, "string").add(ROW_BATCH, "string"), [*names, F.coalesce(ROW_BATCH, BATCH).alias(BATCH)]
    return spark.read.schema(schema).parquet(root).select(*names)


def zone_exists(spark: SparkSession, root: str) -> bool:
    """Whether anything was written to the zone yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))


def compact_raw(
    spark: SparkSession,
    source_root: str,
    target_root: str,
    contract: Contract,
    partition_by: str = "papel",
) -> DataFrame:
    """Rewrite a history into few files per key directory of a new folder, without exact repeats.

    Rows equal in every contract column (nulls equal) are kept once; rows
    that differ in any column, ties included, all stay. The old folder is left as it
    is; point readers to the new one when this returns.
    """
    history = read_raw(spark, source_root, contract)
    append_raw(history.dropDuplicates(), target_root, "compacted", partition_by)
    return read_raw(spark, target_root, contract)
