"""The current-state store: keyed rows in buckets, updated a few buckets at a time.

A row's bucket follows from its key alone and is its directory. An update merges its
rows with those of the buckets they fall into and writes these back with Spark's
dynamic partition overwrite; other buckets keep their files. As merging the same rows
again changes nothing, an update can be replayed at any time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.contract import Contract
from quotelake.functions.values import text_sql
from quotelake.sources.raw import overwrite_partitions, zone_exists

BUCKET = "_bucket"
UPDATE = "_update"

# Gives the new rows of some buckets from their stored rows (None at first) and the added ones.
Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


class StateStore:
    """A keyed table below ``root``, written by one job at a time.

    ``buckets`` is fixed for the life of a store. Each bucket remembers in ``_update``
    which update wrote it last.
    """

    def __init__(self, root: str, key: str, buckets: int = 64) -> None:
        self.root, self.key, self.buckets = root.rstrip("/"), key, buckets

    def bucket(self) -> Column:
        """The bucket of a row, from its key."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame | None:
        """All rows with their ``_bucket`` and ``_update``, or None where nothing was written yet.

        With ``schema``, columns that older files lack are null.
        """
        if not zone_exists(spark, self.root):
            return None
        if schema is None:
            return spark.read.option("mergeSchema", True).parquet(self.root)
        return spark.read.schema(StructType([*schema.fields]).add(UPDATE, "string").add(BUCKET, "integer")).parquet(self.root)

    def update(self, rows: DataFrame, merge: Merge, name: str) -> None:
        """Merge ``rows`` into the buckets they fall into, as update ``name``."""
        touched = rows.select(F.collect_set(self.bucket())).first()[0]
        if not touched:
            return
        stored = self.read(rows.sparkSession, rows.schema)
        if stored is not None:
            stored = stored.filter(F.col(BUCKET).isin(touched)).drop(BUCKET, UPDATE)
        merged = merge(stored, rows).withColumns({UPDATE: F.lit(name), BUCKET: self.bucket()})
        overwrite_partitions(merged.hint("rebalance", BUCKET), self.root, BUCKET)


def entries_to_rows(
    entries: DataFrame,
    contract: Contract,
    namespace: str,
    key: str = "papel",
    key_col: str = "redis_key",
    fields_col: str = "fields",
) -> DataFrame:
    """Key/hash entries under ``<namespace>:`` as typed contract rows.

    The key is the text after the namespace prefix; each other field is read
    from the hash by name and converted from text to its contract type.
    Entries under other prefixes are ignored.
    """
    prefix = f"{namespace}:"
    under = entries.where(F.col(key_col).startswith(prefix))
    columns = []
    for name in contract.names:
        if name == key:
            columns.append(f"substring(`{key_col}`, {len(prefix) + 1}) AS `{name}`")
        else:
            text = f"try_element_at(`{fields_col}`, '{name}')"
            columns.append(f"{text_sql(text, contract.type_of(name))} AS `{name}`")
    return under.selectExpr(*columns)
