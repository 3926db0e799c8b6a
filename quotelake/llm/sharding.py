"""A reproducible global shuffle into shards: a Feistel permutation of row numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.numbering import number_rows
from quotelake.llm.words import mix
from quotelake.tables import read_table

_ROUNDS = 6


class Permutation:
    """A keyed bijection of 0 .. size - 1, computed for any number without a table.

    A balanced Feistel network permutes the smallest range of 4**k numbers that
    holds them all. A result beyond the size is permuted again (cycle walking)
    until it lies within; less than four steps are needed on average.
    """

    def __init__(self, size: int, seed: int = 0):
        self.size = size
        self._half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
        self._mask = np.uint64((1 << int(self._half)) - 1)
        self._keys = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % (1 << 32)) * np.uint64(1 << 20))

    def _network(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        left, right = values >> self._half, values & self._mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & self._mask)
        return (right << self._half) | left  # the halves swap once more, so that reversed keys undo it

    def _walk(self, numbers: np.ndarray, keys: np.ndarray) -> np.ndarray:
        values = self._network(np.asarray(numbers).astype(np.uint64), keys)
        while (beyond := values >= self.size).any():
            values[beyond] = self._network(values[beyond], keys)
        return values.astype(np.int64)

    def place(self, rows: np.ndarray) -> np.ndarray:
        """New place of each row number."""
        return self._walk(rows, self._keys)

    def row(self, places: np.ndarray) -> np.ndarray:
        """Row number that a place holds: the inverse of ``place``."""
        return self._walk(places, self._keys[::-1])


def shuffle_into_shards(df: DataFrame, key: str, shards: int = 16, seed: int = 0) -> DataFrame:
    """Give every row a ``row_number``, a ``shard`` and a gapless ``slot`` in it.

    Row numbers follow the hash of ``key`` over the whole table. A row's place is
    the permuted number; its shard is the place modulo ``shards`` and its slot
    the quotient, so shard sizes differ by one at most, and
    ``Permutation(rows, seed).row(slot * shards + shard)`` tells which row number
    any slot holds without reading the data. The same rows, seed and shard count
    always give the same result.

    Rows with a null or repeated key are placed like any others; which of them
    takes which of their places is settled by their other columns, and identical
    rows are interchangeable. An empty table gives no rows. Columns named like
    the new ones are replaced.
    """
    permutation = Permutation(df.count(), seed)

    @F.pandas_udf("long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series(permutation.place(rows.to_numpy()))

    kept = [c for c in df.columns if c not in ("row_number", "shard", "slot")]
    placed = number_rows(df.select(kept), key).withColumn("__place", place("row_number"))
    return placed.select(
        *kept,
        "row_number",
        (F.col("__place") % shards).cast("int").alias("shard"),
        F.floor(F.col("__place") / shards).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum, for 16 shards of equal counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    return shuffle_into_shards(docs, "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )
