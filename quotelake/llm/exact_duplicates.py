"""Exact deduplication that moves compressed fingerprints first and only suspects' texts.

Every partition sends its sorted, Golomb-coded text hashes to their owners; an
owner holds one range of hashes and answers each partition with a bitmap of those
that others have too. Only rows with such a hash are shuffled with their text and
compared byte for byte; all others are known to be unique where they lie.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from quotelake.llm.files import filesystem, qualified, write_file
from quotelake.session import run_dir
from quotelake.tables import read_table

#: Fingerprints of one owner, at most on average; its memory is some 30 bytes for each.
_OWNED = 1_000_000
#: A unique row is a false suspect once in 2**_SPARE_BITS.
_SPARE_BITS = 10
_CODED_AT_ONCE = 1 << 18


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted unsigned numbers as Golomb-coded gaps, with a power of two near the mean gap as divisor."""
    gaps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    width = max(0, int(values[-1] // len(values)).bit_length() - 1) if len(values) else 0
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    stops = np.cumsum(quotients + 1)
    unary = np.zeros(int(stops[-1]) if len(stops) else 0, np.uint8)
    unary[stops - 1] = 1
    rests = (gaps[:, None] >> np.arange(width, dtype=np.uint64)).astype(np.uint8) & 1
    packed = np.packbits(unary).tobytes()
    return struct.pack("<IBI", len(values), width, len(packed)) + packed + np.packbits(rests.ravel()).tobytes()


def golomb_decode(coded: bytes) -> np.ndarray:
    """The numbers that ``golomb_encode`` was given."""
    count, width, length = struct.unpack_from("<IBI", coded)
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(coded, np.uint8, length, 9)))[:count]
    gaps = (np.diff(stops, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    rests = np.unpackbits(np.frombuffer(coded, np.uint8, offset=9 + length), count=count * width).reshape(count, width)
    for bit in range(width):
        gaps += rests[:, bit].astype(np.uint64) << np.uint64(bit)
    return np.cumsum(gaps, dtype=np.uint64)


def _send(source: int, fingerprints: Iterable[int], bits: int, owners: int) -> Iterator[tuple[int, tuple[int, bytes, bytes]]]:
    """A partition's distinct fingerprints by owner, and which of them it holds more than once itself."""
    own = np.fromiter(fingerprints, np.int64).astype(np.uint64) >> np.uint64(64 - bits)
    values, counts = np.unique(own, return_counts=True)
    bounds = np.searchsorted(values, [(owner << bits) // owners for owner in range(owners + 1)])
    for owner, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False)):
        for at in range(start, end, _CODED_AT_ONCE):
            part = slice(at, min(at + _CODED_AT_ONCE, end))
            yield owner, (source, golomb_encode(values[part]), np.packbits(counts[part] > 1).tobytes())


def _answer(messages: Iterable[tuple[int, bytes, bytes]]) -> Iterator[tuple[int, tuple[bytes, bytes]]]:
    """An owner's answer to each message: the hashes again, and a bitmap of those that are duplicates."""
    messages = list(messages)
    decoded = [golomb_decode(coded) for _, coded, _ in messages]
    values, counts = np.unique(np.concatenate(decoded), return_counts=True)
    shared = values[counts > 1]
    for (source, coded, repeated), own in zip(messages, decoded, strict=True):
        bitmap = np.isin(own, shared, assume_unique=True) | np.unpackbits(np.frombuffer(repeated, np.uint8), count=len(own)).astype(bool)
        if bitmap.any():
            yield source, (coded, np.packbits(bitmap).tobytes())


def _receive(folder: str, source: int, answers: Iterable[tuple[bytes, bytes]]) -> int:
    """Keep a partition's duplicated fingerprints where its next pass finds them; return the partition's number."""
    found = []
    for coded, bitmap in answers:
        values = golomb_decode(coded)
        found.append(values[np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(values)).astype(bool)])
    content = np.sort(np.concatenate(found)).astype("<u8").tobytes()
    write_file(f"{folder}/{source}", lambda stream: stream.write(content))
    return source


def _suspects(folder: str, source: int) -> set[int]:
    fs, path = filesystem(f"{folder}/{source}")
    with fs.open_input_stream(path, compression=None) as stream:
        return set(np.frombuffer(stream.read(), "<u8").tolist())


def mark_suspects(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``__suspect``: false where no other row can have the same text.

    Runs the fingerprint exchange. Both passes over the rows use one RDD, so a
    partition of the second pass is the same as in the first, also when it is
    computed again after an executor is lost. If the fingerprints that a
    partition was sent can't be found, the job fails.
    """
    spark = docs.sparkSession
    folder = qualified(spark, run_dir(spark, "fingerprints"))
    hashed = docs.withColumn("__fingerprint", F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    rows = hashed.rdd
    total = max(1, docs.count())
    bits, owners = min(63, total.bit_length() + _SPARE_BITS), -(-total // _OWNED)
    parts = rows.getNumPartitions()

    def send(source: int, partition: Iterator[Row]) -> Iterator[tuple[int, tuple[int, bytes, bytes]]]:
        return _send(source, (row[-1] for row in partition), bits, owners)

    answers = rows.mapPartitionsWithIndex(send).groupByKey(owners).flatMap(lambda owned: _answer(owned[1]))
    answered = set(answers.groupByKey(max(1, parts)).map(lambda own: _receive(folder, own[0], own[1])).collect())

    def mark(source: int, partition: Iterator[Row]) -> Iterator[tuple]:
        duplicated = _suspects(folder, source) if source in answered else set()
        for row in partition:
            yield (*row[:-1], ((row[-1] % (1 << 64)) >> (64 - bits)) in duplicated)

    schema = StructType(list(docs.schema.fields)).add("__suspect", BooleanType(), False)
    return spark.createDataFrame(rows.mapPartitionsWithIndex(mark), schema, verifySchema=False)


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tell for every row which row of its group of equal texts stays.

    Adds ``keep_id`` (id of the row that stays, the largest of the group),
    ``group_size`` and ``kept``. Texts are equal when their bytes are. A null text
    counts as empty. Exactly one row of a group is kept, also when ids repeat or
    are null (a null is smaller than any id). An empty table gives no rows.
    Columns named like the new ones are replaced.
    """
    added = ("keep_id", "group_size", "kept")
    own = [c for c in docs.columns if c not in added]
    marked = mark_suspects(docs.select(own), text)
    spark = docs.sparkSession
    folder = run_dir(spark, "suspects")
    content = F.coalesce(F.col(text), F.lit("")).alias("__content")
    marked.filter("__suspect").drop("__suspect").withColumn("__row", F.monotonically_increasing_id()).write.parquet(folder)
    suspects = spark.read.parquet(folder)
    groups = suspects.groupBy(content).agg(
        F.max(F.struct(F.col(doc_id).alias("id"), F.col("__row").alias("row"))).alias("__keep"), F.count("*").alias("__size")
    )
    groups.write.parquet(f"{folder}-groups")  # so that the join deals both sides anew and can split a large group
    groups = spark.read.parquet(f"{folder}-groups")
    verified = suspects.join(groups, F.coalesce(suspects[text], F.lit("")) == groups["__content"]).select(
        *[suspects[c] for c in own],
        F.col("__keep.id").alias("keep_id"),
        F.col("__size").alias("group_size"),
        (F.col("__keep.row") == F.col("__row")).alias("kept"),
    )
    unique = marked.filter("NOT __suspect").select(
        *own, F.col(doc_id).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    return unique.unionByName(verified)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of equal documents stays, for every row of the documents table, with its text's SHA-256."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    )
