"""Token files that readers can open at any document: zstandard frames with a seek table.

A file holds one independent frame per document, then a skippable frame with the
documents' ids, then the seek table of the zstandard seekable format: for each
frame its compressed size, its size and a checksum of its content. Any zstandard
tool can decompress the whole file; a reader with the table decompresses only the
documents it wants.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.files import filesystem, write_file
from quotelake.llm.tokens import default_vocabulary, encoded
from quotelake.session import run_dir
from quotelake.tables import read_table

# Magic numbers of the zstandard seekable format; its entries are three unsigned 32-bit numbers.
_SKIPPABLE_IDS = 0x184D2A50
_SKIPPABLE_TABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_WITH_CHECKSUMS = 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_NO_ID = -(1 << 63)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def write_frames(stream, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write (id, token bytes) documents to an open stream; return how many, and the bytes they hold."""
    compressor = zstandard.ZstdCompressor(level=3)
    ids, entries, total = [], [], 0
    for doc_id, content in documents:
        frame = compressor.compress(content)
        stream.write(frame)
        ids.append(_NO_ID if doc_id is None else doc_id)
        entries.append((len(frame), len(content), _checksum(content)))
        total += len(content)
    directory = np.array(ids, "<i8").tobytes()
    table = np.array(entries, _ENTRY).tobytes()
    stream.write(struct.pack("<II", _SKIPPABLE_IDS, len(directory)) + directory)
    stream.write(struct.pack("<II", _SKIPPABLE_TABLE, len(table) + 9) + table)
    stream.write(struct.pack("<IBI", len(entries), _WITH_CHECKSUMS, _SEEKABLE))
    return len(entries), total


class TokenFile:
    """Random access to a token file: opening it reads the tables, not the documents."""

    def __init__(self, uri: str):
        fs, path = filesystem(uri)
        self._file = fs.open_input_file(path)
        size = self._file.size()
        count, flags, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != _SEEKABLE or flags != _WITH_CHECKSUMS:
            raise ValueError(f"{uri} does not end with a seek table")
        table = size - 9 - count * _ENTRY.itemsize
        self.entries = np.frombuffer(self._file.read_at(count * _ENTRY.itemsize, table), _ENTRY)
        self.ids = np.frombuffer(self._file.read_at(8 * count, table - 8 - 8 * count), "<i8")
        self._ends = np.cumsum(self.entries["packed"], dtype=np.int64)

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def read(self, place: int) -> bytes:
        """The token bytes of the document at a place; raises if they don't match their checksum."""
        packed, size, checksum = (int(x) for x in self.entries[place])
        frame = self._file.read_at(packed, int(self._ends[place]) - packed)
        content = zstandard.ZstdDecompressor().decompress(frame, max_output_size=max(size, 1))
        if len(content) != size or _checksum(content) != checksum:
            raise ValueError(f"document {place} is damaged")
        return content

    def find(self, doc_id: int) -> list[bytes]:
        """Token bytes of every document with this id."""
        return [self.read(int(place)) for place in np.flatnonzero(self.ids == doc_id)]


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int) -> DataFrame:
    """Write all documents' token ids to ``folder`` in ascending ``doc_id`` order.

    Returns the manifest, also stored in ``folder``: ``file_number`` (files in
    order), ``file``, ``documents``, ``tokens`` and ``start``, the ids in all
    files before it. Documents are range-sorted by id, and each task writes the
    file of its range as it reads, so memory holds a few documents at a time. A
    task that is run again writes the same file again.

    A null text counts as empty and has its end id only. Null ids come first;
    repeated ids and rows are each kept. An empty table gives no files.
    """
    files = f"{folder}/tokens"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch for batch in batches if batch.num_rows)
        first = next(batches, None)
        if first is None:
            return
        number = TaskContext.get().partitionId()
        name, found = f"{files}/{number:06d}.zst", []

        def documents() -> Iterator[tuple[int | None, bytes]]:
            batch = first
            while batch is not None:
                texts = (text.as_py() for text in batch.column(1))
                yield from zip(batch.column(0).to_pylist(), encoded(texts, vocabulary, end_id), strict=True)
                batch = next(batches, None)

        write_file(name, lambda stream: found.extend(write_frames(stream, documents())))
        yield pa.RecordBatch.from_pydict(
            {"file_number": [number], "file": [name], "documents": [found[0]], "tokens": [found[1] // 4]}
        )

    ordered = docs.select("doc_id", F.col("text").cast("string").alias("text")).repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(
        write, "file_number long, file string, documents long, tokens long"
    ).write.parquet(f"{folder}/written")
    before = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    written = docs.sparkSession.read.parquet(f"{folder}/written")
    written.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    Each file is read by one task, a frame at a time, against its checksum.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for listed in batches:
            for name, start in zip(listed.column("file").to_pylist(), listed.column("start").to_pylist(), strict=True):
                with TokenFile(name) as file:
                    sizes = file.entries["size"].astype(np.int64) // 4
                    starts = start + np.cumsum(sizes) - sizes
                    for at in range(0, len(sizes), 256):
                        part = range(at, min(at + 256, len(sizes)))
                        ids = pa.array(file.ids[part.start : part.stop], pa.int64(), mask=file.ids[part.start : part.stop] == _NO_ID)
                        yield pa.RecordBatch.from_arrays(
                            [ids, pa.array(starts[part.start : part.stop]), pa.array(sizes[part.start : part.stop]), pa.array([file.read(i) for i in part], pa.binary())],
                            ["doc_id", "start", "n_tokens", "ids"],
                        )

    # one file a task: a file's number is its partition
    files = manifest.repartitionByRange(max(1, manifest.count()), "file_number").select("file", "start")
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents table's token ids to files, and tell from the files where each document lies."""
    docs = read_table(spark, tables_dir, "documents")
    manifest = write_token_files(docs, run_dir(spark, "token-files"), default_vocabulary("word_bpe_49k.json"), end_id=2)
    return read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
