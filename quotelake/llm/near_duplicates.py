"""Near-duplicate documents by a chosen-path join on their word shingles.

Sets that are similar share most of their tokens. Each run sends a set down the
paths of a few sampled tokens; sets meet where they chose the same ones. Buckets
that are still large are split again by further tokens, small ones are compared
directly, and runs with new samples repeat until the target recall. What the
buckets connect is then checked with exact similarities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.components import connected_components
from quotelake.llm.words import mix, slices, word_hashes
from quotelake.session import run_dir
from quotelake.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.99
#: Sets are embedded as so many tokens, the least of their shingles under as many hash functions.
TOKENS = 128
#: Estimates this far below the similarity still lead to an exact check: three standard deviations.
_MARGIN = 3 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / TOKENS)
#: Larger buckets are split further, down to this depth.
SMALL, DEEPEST = 1024, 4
#: Rows of one side of an exact comparison.
TILE = 256
_FACTORS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_SHIFTS = mix(np.arange(1001, TOKENS + 1001, dtype=np.uint64)).astype(np.uint32)


def runs_for(recall: float, similarity: float = SIMILARITY, depth: int = DEEPEST) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``.

    On average such a pair shares one chosen token at each level, so it stays
    together as a critical branching process survives.
    """
    parted = 0.0
    for _ in range(depth):
        parted = math.exp(parted - 1)
    return math.ceil(math.log(1 - recall) / math.log(parted))


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text, sorted, and their offsets. Fewer than five words make one shingle."""
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    long = np.maximum(counts - SHINGLE + 1, (counts > 0).astype(np.int64))
    rows = np.repeat(np.arange(len(texts)), long)
    starts = np.arange(len(rows)) - np.repeat(np.cumsum(long) - long, long) + offsets[rows]
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    found = np.zeros(len(rows), np.uint64)
    for place in range(SHINGLE):
        inside = starts + place < offsets[rows + 1]
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, padded[starts + place], np.uint64(0)))
    keys = np.unique((rows.astype(np.uint64) << np.uint64(32)) | (found >> np.uint64(32)))
    rows = (keys >> np.uint64(32)).astype(np.int64)
    return keys.astype(np.uint32), np.searchsorted(rows, np.arange(len(texts) + 1))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's shingle set, a hash of the whole set, and the set's tokens; null without words."""
    for batch in batches:
        for start, end in slices(batch.column(1)):
            values, offsets = _shingles(batch.column(1)[start:end])
            sizes = np.diff(offsets)
            tokens = np.zeros((end - start, TOKENS), np.uint32)
            some = np.flatnonzero(sizes)
            if len(some):
                for place in range(TOKENS):
                    tokens[some, place] = np.minimum.reduceat(values * _FACTORS[place] + _SHIFTS[place], offsets[some])
                whole = np.zeros(end - start, np.uint64)
                whole[some] = np.add.reduceat(mix(values.astype(np.uint64) + np.uint64(1 << 40)), offsets[some])
            else:
                whole = np.zeros(end - start, np.uint64)
            none = sizes == 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[start:end],
                    pa.array(whole.view(np.int64), mask=none),
                    pa.array(sizes.astype(np.int32)),
                    pa.array([row.tobytes() for row in tokens], pa.binary(), mask=none),
                    pa.array([values[a:b].tobytes() for a, b in zip(offsets, offsets[1:], strict=False)], pa.binary()),
                ],
                ["doc_id", "set_hash", "size", "tokens", "shingles"],
            )


def _children(tokens: np.ndarray, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and their next paths: every token is chosen with the probability 1 / (similarity * TOKENS)."""
    places = mix(np.arange(TOKENS, dtype=np.uint64) + np.uint64(77))
    rows, chosen = np.nonzero(mix(paths[:, None] ^ places) < np.uint64(2**64 / (SIMILARITY * TOKENS)))
    return rows, mix(mix(paths[rows] + places[chosen]) + tokens[rows, chosen])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), -1)


def _split(roots: int):
    """Send sets down their paths; from ``roots`` new runs, or on from the path they have."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, tokens = batch.column(0).to_numpy(), _matrix(batch.column(1))
            starts = [np.full(len(ids), mix(np.array([run + 1], np.uint64))[0]) for run in range(roots)]
            for paths in starts or [batch.column(2).to_numpy().view(np.uint64)]:
                for at in range(0, len(ids), 4096):
                    rows, following = _children(tokens[at : at + 4096], paths[at : at + 4096])
                    yield pa.RecordBatch.from_arrays([pa.array(ids[at + rows]), pa.array(following.view(np.int64))], ["id", "path"])

    return split


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by their first column."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if waiting and (cut or waiting[-1].column(0)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*waiting, batch[:cut]])
            waiting = []
        elif cut:
            yield pa.Table.from_batches([batch[:cut]])
        waiting.append(batch[cut:])
    if waiting:
        yield pa.Table.from_batches(waiting)


def _forest(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The first member of each member's component among ``count``."""
    labels = np.arange(count)
    while len(left):
        least = np.minimum(labels[left], labels[right])
        before = labels.copy()
        for side in (left, right):
            np.minimum.at(labels, labels[side], least)
            np.minimum.at(labels, side, least)
        labels = labels[labels]
        if (labels == before).all():
            break
    return labels


def _bucket_links(tokens: np.ndarray) -> np.ndarray:
    """Components of one bucket's estimated links.

    A set joins all that are close to it at once, so a bucket full of near copies
    takes a few comparisons for each set and not one for each pair.
    """
    least = (SIMILARITY - _MARGIN) * TOKENS
    labels, rest = np.arange(len(tokens)), np.arange(len(tokens))
    left, right = [], []
    while len(rest) > 1:
        near = (tokens[rest] == tokens[rest[0]]).sum(axis=1) >= least
        near[0] = True
        group, rest = rest[near], rest[~near]
        left.append(group)
        right.append(np.full(len(group), group[0]))
        if len(group) > 1 and len(rest):  # others may be close to a member but not to the first
            for member in group[1:] if len(group) <= len(rest) else []:
                close = rest[(tokens[rest] == tokens[member]).sum(axis=1) >= least]
                left.append(close)
                right.append(np.full(len(close), member))
            for other in rest if len(group) > len(rest) else []:
                close = group[(tokens[group] == tokens[other]).sum(axis=1) >= least]
                left.append(close[:1])
                right.append(np.full(len(close[:1]), other))
    return _forest(len(labels), np.concatenate(left), np.concatenate(right)) if left else labels


def _candidate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A spanning forest of each bucket's estimated links, from rows sorted by bucket."""
    for table in _groups(batches):
        paths, ids = table.column(0).to_numpy(), table.column(1).to_numpy()
        tokens = _matrix(table.column(2).combine_chunks())
        starts = np.flatnonzero(np.append(True, paths[1:] != paths[:-1]))
        sizes = np.diff(np.append(starts, len(paths)))
        pairs = starts[sizes == 2]
        alike = np.concatenate([(tokens[p] == tokens[p + 1]).sum(axis=1) for p in np.array_split(pairs, len(pairs) // 4096 + 1)])
        pairs = pairs[alike >= (SIMILARITY - _MARGIN) * TOKENS]
        left, right = [ids[pairs]], [ids[pairs + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            labels = _bucket_links(tokens[start : start + size])
            linked = np.flatnonzero(labels != np.arange(size))
            left.append(ids[start + linked])
            right.append(ids[start + labels[linked]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])


def _similar(sets: list[np.ndarray], half: int) -> np.ndarray:
    """Which sets (rows below ``half``) and others (from ``half``; all, if 0) reach the similarity exactly."""
    sizes = np.array([len(x) for x in sets])
    values, where = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(where) > 1
    number = np.cumsum(shared) - 1
    kept = shared[where]
    columns, rows = number[where[kept]], rows[kept]
    order = np.argsort(columns, kind="stable")
    columns, rows = columns[order], rows[order]
    common = np.zeros((half or len(sets), len(sets) - half), np.float32)
    for at in range(0, int(shared.sum()), 8192):
        a, b = np.searchsorted(columns, [at, at + 8192])
        held = np.zeros((len(sets), 8192), np.float32)
        held[rows[a:b], columns[a:b] - at] = 1
        common += held[: half or None] @ held[half:].T
    union = sizes[: half or None, None] + sizes[None, half:] - common
    return common >= SIMILARITY * union - 1e-3


def _exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each tile: every set's number of linked documents, and one linked set of each component."""
    for table in _groups(batches):
        tiles, ids, second, weights = (table.column(i).to_numpy() for i in range(4))
        shingles = table.column(4).combine_chunks()
        starts = np.append(np.flatnonzero(np.append(True, tiles[1:] != tiles[:-1])), len(tiles))
        out: list[list[np.ndarray]] = [[], [], []]
        for start, end in zip(starts, starts[1:], strict=False):
            order = start + np.argsort(second[start:end], kind="stable")
            half = int((~second[start:end]).sum()) if second[start:end].any() else 0
            if end - start < 2 or half == end - start:
                continue
            linked = _similar([np.frombuffer(shingles[int(i)].as_py(), np.uint32) for i in order], half)
            own, weight = ids[order], weights[order]
            if half:
                left, right = np.nonzero(linked)
                right += half
                counts = np.concatenate([linked @ weight[half:], linked.T @ weight[:half]])
            else:
                np.fill_diagonal(linked, False)
                left, right = np.nonzero(np.triu(linked))
                counts = linked @ weight
            labels = _forest(len(own), left, right)
            out[0].append(own)
            out[1].append(own[labels])
            out[2].append(counts.astype(np.int64))
        if out[0]:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], ["a", "b", "links"])


def _far(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of ``path``, ``id``, ``tokens`` and the bucket's ``first`` tokens, the sets whose estimate keeps them apart from the first."""
    for batch in batches:
        if batch.num_rows:
            alike = (_matrix(batch.column(2)) == _matrix(batch.column(3))).sum(axis=1)
            yield batch.select(["path", "id"]).filter(pa.array(alike < (SIMILARITY - _MARGIN) * TOKENS))


def _large_meetings(large: DataFrame, tokens: DataFrame, folder: str) -> DataFrame:
    """Small buckets that connect all that a comparison of each pair in a large one would.

    ``large`` holds the sets (``id``) of the buckets (``path``) with their ``count``. Sets close to the
    first of their bucket are connected through it: each part of the bucket meets the
    first. Every other set meets the whole bucket, part by part.
    """
    spark = large.sparkSession
    parts = F.ceil(F.col("count") / SMALL)
    first = large.groupBy("path", "count").agg(F.min("id").alias("id"))
    leading = first.join(tokens, "id").select("path", F.col("tokens").alias("first"))
    compared = large.join(tokens, "id").join(leading, "path").select("path", "id", "tokens", "first")
    compared.mapInArrow(_far, "path long, id long").write.parquet(f"{folder}/far")
    far = spark.read.parquet(f"{folder}/far")

    def every(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))

    dealt = large.withColumn("part", F.pmod(F.xxhash64("id", "path"), parts))
    beside = first.withColumn("part", every(parts)).select("id", "path", "part").unionByName(dealt.select("id", "path", "part"))
    sizes = far.groupBy("path").agg(F.ceil(F.count("*") / SMALL).alias("far_parts")).join(first.select("path", "count"), "path")
    rest = far.join(sizes, "path").withColumn("far_part", F.pmod(F.xxhash64("path", "id"), "far_parts")).withColumn("part", every(parts))
    whole = dealt.drop("count").join(sizes, "path").withColumn("far_part", every(F.col("far_parts")))
    tiles = rest.select("id", "path", "part", "far_part").unionByName(whole.select("id", "path", "part", "far_part"))
    met = beside.withColumn("far_part", F.lit(-1).cast("long")).unionByName(tiles).distinct()
    return met.select("id", F.xxhash64("path", "part", "far_part").alias("path"))


def _meetings(sets: DataFrame, folder: str, runs: int) -> DataFrame:
    """Buckets (``path``, ``id``) of sets that chose the same tokens, small enough to compare directly."""
    spark = sets.sparkSession
    tokens = sets.select("id", "tokens")
    placed, found = tokens.mapInArrow(_split(runs), "id long, path long"), None
    for depth in range(1, DEEPEST + 1):
        placed.distinct().write.parquet(f"{folder}/depth-{depth}")
        placed = spark.read.parquet(f"{folder}/depth-{depth}")
        counts = placed.groupBy("path").count().filter("count > 1")
        met = placed.join(counts, "path")
        if depth == DEEPEST:
            small = met.filter(F.col("count") <= SMALL).select("id", "path")
            small = small.unionByName(_large_meetings(met.filter(F.col("count") > SMALL), tokens, folder))
        else:
            small = met.filter(F.col("count") <= SMALL).select("id", "path")
        found = small if found is None else found.unionByName(small)
        large = met.filter(F.col("count") > SMALL).select("id", "path")
        if depth == DEEPEST or large.isEmpty():
            return found
        placed = tokens.join(large, "id").select("id", "tokens", "path").mapInArrow(_split(0), "id long, path long")
    return found


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", recall: float = RECALL) -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    Documents are linked when the Jaccard similarity of their sets of five-word
    shingles is 0.8 or more; a class is what links connect. Returns one row per
    document: ``doc_id``, ``text_hash``, ``class_id`` (the smallest id in the class), ``links`` (other
    documents it is linked to, copies included) and ``kept``, true for one
    document of each class, the one with the smallest id.

    Equal sets are joined first, so copies cost one row each. A pair at the
    threshold is found with the probability ``recall``, closer ones more surely;
    links are counted exactly within what was found.

    A text of fewer than five words is one shingle. Documents without words,
    null texts included, are linked to nothing and all kept. Rows with null or
    repeated ids are documents of their own; null ids count as smallest only where
    a class has no other. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")
    kind = docs.schema[doc_id].dataType.simpleString()
    named = docs.select(F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash")).alias("doc"), F.col(text).cast("string"))
    named.mapInArrow(
        _sets, f"doc struct<id: {kind}, hash: long>, set_hash long, size int, tokens binary, shingles binary"
    ).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")
    equal = documents.filter("size > 0").groupBy("set_hash", "size").agg(F.min("row").alias("id"), F.count("*").alias("copies"))
    equal.write.parquet(f"{folder}/equal")
    equal = spark.read.parquet(f"{folder}/equal")
    sets = documents.join(equal.select("id", "copies"), documents["row"] == equal["id"]).select("id", "copies", "tokens", "shingles")

    met = _meetings(sets, folder, runs_for(recall))
    together = met.join(sets.select("id", "tokens"), "id").select("path", "id", "tokens")
    candidates = together.repartition("path").sortWithinPartitions("path").mapInArrow(_candidate_links, "a long, b long")
    clusters = connected_components(candidates)

    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64(F.lit(3), "node"), "parts").cast("int")
    dealt = clusters.join(sizes, "component").withColumn("part", part)
    # a tile compares two parts of a cluster; each part meets every other one, and itself
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other")).alias("tile"),
        F.col("node").alias("id"),
        (F.col("part") > F.col("other")).alias("second"),
    )
    checked = (
        tiles.join(sets.select("id", "copies", "shingles"), "id")
        .select("tile", "id", "second", "copies", "shingles")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(_exact_links, "a long, b long, links long")
    )
    checked.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    classes = connected_components(links.select("a", "b"))
    partners = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("partners"))
    classed = equal.join(classes, equal["id"] == classes["node"], "left").join(partners, "id", "left").select(
        "set_hash", "size", F.coalesce("component", "id").alias("class"),
        (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    rows = documents.select("doc", "row", "set_hash", "size").join(classed, ["set_hash", "size"], "left")
    rows = rows.withColumns({"class": F.coalesce("class", "row"), "links": F.coalesce("links", F.lit(0))})
    first = rows.groupBy("class").agg(
        F.min_by(F.struct("doc.id", "row"), F.struct(F.col("doc.id").isNull(), "doc.id", "row")).alias("first")
    )
    return rows.join(first, "class").select(
        F.col("doc.id").alias("doc_id"), F.col("first.id").alias("class_id"), "links",
        (F.col("first.row") == F.col("row")).alias("kept"), F.col("doc.hash").alias("text_hash"),
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document of each class of near-duplicates.

    Documents without words all stay, also where rows repeat.
    """
    kept = near_duplicate_classes(docs, doc_id, text).filter("kept")
    kept = kept.groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).agg(F.count("*").alias("__stay"))
    hashed = docs.withColumn("__text", F.xxhash64(text))
    same = hashed[doc_id].eqNullSafe(kept["__id"]) & (hashed["__text"] == kept["__hash"])
    joined = hashed.join(kept, same)
    repeats = Window.partitionBy(doc_id, "__text").orderBy(doc_id)  # rows of the same id and text
    return joined.withColumn("__row", F.row_number().over(repeats)).filter("__row <= __stay").select(*docs.columns)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the documents table."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
