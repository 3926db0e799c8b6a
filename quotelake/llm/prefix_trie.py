"""The trie of all conversations' beginnings, built from its deepest nodes up by truncation peeling.

At every depth, conversations that end there meet the nodes that survive from below.
All of them are grouped by what was said so far, which finds the depth's nodes and
adds up what lies under them; then each node loses its last turn and moves up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.mixing import word_count
from quotelake.session import run_dir

#: Levels that are always peeled over the whole cluster.
SPREAD_LEVELS = 8
#: Deeper levels are peeled in one task as long as all turns down there are no more than this.
TAIL_TURNS = 500_000
_IDS_A_PIECE = 1000
_LEVEL = "a long, b long, up_a long, up_b long, conv_id long, n_convs long, n_children long, n_leaves long, saved_words long"


class Trie(NamedTuple):
    """``nodes``: one row per distinct beginning; ``endings``: the node (``a``, ``b``) at which each conversation ends."""

    nodes: DataFrame
    endings: DataFrame


def _beginnings(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn with its place and a 128-bit name of all that was said up to it.

    A name is the exclusive or of one hash for each turn and its place, so taking the
    last turn's hash out again gives the name of the node above (``up_a``, ``up_b``).
    Only hashes and word counts are shuffled, not texts.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    named = turns.filter(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv_id"), F.col(turn).alias("turn"), F.xxhash64(*said).alias("x"),
        F.xxhash64(F.lit(1), *said).alias("y"), word_count(F.col(text)).alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    placed = named.withColumns({"depth": F.row_number().over(order), "last": F.lead("x").over(order).isNull()})
    own = placed.withColumns({"x": F.xxhash64("depth", "x"), "y": F.xxhash64("depth", "y")})
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return own.withColumns({"a": F.bit_xor("x").over(so_far), "b": F.bit_xor("y").over(so_far)}).select(
        "conv_id", "depth", "last", "words", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("up_a"),
        F.col("b").bitwiseXOR(F.col("y")).alias("up_b"),
    )


def _regroup(arrived: DataFrame) -> DataFrame:
    """The nodes of one depth from the conversations that end there and the nodes that lost their last turn."""
    lone = F.coalesce("n_convs", F.lit(1))
    grouped = arrived.groupBy("a", "b", "up_a", "up_b", "words").agg(
        F.min("conv_id").alias("conv_id"), F.sum(lone).alias("n_convs"), F.count("n_convs").alias("n_children"),
        F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved_words"), F.lit(0)).alias("below"),
    )
    saved = F.col("below") + (F.col("n_convs") - 1) * F.col("words")
    return grouped.withColumn("saved_words", saved.cast("long")).drop("below", "words")


def _peel_tail(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same steps for the few turns that lie deeper than all others."""
    parts = list(batches)
    if not parts:
        return
    turns = pd.concat(parts)
    nodes = pd.DataFrame({"conv_id": [], "n_convs": [], "n_leaves": [], "saved_words": []})
    for depth, level in sorted(turns.groupby("depth"), key=lambda one: -one[0]):
        arrived = level.merge(nodes[["conv_id", "n_convs", "n_leaves", "saved_words"]], "left", "conv_id")
        arrived = arrived[arrived["last"] | arrived.n_convs.notna()]
        arrived["lone"] = arrived.n_convs.fillna(1)
        nodes = arrived.groupby(["a", "b", "up_a", "up_b", "words"], as_index=False).agg(
            conv_id=("conv_id", "min"), n_children=("n_convs", "count"), n_convs=("lone", "sum"), n_leaves=("n_leaves", "sum"), saved_words=("saved_words", "sum")
        )
        nodes["n_leaves"] = nodes.n_leaves.clip(lower=1)
        nodes["saved_words"] += (nodes.n_convs - 1) * nodes.words
        yield nodes.drop(columns="words").assign(depth=depth)


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> Trie:
    """All distinct beginnings of conversations, from the empty one (depth 0) to whole conversations.

    A node of depth d stands for its first d turns (role and text); its members are
    the conversations that begin so. Per node: ``conv_id`` (its smallest member, whose
    turn number ``depth`` is the node's last), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in its
    subtree, itself included), ``saved_words`` (what the subtree saves when every
    node's last text is kept once instead of once for each member) and the node's name
    (``a``, ``b``).

    Each depth is one join and one aggregation over the turns at that depth, written
    to the shared folder; a beginning that very many conversations share is added up
    before it is shuffled. Depths beyond ``SPREAD_LEVELS`` that hold few turns in
    total are peeled together in one task. The number of steps follows the longest
    conversation where there are many long ones.

    Turns are taken in order of ``turn``, null first; of equal places any comes first, the
    same on every run. A null role or text counts as empty, a null conversation takes no
    part. ``conversations`` may name further ones that have no turns; they belong to the
    root. Repeated turns are turns like others, other columns are ignored, and without
    any conversation there are no nodes.
    """
    spark, folder = turns.sparkSession, run_dir(turns.sparkSession, "trie")
    placed = _beginnings(turns, conversation, turn, role, text)
    placed.repartitionByRange("depth", "conv_id").sortWithinPartitions("depth", "conv_id").write.parquet(f"{folder}/turns")
    placed = spark.read.parquet(f"{folder}/turns")
    counts = {row["depth"]: row["count"] for row in placed.groupBy("depth").count().collect()}
    top, tail = max(counts, default=0), 0
    while top > SPREAD_LEVELS and tail + counts[top] <= TAIL_TURNS:
        tail += counts[top]
        top -= 1

    deeper = placed.filter(F.col("depth") > top).coalesce(1).mapInPandas(_peel_tail, f"{_LEVEL}, depth int")
    deeper.write.parquet(f"{folder}/deeper")
    deeper = spark.read.parquet(f"{folder}/deeper")
    below = deeper.filter(F.col("depth") == top + 1)

    carried = ["conv_id", "n_convs", "n_leaves", "saved_words"]
    for depth in range(top, 0, -1):
        arrived = placed.filter(F.col("depth") == depth).join(below.select(*carried), "conv_id", "left")
        nodes = _regroup(arrived.filter(F.col("last") | F.col("n_convs").isNotNull()))
        nodes.write.parquet(f"{folder}/nodes/depth={depth}")
        below = spark.read.schema(_LEVEL).parquet(f"{folder}/nodes/depth={depth}")

    root = {name: F.lit(0).cast("long") for name in ("a", "b", "up_a", "up_b", "words")}
    ended = placed.filter("last").select("conv_id", "a", "b")
    empty = spark.createDataFrame([], "conv_id long")
    if conversations is not None:
        known = conversations.select(F.col(conversation).cast("long").alias("conv_id")).filter("conv_id IS NOT NULL").distinct()
        empty = known.join(ended, "conv_id", "left_anti")
    arrived = below.select(*carried).unionByName(empty, allowMissingColumns=True).withColumns(root)
    _regroup(arrived).write.parquet(f"{folder}/nodes/depth=0")

    nodes = spark.read.schema(f"{_LEVEL}, depth int").parquet(f"{folder}/nodes").unionByName(deeper)
    above = nodes.select(
        F.col("a").alias("up_a"), F.col("b").alias("up_b"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id")
    )
    linked = nodes.join(above, ["up_a", "up_b", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "a", "b"
    )
    return Trie(linked, ended.unionByName(empty.select("conv_id", root["a"].alias("a"), root["b"].alias("b"))))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted ids of one node as comma-separated text."""
    for batch in batches:
        frame = batch.to_pandas()
        run = ((frame.a != frame.a.shift()) | (frame.b != frame.b.shift())).cumsum()
        frame["piece"] = run * len(frame) + frame.groupby(run).cumcount() // _IDS_A_PIECE
        frame["ids"] = frame.conv_id.astype(str)
        pieces = frame.groupby("piece").agg(a=("a", "first"), b=("b", "first"), start=("conv_id", "first"), ids=("ids", ",".join))
        yield pa.RecordBatch.from_pandas(pieces, preserve_index=False)


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its pieces in order."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(name).to_pylist() for name in ("a", "b", "ids")), strict=True):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), one, strict=True)) for one in done], _DIGESTS)
    if node:
        yield pa.RecordBatch.from_pylist([dict(a=node[0], b=node[1], ends_sha256=digest.hexdigest())], _DIGESTS)


_DIGESTS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])


def ending_digests(endings: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node where any does.

    So two tries can be compared without their members. Ids are range-sorted and joined
    in pieces by many tasks, also those of one node; a node's pieces are then hashed as
    a stream, never held together.
    """
    by_id = endings.select("a", "b", "conv_id").repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    pieces = by_id.mapInArrow(_joined_ids, "a long, b long, start long, ids string")
    ordered = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "start")
    return ordered.mapInArrow(_hashed_ids, "a long, b long, ends_sha256 string")


def no_endings() -> Column:
    """The digest of a node at which no conversation ends."""
    return F.lit(hashlib.sha256().hexdigest())
