"""Hard negatives by inner product: cover trees find the near misses of every anchor."""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import run_dir

#: Vectors of one tree, and anchors that search it in one task.
TREE_SIZE, ANCHORS_AT_ONCE = 8192, 8192
#: Nodes with so few vectors aren't divided any more.
LEAF_SIZE = 96
#: The covering radius of a level as a part of the level above.
SHRINK = 0.9


class CoverTree(NamedTuple):
    """Vectors in tree order, and the nodes from the root down, level by level.

    Node i holds the vectors ``starts[i]`` to ``ends[i]``, all within the angle
    ``reach[i]`` of its centre; its children are the nodes ``children[i]`` to
    ``children[i + 1]``.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    longest: np.ndarray
    centers: np.ndarray
    reach: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    children: np.ndarray

    def packed(self) -> bytes:
        stream = io.BytesIO()
        np.savez(stream, *self)
        return stream.getvalue()


def unpack_tree(data: bytes) -> CoverTree:
    with np.load(io.BytesIO(data)) as arrays:
        return CoverTree(*(arrays[name] for name in arrays.files))


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = points - point
    return np.sqrt(np.einsum("ij,ij->i", apart, apart))


def build_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
    """A cover tree of the vectors, each lengthened by one component to the longest one's norm.

    On that sphere the nearest vector is also the one with the largest inner
    product. A node is divided by taking the vector farthest from all centres as
    the next centre, until every vector is within ``SHRINK`` times the node's
    radius of one; so centres of a level are farther apart than its radius.
    """
    norms = np.einsum("ij,ij->i", vectors, vectors)
    longest = float(np.sqrt(norms.max()))
    sphere = np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))])
    order = np.arange(len(ids))
    heads, starts, ends, radii = [0], [0], [len(ids)], [float(_distances(sphere, sphere[0]).max())]
    children, node = [], 0
    while node < len(heads):
        start, end, radius = starts[node], ends[node], radii[node]
        children.append(len(heads))
        node += 1
        if end - start <= LEAF_SIZE or not radius:
            continue
        own = order[start:end]
        points = sphere[own]
        centers = [heads[node - 1]]
        away, owner = _distances(points, sphere[centers[0]]), np.zeros(len(own), np.int64)
        while away.max() > radius * SHRINK:
            centers.append(int(own[away.argmax()]))
            other = _distances(points, sphere[centers[-1]])
            owner[other < away] = len(centers) - 1
            away = np.minimum(away, other)
        by_center = np.argsort(owner, kind="stable")
        order[start:end] = own[by_center]
        counts = np.bincount(owner, minlength=len(centers))
        stops = np.cumsum(counts)
        heads += centers
        starts += (start + stops - counts).tolist()
        ends += (start + stops).tolist()
        radii += np.maximum.reduceat(away[by_center], stops - counts).tolist()
    children.append(len(heads))
    kind = np.float32 if norms.max() < 1 << 24 else np.float64
    half = np.array(radii) / (2 * longest) if longest else np.zeros(len(radii))
    return CoverTree(
        ids[order], labels[order], vectors[order].astype(kind), np.array(longest), vectors[heads].astype(kind), 2 * np.arcsin(np.minimum(half, 1)),
        np.array(starts), np.array(ends), np.array(children),
    )


def search_tree(
    tree: CoverTree, query: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window from ``low`` to ``high``, ids and inner products of its ``k`` largest ones.

    The nodes with the highest bounds come first, in groups that double in size: the
    first finds tell early what the others must reach. A node is skipped when its
    bounds lie outside all windows, or below the k-th best found so far; the vectors
    of the leaves that stay are compared exactly. Ties go to the smaller id.
    """
    scale = float(np.linalg.norm(query) * tree.longest)
    slack = 1e-7 * scale
    # products of whole numbers are exact in single precision as long as they stay below 2**24
    query = query.astype(np.float32 if scale < 1 << 24 else np.float64)
    angle = np.arccos(np.clip((tree.centers @ query).astype(float) / scale, -1, 1)) if scale else np.zeros(len(tree.centers))
    upper = scale * np.cos(np.maximum(angle - tree.reach, 0)) + slack
    lower = scale * np.cos(np.minimum(angle + tree.reach, np.pi)) - slack
    floor = low.astype(float)
    found = [(np.empty(0, np.int64), np.empty(0)) for _ in low]
    waiting, at_once = np.array([0]), 1
    while True:
        inside = (upper[waiting, None] >= floor) & (lower[waiting, None] <= high)
        waiting = waiting[inside.any(axis=1)]
        if not len(waiting):
            return found
        order = np.argsort(-upper[waiting])
        chosen, waiting = waiting[order[:at_once]], waiting[order[at_once:]]
        at_once *= 2
        first, last = tree.children[chosen], tree.children[chosen + 1]
        leaf = first == last
        waiting = np.concatenate([waiting, _ranges(first[~leaf], last[~leaf])])
        rows = _ranges(tree.starts[chosen[leaf]], tree.ends[chosen[leaf]])
        rows = rows[allowed[rows]]
        scores = (tree.vectors[rows] @ query).astype(float)
        inside = (scores[:, None] >= floor) & (scores[:, None] <= high)
        for window in np.flatnonzero(inside.any(axis=0)):
            near = inside[:, window]
            ids = np.concatenate([found[window][0], tree.ids[rows[near]]])
            values = np.concatenate([found[window][1], scores[near]])
            best = np.lexsort((ids, -values))[:k]
            found[window] = ids[best], values[best]
            if len(best) == k:
                floor[window] = values[best[-1]]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _matrix(values: pd.Series, scale: int) -> np.ndarray:
    return np.floor(np.stack(values.to_list()).astype(float) * scale)


def _search_trees(trees: DataFrame, asked: DataFrame, trees_count: int, same_label: bool, k: int, scale: int) -> DataFrame:
    """The ``k`` best vectors of every window of every anchor, over all trees.

    ``asked`` has ``id``, ``label``, ``vector`` and ``windows`` (structs of low and
    high). Anchors go to every tree; a tree is sent once for thousands of them.
    """
    parts = max(1, -(-asked.count() // ANCHORS_AT_ONCE))
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    spread = asked.withColumns({"part": part, "block": F.explode(F.sequence(F.lit(0), F.lit(trees_count - 1)))})
    copies = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(anchors: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64),) * 4]
        for data in trees["tree"]:
            tree = unpack_tree(data)
            for anchor in anchors.itertuples():
                allowed = ((tree.labels == anchor.label) == same_label) & (tree.ids != anchor.id)
                low, high = (np.array([window[side] for window in anchor.windows], float) for side in ("low", "high"))
                query = np.floor(np.asarray(anchor.vector, float) * scale)
                for place, (ids, scores) in enumerate(search_tree(tree, query, allowed, low, high, k)):
                    found.append((np.full(len(ids), anchor.id), np.full(len(ids), place), ids, scores.astype(np.int64)))
        columns = (np.concatenate(column) for column in zip(*found, strict=True))
        return pd.DataFrame(dict(zip(("anchor", "place", "id", "score"), columns, strict=True)))

    found = (
        spread.groupBy("block", "part")
        .cogroup(copies.groupBy("block", "part"))
        .applyInPandas(search, "anchor long, place int, id long, score long")
    )
    best = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Vectors of other labels that come close to an anchor's positives, but not too close.

    Components are compared as whole numbers, floor(``scale`` * x), so inner
    products are exact and the same on every cluster. An anchor's positives are the
    ``positives`` best other vectors of its label. For each, the ``negatives`` best
    vectors of other labels are returned whose product is ``window[0]`` to
    ``window[1]`` percent of the positive's: ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    Larger products come first, ties go to the smaller id; fewer are returned where
    there aren't more. A positive with a negative product has an empty window.

    Vectors are dealt by a hash to trees of bounded size, so neither a common label
    nor a common vector gathers in one task, and all anchors search all trees.

    Rows with a null id or label take no part, nor do vectors that are null or hold
    null or non-finite components, or whose dimensions aren't the most common ones.
    Of repeated ids one row counts. Zero
    vectors count like others. An empty table gives no rows; other columns are ignored.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "hard-negatives")
    values = F.col(embedding).cast("array<double>")
    finite = F.forall("row.vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    row = F.struct(F.xxhash64(label).alias("label"), values.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    named = vectors.filter(F.col(vec_id).isNotNull() & F.col(label).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), row.alias("row")
    )
    usable = named.filter((F.size("row.vector") > 0) & finite).groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    usable.write.parquet(f"{folder}/vectors")
    usable = spark.read.parquet(f"{folder}/vectors")
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return spark.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        )
    usable = usable.filter(F.size("vector") == sizes[0]["size"])
    blocks = -(-sizes[0]["count"] // TREE_SIZE)

    def plant(block: pd.DataFrame) -> pd.DataFrame:
        tree = build_tree(block["id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"], scale))
        return pd.DataFrame({"block": [block["block"].iloc[0]], "tree": [tree.packed()]})

    dealt = usable.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    dealt.groupBy("block").applyInPandas(plant, "block int, tree binary").write.parquet(f"{folder}/trees")
    trees = spark.read.parquet(f"{folder}/trees")

    anchors = usable.filter("anchor").select("id", "label", "vector")
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = _search_trees(trees, anchors.withColumn("windows", everything), blocks, True, positives, scale)
    near.select("anchor", "rank", "id", "score").write.parquet(f"{folder}/positives")
    near = spark.read.parquet(f"{folder}/positives")

    def bounds(positive: Column) -> Column:
        least, most = (F.lit(float(part)) * positive.score / 100 for part in window)
        return F.struct(F.ceil(least).cast("double").alias("low"), F.floor(most).cast("double").alias("high"))

    ranked = near.groupBy(F.col("anchor").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("positives"))
    asked = anchors.join(ranked, "id").withColumn("windows", F.transform("positives", bounds)).drop("positives")
    misses = _search_trees(trees, asked, blocks, False, negatives, scale).withColumn("of", F.col("place") + 1)
    positive = near.select("anchor", F.col("rank").alias("of"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return misses.join(positive, ["anchor", "of"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
