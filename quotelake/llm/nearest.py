"""Nearest neighbours by inner product with randomly rotated one-bit codes.

A vector is stored as the signs of its random rotation, its length and one
correction factor. The signs give an unbiased estimate of any inner product with
an error bound, so only vectors whose upper bound can still reach a query's best
ones are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.tables import read_table

#: Bits for each dimension: vectors are rotated into a space so many times larger.
BITS_PER_DIMENSION = 4
#: Width of the error bound in standard deviations.
CONFIDENCE = 3.0
CANDIDATE_BLOCK, QUERY_BLOCK = 8192, 1024
_AT_ONCE = 128


def rotation(dimensions: int, seed: int = 0) -> np.ndarray:
    """Random orthonormal columns that map a vector into ``BITS_PER_DIMENSION`` times its dimensions."""
    bits = -(-dimensions * BITS_PER_DIMENSION // 8) * 8
    random = np.random.default_rng(seed).standard_normal((bits, dimensions))
    return np.linalg.qr(random)[0].astype(np.float32)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, and the scalars for estimate and error bound.

    With signs s, direction o and code s / sqrt(bits), the estimate of
    (o, q) is (s, turned q) / (s, turned o); its error falls with sqrt(bits).
    """
    lengths = np.linalg.norm(vectors, axis=1)
    turned = (vectors / lengths[:, None]).astype(np.float32) @ turn.T
    signs = turned > 0
    agreement = np.abs(turned).sum(axis=1)  # (s, turned o)
    cosine = np.minimum(agreement / np.sqrt(turn.shape[0]), 1)
    spread = np.sqrt(1 - cosine**2) / cosine / np.sqrt(turn.shape[0] - 1)
    return np.packbits(signs, axis=1), lengths / agreement, lengths * spread * CONFIDENCE


def estimate(codes: np.ndarray, factors: np.ndarray, queries: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Estimated inner products of queries (rows) and coded vectors (columns)."""
    signs = np.unpackbits(codes, axis=1, count=turn.shape[0]).astype(np.float32) * 2 - 1
    return ((queries.astype(np.float32) @ turn.T) @ signs.T) * factors


def _matrix(values: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(values), "<f8").reshape(len(values), -1)


def _search_block(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best of one block of candidates for one block of queries."""
    ids, vectors = block["vec_id"].to_numpy(), _matrix(block["vector"])
    codes = np.frombuffer(b"".join(block["code"]), np.uint8).reshape(len(block), -1)
    factors, errors = block["factor"].to_numpy(), block["error"].to_numpy()
    turn = rotation(vectors.shape[1])
    asked, wanted = queries["vec_id"].to_numpy(), _matrix(queries["vector"])
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for at in range(0, len(asked), _AT_ONCE):
        part = wanted[at : at + _AT_ONCE]
        guess = estimate(codes, factors, part, turn)
        margin = np.linalg.norm(part, axis=1)[:, None] * errors
        lower, upper = guess - margin, guess + margin
        if len(ids) > k + 1:
            reach = np.partition(lower, len(ids) - k - 1, axis=1)[:, len(ids) - k - 1]  # one more, for the query itself
        else:
            reach = np.full(len(part), -np.inf)
        for row, query in enumerate(part):
            near = np.flatnonzero((upper[row] >= reach[row]) & (ids != asked[at + row]))
            exact = (vectors[near] * query).sum(axis=1)  # not a matrix product: equal vectors must score alike wherever they lie
            order = np.lexsort((ids[near], -exact))[:k]
            found.append((np.full(len(order), asked[at + row]), ids[near][order], exact[order]))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """Each query's ``k`` largest inner products among all other rows of ``vectors``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and the exact ``score``;
    ties go to the smaller id, and a query with fewer candidates has them all.
    Candidates and queries are dealt into blocks of bounded size, and every pair
    of blocks is one task's work: codes choose, and only the chosen are compared
    in double precision. The bound holds with a probability set by
    ``CONFIDENCE``, so a true neighbour is rarely missed.

    Of equal vectors only those with the ``k`` + 1 smallest ids can be among the
    nearest, so larger groups of copies cost no more. Vectors that are null,
    zero or hold null or non-finite components take no part, nor do those whose
    dimensions aren't the most common ones; null ids neither. Repeated ids count once
    for each different vector. Empty tables give no rows.
    """

    def usable(df: DataFrame) -> DataFrame:
        values = F.col(embedding).cast("array<double>")
        finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        named = df.select(F.col(vec_id).cast("long").alias("vec_id"), values.alias("values"))
        return named.filter(F.col("vec_id").isNotNull() & finite & F.exists("values", lambda x: x != 0)).distinct()

    candidates = usable(vectors)
    sizes = candidates.groupBy(F.size("values").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    schema = "query_id long, rank int, vec_id long, score double"
    spark = vectors.sparkSession
    if not sizes:
        return spark.createDataFrame([], schema)
    dimensions, total = sizes[0]["size"], sizes[0]["count"]
    turn_size = F.size("values") == dimensions
    asked = usable(queries).filter(turn_size)
    copies = Window.partitionBy("values").orderBy("vec_id")
    first = candidates.filter(turn_size).withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") <= k + 1)
    blocks, asks = -(-total // CANDIDATE_BLOCK), max(1, -(-asked.count() // QUERY_BLOCK))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(dimensions)
        for batch in batches:
            if batch.num_rows:
                values = batch.column(1).flatten().to_numpy().reshape(-1, dimensions)
                codes, factors, errors = encode(values, turn)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([v.astype("<f8").tobytes() for v in values], pa.binary()),
                     pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(factors.astype(float)), pa.array(errors.astype(float))],
                    ["vec_id", "vector", "code", "factor", "error"],
                )

    def plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(-1, dimensions)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v.astype("<f8").tobytes() for v in values], pa.binary())], ["vec_id", "vector"]
            )

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    index = first.select("vec_id", "values").mapInArrow(
        coded, "vec_id long, vector binary, code binary, factor double, error double"
    )
    index = index.withColumns({"_block": block(blocks), "_ask": F.explode(F.sequence(F.lit(0), F.lit(asks - 1)))})
    asked = asked.select("vec_id", "values").mapInArrow(plain, "vec_id long, vector binary")
    asked = asked.withColumns({"_ask": block(asks), "_block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _search_block(queries, candidates, k)

    found = (
        asked.groupBy("_ask", "_block")
        .cogroup(index.groupBy("_ask", "_block"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector of the embeddings table."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
