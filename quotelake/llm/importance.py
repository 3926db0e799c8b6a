"""Quality filtering by importance resampling with hashed n-gram models.

Two generative models give each document a weight: how much likelier its words
and word pairs are in the target text (documents labelled good) than in the whole
raw corpus. Gumbel noise on the logarithms turns "the k largest" into a sample
without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.words import LETTERS, LOWER_CASE, mix, slices, word_hashes
from quotelake.session import run_dir
from quotelake.tables import read_table

#: Features are hashed into so many places.
BUCKETS = 1 << 14
_PAIR = np.uint64(0x9E3779B97F4A7C15)
#: Weights are whole multiples of this, so that sums don't depend on their order.
_STEP = 2.0**-20


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words and word pairs, and the row that each belongs to."""
    words, offsets = word_hashes(texts, LETTERS, LOWER_CASE)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    same = rows[1:] == rows[:-1]
    pairs = mix(words[:-1] * _PAIR + words[1:])[same]
    places = np.concatenate([words, pairs]) % np.uint64(BUCKETS)
    return places.astype(np.int64), np.concatenate([rows, rows[1:][same]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's feature counts: in all its texts and in those of the target."""
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        good = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for start, end in slices(batch.column(0)):
            places, rows = _features(batch.column(0)[start:end])
            raw += np.bincount(places, minlength=BUCKETS)
            target += np.bincount(places[good[start:end][rows]], minlength=BUCKETS)
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(raw[used]), pa.array(target[used])], ["place", "raw", "target"]
    )


def fit_weights(docs: DataFrame, good: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """Log ratio of the target and raw models for each feature place, in whole steps.

    ``docs`` is counted whole. ``good`` lists ids of target documents; only these
    are sent to every task, so that no text is moved.
    """
    wanted = good.select(F.col(doc_id).alias("__good")).dropna().distinct()
    flagged = docs.join(F.broadcast(wanted), docs[doc_id] == wanted["__good"], "left").select(
        F.col(text).cast("string"), F.col("__good").isNotNull()
    )
    counts = (
        flagged.mapInArrow(_count, "place long, raw long, target long")
        .groupBy("place")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()  # a row for each place
    )
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    raw[counts["place"]] += counts["raw"]
    target[counts["place"]] += counts["target"]
    ratio = np.log(target / target.sum()) - np.log(raw / raw.sum())
    return np.round(ratio / _STEP).astype(np.int64)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``log_weight``, the log of a document's importance weight; 0 for a text without words."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sums = batch.column(batch.schema.get_field_index("__scored")), []
            for start, end in slices(texts):
                places, rows = _features(texts[start:end])
                total = np.zeros(end - start, np.int64)
                np.add.at(total, rows, weights[places])
                sums.append(total)
            found = np.concatenate(sums) * _STEP if sums else np.empty(0)
            kept = [i for i, name in enumerate(batch.schema.names) if name != "__scored"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(i) for i in kept], pa.array(found)], [*[batch.schema.names[i] for i in kept], "log_weight"]
            )

    own = docs.drop("log_weight")
    schema = own.schema.add("log_weight", "double")
    return own.withColumn("__scored", F.col(text).cast("string")).mapInArrow(add, schema)


def gumbel_key(doc_id: str = "doc_id", seed: int = 0) -> Column:
    """``log_weight`` plus Gumbel noise that depends on the document's id and the seed only."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 11) + 0.5) * 2.0**-53
    return F.col("log_weight") - F.log(-F.log(uniform))


def kth_largest(values: DataFrame, count: int) -> float:
    """The ``count``-th largest of one column of finite numbers, found by counting ever finer ranges."""
    name = values.columns[0]
    low, high = values.agg(F.min(name), F.max(name)).first()
    while high > low:
        width = (high - low) / 4096
        if width == 0 or low + width == low:
            break
        place = F.least(F.floor((F.col(name) - low) / width), F.lit(4095))
        inside = values.filter(F.col(name).between(low, high))
        ranges = inside.groupBy(place.alias("place")).agg(
            F.count("*").alias("rows"), F.min(name).alias("low"), F.max(name).alias("high")
        )
        for found in sorted(ranges.collect(), reverse=True):  # 4096 rows at most
            if count <= found.rows:
                low, high = found.low, found.high
                break
            count -= found.rows
    return low


def resample(docs: DataFrame, weights: np.ndarray, threshold: float, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents whose Gumbel key reaches the threshold, with ``log_weight`` and ``sampling_key``."""
    scored = score(docs.drop("sampling_key"), weights, text).withColumn("sampling_key", gumbel_key(doc_id))
    return scored.filter(F.col("sampling_key") >= threshold)


def select_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lost: float = 0.001,
) -> DataFrame:
    """Sample the documents that look like those labelled good.

    Three quarters of the good documents (``quality`` 1) make the
    target model; all documents make the raw one. The rest of the good ones set
    the sample's size: as many documents as reach the weight that all but a part
    ``lost`` of them reach. The sample is then the Gumbel top-k of the whole corpus.

    Returns the sampled rows with ``log_weight`` and ``sampling_key``. Labels that
    are null or have no document are ignored; without any good document, nothing
    tells good from bad and every row stays. A null or empty text has weight 1
    (its log is 0). Rows with equal ids and texts are sampled together. An empty
    table gives no rows. Columns named like the new ones are replaced.
    """
    part = F.pmod(F.xxhash64(F.lit(7), F.col(doc_id)), F.lit(4))
    good = labels.filter((F.col("quality") == 1) & F.col(doc_id).isNotNull()).select(doc_id).distinct()
    weights = fit_weights(docs, good.filter(part != 0), doc_id, text)
    known = good.filter(part == 0).select(F.col(doc_id).alias("__good"))
    keys = run_dir(docs.sparkSession, "importance")
    scored = score(docs.select(F.col(doc_id), F.col(text)), weights, text).drop(text)
    scored.join(F.broadcast(known), scored[doc_id] == known["__good"], "left").select(
        "log_weight", gumbel_key(doc_id).alias("sampling_key"), F.col("__good").isNotNull().alias("good")
    ).write.parquet(keys)
    keys = docs.sparkSession.read.parquet(keys)
    least = keys.filter("good").agg(F.percentile_approx("log_weight", F.lit(lost), F.lit(10_000))).first()[0]
    wanted = 0 if least is None else keys.filter(F.col("log_weight") >= least).count()
    threshold = kth_largest(keys.select("sampling_key"), wanted) if wanted else float("-inf")
    return resample(docs, weights, threshold, doc_id, text)


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that importance resampling keeps, with their weight."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return select_quality(docs, read_table(spark, tables_dir, "labels")).drop("text")
