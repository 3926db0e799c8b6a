"""Language identification by a small convolutional network over bytes, trained and applied in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.words import slices, text_buffer
from quotelake.tables import read_table

WINDOW = 128
#: Widths of the filters in bytes, and filters of each width.
WIDTHS, FILTERS = (2, 3, 4), 10
_EMBEDDED = 6
_REACH = max(WIDTHS)
#: Documents of each language to train on, at most, and windows of each document.
PER_LANGUAGE, PER_DOCUMENT = 400, 8
UNKNOWN = "und"


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Whole texts as windows of ``WINDOW`` bytes, the last padded with spaces, and each window's row."""
    data, offsets = text_buffer(texts)
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    firsts = np.cumsum(counts) - counts
    rows = np.repeat(np.arange(len(texts)), counts)
    found = np.full((int(counts.sum()), WINDOW), 32, np.uint8)
    place = np.arange(int(sizes.sum())) + np.repeat(firsts * WINDOW - (offsets[:-1] - offsets[0]), sizes)
    found.ravel()[place] = data[offsets[0] : offsets[-1]]
    return found, rows


@dataclass
class ByteNetwork:
    """Embedded bytes, filters of several widths with max pooling, and a softmax over languages."""

    languages: list[str]
    embedding: np.ndarray  # 256 x embedded
    filters: np.ndarray  # reach * embedded x filters; narrower ones end in zeros
    bias: np.ndarray
    output: np.ndarray  # filters x languages
    output_bias: np.ndarray

    def _views(self, texts: np.ndarray) -> np.ndarray:
        """Each position's next ``_REACH`` embedded bytes."""
        values = np.ascontiguousarray(self.embedding[texts])
        step = values.itemsize * _EMBEDDED
        shape = (len(texts), WINDOW - _REACH + 1, _REACH * _EMBEDDED)
        return np.lib.stride_tricks.as_strided(values, shape, (step * WINDOW, step, values.itemsize), writeable=False)

    def _pooled(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        views = self._views(texts)
        found = views.reshape(-1, views.shape[2]) @ self.filters
        found = found.reshape(len(texts), -1, self.filters.shape[1])
        return views, found, np.maximum(found.max(axis=1) + self.bias, 0)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.output + self.output_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, texts: np.ndarray, at_once: int = 512) -> np.ndarray:
        """Probability of each language for each window."""
        parts = [self._softmax(self._pooled(texts[at : at + at_once])[2]) for at in range(0, len(texts), at_once)]
        return np.concatenate(parts) if parts else np.empty((0, len(self.languages)), np.float32)

    def _gradients(self, texts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        views, found, pooled = self._pooled(texts)
        error = self._softmax(pooled)
        error[np.arange(len(texts)), labels] -= 1
        error /= len(texts)
        back = (error @ self.output.T) * (pooled > 0)
        best = found.argmax(axis=1)  # only the position that won the pooling learns
        rows = np.arange(len(texts))[:, None]
        filters = np.einsum("nfk,nf->kf", views[rows, best], back)
        filters *= _filter_mask()
        embedding = np.zeros_like(self.embedding)
        spread = back[:, :, None] * self.filters.T
        for byte in range(_REACH):
            part = spread[:, :, byte * _EMBEDDED : (byte + 1) * _EMBEDDED]
            np.add.at(embedding, texts[rows, best + byte].ravel(), part.reshape(-1, _EMBEDDED))
        return [embedding, filters, back.sum(axis=0), pooled.T @ error, error.sum(axis=0)]


def _filter_mask() -> np.ndarray:
    mask = np.zeros((_REACH * _EMBEDDED, len(WIDTHS) * FILTERS), np.float32)
    for place, width in enumerate(WIDTHS):
        mask[: width * _EMBEDDED, place * FILTERS : (place + 1) * FILTERS] = 1
    return mask


def train(texts: np.ndarray, labels: list[str], passes: int = 12, batch: int = 64, rate: float = 0.004) -> ByteNetwork:
    """Fit a network to labelled windows with Adam; the same windows in the same order give the same network."""
    languages, numbers = np.unique(np.array(labels, dtype=object).astype(str), return_inverse=True)
    random = np.random.default_rng(0)

    def normal(scale: float, *shape: int) -> np.ndarray:
        return (random.standard_normal(shape) * scale).astype(np.float32)

    count = len(WIDTHS) * FILTERS
    filters = normal(0.3, _REACH * _EMBEDDED, count) * _filter_mask()
    net = ByteNetwork(
        languages.tolist(), normal(0.5, 256, _EMBEDDED), filters, np.zeros(count, np.float32),
        normal(0.2, count, len(languages)), np.zeros(len(languages), np.float32),
    )
    weights = [net.embedding, net.filters, net.bias, net.output, net.output_bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(passes):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            step += 1
            for weight, gradient, mean, square in zip(weights, net._gradients(texts[chosen], numbers[chosen]), means, squares, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def _training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Up to ``PER_DOCUMENT`` windows of each text, evenly spaced over the whole of it."""
    for batch in batches:
        for start, end in slices(batch.column(0)):
            found, rows = windows(batch.column(0)[start:end])
            firsts = np.searchsorted(rows, np.arange(end - start + 1))
            chosen = [np.unique(np.linspace(a, b - 1, PER_DOCUMENT).astype(int)) for a, b in zip(firsts, firsts[1:], strict=False) if b > a]
            at = np.concatenate(chosen) if chosen else np.empty(0, int)
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.tobytes() for w in found[at]], pa.binary()), batch.column(1).take(pa.array(rows[at] + start))],
                ["window", "lang"],
            )


def fit_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> ByteNetwork | None:
    """Train on at most ``PER_LANGUAGE`` labelled documents of each language, chosen by a hash of ``key``.

    Rows without text or language teach nothing; None if no row is left.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("__key"), "__key")
    usable = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull() & (F.col(text) != ""))
    named = usable.select(F.col(key).alias("__key"), F.col(lang).cast("string").alias("lang"))
    chosen = named.distinct().withColumn("__rank", F.row_number().over(order)).filter(F.col("__rank") <= PER_LANGUAGE)
    chosen = chosen.select(F.col("__key").alias("__chosen"), "lang")
    sample = (
        usable.select(F.col(key).alias("__key"), F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("__lang"))
        .join(F.broadcast(chosen), F.col("__key").eqNullSafe(F.col("__chosen")) & (F.col("__lang") == F.col("lang")))
        .select("text", "lang")
        .mapInArrow(_training_windows, "window binary, lang string")
        .orderBy("lang", "window")
        .toPandas()
    )
    if sample.empty:
        return None
    return train(np.frombuffer(b"".join(sample["window"]), np.uint8).reshape(-1, WINDOW), sample["lang"].tolist())


def identify_languages(docs: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` (0 to 1), from the whole text and nothing else.

    A text's probabilities are the mean over its windows, each weighted alike. A
    text that is null or has no letter is ``und`` with score 0, and so is every
    text without a network. An empty table gives no rows. Columns named like the
    new ones are replaced.
    """
    own = docs.drop("lang_pred", "score")
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if network is None:
        return own.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*network.languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            best, score = [np.empty(0, np.int64)], [np.empty(0)]
            for start, end in slices(texts, 1 << 20):
                found, rows = windows(texts[start:end])
                total = np.zeros((end - start, len(network.languages)))
                np.add.at(total, rows, network.predict(found))
                counts = np.bincount(rows, minlength=end - start)
                best.append(np.where(counts, total.argmax(axis=1), len(network.languages)))
                score.append(np.clip(total.max(axis=1) / np.maximum(counts, 1), 0, 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(score))],
                [*batch.schema.names[:-1], "lang_pred", "score"],
            )

    schema = own.schema.add("lang_pred", "string").add("score", "double")
    return own.withColumn("__read", F.when(letters, F.col(text).cast("string"))).mapInArrow(add, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document's text; a quarter of the documents is held out from training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents")
    network = fit_languages(docs.filter(~held_out).select("doc_id", "text", "lang"))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), network).drop("text")
