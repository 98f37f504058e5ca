"""Quality classifier: regularised quadratic discriminant on text statistics.

Each document becomes a short vector of transformed statistics of its whole
text. Per label, the mean and covariance of those vectors are summed up over
all labelled documents; each covariance is shrunk towards the pooled one and
towards its own diagonal, and factored once (Cholesky). A document's score is
the posterior probability of label 1, from the difference of the two Gaussian
log densities, each a Mahalanobis distance by the cached factor.

Defined results: a null text counts as empty, and an empty text has a score
like any other; labels that are null or not 0 or 1 are not learned from; with
fewer than two documents of a label, every score is the share of label 1
among the learned ones (0.5 without any). Repeated rows are each scored and
each counted. All input columns are returned; columns called ``score`` or
``predicted`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.textarrays import SPACED, chunks, find_words, short_batches, text_buffer, tidy

STATISTICS = (
    "words", "lines", "word_length", "words_a_line", "upper", "digits",
    "punctuation", "symbols", "other_scripts", "repeated_marks",
)

_LOWER, _UPPER, _DIGIT, _SPACE, _LINE, _POINT, _SYMBOL, _WIDE = range(8)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _SYMBOL, np.int64)
    kinds[128:] = _WIDE
    for group, kind in ((b"abcdefghijklmnopqrstuvwxyz", _LOWER), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", _UPPER), (b"0123456789", _DIGIT), (b" \t\r\x0b\x0c", _SPACE), (b"\n", _LINE), (b".,;:?!'\"()-", _POINT)):
        kinds[list(group)] = kind
    return kinds


_KINDS = _byte_kinds()


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text: logarithms of sizes, and shares
    under the arcsine-root transform, which evens out their variance."""
    data, offsets = text_buffer(texts)
    n, sizes = len(texts), np.diff(offsets)
    row = np.repeat(np.arange(n), sizes)
    kinds = _KINDS[data]
    counts = np.bincount(row * 8 + kinds, minlength=8 * n).reshape(n, 8)
    marks = np.flatnonzero((data[1:] == data[:-1]) & ((kinds[1:] == _POINT) | (kinds[1:] == _SYMBOL)) & (row[1:] == row[:-1])) + 1
    repeated = np.bincount(row[marks], minlength=n)
    words = np.diff(find_words(data, offsets, SPACED).first)
    lines = counts[:, _LINE] + 1
    visible = np.maximum(sizes - counts[:, _SPACE] - counts[:, _LINE], 1)
    letters = np.maximum(counts[:, _LOWER] + counts[:, _UPPER] + counts[:, _WIDE], 1)

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(np.minimum(part / whole, 1.0)))

    return np.column_stack([
        np.log1p(words), np.log(lines), np.log1p(visible / np.maximum(words, 1)), np.log1p(words / lines),
        share(counts[:, _UPPER], letters), share(counts[:, _DIGIT], visible), share(counts[:, _POINT], visible),
        share(counts[:, _SYMBOL], visible), share(counts[:, _WIDE], visible), share(repeated, visible),
    ])


class QuadraticDiscriminant(NamedTuple):
    """Per label: mean, inverse Cholesky factor of the covariance, and log
    density at the mean plus log prior. ``constant`` replaces all of it when
    a label has too few documents."""

    means: np.ndarray
    factors: np.ndarray
    levels: np.ndarray
    constant: float | None = None

    def scores(self, x: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(x), self.constant)
        logs = [level - 0.5 * np.square((x - mean) @ factor.T).sum(1) for mean, factor, level in zip(self.means, self.factors, self.levels, strict=True)]
        return 1.0 / (1.0 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def discriminant(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, to_pooled: float, to_diagonal: float) -> QuadraticDiscriminant:
    """The model from each label's count, sum and sum of outer products."""
    total = counts.sum()
    if counts.min() < 2:
        none = np.zeros(0)
        return QuadraticDiscriminant(none, none, none, float(counts[1] / total) if total else 0.5)
    means = sums / counts[:, None]
    covariances = squares / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.einsum("k,kij->ij", counts / total, covariances)
    factors, levels = [], []
    for own, count in zip(covariances, counts, strict=True):
        mixed = (1 - to_pooled) * own + to_pooled * pooled
        mixed = (1 - to_diagonal) * mixed + to_diagonal * np.diag(np.diag(mixed)) + 1e-6 * np.eye(len(own))
        cholesky = np.linalg.cholesky(mixed)
        factors.append(np.linalg.inv(cholesky))
        levels.append(np.log(count / total) - np.log(np.diag(cholesky)).sum())
    return QuadraticDiscriminant(means, np.array(factors), np.array(levels))


def fit_quality(docs: DataFrame, labels: DataFrame, to_pooled: float = 0.1, to_diagonal: float = 0.1) -> QuadraticDiscriminant:
    """Learn from every document of ``docs`` that ``labels`` (doc_id,
    quality) marks. Only sums leave the executors."""
    size = len(STATISTICS)

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            x = text_statistics(batch.column(1))
            values = pa.ListArray.from_arrays(np.arange(0, x.size + 1, size, dtype=np.int32), x.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["doc_id", "x"])

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            quality = batch.column(0).to_numpy(zero_copy_only=False)
            for label in (0, 1):
                own = x[quality == label]
                total[label] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        place = np.arange(total.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel())], ["place", "value"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    found = short_batches(docs).select("doc_id", "text").mapInArrow(tidy(statistics), f"doc_id {ids}, x array<double>")
    marked = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sums = found.join(marked, "doc_id").select("quality", "x").mapInArrow(tidy(moments), "place int, value double")
    rows = sums.groupBy("place").agg(F.sum("value").alias("value")).collect()  # one row per moment, whatever the input
    total = np.zeros(2 * (1 + size + size * size))
    for place, value in rows:
        total[place] = value
    total = total.reshape(2, -1)
    return discriminant(total[:, 0], total[:, 1 : 1 + size], total[:, 1 + size :].reshape(2, size, size), to_pooled, to_diagonal)


def score_quality(docs: DataFrame, model: QuadraticDiscriminant, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from
    ``threshold`` on)."""
    docs = short_batches(docs).drop("score", "predicted")
    at = docs.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            score = model.scores(text_statistics(batch.column(at)))
            predicted = (score >= threshold).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array(predicted)], [*batch.schema.names, "score", "predicted"])

    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return docs.mapInArrow(tidy(scored), schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A score for every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(docs, labels.where(~held_out))
    scores = score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scores.select("doc_id", "held_out", "score", "predicted")
