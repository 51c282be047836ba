"""Quality classifier: regularised quadratic discriminant over document statistics.

Each document becomes a short vector of transformed statistics of its whole
text.  Each class is a normal distribution whose covariance is drawn towards
the pooled one and towards a multiple of the identity.  The score is the
logistic function of the difference of the two log densities, computed from
Mahalanobis distances with the Cholesky factors kept in the model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorkit.llm.words import buffers, hashed_words, mix, ngrams, text_slices

#: Kinds of bytes that are counted, by their bytes in ASCII.
KINDS = {
    "space": b" \t\r",
    "line": b"\n",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".,;:",
    "shout": b"!?",
    "quote": b"'\"()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = (*KINDS, "other", "words", "word_length", "distinct_words", "distinct_pairs", "line_length")

_KIND = np.full(256, len(KINDS), np.uint8)
for _k, _bytes in enumerate(KINDS.values()):
    _KIND[list(_bytes)] = _k
_KIND[0x80:0xC0] = len(KINDS) + 1  # later bytes of a character


def _distinct(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Number of different hashes that each text has."""
    keys = np.sort((mix(hashes) >> np.uint64(24)) | (owner.astype(np.uint64) << np.uint64(40)))
    fresh = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return np.bincount((keys[fresh] >> np.uint64(40)).astype(np.int64), minlength=n)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; an empty text counts as one without any character."""
    data, offsets = buffers(texts)
    n, kinds = len(texts), _KIND[data]
    counts = np.empty((n, len(KINDS) + 1))
    for k in range(len(KINDS) + 1):
        counts[:, k] = np.diff(np.r_[0, np.cumsum(kinds == k)][offsets])
    chars = counts.sum(axis=1)
    words, bounds = hashed_words(texts)
    n_words = np.diff(bounds)
    owner = np.repeat(np.arange(n), n_words)
    inside = counts[:, [2, 3, 4, -1]].sum(axis=1)
    pairs = ngrams(words, 2)
    same_text = owner[1:] == owner[:-1]
    n_pairs = np.maximum(n_words - 1, 0)
    shares = counts / np.maximum(chars, 1)[:, None]
    out = [
        *np.arcsin(np.sqrt(shares)).T,
        np.log1p(n_words) / 4,
        np.log1p(inside / np.maximum(n_words, 1)),
        # Texts repeat words more the longer they are; a power of the length evens that out.
        _distinct(words, owner, n) / np.maximum(n_words, 1) ** 0.85,
        (_distinct(pairs[same_text], owner[1:][same_text], n) + 1) / (n_pairs + 1),
        np.log1p(chars / (counts[:, 1] + 1)) / 4,
    ]
    return np.stack(out, axis=1)


def document_statistics(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (``id``, ``stats``) for every row; null texts count as empty, other columns are ignored."""

    def compute(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = statistics(part.column("text"))
                stats = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel(), pa.float32()))
                yield pa.RecordBatch.from_arrays([part.column("id"), stats], ["id", "stats"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(compute, f"id {kind}, stats array<float>")


@dataclass
class QuadraticDiscriminant:
    """Two normal distributions; ``factors`` are inverse Cholesky factors of the covariances."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_moments(cls, count: np.ndarray, sums: np.ndarray, squares: np.ndarray, pooling: float, ridge: float) -> QuadraticDiscriminant:
        """Fit from each class's count, sum and sum of outer products; a class without rows gets the pooled distribution."""
        d = sums.shape[1]
        total = max(count.sum(), 1)
        weight = np.maximum(count, 1)
        means = np.where(count[:, None] > 0, sums / weight[:, None], sums.sum(axis=0) / total)
        own = squares / weight[:, None, None] - means[:, :, None] * means[:, None, :]
        own[count == 0] = 0
        pooled = (own * count[:, None, None]).sum(axis=0) / total
        mixed = (1 - pooling) * own + pooling * pooled
        mixed[count == 0] = pooled
        level = np.trace(mixed, axis1=1, axis2=2) / d
        mixed = (1 - ridge) * mixed + (ridge * level + 1e-6)[:, None, None] * np.eye(d)
        lower = np.linalg.cholesky(mixed)
        prior = np.log((count + 1) / (count.sum() + 2))
        return cls(means, np.linalg.inv(lower), prior - np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(axis=1))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = [o - 0.5 * (((rows - m) @ f.T) ** 2).sum(axis=1) for m, f, o in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, len(STATISTICS)).astype(np.float64)


def fit_quality(stats: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", label_col: str = "quality", pooling: float = 0.05, ridge: float = 0.01) -> QuadraticDiscriminant:
    """Fit on the documents that ``labels`` marks 0 or 1; other labels, null too, are left out.

    Each task adds up its rows' moments, so the driver sees a few hundred sums.
    """
    d = len(STATISTICS)
    size = 1 + d + d * d

    def moments(batches):
        sums = np.zeros((2, size))
        for batch in batches:
            rows, label = _rows(batch.column("stats")), np.asarray(batch.column("label"))
            for k in (0, 1):
                x = rows[label == k]
                sums[k] += np.r_[len(x), x.sum(axis=0), (x.T @ x).ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(2 * size)), pa.array(sums.ravel())], ["k", "value"])

    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    rows = stats.join(marked, "id").select("stats", "label").mapInArrow(moments, "k long, value double").groupBy("k").agg(F.sum("value").alias("value")).collect()
    sums = np.zeros(2 * size)
    for r in rows:
        sums[r.k] = r.value
    sums = sums.reshape(2, size)
    return QuadraticDiscriminant.from_moments(sums[:, 0], sums[:, 1 : d + 1], sums[:, d + 1 :].reshape(2, d, d), pooling, ridge)


def score_quality(stats: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """Return (``id``, ``score``) for every row of ``document_statistics``."""

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(_rows(batch.column("stats"))))], ["id", "score"])

    return stats.select("id", "stats").mapInArrow(score, f"id {stats.schema['id'].dataType.simpleString()}, score double")


def quality_of(text: Column, model: QuadraticDiscriminant) -> Column:
    """Score of a text column, for filters that keep a table's other columns where they are."""

    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.zeros(0), *(model.score(statistics(part.column("text"))) for part in text_slices(batch, "text"))]))

    return F.arrow_udf(score, "double")(text)
