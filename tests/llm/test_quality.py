import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorkit.llm.quality import STATISTICS, QuadraticDiscriminant, document_statistics, fit_quality, quality_of, score_quality, statistics


def corpus(n=600):
    """Invented documents: sentences (1) and lines of signs, shouting or repeats (0)."""
    r = random.Random(8)
    word = lambda: "".join(r.choices("abcdefghij", k=r.randint(2, 9)))
    out = []
    for i in range(n):
        words = [word() for _ in range(r.randint(30, 200))]
        good = i % 3 > 0
        if not good:
            words = r.choice([[w + "$$" for w in words], [w.upper() + "!!" for w in words], words[:4] * 30])
        out.append((i, " ".join(words).capitalize() + ".", int(good)))
    return out


def test_learns_to_tell_documents_apart(spark):
    docs = corpus()
    df = spark.createDataFrame([(i, t, "x", 0) for i, t, _ in docs], "doc_id long, text string, stats string, label int")
    labels = spark.createDataFrame([*((i, y) for i, _, y in docs if i % 2), (0, None), (2, 7), (None, 1)], "doc_id long, quality int")
    stats = document_statistics(df)
    model = fit_quality(stats, labels)
    scores = {r.id: r.score for r in score_quality(stats, model).collect()}
    held_out = [(scores[i] >= 0.5) == y for i, _, y in docs if i % 2 == 0]
    assert np.mean(held_out) > 0.97
    same = df.select("doc_id", quality_of(F.col("text"), model).alias("score")).collect()
    assert {r.doc_id: r.score for r in same} == pytest.approx(scores)


def test_scores_are_those_of_two_normal_distributions():
    r = np.random.default_rng(3)
    classes = [r.normal(size=(200, 3)) @ r.normal(size=(3, 3)), r.normal(1, 2, size=(400, 3))]
    moments = np.array([len(x) for x in classes], float), np.stack([x.sum(axis=0) for x in classes]), np.stack([x.T @ x for x in classes])
    model = QuadraticDiscriminant.from_moments(*moments, pooling=0.0, ridge=0.0)
    x = r.normal(size=(50, 3))
    density = []
    for k, rows in enumerate(classes):
        cov, d = np.cov(rows.T, bias=True) + 1e-6 * np.eye(3), x - rows.mean(axis=0)
        density.append(np.log((len(rows) + 1) / 602) - 0.5 * np.linalg.slogdet(cov)[1] - 0.5 * np.einsum("ij,jk,ik->i", d, np.linalg.inv(cov), d))
    assert model.score(x) == pytest.approx(1 / (1 + np.exp(density[0] - density[1])))


def test_odd_texts_and_missing_labels(spark):
    rows = statistics(pa.array([None, "", "\n\n", "a", "ü" * 10, "word " * 300_000]))
    assert rows.shape == (6, len(STATISTICS)) and np.isfinite(rows).all() and (rows[0] == rows[1]).all()
    df = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    stats = document_statistics(df)
    assert [r.score for r in score_quality(stats, fit_quality(stats, none)).collect()] == [0.5] * 4
    one = fit_quality(stats, spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int"))
    assert all(r.score > 0.5 for r in score_quality(stats, one).collect())
    assert score_quality(document_statistics(df.limit(0)), one).count() == 0
