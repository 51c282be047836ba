import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorkit.llm import top_k
from sensorkit.llm.top_k import threshold_search, top_inner_products


def brute_force(vectors, queries, k):
    out = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [8192, 16])
def test_equals_scores_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "CANDIDATES", block)
    monkeypatch.setattr(top_k, "QUERIES", block)
    monkeypatch.setattr(top_k, "FIRST_DEPTH", 2)
    r = np.random.default_rng(2)
    vectors = {i: r.integers(-9, 9, 6).tolist() for i in range(300)} | {i: [3, 3, 3, 0, 0, 1] for i in range(300, 400)}
    vectors |= {400: [], 401: [5], 402: [0] * 6}
    odd = [(500, None), (501, [1, None]), (None, [99] * 6), (5, vectors[5])]
    df = spark.createDataFrame([(i, v, 0, "x") for i, v in [*vectors.items(), *odd]], "vec_id long, vector array<long>, id int, score string")
    got = top_inner_products(df, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == brute_force(vectors, [i for i in vectors if i % 10 == 0], 5)


def test_stops_early_and_is_exact_for_large_numbers():
    r = np.random.default_rng(1)
    vectors = np.r_[r.integers(-3, 3, (5000, 4)), [[90, 90, 90, 90]] * 6]
    for scale in (1, 2**24 + 1, 2**29 + 3):
        v = vectors * scale
        rows, ids, scores = threshold_search(v[-1:], np.array([5005]), v, np.arange(len(v)), 5)
        assert ids.tolist() == [*range(5000, 5005)] and {int(s) for s in scores} == {4 * (90 * scale) ** 2}


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in top_inner_products(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2)]
    assert top_inner_products(df.where("vec_id = 0"), F.lit(True)).count() == 0
    assert top_inner_products(df.limit(0), F.lit(True)).count() == 0


def test_scores_beyond_64_bits(spark):
    rows = [(0, [2**40] * 64), (1, [2**40] * 64), (2, [2**40 + 1] * 64), (3, [-(2**62)] * 64), (4, [1] * 64)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = top_inner_products(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 2**63 - 1), (1, 2**63 - 1), (4, 2**46), (3, -(2**63))]
