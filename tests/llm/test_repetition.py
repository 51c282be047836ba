import random

import numpy as np
import pytest

from sensorkit.llm.repetition import WaveletTree, find_repetition, periodic_runs


def plain_runs(words, least=12):
    """Runs by comparing all words one period apart."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i < len(words) - q and words[i] == words[i + q]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + q - start >= max(least, 2 * q):
                    found.setdefault((start, i + q), q)
                start = None
    return sorted((s, q, e) for (s, e), q in found.items())


def words_of(kind, rng):
    n = rng.randrange(150)
    if kind == "random":
        return [rng.randrange(rng.choice((1, 2, 3, 50))) for _ in range(n)]
    if kind == "fibonacci":
        a, b = [0], [0, 1]
        while len(b) < n:
            a, b = b, b + a
        return b[: n + 1]
    if kind == "touching":  # squares around a point where one repetition meets another
        p = rng.randrange(2, 12)
        return [0, 1] * p + [1, 0] * p
    words = []
    while len(words) < n:
        part = [rng.randrange(4) for _ in range(rng.randrange(1, 25))]
        words += part * rng.randrange(1, 6) + part[: rng.randrange(len(part))]
    return words


@pytest.mark.parametrize("kind", ["random", "fibonacci", "touching", "repeats"])
def test_runs_equal_plain_comparison(kind):
    rng = random.Random(kind)
    for _ in range(60):
        texts = [words_of(kind, rng) for _ in range(rng.randrange(1, 8))]
        bounds = np.cumsum([0, *map(len, texts)])
        runs = periodic_runs(np.array([w for t in texts for w in t], np.int64), bounds)
        expected = [(s + b, q, e + b) for t, b in zip(texts, bounds.tolist()) for s, q, e in plain_runs(t)]
        assert [*zip(runs.start.tolist(), runs.period.tolist(), runs.end.tolist())] == expected


def test_wavelet_tree():
    rng = np.random.default_rng(1)
    values = rng.permutation(100)
    tree = WaveletTree(values)
    begin, end = np.sort(rng.integers(0, 101, (2, 500)), axis=0)
    x = rng.integers(0, 300, 500)
    assert tree.smaller(begin, end, x).tolist() == [int((values[a:b] < y).sum()) for a, b, y in zip(begin, end, x)]
    some = begin < end
    begin, end = begin[some], end[some]
    k = rng.integers(0, end - begin)
    assert tree.kth(begin, end, k).tolist() == [int(np.sort(values[a:b])[c]) for a, b, c in zip(begin, end, k)]


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 1), (3, " \n\t", 1), (None, "ab " * 12, 1), (4, "é x\u0085 " * 30_000, 1), (4, "no repeats", 1), (4, "no repeats", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in find_repetition(docs).collect()]
    assert found == [
        (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (None, 12, [(0, 12, 1)], "ab"), (4, 30_000, [(0, 30_000, 1)], "é x\u0085"),
        (4, 2, [], "no repeats"), (4, 2, [], "no repeats"),
    ]
    assert find_repetition(docs.limit(0)).collect() == []
