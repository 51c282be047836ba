import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sensorkit.llm.mixing import golden_step, mix_sources


def reshared(sizes, weights, share, most):
    """Hand out words by weight; cut sources at their limit and hand out the rest, until none is above."""
    target, full = {}, set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        total = sum(weights[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else left * weights[s] / total for s in sizes}
        above = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def corpus():
    """Invented documents of four sources and the null one, half of all in the first."""
    r = random.Random(5)
    return [(i, " ".join(["w"] * r.choice([1, 5, 60, 400])), r.choice(["a", "a", "a", "b", "c", None])) for i in range(400)] + [(500, None, "a"), (501, " \n", "b"), (502, "w " * 9000, "c"), (503, None, "empty")]


def test_takes_each_source_to_its_target(spark):
    docs = corpus()
    weights = {"a": 1.0, "b": 8.0, "c": 2.0, None: 1.0, "empty": 3.0}
    df = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, source string, slot string, size int")
    table = spark.createDataFrame([*weights.items()], "source string, weight double")
    mix = mix_sources(df, table, block=64)
    size = {i: len((t or "").split()) for i, t, _ in docs}
    source = {i: s for i, _, s in docs}
    sizes = Counter()
    for i, s in source.items():
        sizes[s] += size[i]
    target = reshared(dict(sizes), weights, 1.5, 2.0)
    rows = mix.documents.collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.size, r.source_size) == (size[r.id], sizes[source[r.id]])
        assert r.target == pytest.approx(target[source[r.id]])
    pieces = mix.pieces.collect()
    taken, words = Counter(), Counter()
    for p in pieces:
        assert 0 <= p.first_word and p.first_word + p.n_words <= size[p.id]
        taken[source[p.id]] += p.n_words
        words.update((p.id, k) for k in range(p.first_word, p.first_word + p.n_words))
    assert all(taken[s] == round(target[s]) for s in sizes)
    assert max(words.values()) <= 2
    assert sorted(pieces) == sorted(mix_sources(df.repartition(7), table, block=64).pieces.collect())
    # Each stretch of the schedule holds the sources in nearly their target shares.
    last = max(p.slot for p in pieces)
    early = sum(p.n_words for p in pieces if source[p.id] == "b" and p.slot <= last // 4)
    assert early == pytest.approx(target["b"] / 4, rel=0.1)


def test_sources_without_weight_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b", "x"), (2, "c", "y")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("x", 1.0)], "source string, weight double")
    mix = mix_sources(df, weights)
    assert {r.id for r in mix.pieces.collect()} == {1} and {r.id: r.target for r in mix.documents.collect()}[2] == 0
    none = mix_sources(df.limit(0), weights)
    assert none.documents.count() == none.pieces.count() == 0
    assert mix_sources(df, weights.limit(0)).pieces.count() == 0


@given(st.integers(1, 100_000))
def test_step_visits_every_place(slots):
    assert len({k * golden_step(slots) % slots for k in range(slots)}) == slots if slots < 500 else golden_step(slots) < slots
