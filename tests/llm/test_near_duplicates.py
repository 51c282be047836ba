import random
import re

import pytest

from sensorkit.llm import near_duplicates as module
from sensorkit.llm.near_duplicates import near_duplicates, runs_for, survival


def shingles(text, n):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def brute_force(docs, n=5, similarity=0.8):
    """Compare all pairs of documents."""
    sets = {i: shingles(t, n) for i, t in docs}
    near = {i: {j for j in sets if j != i and sets[i] and sets[j] and len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j])} for i in sets}
    out = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (min(seen), len(near[i]))
    return out


def corpus(seed, groups, size):
    """Invented documents: unrelated ones, exact copies, and copies with some words replaced."""
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(4000)]
    line = " ".join(r.choices(vocabulary, k=12))
    docs = []
    for _ in range(groups):
        base = r.choices(vocabulary, k=r.randint(20, 120))
        for k in range(r.randint(1, size)):
            w = list(base)
            for _ in range(r.choice([0, 0, 1, 2, 4, 8])):
                w[r.randrange(len(w))] = r.choice(vocabulary)
            docs.append(" ".join(w) + (f" {line}" if r.random() < 0.5 else ""))
    r.shuffle(docs)
    return [*enumerate(docs)]


ODD = [(10_001, None), (10_002, ""), (10_003, "!!"), (10_004, "two words"), (10_005, "Two, words"), (10_006, "two"), (10_007, "long text " * 20_000)]


@pytest.mark.parametrize("block", [1024, 8])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    docs = corpus(3, 60, 12) + ODD
    df = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, id int, class_id string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(df, recall=0.9999).collect()}
    assert got == brute_force(docs)


def test_sparse_links_in_a_group_of_several_blocks(spark, monkeypatch):
    """Invented documents of one template, too different to be linked, but for pairs that differ in their last word."""
    monkeypatch.setattr(module, "BLOCK", 8)
    template = " ".join(f"t{i}" for i in range(100))
    docs = [(2 * k + j, f"{template} " + " ".join(f"own{k}x{i}" for i in range(14)) + f" end{j}") for k in range(30) for j in range(2)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(df, recall=0.9999).collect()}
    assert got == brute_force(docs) == {i: (i - i % 2, 1) for i, _ in docs}


def test_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    assert sorted(near_duplicates(df).collect(), key=str) == [(1, 1, 1), (2, 1, 1), (None, None, 0)]
    assert near_duplicates(df.limit(0)).count() == 0


def test_runs_reach_the_recall():
    assert 1 - (1 - survival(0.8, module.DEPTH)) ** runs_for(0.8, 0.999) >= 0.999
