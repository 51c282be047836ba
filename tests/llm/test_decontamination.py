import re

import pytest

from sensorkit.llm import decontamination
from sensorkit.llm.decontamination import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window):
    """Try every window of every item at every place."""
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            n = min(window, len(v))
            for i in range(len(v) - n + 1 if n else 0):
                for at in range(len(w) - n + 1):
                    if w[at : at + n] == v[i : i + n]:
                        hit |= {*range(at, at + n)}
                        found.add(item_id)
        out.append((doc_id, len(w), tuple(sorted(hit)), tuple(sorted(found - {None}))))
    return sorted(out, key=repr)


ITEMS = [
    (1, "one two three four five six seven"),
    (2, "The Cat"),
    (3, None),
    (4, "..."),
    (5, "six seven eight nine ten eleven"),
    (None, "a a a a a a"),
    (5, "repeated id with another text entirely"),
    (7, "Ünder Straße"),
]
DOCS = [
    (1, "zero One, two THREE four five six seven eight nine ten eleven twelve"),
    (2, "the cat the cat sat. the. cat"),
    (3, None),
    (4, ""),
    (5, "a a a a a a a b a a"),
    (6, "one two three"),
    (7, "the"),
    (8, "cat one two three four"),
    (9, "ünder straße Ünder Straße under"),
    (9, "ünder straße Ünder Straße under"),
    (10, "with another text entirely " * 3000),
]


@pytest.mark.parametrize("block_words", [2_000_000, 8])
@pytest.mark.parametrize("window", [1, 4, 10])
def test_equals_brute_force(spark, monkeypatch, window, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    docs = spark.createDataFrame([(*d, "x", 1) for d in DOCS], "doc_id long, text string, items string, n_words int")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = find_benchmark_passages(docs, items, window=window).collect()
    got = [(r.doc_id, r.n_words, tuple(i for s in r.spans for i in range(s.begin, s.end)), tuple(sorted(r["items"]))) for r in rows]
    assert sorted(got, key=repr) == brute_force(DOCS, ITEMS, window)


def test_long_items_are_searched_in_pieces(spark, monkeypatch):
    sizes, shingles = [], decontamination._shingles
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 20)
    monkeypatch.setattr(decontamination, "_shingles", lambda windows: sizes.append(len(windows.words)) or shingles(windows))
    item = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(50)]
    texts = [(i, " ".join(["x", *item[i : i + 4], "y"])) for i in range(47)]
    rows = find_benchmark_passages(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"), window=4).collect()
    assert [([tuple(s) for s in r.spans], r["items"]) for r in rows] == [([(1, 5)], [1])] * 47
    assert max(sizes) <= 20


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_benchmark_passages(docs.limit(0), items).count() == 0
    rows = find_benchmark_passages(docs, items.limit(0)).collect()
    assert len(rows) == len(DOCS) and not any(r.spans or r["items"] for r in rows)
    assert {r.doc_id: r.n_words for r in rows}[1] == 13


def test_short_items_can_be_left_out(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = find_benchmark_passages(docs, items, min_item_words=3).collect()
    assert {r.doc_id for r in rows if r.spans} == {1, 5}
