import random

import pytest

from sensorkit.llm import spelling
from sensorkit.llm.spelling import count_words, spelling_variants


def neighbours(word, letters):
    shorter = {word[:k] + word[k + 1 :] for k in range(len(word))}
    longer = {word[:k] + c + word[k:] for k in range(len(word) + 1) for c in letters}
    replaced = {word[:k] + c + word[k + 1 :] for k in range(len(word)) for c in letters}
    return (shorter | longer | replaced) - {word}


def plain(counts, ratio=2.0):
    """Variants by generating all words one letter away."""
    letters = {c for w in counts for c in w}
    near = {w: sorted((-counts[v], v) for v in neighbours(w, letters) if v in counts) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= ratio * n else None for w, n in counts.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {(w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


@pytest.mark.parametrize("cell", [50_000, 100, 3])
def test_variants_equal_generated_neighbours(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    rng = random.Random(cell)
    counts = {"".join(rng.choices("abcmnoxé", k=rng.choice((1, 3, 4, 4, 5, 6)))): int(3 * rng.paretovariate(0.6)) for _ in range(1500)}
    counts |= {"жук": 7, "жуки": 3, "𝒳y": 8, "𝒳": 2, "": 1, "long" * 20: 9, "long" * 20 + "g": 2}
    table = spark.createDataFrame([*counts.items(), (None, 3), ("null", None)], "word string, n long").repartition(3)
    found = spelling_variants(table).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(found) == len(counts) and {*map(tuple, found)} == plain(counts)


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 2)
    docs = spark.createDataFrame([("Éa ÉA éA, b-B",), (None,), ("",), ("b1b жb",)], "text string").withColumnRenamed("text", "body")
    assert {*map(tuple, count_words(docs, text_col="body").collect())} == {("Éa", 2), ("éa", 1), ("b", 5)}


def test_very_long_words(spark):
    long = "long" * 100_000
    found = spelling_variants(spark.createDataFrame([(long, 9), (long + "g", 2), ("x" + long[1:], 3), (long[::-1], 1)], "word string, n long"))
    assert {(r.n, r.n_near, r.form_n, r.root == long) for r in found.collect()} == {(9, 2, None, True), (2, 1, 9, True), (3, 1, 9, True), (1, 0, None, False)}


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long, form int")).collect() == []
