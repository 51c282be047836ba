import random
import time

import pytest

from sensorkit.llm.toxicity import Lexicon, fold, learn_lexicon, score_toxicity


def corpus(n=400):
    """Invented documents; toxic ones hold an insult of the list or one in an invented language, ``krobat`` with endings."""
    r = random.Random(6)
    word = lambda: "".join(r.choices("abcdefghij", k=r.randint(3, 8)))
    out = []
    for i in range(n):
        words = [word() for _ in range(r.randint(20, 150))]
        if i % 4 == 0:
            for _ in range(3):
                words.insert(r.randrange(len(words)), r.choice(["krobat" + word(), "1D10T"]))
        out.append((i, " ".join(words), int(i % 4 == 0)))
    return out


def test_learns_terms_of_any_language(spark):
    docs = corpus()
    df = spark.createDataFrame([(i, t, 9) for i, t, _ in docs], "doc_id long, text string, score int")
    labels = spark.createDataFrame([*((i, y) for i, _, y in docs if i % 3), (None, 1), (3, None)], "doc_id long, toxic int")
    lexicon = learn_lexicon(df, labels)
    assert any(t.startswith("krob") for t in lexicon.weights)
    scores = {r.doc_id: r.score for r in score_toxicity(df, lexicon).collect()}
    assert all((scores[i] >= 0.5) == y for i, _, y in docs if i % 3 == 0)


def test_copies_of_a_long_document_leave_room_for_rarer_terms(spark):
    """Invented documents: 30 copies of a long toxic one, and five with an insult in an invented language."""
    r = random.Random(2)
    word = lambda: "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=9))
    long = " ".join(word() for _ in range(1200))
    texts = [(long, 1)] * 30 + [(f"{word()} krobat {word()}", 1) for _ in range(5)] + [(f"{word()} {word()}", 0) for _ in range(100)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)], "doc_id long, toxic int")
    assert any(t.startswith("krob") for t in learn_lexicon(docs, labels).weights)


@pytest.mark.parametrize(
    "text,hits",
    [
        ("You IDIOT!", [4]), ("an 1d10t", [3]), ("іdіоt", [0]), ("$tupid", [0]), ("idiotic", [0]), ("videot nonidiot", []),
        ("a trash can", []), ("trash, trash can", [0]), ("", []), ("stupid stupid", [0, 7]),
        ("ｉｄｉｏｔ", [0]), ("an ídíöt", [3]), ("i\u0301diot", [0]), ("id\u200biot", [0]), ("a trásh can", []),
    ],
)
def test_finds_disguised_terms_but_spares_exceptions(text, hits):
    lexicon = Lexicon({"idiot": 2.0, "stupid": 1.0, "trash": 1.0, "stup": 0.5})
    assert [at for at, _ in lexicon.hits(text)] == hits


def test_hits_equal_a_plain_search():
    lexicon = Lexicon({"abc": 1.0, "ab": 3.0, "cab ": 2.0, "b": 1.0}, exceptions=("ab cab",))
    r = random.Random(1)
    for _ in range(300):
        text = "".join(r.choices("abc ", k=30))
        folded = fold(text)
        spared = [k for k in range(len(text)) if folded.startswith(" ab cab", k)]
        expected = []
        for k in range(len(text)):
            found = [w for t, w in lexicon.weights.items() if folded.startswith(" " + t, k)]
            if found and not any(a <= k < a + 6 for a in spared):
                expected.append((k, max(found)))
        assert lexicon.hits(text) == expected


def test_many_exceptions_take_time_in_proportion():
    lexicon, begin = Lexicon({"trash": 1.0}), time.monotonic()
    assert lexicon.hits("trash can " * 100_000 + "trash") == [(1_000_000, 1.0)]
    assert time.monotonic() - begin < 5


def test_odd_rows_and_missing_labels(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "idiot"), (3, "calm " * 200_000)], "doc_id long, text string")
    lexicon = learn_lexicon(df, spark.createDataFrame([], "doc_id long, toxic int"))
    rows = score_toxicity(df, lexicon).collect()
    assert [r.n_terms for r in rows] == [0, 0, 0, 1, 0] and [r.score > 0.5 for r in rows] == [False, False, False, True, False]
    assert score_toxicity(df.limit(0), lexicon).count() == 0
