"""Toxicity from a weighted lexicon.

Text is folded first: letters lose their case and width, invisible characters go,
look-alike letters of other scripts and digits or signs that stand for letters become
plain letters, and everything else that is no letter becomes a blank.  An Aho-Corasick
automaton then finds all terms of the lexicon at once, at the starts of words; accents
hide none of the built-in ones.  Terms inside an exception phrase do not count.  The sum of
the weights, normalised by the text's length, gives the score.

The lexicon starts from ``TERMS`` and learns more terms, in any language, and
all weights from labelled documents.
"""

from __future__ import annotations

import math
import unicodedata
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: English insults that count before anything is learnt.
TERMS = ("asshole", "bastard", "bitch", "clown", "coward", "creep", "cretin", "degenerate", "disgusting", "dumbass", "fool", "freak", "fuck", "idiot", "imbecile", "loser", "lunatic", "moron", "pathetic", "pervert", "pig", "retard", "scum", "shit", "slut", "stupid", "trash", "vermin", "whore", "worthless")

#: Harmless phrases that hold a term.
EXCEPTIONS = ("clown fish", "fool proof", "guinea pig", "pig iron", "sore loser", "trash bag", "trash bin", "trash can", "trash collection")

#: Letters of other scripts that look like Latin ones, and digits and signs that stand for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "ѕ": "s", "т": "t", "у": "y", "х": "x",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}

STEM_LENGTHS = range(4, 9)


class _Folding(dict):
    def __missing__(self, code: int) -> str:
        char = chr(code)
        hidden = unicodedata.category(char) in ("Mn", "Cf")  # marks on other characters, and characters without width
        self[code] = "" if hidden else LOOKALIKES.get(char) or (char if char.isalpha() else " ")
        return self[code]


class _Bases(dict):
    """Letters without their accents, one for one."""

    def __missing__(self, code: int) -> str:
        self[code] = unicodedata.normalize("NFD", chr(code))[0]
        return self[code]


_FOLDING, _BASES = _Folding(), _Bases()


def fold(text: str) -> str:
    """Folded text with a blank before its first word."""
    return " " + unicodedata.normalize("NFKC", text).lower().translate(_FOLDING)


@dataclass
class Lexicon:
    """Weights of terms that begin a word, exception phrases, and the logistic function from density to score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    base: float = -2.0

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        return self._finding(self.weights)

    @cached_property
    def plain_automaton(self) -> ahocorasick.Automaton:
        """Finds only ``TERMS``, in texts without accents: words learnt in other languages need theirs."""
        return self._finding({t: self.weights[t] for t in TERMS if t in self.weights})

    def _finding(self, weights: dict[str, float]) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(phrase), None))
        for term, weight in weights.items():
            found.add_word(fold(term), (len(term), weight))
        if len(found):
            found.make_automaton()
        return found

    def hits(self, text: str) -> list[tuple[int, float]]:
        """Place and weight of the heaviest term at each word that has one."""
        folded = fold(text)
        plain = folded.translate(_BASES)
        best: dict[int, float] = {}
        spared: list[tuple[int, int]] = []
        for automaton, text in ((self.automaton, folded), (self.plain_automaton, plain if plain != folded else "")):
            for end, (size, weight) in automaton.iter(text) if len(automaton) else ():
                if weight is None:
                    spared.append((end - size, end))
                else:
                    best[end - size] = max(weight, best.get(end - size, -math.inf))
        spared.sort()
        starts, ends = [a for a, _ in spared], [0, *accumulate((b for _, b in spared), max)]
        return [(at, w) for at, w in sorted(best.items()) if at >= ends[bisect_right(starts, at)]]

    def density(self, text: str) -> tuple[float, int]:
        """Sum of the weights over the square root of the length in units of 1000 characters (one at least), and number of hits."""
        hits = self.hits(text)
        return sum(w for _, w in hits) / math.sqrt(max(1.0, len(text) / 1000)), len(hits)

    def score(self, density: float) -> float:
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, self.base + self.slope * density))))


def stems(text: str) -> set[str]:
    """Beginnings of the text's words, and the whole words, each followed by a blank."""
    words = set(fold(text).split())
    return {w[:k] for w in words for k in STEM_LENGTHS if len(w) >= k} | {w + " " for w in words if len(w) < STEM_LENGTHS[-1]}


def _sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, per_class: int) -> DataFrame:
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null")
    order = F.xxhash64("id")
    chosen = marked.where("label = 1").orderBy(order).limit(per_class).union(marked.where("label = 0").orderBy(order).limit(per_class))
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").join(F.broadcast(chosen), "id")


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and base by Newton's method, with a small penalty that keeps separable classes finite."""
    features, beta = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        slope = features.T @ (y - p) - 0.01 * beta
        beta += np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def learn_lexicon(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", per_class: int = 4000, min_docs: int = 2) -> Lexicon:
    """Learn terms and weights from up to ``per_class`` labelled documents of each class.

    Terms that begin words of toxic documents far more often than others' are
    candidates.  They are taken one by one, each time the one that explains most
    toxic documents that no term has explained yet, so copies of a document do not
    fill the lexicon with its words.  The choice ends when no term explains
    ``min_docs`` more.  Without labelled documents of both classes,
    ``TERMS`` alone make the lexicon.
    """
    sample = _sample(docs, labels, id_col, text_col, label_col, per_class).select("id", "label", "text")
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon(dict.fromkeys(TERMS, 3.0))

    def count(batches):
        totals = Counter()
        for batch in batches:
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text")):
                totals.update((s, label) for s in stems(text.as_py()))
        items = [*totals]
        yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in items], pa.string()), pa.array([y for _, y in items], pa.int32()), pa.array([*totals.values()], pa.int64())], ["stem", "label", "n"])

    counts = sample.select("label", "text").mapInArrow(count, "stem string, label int, n long")
    number = lambda label: F.coalesce(F.sum(F.when(F.col("label") == label, F.col("n"))), F.lit(0))
    known = {t[: STEM_LENGTHS[-1]] for t in TERMS} | {t + " " for t in TERMS}
    weight = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    terms = counts.groupBy("stem").agg(number(1).alias("t"), number(0).alias("c")).withColumn("weight", weight)
    chosen = terms.where((F.col("t") >= min_docs) & (F.col("weight") > math.log(10))).select("stem", "weight").collect()
    seen = {r.stem: r.weight for r in terms.where(F.col("stem").isin(*known)).collect()}
    weights = {t: seen.get(t[: STEM_LENGTHS[-1]], seen.get(t + " ", 3.0)) for t in TERMS}

    candidates = {r.stem: r.weight for r in chosen if r.stem not in known}
    explained = {s for s, w in seen.items() if w > math.log(10)}

    def explain(batches):
        for batch in batches:
            found = [stems(t.as_py()) for t in batch.column("text")]
            lists = [[] if s & explained else sorted(s & candidates.keys()) for s in found]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(lists, pa.list_(pa.string()))], ["label", "stems"])

    open_ = [{*r.stems} for r in sample.where("label = 1").select("label", "text").mapInArrow(explain, "label int, stems array<string>").collect()]
    gains = Counter(s for d in open_ for s in d)
    while gains := Counter({s: n for s, n in gains.items() if n >= min_docs}):
        best = max(gains, key=lambda s: (gains[s] * candidates[s], len(s), s))
        weights[best] = candidates[best]
        for d in open_:
            if best in d:
                gains.subtract(d)
                d.clear()

    lexicon = Lexicon(weights)

    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([lexicon.density(t.as_py())[0] for t in batch.column("text")], pa.float64())], ["label", "density"])

    rows = sample.select("label", "text").mapInArrow(measure, "label int, density double").collect()
    slope, base = _fit_logistic(np.array([r.density for r in rows]), np.array([r.label for r in rows], float))
    return Lexicon(weights, slope=slope, base=base)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, ``score`` from 0 to 1, ``n_terms``) for every row; null texts count as empty, other columns are ignored."""

    def score(batches):
        for batch in batches:
            found = [lexicon.density(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([lexicon.score(d) for d, _ in found], pa.float64()), pa.array([n for _, n in found], pa.int64())], ["id", "score", "n_terms"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(score, f"id {kind}, score double, n_terms long").withColumnRenamed("id", id_col)
