"""Spelling variants: words that differ by one letter, with the rare form pointing to the frequent one.

A trie arranges the words by length and then by how many letters of each of ``GROUPS`` letter
groups they have.  One inserted, deleted or replaced letter changes these counts by a
surplus of one, a deficit of one, or both.  So the search for a word's neighbours goes down
the trie depth first and spends a budget of one each; only words at the leaves it reaches
are compared letter by letter.

The trie's upper part, whose nodes hold more than ``CELL_WORDS`` words, is small
and known to every task.  It tells to which cells below a word has to be sent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorkit.llm.cells import by_cell, rows_of_cells
from sensorkit.llm.storage import settle
from sensorkit.llm.words import BASE, mix, powers

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Letters belong to groups by their code; a word's vector is its length and its number of letters of each group.
GROUPS = 12
CELL_WORDS = 50_000
LEAF_WORDS = 96
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 100_000
#: Pairs or letters that are compared at once.
COMPARED = 1 << 21


def letter_runs(text: str) -> list[str]:
    """The text's runs of Latin letters; only A-Z become lower case."""
    return LETTERS.findall(text.encode().translate(LOWER).decode())


def count_words(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Return every ``word`` of the texts and how often it occurs, ``n``; null texts have none."""

    def count(batches):
        counts: Counter[str] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array([*counts], pa.string()), pa.array([*counts.values()], pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column("text"):
                counts.update(letter_runs(text.as_py() or ""))
                if len(counts) > COUNTED_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Words:
    """Words as one array of letters, with their vectors: the length and the letters of each group."""

    def __init__(self, words: pa.Array):
        self.letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        if self.letters.max(initial=0) < 256:
            self.letters = self.letters.astype(np.uint8)
        self.lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        owner = np.repeat(np.arange(len(words)) * GROUPS, self.lengths)
        counts = np.bincount(owner + self.letters % GROUPS, minlength=len(words) * GROUPS)
        self.vectors = np.concatenate([self.lengths[:, None], counts.reshape(-1, GROUPS)], axis=1).astype(np.int32)

    def matrix(self, which: np.ndarray, length: int, begin: int = 0) -> np.ndarray:
        """``length`` letters from ``begin`` on of each of these words."""
        return self.letters[self.starts[which][:, None] + np.arange(begin, begin + length)]


def _one_apart(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether words in the same row differ by exactly one letter; the lengths of the two sides differ by one at most."""
    if one.shape[1] == other.shape[1]:
        return (one != other).sum(axis=1) == 1
    long, short = (one, other) if one.shape[1] > other.shape[1] else (other, one)
    before = np.logical_and.accumulate(long[:, :-1] == short, axis=1).sum(axis=1)
    after = np.logical_and.accumulate((long[:, 1:] == short)[:, ::-1], axis=1).sum(axis=1)
    return before + after >= short.shape[1]


def near(words: Words, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a word of ``a`` and one of ``b`` that differ by exactly one letter; ``b``'s words have the same length.

    Such words have the first or the last half in common, so only those are compared letter by letter.
    """
    length = int(words.lengths[b[0]])
    half = max(0, length - 1) // 2
    weights = powers(BASE, half) if half else np.zeros(0, np.uint64)

    def halves(part: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        return words.matrix(part, half) @ weights, words.matrix(part, half, size - half) @ weights

    rows = max(1, COMPARED // (length + 1))
    for low in range(0, len(b), rows):
        others = b[low : low + rows]
        first, last = halves(others, length)
        for size in (length - 1, length, length + 1):
            same = a[words.lengths[a] == size]
            step = max(1, min(rows, COMPARED // len(others)))
            for begin in range(0, len(same), step):
                part = same[begin : begin + step]
                own_first, own_last = halves(part, size)
                x, y = np.nonzero((own_first[:, None] == first) | (own_last[:, None] == last))
                for k in range(0, len(x), rows):
                    p, q = part[x[k : k + rows]], others[y[k : k + rows]]
                    fits = _one_apart(words.matrix(p, size), words.matrix(q, length))
                    yield p[fits], q[fits]


def _spend(surplus: np.ndarray, deficit: np.ndarray, difference: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What words have spent at a node whose count is ``difference`` higher than theirs, and which of them can go on.

    The first count is the length: a longer word has a letter more and so no deficit, a shorter one no surplus.
    """
    more, less = np.maximum(difference, 0), np.maximum(-difference, 0)
    surplus, deficit = (surplus + less, deficit + more) if level == 0 else (surplus + more, deficit + less)
    return surplus, deficit, (surplus < 2) & (deficit < 2)


def search_cell(words: Words, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Near pairs of any of the words and one of ``own``, the words that this part of the trie holds."""
    own = own[np.lexsort(words.vectors[own].T[::-1])]
    nothing = np.zeros(len(words.lengths), np.int32)
    open_ = [(own, 0, np.arange(len(words.lengths)), nothing, nothing)]
    while open_:
        node, level, others, surplus, deficit = open_.pop()
        if level > GROUPS or level and len(node) <= LEAF_WORDS:
            yield from near(words, others, node)
            continue
        counts, theirs = words.vectors[node, level], words.vectors[others, level]
        cuts = [0, *(np.flatnonzero(np.diff(counts)) + 1).tolist(), len(node)]
        for begin, end in zip(cuts[:-1], cuts[1:]):
            more, less, able = _spend(surplus, deficit, counts[begin] - theirs, level)
            if able.any():
                open_.append((node[begin:end], level + 1, others[able], more[able], less[able]))


def _below(node: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Names of the nodes that these counts lead to."""
    return mix(node * BASE + count.astype(np.uint64) + np.uint64(1))


def _nodes(batches):
    """Numbers of words at all nodes of the trie, by node and the node above."""
    for batch in batches:
        vectors = Words(batch.column("word")).vectors
        above = np.zeros(len(vectors), np.uint64)
        for level in range(GROUPS + 1):
            node = _below(above, vectors[:, level])
            names, first, counts = np.unique(node, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(above[first].view(np.int64)), pa.array(counts)], ["node", "above", "words"])
            above = node


def _send(nodes: np.ndarray, large: np.ndarray):
    """Send words to all cells that may hold near words; ``own`` marks the cell where a word itself lies."""

    def send(batches):
        for batch in batches:
            vectors = Words(batch.column("word")).vectors
            which, node = np.arange(len(vectors)), np.zeros(len(vectors), np.uint64)
            surplus, deficit, own = np.zeros(len(vectors), np.int32), np.zeros(len(vectors), np.int32), np.ones(len(vectors), bool)
            for level in range(GROUPS + 1):
                following = []
                for difference in (-1, 0, 1):
                    more, less, able = _spend(surplus, deficit, np.full(len(which), difference), level)
                    below = _below(node, vectors[which, level] + difference)
                    place = np.minimum(np.searchsorted(nodes, below), len(nodes) - 1)
                    able &= nodes[place] == below
                    following.append([x[able] for x in (which, below, more, less, own & (difference == 0), large[place])])
                which, node, surplus, deficit, own, on = map(np.concatenate, zip(*following))
                done = ~on if level < GROUPS else np.ones(len(on), bool)
                rows = batch.take(pa.array(which[done]))
                yield pa.RecordBatch.from_arrays([pa.array(node[done].view(np.int64)), pa.array(own[done]), *rows.columns], ["cell", "own", "word", "n"])
                which, node, surplus, deficit, own = (x[on] for x in (which, node, surplus, deficit, own))

    return send


def _search(batches):
    """For each word of a cell, its number of near words there and the most frequent of them."""
    for rows in rows_of_cells(batches):
        rows = rows.combine_chunks()
        word, n, own = rows.column("word").combine_chunks(), rows.column("n").to_numpy(), rows.column("own").to_numpy()
        pairs = [*search_cell(Words(word), np.flatnonzero(own))]
        x, y = (np.concatenate(p) for p in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
        place = np.empty(len(word), np.int64)
        place[pc.sort_indices(word).to_numpy()] = np.arange(len(word))
        by = np.lexsort((place[y], -n[y], x))
        x, first, counts = np.unique(x[by], return_index=True, return_counts=True)
        form, number = np.full(len(word), -1), np.zeros(len(word), np.int64)
        form[x], number[x] = y[by][first], counts
        told = np.flatnonzero(own | (number > 0))
        form = pa.array(form[told], mask=form[told] < 0)
        columns = [word.take(pa.array(told)), pa.array(n[told]), pa.array(number[told]), word.take(form), rows.column("n").combine_chunks().take(form)]
        yield pa.RecordBatch.from_arrays(columns, ["word", "n", "n_near", "form", "form_n"])


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one; every pass doubles the steps taken."""
    roots = settle(forms.select("word", F.col("form").alias("root")))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = settle(roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        if roots.where("further is not null").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("further")


def spelling_variants(counts: DataFrame, *, ratio: float = 2.0) -> DataFrame:
    """Group words that differ by one letter, from a table of distinct words and their frequency (``word``, ``n``).

    Return for every word ``n``, ``n_near``: the number of words that differ by exactly one
    inserted, deleted or replaced letter; ``form`` and ``form_n``: the most frequent of these (of
    several the first in code-point order) if it is at least ``ratio`` (above 1) times as frequent as the word, else
    null; ``root``: where the forms lead in the end, the word itself if it has none.  Null words and words
    without a frequency are left out; other columns are ignored; an empty table gives an empty one.
    """
    words = settle(counts.select("word", "n").where("word is not null and n is not null"))
    nodes = settle(words.select("word").mapInArrow(_nodes, "node long, above long, words long").groupBy("node", "above").agg(F.sum("words").alias("words")))
    large = nodes.where(F.col("words") > CELL_WORDS)
    # Only nodes below large ones: a few for every CELL_WORDS words.
    upper = nodes.join(large.select(F.col("node").alias("above")), "above", "left_semi").unionByName(nodes.where("above = 0")).select("node", "words").toPandas()
    names = upper["node"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(names)
    sent = words.mapInArrow(_send(names[order], upper["words"].to_numpy()[order] > CELL_WORDS), "cell long, own boolean, word string, n long") if len(names) else words.selectExpr("0L cell", "true own", "word", "n")
    told = by_cell(sent).mapInArrow(_search, "word string, n long, n_near long, form string, form_n long")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    found = told.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    form = F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct("best.form", (-F.col("best.less")).alias("form_n")))
    found = settle(found.withColumn("best", form).select("word", "n", "n_near", "best.form", "best.form_n"))
    return found.join(_roots(found.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
