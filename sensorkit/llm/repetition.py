"""Runs of words that repeat periodically, and texts without the repeats.

A run is a longest stretch of words in which words one period apart are the
same, at least twice through.  All runs of many texts are found together by
internal pattern matching:

* Blocks of 4, 8, 16, ... words are ranked by doubling, which also sorts the texts'
  suffixes: all places of a block are neighbours in the suffix array.
* A run holds a block and its copy one period later.  For each block, a wavelet
  tree over the suffix array finds the places of the same block in the windows
  that follow it.  Within a window they form an arithmetic progression, so its first
  place, step and number tell them all.
* Each place proposes a period.  Comparing ranks from long blocks to short ones shows
  how far the words repeat to both sides.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorkit.llm.words import text_slices

SMALLEST_BLOCK = 4


class WaveletTree:
    """Answers, for many ranges of a sequence at once, how many values are smaller than x and which value is the k-th."""

    def __init__(self, values: np.ndarray):
        self.bits = int(values.max(initial=0)).bit_length()
        self.ones, self.zeros = [], []
        for bit in range(self.bits - 1, -1, -1):
            high = (values >> bit) & 1
            ones = np.zeros(len(values) + 1, np.int64)
            np.cumsum(high, out=ones[1:])
            self.ones.append(ones)
            self.zeros.append(len(values) - int(ones[-1]))
            values = np.concatenate([values[high == 0], values[high == 1]])

    def smaller(self, begin: np.ndarray, end: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Number of values below ``x`` in each range."""
        count = np.where(x >> self.bits > 0, end - begin, 0)
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            high = (x >> (self.bits - 1 - level)) & 1 == 1
            b1, e1 = ones[begin], ones[end]
            count += np.where(high & (x >> self.bits == 0), (end - e1) - (begin - b1), 0)
            begin, end = np.where(high, zeros + b1, begin - b1), np.where(high, zeros + e1, end - e1)
        return count

    def kth(self, begin: np.ndarray, end: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value that ``k`` values of each range precede in order."""
        value = np.zeros(len(k), np.int64)
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            b1, e1 = ones[begin], ones[end]
            low = (end - e1) - (begin - b1)
            high = k >= low
            value |= high.astype(np.int64) << (self.bits - 1 - level)
            k = np.where(high, k - low, k)
            begin, end = np.where(high, zeros + b1, begin - b1), np.where(high, zeros + e1, end - e1)
        return value


class Ranks:
    """Order of all texts' suffixes, and ranks of the words from each place on, 1, 2, 4, ... at a time.

    ``levels[k][i]`` is the first place in ``order`` of those suffixes that begin with
    the ``2 ** k`` words at place i, and ``sizes[k][i]`` is their number.  So equal ranks mean equal
    words.  Words of different texts never count as equal.  Doubling goes on only where blocks
    still occur twice.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray, ends: np.ndarray):
        """``words``: ids; ``text``: each word's text, ascending; ``ends``: where each word's text ends."""
        n = len(words)
        self.ends, self.levels, self.sizes = ends, [], []
        rank, size, places = np.zeros(n, np.int32), np.full(n, n, np.int32), np.arange(n)
        self.order, key = np.arange(n), text << 32 | words
        while len(places):
            by = np.argsort(key)
            suffixes, key = self.order[places][by], key[by]
            self.order[places] = suffixes
            first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            counts = np.diff(np.r_[first, len(key)])
            rank, size = rank.copy(), size.copy()
            rank[suffixes], size[suffixes] = np.repeat(places[first], counts), np.repeat(counts, counts)
            self.levels.append(rank)
            self.sizes.append(size)
            places = places[np.repeat(counts, counts) > 1]
            shared = self.order[places]
            after = shared + (1 << len(self.levels) - 1)
            following = np.where(after < ends[shared], rank[np.minimum(after, n - 1)] + 1, 0)
            key = rank[shared].astype(np.int64) << 32 | following

    def same_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from places ``a`` and ``b`` on; ``b`` is the later one."""
        done = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            inside = b + done + (1 << k) <= self.ends[a]
            x, y = np.where(inside, a + done, 0), np.where(inside, b + done, 0)
            done += (inside & (self.levels[k][x] == self.levels[k][y])).astype(np.int64) << k
        return done

    def same_before(self, a: np.ndarray, b: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Number of equal words up to places ``a`` and ``b``, both left out; texts start at ``begin``."""
        done = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            inside = a - done - (1 << k) >= begin
            x, y = np.where(inside, a - done - (1 << k), 0), np.where(inside, b - done - (1 << k), 0)
            done += (inside & (self.levels[k][x] == self.levels[k][y])).astype(np.int64) << k
        return done


class Runs(NamedTuple):
    """Runs by text, start and period; ``start`` and ``end`` count the words of all texts."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def periodic_runs(words: np.ndarray, bounds: np.ndarray, least: int = 12) -> Runs:
    """All runs of at least ``least`` words and two periods, each with its smallest period.

    ``words``: ids of the words of all texts; text i has the words ``bounds[i]:bounds[i + 1]``.
    ``least`` is at least 3 * SMALLEST_BLOCK.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    begins, ends = bounds[:-1][text], bounds[1:][text]
    ranks = Ranks(words, text, ends)
    found = [np.zeros((3, 0), np.int64)]
    first_level = SMALLEST_BLOCK.bit_length() - 1
    if len(ranks.levels) > first_level:
        shared = ranks.sizes[first_level][ranks.order] > 1
        place = np.r_[0, np.cumsum(shared)]
        tree = WaveletTree(ranks.order[shared])
        for level in range(first_level, len(ranks.levels)):
            size = 1 << level
            at = np.arange(0, len(words), size // 2)
            at = at[ranks.sizes[level][at] > 1]
            low = ranks.levels[level][at]
            places = place[low], place[low + ranks.sizes[level][at]]
            # Runs of these periods hold a whole block, which starts at a multiple of half its size, and its copy.
            shortest, longest = (1 if level == first_level else 3 * size // 2 - 1), 3 * size - 2
            for distance in range(shortest, longest + 1, size):
                until = min(distance + size, longest + 1)
                found.append(_extended(ranks, begins, *_proposed(ranks, tree, size, at, places, distance, until), least))
    start, end, period = np.concatenate(found, axis=1)
    by = np.lexsort((period, end, start))  # multiples of a run's period propose the same run again
    start, end, period = start[by], end[by], period[by]
    fresh = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(start)]
    start, end, period = start[fresh], end[fresh], period[fresh]
    by = np.lexsort((period, start))
    return Runs(start[by], end[by], period[by])


def _proposed(ranks: Ranks, tree: WaveletTree, size: int, at: np.ndarray, places: tuple[np.ndarray, np.ndarray], distance: int, until: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and periods from the places of the same block at ``distance`` up to ``until``, left out, words further on."""
    before = tree.smaller(*places, at + distance)
    count = tree.smaller(*places, at + until) - before
    some = count > 0
    at, before, count, begin, end = at[some], before[some], count[some], places[0][some], places[1][some]
    first = tree.kth(begin, end, before)
    step = np.where(count > 1, tree.kth(begin, end, before + (count > 1)) - first, 1)
    # Three places or more: the block itself repeats by the step.  Where that repetition goes on from the block up to
    # a place, no other period than the step fits.
    long = np.flatnonzero(count > 2)
    reach = at[long] + step[long] + ranks.same_after(at[long], at[long] + step[long])
    inside = np.zeros(len(at), np.int64)
    inside[long] = np.clip((reach - size - first[long]) // step[long] + 1, 0, count[long])
    same = (inside > 0) & (first - at == step)
    rest = count - inside
    number = np.arange(rest.sum()) - np.repeat(np.cumsum(rest) - rest, rest)
    periods = np.repeat(first + inside * step - at, rest) + number * np.repeat(step, rest)
    return np.r_[at[same], np.repeat(at, rest)], np.r_[step[same], periods]


def _extended(ranks: Ranks, begins: np.ndarray, at: np.ndarray, period: np.ndarray, least: int) -> np.ndarray:
    """Start, end and period of the repetitions around the blocks that are long enough."""
    start = at - ranks.same_before(at, at + period, begins[at])
    end = at + period + ranks.same_after(at, at + period)
    long = end - start >= np.maximum(least, 2 * period)
    return np.unique(np.stack([start[long], end[long], period[long]]), axis=1)


def _texts_and_runs(texts: list[bytes], least: int) -> tuple[list[int], list[list[dict]], list[bytes]]:
    """Number of words, runs and the text without repeats, for each text."""
    words = [t.split() for t in texts]
    bounds = np.cumsum([0, *map(len, words)])
    flat = pa.array([w for ws in words for w in ws], pa.large_binary())
    runs = periodic_runs(flat.dictionary_encode().indices.to_numpy().astype(np.int64), bounds, least)
    change = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(change, runs.start + runs.period, 1)
    np.subtract.at(change, runs.end, 1)
    repeated = np.cumsum(change) > 0
    cuts = np.searchsorted(runs.start, bounds)
    listed, kept = [], []
    for own, begin, a, b in zip(words, bounds.tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
        listed.append([{"start": s - begin, "length": e - s, "period": q} for s, e, q in zip(*(x[a:b].tolist() for x in runs))])
        if a < b:
            own = [own[k] for k in np.flatnonzero(~repeated[begin : begin + len(own)]).tolist()]
        kept.append(b" ".join(own))
    return [*map(len, words)], listed, kept


def find_repetition(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least: int = 12) -> DataFrame:
    """Return for every row of ``docs`` its id, ``n_words``, ``runs`` and ``collapsed``.

    Words are separated by ASCII white space.  ``runs`` lists, by start and period, each longest
    stretch of at least ``least`` words that repeats with ``period`` at least twice through:
    ``start`` (word number from 0), ``length`` and ``period`` in words.  ``collapsed`` is the text, words joined by one
    blank, with only the first period of each run.  Null and empty texts have no words
    and an empty ``collapsed``.  Repeated rows and null ids are kept, other columns ignored; an empty
    table gives an empty one.  A text is processed whole, in about 300 bytes of memory a word.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches):
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                texts = [t.as_py() or b"" for t in part.column("text").cast(pa.large_binary())]
                n_words, runs, collapsed = _texts_and_runs(texts, least)
                columns = [part.column("id"), pa.array(n_words, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(find, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string").withColumnRenamed("id", id_col)
