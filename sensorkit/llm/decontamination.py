"""Find benchmark passages inside documents.

A benchmark item is cut into windows of consecutive words.  A document is hit
where it holds a whole window.  The search is a prefix-filtered set join:

1. every window is a set of short shingles, ordered by how rare they are in
   all documents; for whole containment the rarest one is the necessary prefix;
2. documents and windows are joined on that shingle alone;
3. the shingle's place gives where the window would begin, and windows that do
   not fit into the text there are left out;
4. the remaining places are compared word by word.

Documents never move between machines.  The items go to the tasks in blocks of
at most ``BLOCK_WORDS`` words; more items mean more blocks, not larger ones.
A longer item is cut into pieces that overlap, so that each window is whole in one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sensorkit.llm.words import hashed_words, ngrams, text_slices

BLOCK_WORDS = 2_000_000
SHINGLE = 3
FILTER_BITS = 22


@dataclass
class Windows:
    """Windows of some items: where they begin in ``words``, their length, and their item's number."""

    words: np.ndarray
    begin: np.ndarray
    length: np.ndarray
    item: np.ndarray

    @classmethod
    def of(cls, items: list[np.ndarray], window: int) -> Windows:
        begin, length, item, at = [], [], [], 0
        for k, words in enumerate(items):
            n = min(window, len(words))
            count = len(words) - n + 1 if n else 0
            begin.append(np.arange(at, at + count))
            length.append(np.full(count, n))
            item.append(np.full(count, k))
            at += len(words)
        join = lambda parts, kind: np.concatenate([*parts, np.zeros(0, kind)]).astype(kind)
        return cls(join(items, np.uint64), join(begin, np.int64), join(length, np.int64), join(item, np.int64))

    def shingle_length(self) -> np.ndarray:
        return np.minimum(self.length, SHINGLE)


class Keys:
    """A sorted set of shingle hashes with a bit table that turns most strangers away."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.table = np.zeros(1 << FILTER_BITS, bool)
        self.table[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a key, and that key's number."""
        at = np.flatnonzero(self.table[hashes >> np.uint64(64 - FILTER_BITS)])
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[key] == hashes[at]
        return at[same], key[same]


def _shingles(windows: Windows) -> dict[int, Keys]:
    """For each shingle length in use, the shingles of all items."""
    found = {}
    for t in np.unique(windows.shingle_length()):
        own = windows.shingle_length() == t
        inside = [ngrams(windows.words, t)[windows.begin[own & (windows.length - t >= j)] + j] for j in range(int(windows.length[own].max() - t) + 1)]
        found[int(t)] = Keys(np.concatenate(inside))
    return found


def _count_shingles(docs: DataFrame, text_col: str, keys: dict[int, Keys]) -> dict[int, np.ndarray]:
    """How often each shingle occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(keys)

    def count(batches):
        totals = {t: np.zeros(len(k.keys), np.int64) for t, k in shared.value.items()}
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, _ = hashed_words(part.column("text"))
                for t, k in shared.value.items():
                    totals[t] += np.bincount(k.find(ngrams(words, t))[1], minlength=len(k.keys))
        for t, n in totals.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), t)), pa.array(seen), pa.array(n[seen])], ["t", "k", "n"])

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "t long, k long, n long").groupBy("t", "k").agg(F.sum("n").alias("n"))
    found = {t: np.zeros(len(k.keys), np.int64) for t, k in keys.items()}
    for r in rows.toLocalIterator():
        found[r.t][r.k] = r.n
    return found


@dataclass
class Index:
    """Windows by their rarest shingle: those of key k are ``bounds[k]:bounds[k + 1]`` in ``window`` and ``offset``."""

    keys: Keys
    bounds: np.ndarray
    window: np.ndarray
    offset: np.ndarray


def _by_rarest(windows: Windows, keys: dict[int, Keys], counts: dict[int, np.ndarray]) -> dict[int, Index]:
    found = {}
    for t, k in keys.items():
        own = np.flatnonzero(windows.shingle_length() == t)
        grams = ngrams(windows.words, t)
        best = np.full(len(own), -1)
        offset = np.zeros(len(own), np.int64)
        # One order for all windows: by count, ties by hash, so that
        # neighbouring windows share their rarest shingle.
        order = np.empty(len(k.keys), np.int64)
        order[np.lexsort((k.keys, counts[t]))] = np.arange(len(k.keys))
        for j in range(int((windows.length[own] - t).max()) + 1):
            fits = np.flatnonzero(windows.length[own] - t >= j)
            key = np.searchsorted(k.keys, grams[windows.begin[own[fits]] + j])
            better = (best[fits] < 0) | (order[key] < order[best[fits]])
            best[fits[better]], offset[fits[better]] = key[better], j
        used = Keys(k.keys[best])
        key = np.searchsorted(used.keys, k.keys[best])
        by = np.argsort(key, kind="stable")
        found[t] = Index(used, np.searchsorted(key[by], np.arange(len(used.keys) + 1)), own[by], offset[by])
    return found


def _occurrences(words: np.ndarray, bounds: np.ndarray, windows: Windows, index: dict[int, Index]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and window of each window that occurs."""
    found = [np.zeros((3, 0), np.int64)]
    for t, x in index.items():
        place, key = x.keys.find(ngrams(words, t))
        many = x.bounds[key + 1] - x.bounds[key]
        row = np.repeat(x.bounds[key], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        window, place = x.window[row], np.repeat(place, many)
        begin = place - x.offset[row]
        text = np.searchsorted(bounds, place, "right") - 1
        fits = (begin >= bounds[text]) & (begin + windows.length[window] <= bounds[text + 1])
        text, begin, window = text[fits], begin[fits], window[fits]
        for j in range(int(windows.length.max())):
            inside = j < windows.length[window]
            same = ~inside
            same[inside] = words[begin[inside] + j] == windows.words[windows.begin[window[inside]] + j]
            text, begin, window = text[same], begin[same], window[same]
        found.append(np.stack([text, begin, window]))
    return tuple(np.concatenate(found, axis=1))


def _lists(owner: np.ndarray, values: pa.Array, n: int) -> pa.Array:
    """One list for each of ``n`` rows, from values sorted by their owner."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), values)


def _search(part: pa.RecordBatch, windows: Windows, index: dict[int, Index], ids: pa.Array) -> list[pa.Array]:
    """Word counts, hit stretches (with those that ``part`` already has) and ids of items that occur."""
    words, bounds = hashed_words(part.column("text"))
    text, begin, window = _occurrences(words, bounds, windows, index)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, begin, 1)
    np.add.at(edges, begin + windows.length[window], -1)
    known = part.column("spans").flatten()
    shift = np.repeat(bounds[:-1], np.asarray(part.column("spans").value_lengths()))
    np.add.at(edges, np.asarray(known.field("begin")) + shift, 1)
    np.add.at(edges, np.asarray(known.field("end")) + shift, -1)
    hit = np.flatnonzero(np.cumsum(edges)[:-1] > 0)
    owner = np.searchsorted(bounds, hit, "right") - 1
    starts = np.flatnonzero(np.r_[True, (np.diff(hit) != 1) | (np.diff(owner) != 0)][: len(hit)])
    ends = np.r_[starts[1:], len(hit)][: len(starts)] - 1
    at = bounds[owner[starts]]
    spans = pa.StructArray.from_arrays([pa.array(hit[starts] - at), pa.array(hit[ends] + 1 - at)], ["begin", "end"])
    pairs = np.unique(np.stack([text, windows.item[window]], axis=1), axis=0)
    n = part.num_rows
    return [pa.array(np.diff(bounds)), _lists(owner[starts], spans, n), _lists(pairs[:, 0], ids.take(pa.array(pairs[:, 1])), n)]


def _item_blocks(items: DataFrame, id_col: str, text_col: str, min_words: int, window: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and hashed words of the items, or their pieces, in blocks of bounded size; at least one block, if only an empty one."""
    longest = max(BLOCK_WORDS, window)
    step = longest - window + 1

    def words(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                hashes, bounds = hashed_words(part.column("text"))
                for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    if b - a >= min_words:
                        for begin in range(a, max(a, b - window) + 1, step):
                            piece = pa.array([hashes[begin : min(b, begin + longest)].view(np.int64)], pa.list_(pa.int64()))
                            yield pa.RecordBatch.from_arrays([part.column("id").slice(row, 1), piece], ["id", "words"])

    named = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ids, block, size = [], [], 0
    for r in named.mapInArrow(words, f"id {named.schema['id'].dataType.simpleString()}, words array<long>").toLocalIterator():
        if block and size + len(r.words) > BLOCK_WORDS:
            yield ids, block
            ids, block, size = [], [], 0
        ids.append(r.id)
        block.append(np.array(r.words, np.int64).view(np.uint64))
        size += len(r.words)
    yield ids, block


def find_benchmark_passages(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10, min_item_words: int = 1) -> DataFrame:
    """Return one row per row of ``docs``: its id, ``n_words``, ``spans`` and ``items``.

    ``spans`` lists the stretches of words (begin, end; from 0, end excluded)
    that lie inside an occurrence of a window; ``items`` the ids of the items
    that have such windows, each once, without null ids.  An item of fewer than
    ``window`` words is one window; items of fewer than ``min_item_words`` words
    are left out.  Null and wordless texts have no words and no hits.  Repeated
    document rows each get a row; other columns are ignored.  Without items,
    nothing is hit.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    item_type = items.schema[item_id_col].dataType
    columns = f"id {id_type}, text string, n_words long, spans array<struct<begin:long,end:long>>, found array<{item_type.simpleString()}>"
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    result = source.withColumns({"spans": F.array().cast("array<struct<begin:long,end:long>>"), "items": F.array().cast(f"array<{item_type.simpleString()}>")})
    context = docs.sparkSession.sparkContext
    for ids, words in _item_blocks(items, item_id_col, item_text_col, min_item_words, window):
        windows = Windows.of(words, window)
        keys = _shingles(windows)
        index = _by_rarest(windows, keys, _count_shingles(docs, text_col, keys))
        shared = context.broadcast((windows, index, pa.array(ids, to_arrow_type(item_type))))

        def search(batches, shared=shared):
            for batch in batches:
                for part in text_slices(batch, "text"):
                    yield pa.RecordBatch.from_arrays([part.column("id"), part.column("text"), *_search(part, *shared.value), part.column("items")], ["id", "text", "n_words", "spans", "found", "items"])

        result = result.select("id", "text", "spans", "items").mapInArrow(search, f"{columns}, items array<{item_type.simpleString()}>")
        result = result.withColumn("items", F.array_union("items", F.array_compact("found")))
    return result.select(F.col("id").alias(id_col), "n_words", "spans", "items")
