"""Near-duplicate documents: a similarity join on word shingles by chosen paths.

Two documents are linked if the Jaccard similarity of their sets of five-word
shingles is 0.8 or more.

1. Documents with the same shingles become one; later steps see each text once.
2. Every text gets a signature of 64 tokens (minima of as many hash functions).
   Two texts agree in a token with a probability of their similarity.
3. Chosen paths: a bucket samples two tokens and sends each of its texts to the
   two buckets named by the text's own tokens.  Buckets of one text end, small
   ones are searched, large ones are split again on other tokens.  A linked pair
   stays together on some path with a probability of ``survival``; independent
   runs are added until the target recall is reached.
4. A search compares signatures, with a margin, and returns one link per text to
   the others it is connected with, not all pairs.
5. Within each group of texts connected so, exact similarities come from the
   shingles themselves, as products of incidence matrices.

Large groups are cut into blocks, and each pair of blocks is a task's work, so
no task holds more than two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorkit.llm.cells import by_cell, rows_of_cells
from sensorkit.llm.components import connected_components
from sensorkit.llm.storage import if_small, settle
from sensorkit.llm.words import mix, shingles, text_slices

TOKENS = 64
BRANCHES = 2
DEPTH = 3
#: Buckets of up to so many texts are searched, larger ones split; also the size of the blocks of large groups.
BLOCK = 1024

_SEEDS = mix(np.arange(1, 2 * TOKENS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, TOKENS)
_FACTORS, _OFFSETS = _SEEDS[0] | np.uint32(1), _SEEDS[1]


def survival(similarity: float, depth: int) -> float:
    """Chance that a pair of this similarity shares a bucket after ``depth`` splits."""
    kept = 1.0
    for _ in range(depth):
        kept = 1 - (1 - similarity * kept) ** BRANCHES
    return kept


def runs_for(similarity: float, recall: float) -> int:
    """Independent runs that find such a pair with a probability of ``recall``, however deep its buckets are split."""
    return math.ceil(math.log(1 - recall) / math.log(1 - survival(similarity, DEPTH)))


def _signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """64 minima for each text that has shingles."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), TOKENS), np.uint32)
    if len(starts):
        low = (hashes >> np.uint64(32)).astype(np.uint32)
        for k in range(TOKENS):
            x = (low ^ _OFFSETS[k]) * _FACTORS[k]
            out[:, k] = np.minimum.reduceat(x ^ (x >> np.uint32(15)), starts)
    return out


def _profiles(ngram: int):
    """Id, two hashes of all shingles, and signature of each text; a text without words has nulls."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                hashes, bounds = shingles(part.column("text"), ngram)
                own = np.flatnonzero(np.diff(bounds))
                row = np.cumsum(np.diff(bounds) > 0) - 1
                place = pa.array(row, mask=np.diff(bounds) == 0)
                sums = [np.add.reduceat(x, bounds[own]) if len(own) else x for x in (hashes, mix(hashes ^ np.uint64(0x5BD1E995)))]
                tokens = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * TOKENS), len(own), [None, pa.py_buffer(_signatures(hashes, bounds).tobytes())])
                columns = [*(pa.array(x.view(np.int64)) for x in sums), tokens.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column("id"), *(c.take(place) for c in columns)], ["id", "k1", "k2", "tokens"])

    return profile


def _tokens(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, TOKENS)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send each text of a bucket to the buckets of the tokens that its bucket samples."""
    for batch in batches:
        if not batch.num_rows:
            continue
        buckets, used = (np.asarray(batch.column(c)).view(np.uint64) for c in ("bucket", "used"))
        names, first, own = np.unique(buckets, return_index=True, return_inverse=True)
        # Each bucket has its own order of tokens, after those that its path has used.
        order = mix(names[:, None] ^ (np.arange(1, TOKENS + 1, dtype=np.uint64) << np.uint64(40)))
        taken = (used[first][:, None] >> np.arange(TOKENS, dtype=np.uint64)) & np.uint64(1)
        order[taken == 1] = np.iinfo(np.uint64).max
        chosen = np.argsort(order, axis=1)[:, :BRANCHES][own]
        tokens = np.take_along_axis(_tokens(batch.column("tokens")), chosen, axis=1).astype(np.uint64)
        child = mix(buckets[:, None] ^ mix((tokens << np.uint64(8)) | chosen.astype(np.uint64)))
        mask = np.bitwise_or.reduce(np.uint64(1) << chosen.astype(np.uint64), axis=1) | used
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.asarray(batch.column("text_id")), BRANCHES)), pa.array(child.ravel().view(np.int64)), pa.array(np.repeat(mask, BRANCHES).view(np.int64))],
            ["text_id", "bucket", "used"],
        )


def in_block_pairs(df: DataFrame, group: str, size: str, member: str) -> DataFrame:
    """Add ``cell`` and ``half``: copies of each row so that any two of a group meet in exactly one cell or more.

    A group of up to ``BLOCK`` rows is one cell.  A larger one is cut into
    blocks by a hash of the member; the cell of blocks i and j holds both.
    ``half`` is 0 or 1 for the first and second block of a cell of two, and
    null in a cell of one block.
    """
    blocks = F.ceil(F.col(size) / BLOCK)
    own = F.pmod(F.xxhash64(member), blocks)
    df = df.withColumns({"_blocks": blocks, "_own": own}).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    half = F.when(F.col("_own") != F.col("_other"), (F.col("_own") > F.col("_other")).cast("int"))
    cell = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return df.withColumns({"cell": cell, "half": half}).drop("_blocks", "_own", "_other")


def _reachable(n: int, linked) -> np.ndarray:
    """Number of the first row that each row is connected with; ``linked(i, rows)`` tells which rows i is linked to."""
    root, rest = np.full(n, -1), np.arange(n)
    while len(rest):
        first, rest, open_ = rest[0], rest[1:], [rest[0]]
        root[first] = first
        while open_ and len(rest):
            near = linked(open_.pop(), rest)
            root[rest[near]] = first
            open_ += rest[near].tolist()
            rest = rest[~near]
    return root


def _edges(ids: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    apart = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([pa.array(ids[apart]), pa.array(ids[root[apart]])], ["a", "b"])


def _search(similarity: float):
    """Connect the texts of a bucket whose signatures agree, less a margin of 3.5 standard deviations."""
    least = TOKENS * similarity - 3.5 * math.sqrt(TOKENS * similarity * (1 - similarity))

    def search(batches):
        found, count = [], 0
        for rows in rows_of_cells(batches):
            rows = rows.sort_by("text_id")  # so that each text is linked to the smallest of its bucket
            tokens, ids = _tokens(rows.column("tokens")), rows.column("text_id").to_numpy()
            found.append(_edges(ids, _reachable(len(ids), lambda i, rest: (tokens[rest] == tokens[i]).sum(axis=1) >= least)))
            count += found[-1].num_rows
            if count > 10_000 or len(found) > 10_000:
                yield from pa.Table.from_batches(found).combine_chunks().to_batches()
                found, count = [], 0
        if found:
            yield from pa.Table.from_batches(found).combine_chunks().to_batches()

    return search


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two sets share."""
    hashes = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    fresh = np.r_[True, hashes[1:] != hashes[:-1]]
    number = np.cumsum(fresh) - 1
    shared = np.bincount(number)[number] > 1
    owner, number = owner[shared], np.unique(number[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for begin in range(0, int(number.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(number, [begin, begin + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], number[a:b] - begin] = 1
        common += has @ has.T
    return common


def _verify(ngram: int, similarity: float):
    """Exact links within each cell: for each text the documents it is linked to, and one other text it is connected with."""

    def verify(batches):
        for rows in rows_of_cells(batches):
            ids, first = np.unique(rows.column("text_id").to_numpy(), return_index=True)
            rows = rows.take(pa.array(first)).combine_chunks()
            copies, half = rows.column("copies").to_numpy(), rows.column("half").fill_null(-1).to_numpy()
            sets = []
            for part in text_slices(rows.to_batches()[0], "text"):
                hashes, bounds = shingles(part.column("text"), ngram)
                sets += [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            common, size = _common(sets), np.array([len(s) for s in sets], np.float32)
            linked = common >= similarity * (size[:, None] + size - common) - 1e-3
            np.fill_diagonal(linked, False)
            if half.max() >= 0:  # texts of the same block are compared in that block's own cell
                linked &= half[:, None] != half
            root = _reachable(len(ids), lambda i, rest: linked[i, rest])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[root]), pa.array(linked @ copies), rows.column("partial").combine_chunks()], ["a", "b", "links", "partial"])

    return verify


def _candidates(texts: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links between texts whose signatures agree, found by chosen paths."""
    tokens = texts.select("text_id", "tokens")
    runs = F.array(*[F.lit(int(mix(np.array([r + 1], np.uint64)).view(np.int64)[0])) for r in range(runs_for(similarity, recall))])
    open_ = tokens.select("text_id", "tokens", F.explode(runs).alias("bucket"), F.lit(0).cast("long").alias("used"))
    found = []
    for depth in range(1, DEPTH + 1):
        split = settle(open_.select("text_id", "bucket", "used", "tokens").mapInArrow(_split, "text_id long, bucket long, used long"))
        sizes = split.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        split = settle(split.join(sizes, "bucket"))
        large = split.where(F.col("size") > BLOCK)
        last = depth == DEPTH or large.isEmpty()
        cells = in_block_pairs(split if last else split.where(F.col("size") <= BLOCK), "bucket", "size", "text_id")
        found.append(by_cell(cells.select("cell", "text_id").join(tokens, "text_id")).mapInArrow(_search(similarity), "a long, b long"))
        if last:
            return reduce(DataFrame.union, found)
        open_ = large.join(tokens, "text_id")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", ngram: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Return one row per row of ``docs``: its id, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose similarity is at least
    ``similarity``; ``class_id`` is the smallest id among all documents that
    are connected by links.  A text of fewer than ``ngram`` words is one shingle.
    Documents without words, or with a null id, have no links and are their own
    class.  Ids are integers and unique; a row repeated with its id counts as a copy.
    Other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profiles = settle(source.mapInArrow(_profiles(ngram), "id long, k1 long, k2 long, tokens binary"))
    alone = F.col("id").isNull() | F.col("k1").isNull()
    texts = settle(profiles.where(~alone).groupBy("k1", "k2").agg(F.min("id").alias("text_id"), F.count("*").alias("copies"), F.first("tokens").alias("tokens")))

    groups = connected_components(_candidates(texts, similarity, recall))
    sizes = groups.groupBy("root").agg(F.count("*").alias("size"))
    members = if_small(groups.join(sizes, "root").join(texts.select(F.col("text_id").alias("node"), "copies"), "node"))
    cells = in_block_pairs(source.join(members, source.id == members.node), "root", "size", "node")
    partial = (F.col("size") > BLOCK).alias("partial")  # true in all cells of a group of several, those of one block too
    checked = settle(by_cell(cells.select("cell", "half", partial, F.col("node").alias("text_id"), "copies", "text")).mapInArrow(_verify(ngram, similarity), "a long, b long, links long, partial boolean"))

    classes = checked.groupBy(F.col("a").alias("text_id")).agg(F.sum("links").alias("links"), F.min("b").alias("root"))
    parts = checked.where("partial")
    if not parts.isEmpty():  # groups of several cells: join what each cell has connected
        joined = connected_components(parts).select(F.col("node").alias("text_id"), F.col("root").alias("whole"))
        classes = classes.join(joined, "text_id", "left").withColumn("root", F.coalesce("whole", "root"))
    known = texts.select("k1", "k2", "text_id", "copies").join(classes, "text_id", "left")
    known = settle(known.select("k1", "k2", F.coalesce("root", "text_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    linked = profiles.where(~alone).select("id", "k1", "k2").join(known, ["k1", "k2"]).select("id", "class_id", "n_links")
    return linked.union(profiles.where(alone).select("id", F.col("id").alias("class_id"), F.lit(0).cast("long"))).withColumnRenamed("id", id_col)
