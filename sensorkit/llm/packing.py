"""Token ids packed into matrices of fixed row length for training.

Documents become token ids with an end token each.  Documents longer than a row
are split without loss.  Within blocks of bounded size the pieces are placed by
best fit decreasing: from the longest to the shortest, each goes to the fullest
row that still has room.  A segment tree over the free lengths finds that row.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the rank files' vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer runs of white space are cut before encoding: the splitter's stack doesn't hold a million blanks.
LONG_BLANKS = re.compile(r"(?<!\s)\s{10000,}+")
BLANKS = 10_000

PACKED = "matrix_id long, n_rows int, ids binary, cu_seqlens array<int>, position_resets array<int>, doc_ids array<long>, doc_offsets array<long>"


@cache
def tokenizer(ranks: str) -> tiktoken.Encoding:
    """The byte-pair encoding of a rank file."""
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, Path(ranks).read_bytes().splitlines())}
    return tiktoken.Encoding(Path(ranks).stem, pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids that decode to exactly this text, however long it or its white space is."""
    cuts, half = [0, len(text)], BLANKS // 2
    if any(text[k : k + half].isspace() for k in range(half, len(text), half)):  # true for every long run
        cuts[1:1] = [at for run in LONG_BLANKS.finditer(text) for at in range(run.start() + BLANKS, run.end(), BLANKS)]
    return [token for a, b in zip(cuts[:-1], cuts[1:]) for token in encoding.encode_ordinary(text[a:b])]


class FreeRows:
    """Open rows by free length, with a segment tree that counts them."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, free: int, by: int) -> None:
        node = free + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        self._add(free, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the row with the least free length of at least ``size``."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: what is to its right lies further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._add(free, -1)
        return self.rows[free].pop(), free


def best_fit_decreasing(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows of piece numbers, each with at most ``length`` tokens."""
    rows: list[list[int]] = []
    free = FreeRows(length)
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        found = free.take(size)
        if found is None:
            rows.append([])
            found = len(rows) - 1, length
        rows[found[0]].append(piece)
        if found[1] > size:
            free.put(found[0], found[1] - size)
    return rows


def _matrices(docs: list[tuple[int | None, np.ndarray]], length: int, height: int, pad: int, kind: type) -> Iterator[dict]:
    """Pack one block of documents."""
    pieces = [(doc_id, at, tokens[at : at + length]) for doc_id, tokens in docs for at in range(0, len(tokens), length)]
    rows = best_fit_decreasing(np.array([len(p[2]) for p in pieces]), length)
    for first in range(0, len(rows), height):
        part = rows[first : first + height]
        ids = np.full(len(part) * length, pad, kind)
        starts, doc_ids, offsets = [], [], []
        for k, row in enumerate(part):
            at = k * length
            for doc_id, offset, tokens in map(pieces.__getitem__, row):
                ids[at : at + len(tokens)] = tokens
                starts.append(at)
                doc_ids.append(doc_id)
                offsets.append(offset)
                at += len(tokens)
            if at < (k + 1) * length:  # padding is a segment of its own
                starts.append(at)
                doc_ids.append(None)
                offsets.append(None)
        yield {"n_rows": len(part), "ids": ids.tobytes(), "cu_seqlens": [*starts, len(ids)], "position_resets": starts, "doc_ids": doc_ids, "doc_offsets": offsets}


def pack_documents(docs: DataFrame, ranks: str, *, id_col: str = "doc_id", text_col: str = "text", length: int = 2048, height: int = 64, block_tokens: int = 2_000_000) -> DataFrame:
    """Return matrices of ``n_rows`` by ``length`` token ids that hold every document once.

    ``ids``: the ids row by row, little-endian, two bytes each if the vocabulary
    allows it, else four.  ``cu_seqlens``: cumulative segment lengths over the
    flattened matrix, from 0 to its size.  ``position_resets``: where positions
    start again at 0.  For each segment, ``doc_ids`` and ``doc_offsets`` tell the
    document and the segment's place in its tokens; padding has null there.

    ``ranks`` is a rank file that every executor can open.  The end token, also
    the padding, is the first id after the vocabulary.  A null or empty text is
    an end token only.  Repeated rows are packed again; other columns are ignored; an
    empty table gives no matrices.  Documents are packed near each other as they come,
    block by block, so the table's order holds at that scale.
    """

    def pack(batches):
        encoding = tokenizer(ranks)
        end = encoding.max_token_value + 1
        kind = np.uint16 if end < 1 << 16 else np.uint32
        block, size, number = [], 0, TaskContext.get().partitionId() << 33

        def full():
            nonlocal number
            for row in _matrices(block, length, height, end, kind):
                yield pa.RecordBatch.from_pylist([{"matrix_id": number, **row}], schema)
                number += 1

        for batch in batches:
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                tokens = np.array([*encode(encoding, text.as_py() or ""), end], kind)
                block.append((doc_id, tokens))
                size += len(tokens)
                if size >= block_tokens:
                    yield from full()
                    block, size = [], 0
        if block:
            yield from full()

    lists = {"cu_seqlens": pa.int32(), "position_resets": pa.int32(), "doc_ids": pa.int64(), "doc_offsets": pa.int64()}
    schema = pa.schema([("matrix_id", pa.int64()), ("n_rows", pa.int32()), ("ids", pa.binary()), *((k, pa.list_(v)) for k, v in lists.items())])
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(pack, PACKED)
