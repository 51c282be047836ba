"""Words of many texts at once, as 64-bit hashes, straight from Arrow buffers.

A word is a run of digits, letters a-z (A-Z count as a-z) and characters
outside ASCII.  In UTF-8 that is a property of single bytes, so whole batches
are split and hashed by array operations without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
CHUNK_BYTES = 1 << 18

#: Byte to lower-case byte; 0 for bytes that are not part of a word.
FOLD = np.zeros(256, np.uint8)
for _low, _high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    FOLD[_low : _high + 1] = np.arange(_low, _high + 1)
FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


POWERS = [powers(BASE, 2 * CHUNK_BYTES), powers(BASE_INVERSE, 2 * CHUNK_BYTES)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text (one row at least)."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0))
    ends = np.cumsum(sizes, dtype=np.int64)
    row = 0
    while row < batch.num_rows:
        done = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(row, stop - row)
        row = stop


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts, one after another, and each text's offsets into them; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def _gap(data: np.ndarray, at: int) -> int:
    """First place from ``at`` on that is not inside a word."""
    while at < len(data):
        outside = np.flatnonzero(FOLD[data[at : at + 4096]] == 0)
        if len(outside):
            return at + int(outside[0])
        at += 4096
    return len(data)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and bounds: text i has the words ``bounds[i]:bounds[i + 1]``."""
    data, offsets = buffers(texts)
    hashes, starts, begin = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while begin < len(data):
        stop = _gap(data, min(begin + CHUNK_BYTES, len(data)))
        part = FOLD[data[begin:stop]]
        if len(part) > len(POWERS[0]):
            POWERS[:] = [powers(BASE, 2 * len(part)), powers(BASE_INVERSE, 2 * len(part))]
        inside = part != 0
        joined = inside[1:] & inside[:-1]
        cuts = offsets[np.searchsorted(offsets, begin, "right") : np.searchsorted(offsets, stop)] - begin
        joined[cuts[cuts > 0] - 1] = False
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~joined
        last[:-1] &= ~joined
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * POWERS[0][: len(part)], dtype=np.uint64, out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * POWERS[1][first]))
        starts.append(first + begin)
        begin = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each place on; runs may cross the end of a text."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out *= BASE
        out += words[k : k + count]
    return mix(out)


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``n`` words, and bounds as in ``hashed_words``.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    words, bounds = hashed_words(texts)
    counts = np.diff(bounds)
    out = np.zeros(len(words), np.uint64)
    runs = ngrams(words, n)
    out[: len(runs)] = runs
    whole = np.arange(len(words)) + n <= np.repeat(bounds[1:], counts)
    for m in range(1, n):
        first = bounds[:-1][counts == m]
        out[first] = ngrams(words, m)[first]
        whole[first] = True
    return out[whole], np.r_[0, np.cumsum(whole)][bounds] if len(words) else bounds
