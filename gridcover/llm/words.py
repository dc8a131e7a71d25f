"""Words, word hashes and word shingles of whole Arrow batches, in numpy.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return; A-Z count as a-z.  A word's 64-bit hash is a
polynomial over its bytes, taken for all words of a block at once from running
sums, so no Python object is made per word.  The functions accept null texts
(no words) and texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are read in blocks of about this size; the arrays made of a block take some fifty times as much.
BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_VALUE[ord("A") : ord("Z") + 1] = _VALUE[ord("a") : ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for the next block."""
    if base not in _powers or len(_powers[base]) < n:
        table = np.full(max(n, BLOCK_BYTES), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column laid end to end, and where each text starts (one more entry than texts)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if len(column) == 0 or data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def block_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of a block, word bounds per text, and the byte at which each word starts."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.int64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUE[data] * _power_table(_BASE, n), out=total[1:])
    inside = ~_IS_SPACE[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < n]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    hashes = mix((total[ends] - total[starts]) * _power_table(_INVERSE, n)[starts])
    return hashes, np.searchsorted(starts, offsets), starts


def byte_blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, where each text starts and the last ends) for blocks of about ``BLOCK_BYTES``.

    A text is never split: a longer one makes a longer block.
    """
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        own = offsets[first : last + 1] - offsets[first]
        yield data[offsets[first] : offsets[last]], own
        first = last


def word_blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes of all words, word bounds per text) for blocks of whole texts."""
    for data, offsets in byte_blocks(column):
        yield block_words(data, offsets)[:2]


def fold(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each sequence of words, given as aligned arrays of first, second, ... word hashes."""
    out = parts[0]
    for part in parts[1:]:
        out = mix(out * np.uint64(_BASE) + part)
    return out


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    for hashes, bounds in word_blocks(column):
        n = len(hashes) - words + 1
        runs = fold([hashes[i : n + i] for i in range(words)]) if n > 0 else hashes[:0]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1])
            else:
                yield fold([hashes[i : i + 1] for i in range(a, b)]) if b > a else hashes[:0]
