"""Measures of a text's form, for all texts of an Arrow batch at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gridcover.llm.words import block_words, byte_blocks

#: Shares from 0 to 1, but for ``word_length``, the mean number of bytes of a word.
SIGNALS = ["symbols", "capitals", "digits", "marked_words", "bare_marks", "repeats", "distinct", "word_length"]

_BYTE = np.arange(256)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_LETTER = _UPPER | (_BYTE >= 97) & (_BYTE <= 122) | (_BYTE >= 128)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_SPACE = np.isin(_BYTE, [9, 10, 11, 12, 13, 32])
#: Marks other than those of ordinary sentences.
_SYMBOL = ~(_LETTER | _DIGIT | _SPACE | np.isin(_BYTE, [ord(c) for c in ".,;:'\"()-?!"]))


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])


def signal_blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(signals, one row a text; word hashes; word bounds) for blocks of whole texts.  Texts without words have zeros."""
    for data, offsets in byte_blocks(column):
        hashes, bounds, starts = block_words(data, offsets)
        n_words, own = np.maximum(np.diff(bounds), 1), np.diff(offsets)
        solid = np.maximum(own - _sums(_SPACE[data], offsets), 1)
        letters = np.zeros(len(data) + 1, np.int64)
        np.cumsum(_LETTER[data], out=letters[1:])
        mark = ~(_LETTER | _DIGIT | _SPACE)
        plain = np.zeros(len(data) + 1, np.int64)
        np.cumsum((_LETTER | _DIGIT)[data], out=plain[1:])
        ends = np.append(starts[1:], len(data))
        # The last two bytes of a word are marks: one may end a sentence, two rarely do.
        solid_at = np.flatnonzero(~_SPACE[data])
        last = solid_at[np.searchsorted(solid_at, ends) - 1] if len(starts) else starts
        marked = mark[data[last]] & mark[data[np.maximum(last - 1, 0)]] & (last > starts)
        again = np.zeros(len(hashes), bool)
        again[1:] = hashes[1:] == hashes[:-1]
        again[bounds[:-1][bounds[:-1] < len(hashes)]] = False
        owner = np.repeat(np.arange(len(own)), np.diff(bounds))
        order = np.lexsort((hashes, owner))
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        columns = [
            _sums(_SYMBOL[data], offsets) / solid, _sums(_UPPER[data], offsets) / np.maximum(np.diff(letters[offsets]), 1), _sums(_DIGIT[data], offsets) / solid,
            _sums(marked, bounds) / n_words, _sums(plain[ends] == plain[starts], bounds) / n_words, _sums(again, bounds) / n_words,
            np.bincount(owner[new], minlength=len(own)) / n_words, solid / n_words,
        ]
        signals = np.stack(columns, axis=1)
        signals[np.diff(bounds) == 0] = 0
        yield signals, hashes, bounds
