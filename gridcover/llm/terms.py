"""Terms of whole Arrow batches: runs of letters, with A-Z as a-z.

Every character beyond ASCII counts as a letter, so terms can be cut from the
UTF-8 bytes of all texts of a block at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gridcover.llm.words import text_bytes

_BYTE = np.arange(256)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_LETTER = _UPPER | (_BYTE >= 97) & (_BYTE <= 122) | (_BYTE >= 128)
#: Letters in lower case; every other byte is a space.
PLAIN = np.where(_LETTER, np.where(_UPPER, _BYTE + 32, _BYTE), 32).astype(np.uint8)


def plain_blocks(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes in which only terms and spaces are left, where each text starts and the last ends) for blocks of about ``size`` bytes.

    A text is never split: a longer one makes a longer block.  A null text is empty.
    """
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield PLAIN[data[offsets[first] : offsets[last]]], offsets[first : last + 1] - offsets[first]
        first = last


def term_array(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """All terms of a block in order, and for each the number of its text."""
    inside = data != 32
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    letters = np.zeros(len(data) + 1, np.int64)
    np.cumsum(inside, out=letters[1:])
    bounds = np.append(letters[starts], letters[-1])
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[inside]))
    return terms, np.searchsorted(offsets, starts, side="right") - 1
