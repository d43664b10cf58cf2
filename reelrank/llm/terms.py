"""Words of many texts at once, as arrays.

A word is a longest run of bytes that a table keeps. ASCII letters become lower
case and nothing else changes; every byte of a non-ASCII character is kept, so
words are whole characters although the work is done on UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def _table(kept: str) -> np.ndarray:
    out = np.zeros(256, np.uint8)
    for c in kept:
        out[ord(c)] = ord(c.lower())
    out[128:] = np.arange(128, 256)
    return out


_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
LETTERS = _table(_LETTERS)
LETTERS_AND_DIGITS = _table(_LETTERS + "0123456789")


class Words(NamedTuple):
    first: int  # row of the batch that `rows` counts from
    count: int  # rows covered
    rows: np.ndarray  # the row of every word, ascending
    words: pa.LargeBinaryArray


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one range after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def words(texts: pa.Array, table: np.ndarray, slice_bytes: int = 4 << 20) -> Iterator[Words]:
    """Words of the texts, in slices of about `slice_bytes` so that memory does not follow the batch; null has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        bounds = offsets[first:last + 1] - offsets[first]
        mapped = table[data[offsets[first]:offsets[last]]]
        at = np.flatnonzero(mapped)
        begins = np.ones(len(at), bool)
        begins[1:] = np.diff(at) != 1
        of_rows = np.searchsorted(at, bounds[:-1])
        begins[of_rows[of_rows < len(at)]] = True  # a word ends with its text
        starts = np.flatnonzero(begins)
        rows = np.searchsorted(bounds, at[starts], "right") - 1
        found = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(at))), pa.py_buffer(mapped[at])])
        yield Words(first, last - first, rows, found)
        first = last
