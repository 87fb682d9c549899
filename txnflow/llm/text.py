"""Whole columns of text as byte and word arrays.

Spark hands texts to Python in Arrow batches; the helpers here view such a batch as one numpy byte
array and find and hash its words in a few vector operations, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about so many bytes, which bounds a worker's memory.
SLICE_BYTES = 1_000_000

_SPACES = [0x20, *range(0x09, 0x0E)]
_STEP = 0x9E3779B97F4A7C15
_INVERSE = pow(_STEP, -1, 1 << 64)


class Words(NamedTuple):
    """The words of several texts, in order: hash, number of the text, first byte, end byte."""

    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column back to back as UTF-8 bytes, and where each begins (null: empty)."""
    flat = column.cast(pa.large_string()).fill_null("")
    begins = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1]
    data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)
    return data[begins[0] : begins[-1]], begins - begins[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows of about SLICE_BYTES of text; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        begins = utf8(batch.column(column))[1]
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(begins, begins[row] + SLICE_BYTES, "right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[65:91] = values[97:123]
    values[_SPACES] = 0
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[_SPACES] = True
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; the last table is kept for the next slice."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def words(data: np.ndarray, begins: np.ndarray, lower: bool = False) -> Words:
    """The runs of bytes other than ASCII white space, never across texts.

    ``lower`` hashes A-Z as a-z.  Equal words have equal hashes; different words share one with a
    chance of 2 ** -64.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, none)
    solid = ~_IS_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[begins] = True
    open_ = edge[:-1].copy()
    open_[1:] |= ~solid[:-1]
    close = edge[1:].copy()
    close[:-1] |= ~solid[1:]
    start, end = np.flatnonzero(solid & open_), np.flatnonzero(solid & close) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[lower][data] * _power(_STEP, n), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _power(_INVERSE, n)[start])
    return Words(hashes, np.searchsorted(begins, start, "right") - 1, start, end)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` values, by its first value's position."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * np.uint64(_STEP) + hashes[k : k + n]
    return mix(out)
