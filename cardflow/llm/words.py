"""Words of many texts at once, straight from Arrow's buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  UTF-8 never uses these bytes inside another
character, so working on bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Bytes of text turned into arrays at a time; one longer text makes a block of its own.
BLOCK_BYTES = 1 << 21

_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
_IS_BLANK = np.zeros(256, dtype=bool)
_IS_BLANK[list(BLANKS)] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_VALUE[list(BLANKS)] = 0


class _Powers:
    """Powers of an odd number modulo 2**64, as many as were needed so far."""

    def __init__(self, base: int):
        self.base, self.table = base, np.ones(1, dtype=np.uint64)

    def first(self, n: int) -> np.ndarray:
        if len(self.table) < n:
            table = np.full(max(n, 1 << 12), self.base, dtype=np.uint64)
            table[0] = 1
            self.table = np.multiply.accumulate(table)
        return self.table[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def sequence_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive values (none if there are fewer)."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        out *= np.uint64(_BASE)
        out += values[i : i + n]
    return mix(out)


@dataclass
class Block:
    """The words of rows ``first_row ..`` of a batch.

    ``offsets`` holds each row's byte range in ``data``; word ``i`` is
    ``data[starts[i]:ends[i]]``; row ``r`` has words ``bounds[r]`` to ``bounds[r + 1]``.
    """

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word that is the same in every process."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        step, at = 1 << 19, 0
        while at < len(self.starts):
            low = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, low + step, side="right")))
            part = self.data[low : self.ends[to - 1]]
            places = self.starts[at:to] - low
            sums = np.add.reduceat(_BYTE_VALUE[part] * _UP.first(len(part)), places)
            out[at:to] = mix(sums * _DOWN.first(len(part))[places])
            at = to
        return out

    @cached_property
    def rows(self) -> np.ndarray:
        """The row, counted within the block, of each word."""
        return np.repeat(np.arange(self.n_rows), np.diff(self.bounds))


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the ``n + 1`` offsets of its rows (null: no bytes)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    places = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)), places


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never runs from one row into the next."""
    solid = ~_IS_BLANK[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = solid[edges]
    ends[edges - 1] = solid[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def blocks(column: pa.Array | pa.ChunkedArray, most: int = BLOCK_BYTES, lower: bool = False) -> Iterator[Block]:
    """Cut a text column into blocks of whole rows and find the words of each.

    With ``lower``, the letters A to Z become small ones first.
    """
    data, offsets = text_buffers(column)
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        part, places = data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        part = _LOWER[part] if lower else part
        starts, ends = find_words(part, places)
        yield Block(at, part, places, starts, ends, np.searchsorted(starts, places))
        at = to
