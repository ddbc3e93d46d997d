"""Encode the recurring parts of texts once and look them up afterwards."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from itertools import repeat

import numpy as np


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[start:start + length]``, one after the other."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return flat[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]


class PieceCache:
    """Token ids of pieces of text, kept for up to ``most`` distinct pieces.

    ``encode`` turns a list of pieces into all their ids in a row and the number of
    each.  When the cache is full it starts anew, so memory stays bounded and only
    time is lost.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], most: int = 300_000):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.index: dict[Hashable, int] = {}
        self.flat = np.zeros(0, dtype=np.uint32)
        self.starts = self.lengths = np.zeros(0, dtype=np.int64)

    def ids(self, pieces: Sequence[Hashable]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces in a row, and how many each piece has."""
        at = self._places(pieces)
        missing = np.flatnonzero(at < 0)
        if len(missing):
            new = list({pieces[i] for i in missing})
            if len(self.index) + len(new) > self.most:
                self._clear()
                missing, new = np.arange(len(pieces)), list(set(pieces))
            flat, lengths = self.encode(new)
            first = len(self.flat) + np.cumsum(lengths) - lengths
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new)), strict=True))
            self.flat = np.concatenate([self.flat, flat.astype(np.uint32)])
            self.starts = np.concatenate([self.starts, first])
            self.lengths = np.concatenate([self.lengths, lengths])
            at[missing] = self._places([pieces[i] for i in missing])
        return gather(self.flat, self.starts[at], self.lengths[at]), self.lengths[at]

    def _places(self, pieces: Sequence[Hashable]) -> np.ndarray:
        return np.fromiter(map(self.index.get, pieces, repeat(-1)), dtype=np.int64, count=len(pieces))
