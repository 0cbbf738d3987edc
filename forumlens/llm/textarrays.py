"""Whole-text processing on Arrow string columns with numpy.

A :class:`TextBlock` views a slice of an Arrow string column as one byte array.
Words are runs of bytes other than the six ASCII white-space characters, found
and hashed for all texts of the slice at once. Hashes of byte ranges come from
one prefix sum of ``byte value * base^position`` (modulo 2^64), so any range
costs one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Every ASCII character but digits and letters.
NOT_WORDLIKE = np.ones(256, bool)
NOT_WORDLIKE[48:58] = NOT_WORDLIKE[65:91] = NOT_WORDLIKE[97:123] = NOT_WORDLIKE[128:] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C55
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Bytes of text handled at once, so that the arrays made from them fit a processor's cache.
SLICE_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, extended to the longest slice seen."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(self, name, np.multiply.accumulate(table))
        return self.up, self.down


_POWERS = _Powers()


class TextBlock:
    """Texts of one slice: ``data`` holds their bytes, ``offsets`` their bounds."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column, "").cast(pa.large_string())
        self.texts = len(column)
        buffers = column.buffers()
        offsets = np.frombuffer(buffers[1], np.int64)[column.offset:column.offset + self.texts + 1] \
            if self.texts else np.zeros(1, np.int64)
        self.data = np.frombuffer(buffers[2], np.uint8)[offsets[0]:offsets[-1]] \
            if self.texts and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        if lower:
            self.data = LOWER[self.data]
        self._sums = None

    def words(self, separators: np.ndarray = _SPACE) -> None:
        """Set ``starts`` and ``ends`` of all words and ``first``: text i holds the words
        ``first[i]`` up to, not including, ``first[i + 1]``."""
        inside = ~separators[self.data]
        before = np.zeros(len(inside), bool)
        before[1:] = inside[:-1]
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        fresh = inside & ~before
        fresh[cuts] = inside[cuts]
        last = np.zeros(len(inside), bool)
        last[:-1] = inside[:-1] & (~inside[1:] | fresh[1:])
        if len(inside):
            last[-1] = inside[-1]
        self.starts = np.flatnonzero(fresh)
        self.ends = np.flatnonzero(last) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal bytes give equal hashes."""
        up, down = _POWERS.upto(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTES[self.data] * up[:len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words (also across texts)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i:i + n]
    return mix(total)


def blocks(column: pa.Array, lower: bool = False) -> Iterator[tuple[slice, TextBlock]]:
    """Cut a string column into blocks of at most ``SLICE_BYTES`` bytes, or of a
    single text where one alone is longer; yields (rows, block)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    at = 0
    while at < len(column):
        stop = int(np.searchsorted(ends, ends[at] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, at + 1), len(column))
        yield slice(at, stop), TextBlock(column.slice(at, stop - at), lower)
        at = stop
