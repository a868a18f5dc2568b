"""Rising sequences of numbers in little more than two bits each beside their low bits.

The low bits of the numbers are packed. The high bits are written as a row of ones, one for
each number, with a zero wherever the high part grows by one. All functions take and
return numpy arrays, which may lie in a memory-mapped file.
"""

from __future__ import annotations

import numpy as np

U = np.uint64


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """``width`` bits of each value, one after the other, in 64-bit words with a spare one at the end."""
    bits = [np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little").ravel()
            for part in np.array_split(values, len(values) // 65536 + 1)]
    filled = np.packbits(np.concatenate(bits), bitorder="little")
    return np.concatenate([filled, np.zeros(16 - len(filled) % 8, np.uint8)]).view("<u8")


def _place(words: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """The place of the ``nth`` one (from 0) in each word."""
    words, nth, place = words.copy(), nth.astype(np.int64), np.zeros(len(words), np.int64)
    for step in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count(words & U((1 << step) - 1)).astype(np.int64)
        above = nth >= below
        nth -= np.where(above, below, 0)
        words = np.where(above, words >> U(step), words)
        place += above * step
    return place


class Rising:
    """A rising sequence (repeats allowed) of unsigned 64-bit numbers."""

    def __init__(self, low: np.ndarray, high: np.ndarray, ones: np.ndarray, zeros: np.ndarray, size: int, width: int):
        # ``ones`` and ``zeros`` tell how many of each lie before each word of the high bits.
        self.low, self.high, self.ones, self.zeros, self.size, self.width = low, high, ones, zeros, size, width

    @classmethod
    def of(cls, values: np.ndarray) -> Rising:
        values = np.ascontiguousarray(values, U)
        size, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // max(1, size)).bit_length() - 1)
        places = (values >> U(width)).astype(np.int64) + np.arange(size)
        bits = np.zeros(((top >> width) + size + 2 + 63) // 64 * 64, np.uint8)
        bits[places] = 1
        high = np.packbits(bits, bitorder="little").view("<u8")
        ones = np.concatenate([[0], np.bitwise_count(high).cumsum(dtype=np.int64)]).astype("<i8")
        return cls(_packed(values, width), high, ones, np.arange(len(ones)) * 64 - ones, size, width)

    def _low(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.width
        word, shift = bit >> 6, (bit & 63).astype(U)
        # Two shifts, as one by 64 is not defined.
        value = self.low[word] >> shift | self.low[word + 1] << (U(63) - shift) << U(1)
        return value & U((1 << self.width) - 1)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        word = np.searchsorted(self.ones, at, side="right") - 1
        place = word * 64 + _place(self.high[word], at - self.ones[word])
        return (place - at).astype(U) << U(self.width) | self._low(at)

    def _before(self, part: np.ndarray) -> np.ndarray:
        """How many numbers have a high part below ``part``."""
        zeros = self.zeros
        part = np.minimum(part, zeros[-1])
        nth = np.maximum(part - 1, 0)
        word = np.searchsorted(zeros, nth, side="right") - 1
        place = word * 64 + _place(~self.high[word], nth - zeros[word])
        return np.where(part > 0, np.minimum(place - nth, self.size), 0)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """The place of the first number that is not below each value; the size if there is none."""
        if not self.size:
            return np.zeros(len(values), np.int64)
        values = np.asarray(values, U)
        part, rest = (values >> U(self.width)).astype(np.int64), values & U((1 << self.width) - 1)
        start, end = self._before(part), self._before(part + 1)
        open_ = np.flatnonzero(start < end)
        while len(open_):
            middle = (start[open_] + end[open_]) >> 1
            less = self._low(middle) < rest[open_]
            start[open_] = np.where(less, middle + 1, start[open_])
            end[open_] = np.where(less, end[open_], middle)
            open_ = open_[start[open_] < end[open_]]
        return start

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, -1 where it does not occur."""
        at = self.successor(values)
        within = np.flatnonzero(at < self.size)
        out = np.full(len(at), -1, np.int64)
        same = within[self[at[within]] == np.asarray(values, U)[within]]
        out[same] = at[same]
        return out
