"""Elias-Fano coding of non-decreasing sequences, with access by position."""

from __future__ import annotations

import numpy as np

#: For each byte and k, the position of its k-th set bit.
PLACES = np.array([[*(i for i in range(8) if b >> i & 1), *[0] * 8][:8] for b in range(256)], np.uint8)


#: Values that a search decodes at a time.
RUN = 1 << 16


class EliasFano:
    """The low bits of each value lie packed in one string of bits; the high
    parts are the ones of another, in which value i has its one at i + high(i).
    A directory of counts per 64-bit word finds the i-th one."""

    def __init__(self, values: np.ndarray):
        values = np.asarray(values, np.int64)
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        self.width = max(0, (top // max(self.size, 1)).bit_length() - 1)
        low = values & ((1 << self.width) - 1)
        bits = (low[:, None] >> np.arange(self.width) & 1).astype(np.uint8)
        self.low = np.append(np.packbits(bits.ravel(), bitorder="little"), np.zeros(8, np.uint8))
        ones = (values >> self.width) + np.arange(self.size)
        high = np.zeros((int(ones[-1]) // 64 + 1) * 64 if self.size else 64, np.uint8)
        high[ones] = 1
        self.high = np.packbits(high, bitorder="little")
        counts = np.bitwise_count(self.high.view(np.uint64))
        self.before = np.append(0, np.cumsum(counts, dtype=np.int64)).astype(np.uint32)

    def parts(self) -> list[np.ndarray]:
        return [self.low, self.high, self.before]

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, at, side="right") - 1
        left = at - self.before[word]
        octets = self.high.reshape(-1, 8)[word]
        sums = np.cumsum(np.bitwise_count(octets), axis=1, dtype=np.int64)
        byte = (sums <= left[:, None]).sum(axis=1)
        rows = np.arange(len(at))
        left = left - np.where(byte > 0, sums[rows, byte - 1], 0)
        value = word * 64 + byte * 8 + PLACES[octets[rows, byte], left] - at
        return self.with_low(value, at)

    def with_low(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        if not self.width:
            return value
        bit = at * self.width
        chunk = np.zeros(len(at), np.int64)
        for k in range((self.width + 14) // 8):
            chunk |= self.low[(bit >> 3) + k].astype(np.int64) << 8 * k
        return value << self.width | chunk >> (bit & 7) & ((1 << self.width) - 1)

    def run(self, start: int, stop: int) -> np.ndarray:
        """The values from ``start`` to before ``stop``, decoded in one go."""
        if start >= stop:
            return np.empty(0, np.int64)
        first, last = np.searchsorted(self.before, [start, stop - 1], side="right") - 1
        ones = np.flatnonzero(np.unpackbits(self.high[8 * first:8 * last + 8], bitorder="little"))
        skipped = start - int(self.before[first])
        at = np.arange(start, stop)
        return self.with_low(ones[skipped:skipped + len(at)] + 64 * first - at, at)

    def successors(self, want: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each wanted number, in rising order, the position of the first value that is
        not smaller (``size``: none), and whether it is equal."""
        at, equal = np.full(len(want), self.size), np.zeros(len(want), bool)
        done = 0
        for start in range(0, self.size, RUN):
            values = self.run(start, min(start + RUN, self.size))
            stop = done + int(np.searchsorted(want[done:], values[-1], side="right"))
            found = np.searchsorted(values, want[done:stop])
            at[done:stop], equal[done:stop] = start + found, values[found] == want[done:stop]
            done = stop
            if done == len(want):
                break
        return at, equal
