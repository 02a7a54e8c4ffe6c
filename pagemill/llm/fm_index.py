"""An FM-index over word codes: counts and places of phrases in a text, by backward search.

The text is an array of integer codes. The index keeps the last column of its sorted suffixes as a wavelet
matrix (one row of packed bits for each bit of a code) and every ``SAMPLE``-th text position.
All queries run at once as arrays.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Text positions sorted by the suffix that starts there, by doubling the length that is compared.

    After the first sort only suffixes that are still tied are sorted again.
    """
    n = len(codes)
    bits = max(int(codes.max()).bit_length(), 1)
    width = max(1, 62 // (bits + 1))
    key = np.zeros(n, np.int64)
    for k in range(width):
        key <<= bits + 1
        key[: n - k] += codes[k:] + 1 if k else codes + 1
    order = np.argsort(key)
    ordered = key[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    del key, ordered
    while True:
        tied = np.flatnonzero(~(new & np.concatenate((new[1:], [True]))))
        if not len(tied):
            return order
        at = order[tied]
        after = at + width
        key = rank[at] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.argsort(key)
        at, key = at[by], key[by]
        order[tied] = at
        new[tied] = first = np.concatenate(([True], key[1:] != key[:-1]))
        rank[at] = np.maximum.accumulate(np.where(first, tied, 0))
        width *= 2


class BitRow:
    """A row of bits that counts its zeros before any place: 64 bits and one running count for each word."""

    def __init__(self, ones: np.ndarray) -> None:
        packed = np.zeros(len(ones) // 64 + 1, "<u8")
        packed.view(np.uint8)[: (len(ones) + 7) // 8] = np.packbits(ones, bitorder="little")
        self.packed = packed
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int32)))
        self.n_zeros = len(ones) - int(self.before[-1])

    def zeros(self, at: np.ndarray) -> np.ndarray:
        """How many zeros stand before each place."""
        word = at >> 6
        low = self.packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return at - self.before[word] - np.bitwise_count(low)

    def is_one(self, at: np.ndarray) -> np.ndarray:
        """Whether the bit at each place is set."""
        return (self.packed[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def _step(row: BitRow, one: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where places of one level stand in the next, which has the zeros first."""
    zeros = row.zeros(at)
    return np.where(one, row.n_zeros + at - zeros, zeros)


class FMIndex:
    """Index of ``codes``: non-negative integers, of which the last occurs nowhere else."""

    def __init__(self, codes: np.ndarray) -> None:
        order = suffix_order(codes)
        n = self.n = len(codes)
        last = codes[order - 1].astype(np.int32)
        #: where the suffixes that begin with each code start
        self.first = np.concatenate(([0], np.cumsum(np.bincount(codes))))
        kept = order % SAMPLE == 0
        self.kept = kept
        self.kept_before = np.concatenate(([0], np.cumsum(kept, dtype=np.int32)))
        self.positions = order[kept]
        self.levels: list[tuple[int, BitRow]] = []
        for bit in reversed(range(max(int(codes.max()).bit_length(), 1))):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, BitRow(ones)))
            last = np.concatenate((last[~ones], last[ones]))

    def _rank(self, code: np.ndarray, rows: tuple[np.ndarray, ...]) -> list[np.ndarray]:
        """How often ``code`` stands before each row of the last column."""
        begin, rows = np.zeros(len(code), np.int64), list(rows)
        for bit, row in self.levels:
            one = (code >> bit & 1).astype(bool)
            begin, rows = _step(row, one, begin), [_step(row, one, at) for at in rows]
        return [at - begin for at in rows]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that begin with each phrase; shorter phrases are padded with -1 in front."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n, np.int64)
        for column in reversed(range(phrases.shape[1])):
            at = np.flatnonzero((phrases[:, column] >= 0) & (low < high))
            code = phrases[at, column]
            before = self._rank(code, (low[at], high[at]))
            low[at], high[at] = (self.first[code] + x for x in before)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back through the text until a sampled position is met."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.kept[rows])
        while len(walking):
            at = rows[walking]
            begin, code = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
            for bit, row in self.levels:
                one = row.is_one(at)
                code |= one.astype(np.int64) << bit
                at, begin = _step(row, one, at), _step(row, one, begin)
            rows[walking] = self.first[code] + at - begin
            steps[walking] += 1
            walking = walking[~self.kept[rows[walking]]]
        return self.positions[self.kept_before[rows]] + steps
