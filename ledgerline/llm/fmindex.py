"""A full-text index over word numbers that counts and locates phrases (an FM-index).

Suffixes are sorted once; afterwards phrases are searched from their last word to their
first by ranks in the Burrows-Wheeler transform.  The ranks come from a wavelet matrix, and
positions from sampled suffixes.  All phrases of one length are searched together.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling.  Zeros end phrases; each is smaller than the next one."""
    n = len(text)
    ends = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    step = 1
    order = np.argsort(rank, kind="stable")
    while True:
        ordered = rank[order]
        new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        rank = key
        step *= 2


class FmIndex:
    """Over ``text``: numbers from 1 up, with a 0 behind each stretch that phrases can't cross."""

    def __init__(self, text: np.ndarray, symbols: int) -> None:
        order = _sort_suffixes(text)
        last = text[order - 1]
        self.first = np.searchsorted(np.sort(text), np.arange(symbols + 1))
        self.bits = max(1, int(symbols - 1).bit_length())
        self.ones, self.zeros = [], []  # ones[k][i]: set bits before i at level k
        level = last
        for k in range(self.bits - 1, -1, -1):
            bit = (level >> k) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit, dtype=np.int32)]))
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            level = np.concatenate([level[bit == 0], level[bit == 1]])
        starts = np.concatenate([[True], text[:-1] == 0])
        kept = (order % SAMPLE == 0) | starts[order]
        self.sampled = kept
        self.before = np.concatenate([[0], np.cumsum(kept, dtype=np.int32)])
        self.places = order[kept]

    def _rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before row ``at`` of the transform."""
        low = np.zeros_like(at)
        for k, (ones, zeros) in enumerate(zip(self.ones, self.zeros, strict=True)):
            bit = (symbol >> (self.bits - 1 - k)) & 1
            up, down = ones[at], ones[low]
            at = np.where(bit, zeros + up, at - up)
            low = np.where(bit, zeros + down, low - down)
        return at - low

    def _symbol(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros_like(at)
        for ones, zeros in zip(self.ones, self.zeros, strict=True):
            bit = ones[at + 1] - ones[at]
            at = np.where(bit, zeros + ones[at], at - ones[at])
            out = (out << 1) | bit
        return out

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For phrases of one length, a row each: every occurrence as (phrase, position in text)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.sampled), np.int64)
        which = np.arange(len(phrases))
        for symbol in phrases.T[::-1]:
            symbol = symbol[which]
            low = self.first[symbol] + self._rank(symbol, low)
            high = self.first[symbol] + self._rank(symbol, high)
            found = low < high
            low, high, which = low[found], high[found], which[found]
        count = high - low
        phrase = np.repeat(which, count)
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        place = np.zeros(len(row), np.int64)
        todo, walked = np.arange(len(row)), 0
        while len(todo):
            here = self.sampled[row[todo]]
            done = todo[here]
            place[done] = self.places[self.before[row[done]]] + walked
            todo = todo[~here]
            symbol = self._symbol(row[todo])
            row[todo] = self.first[symbol] + self._rank(symbol, row[todo])
            walked += 1
        return phrase, place
