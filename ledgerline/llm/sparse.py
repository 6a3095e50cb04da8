"""Sparse matrices by rows, and their product: enough to join tokens through what they share."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Products formed at once; rows are taken in blocks that make about so many.
BLOCK = 1 << 20


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All ``range(start, start + length)`` in a row."""
    total = np.cumsum(length)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(start - total + length, length)


@dataclass
class Rows:
    """A matrix by rows: row i has ``values`` in ``columns``, both from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def __matmul__(self, other: Rows) -> Rows:
        """Row by row: for each entry, the other matrix's row of that number is added, times the entry."""
        lengths = np.diff(other.starts)[self.columns]
        made = np.concatenate([[0], np.cumsum(lengths)])[self.starts]
        counts, columns, values, at, n = [], [], [], 0, len(self.starts) - 1
        while at < n:
            end = max(at + 1, int(np.searchsorted(made, made[at] + BLOCK, side="right")) - 1)
            part = slice(self.starts[at], self.starts[end])
            length = lengths[part]
            source = _ranges(other.starts[self.columns[part]], length)
            row = np.repeat(np.repeat(np.arange(end - at), np.diff(self.starts[at : end + 1])), length)
            key = row * other.width + other.columns[source]
            value = np.repeat(self.values[part], length) * other.values[source]
            if len(key) and (np.diff(key) < 0).any():
                order = np.argsort(key, kind="stable")
                key, value = key[order], value[order]
            first = np.flatnonzero(np.diff(key, prepend=-1))
            key = key[first]
            counts.append(np.bincount(key // other.width, minlength=end - at))
            columns.append(key % other.width)
            values.append(np.add.reduceat(value, first) if len(first) else value)
            at = end
        joined = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
        return Rows(np.concatenate([[0], np.cumsum(joined(counts))]), joined(columns), joined(values), other.width)


def incidence(row: np.ndarray, column: np.ndarray, height: int, width: int) -> Rows:
    """How often each pair of a row and a column occurs."""
    key, times = np.unique(row * width + column, return_counts=True)
    starts = np.concatenate([[0], np.cumsum(np.bincount(key // width, minlength=height))])
    return Rows(starts, key % width, times, width)
