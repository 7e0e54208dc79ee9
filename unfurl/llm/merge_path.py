"""Finds the numbers that two ascending lists share, by merging equal pieces side by side.

A merge of two lists is a path through a grid, one step per number. Where the path
crosses a diagonal is found by binary search, so the path can be cut into pieces
of the same length before it is walked. All pieces then take their next step
together, each as one lane of array operations.
"""

from __future__ import annotations

import numpy as np

#: Steps of a piece: few enough for many lanes, enough to outweigh the searches.
STEPS = 256


def crossings(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """For each diagonal d: how many of the first d merged numbers come from ``a``, which goes first on ties."""
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        # Out of range only where the search has ended.
        from_a = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - 1 - middle, 0, len(b) - 1)]
        low, high = np.where(open_ & from_a, middle + 1, low), np.where(open_ & ~from_a, middle, high)
    return low


def shared(a: np.ndarray, b: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the numbers that both hold, in order; neither repeats a number."""
    if not len(a) or not len(b):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    diagonals = np.arange(0, len(a) + len(b), steps)
    i = crossings(a, b, diagonals)
    j = diagonals - i
    # The last lane can step past the end of both lists.
    end = np.full(steps + 1, np.iinfo(np.int64).max)
    ahead_a, ahead_b = np.concatenate([a, end]), np.concatenate([b, end])
    partner = np.full(len(b) + steps + 1, -1)
    for _ in range(steps):
        next_b = ahead_b[j]
        from_a = ahead_a[i] <= next_b
        # An equal number of ``a`` was taken just before, perhaps by the piece to the left.
        met = ~from_a & (i > 0) & (ahead_a[i - 1] == next_b)
        partner[j[met]] = i[met] - 1
        i, j = i + from_a, j + ~from_a
    found = np.flatnonzero(partner >= 0)
    return partner[found], found
