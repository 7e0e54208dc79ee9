"""Which suffixes of a text share a long prefix, from its Burrows-Wheeler transform.

The interval of a string is the run of sorted suffixes that begin with it.
Starting from the empty string, all intervals are extended to the left by one
letter at a time, breadth first. When strings of length m + 1 appear, the
suffix just behind each interval shares exactly m letters with the one before
it, unless a shorter length was found there already. Stopping at the wanted
length leaves unmarked just those neighbours that share at least as much.
"""

from __future__ import annotations

import numpy as np


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` bytes.

    The last byte must occur nowhere else. Suffixes that agree that far keep
    any order, which string intervals up to ``depth`` don't depend on.
    """
    size = len(data)
    key = data.astype(np.uint64)
    for step in (1, 2, 4):
        key = key << np.uint64(8 * step) | np.append(key[step:], np.zeros(min(step, size), np.uint64))
    order = np.argsort(key)
    place = np.empty(size, np.int64)
    slots, ranked, known = np.arange(size), key[order], 8
    while True:
        first = np.ones(len(slots), bool)
        first[1:] = ranked[1:] != ranked[:-1]
        place[order[slots]] = np.maximum.accumulate(np.where(first, slots, 0))
        # A suffix is settled when its group starts both at it and just behind it.
        slots = slots[~(first & np.append(first[1:], True))]
        if known >= depth or not len(slots):
            return order
        starts = order[slots]
        # Equal prefixes can't reach the last byte, so the suffixes they are followed by exist.
        key = place[starts] << 32 | place[starts + known]
        turn = np.argsort(key)
        order[slots], ranked = starts[turn], key[turn]
        known *= 2


class LeftExtension:
    """Extends intervals of sorted suffixes to the left, by every letter that occurs there.

    The letters before the suffixes are dealt out bit by bit, lowest first, as a
    radix sort does. After eight bits, what came from one interval lies in one
    piece for each letter, and that piece is the interval of the longer string.
    """

    def __init__(self, before: np.ndarray):
        self.ones, self.zeros = [], []
        for bit in range(8):
            is_one = (before >> bit & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(is_one, dtype=np.int32)]).astype(np.int32))
            self.zeros.append(len(before) - int(self.ones[-1][-1]))
            before = np.concatenate([before[~is_one], before[is_one]])

    def __call__(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for ones, zeros in zip(self.ones, self.zeros):
            a, b = ones[low], ones[high]
            low, high = np.concatenate([low - a, a + zeros]), np.concatenate([high - b, b + zeros])
            some = low < high
            low, high = low[some], high[some]
        return low, high


def repeated_starts(data: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each place also start at another place.

    The last byte must occur nowhere else, so no place near the end counts.
    """
    size = len(data)
    order = sort_suffixes(data, length)
    extend = LeftExtension(data[order - 1])
    marked = np.zeros(size + 1, bool)
    marked[[0, size]] = True
    low, high = np.array([0], np.int32), np.array([size], np.int32)
    for _ in range(length):
        low, high = extend(low, high)
        fresh = ~marked[high]
        low, high = low[fresh], high[fresh]
        if not len(low):
            break
        marked[high] = True
    out = np.zeros(size, bool)
    out[order[~marked[:-1] | ~marked[1:]]] = True
    return out
