"""A lexicon of words with token ids, compiled into one small automaton file.

Words that end alike share their final states, so the automaton is minimal and
acyclic. Every transition carries a number; the numbers along a word's path
add up to the word's place in the sorted word list, which indexes the table of
token ids. The parts are flat arrays in one file, which tasks memory-map.
"""

from __future__ import annotations

import mmap
import struct
from array import array

import numpy as np

_HEADER = "<6Q"


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The automaton file for ``entries`` (word -> token ids)."""
    # A state is the tuple of its transitions (byte, target, number) and whether a word
    # ends in it. States are registered from the leaves up, so equal ones become one.
    words = sorted(entries)
    register: dict[tuple, int] = {}
    states: list[tuple] = []
    below: list[int] = []  # words that end in or below each state

    def settle(arcs: list[tuple[int, int]], final: bool) -> int:
        key = (final, tuple(arcs))
        if key not in register:
            register[key] = len(states)
            states.append(key)
            below.append(final + sum(below[target] for _, target in arcs))
        return register[key]

    # open_[k] holds the settled transitions of the state after k bytes of the current word.
    open_, finals, previous = [[]], [False], b""
    for word in [*words, None]:
        shared = 0
        if word is not None:
            while shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
                shared += 1
        for depth in range(len(previous), shared, -1):
            target = settle(open_.pop(), finals.pop())
            open_[-1].append((previous[depth - 1], target))
        if word is None:
            break
        for _ in range(shared, len(word)):
            open_.append([])
            finals.append(False)
        finals[-1] = True
        previous = word
    root = settle(open_[0], finals[0])

    first, labels, targets, numbers, ends = array("I"), bytearray(), array("I"), array("I"), bytearray()
    for final, arcs in states:
        first.append(len(labels))
        ends.append(final)
        passed = int(final)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            numbers.append(passed)
            passed += below[target]
    first.append(len(labels))
    starts, ids = array("I", [0]), array("I")
    for word in words:
        ids.extend(entries[word])
        starts.append(len(ids))
    parts = [bytes(labels), bytes(ends), first.tobytes(), targets.tobytes(), numbers.tobytes(),
             starts.tobytes(), ids.tobytes()]
    pad = -(len(labels) + len(ends)) % 4
    parts.insert(2, bytes(pad))
    return struct.pack(_HEADER, root, len(labels), len(states), len(words), len(ids), pad) + b"".join(parts)


class Lexicon:
    """Looks words up in a memory-mapped automaton file."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.data = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        self.root, arcs, states, words, ids, pad = struct.unpack_from(_HEADER, self.data)
        self.labels = struct.calcsize(_HEADER)
        self.ends = self.labels + arcs
        numbers = memoryview(self.data)[self.ends + states + pad :].cast("I")
        cuts = [0]
        for length in (states + 1, arcs, arcs, words + 1, ids):
            cuts.append(cuts[-1] + length)
        self.first, self.targets, self.numbers, self.starts, self.ids = (
            numbers[a:b] for a, b in zip(cuts, cuts[1:])
        )

    def get(self, word: bytes) -> list[int] | None:
        """The word's token ids, or None when the lexicon lacks it."""
        find, first, targets, numbers, base = self.data.find, self.first, self.targets, self.numbers, self.labels
        state, place = self.root, 0
        for k in range(len(word)):
            at = find(word[k : k + 1], base + first[state], base + first[state + 1])
            if at < 0:
                return None
            place += numbers[at - base]
            state = targets[at - base]
        if not self.data[self.ends + state]:
            return None
        return self.ids[self.starts[place] : self.starts[place + 1]].tolist()

    def get_all(self, words: list[bytes]) -> list[bytes | None]:
        """Each word's token ids, packed as 32-bit integers, or None when the lexicon lacks it."""
        first, labels = np.asarray(self.first), np.frombuffer(self.data, np.uint8, len(self.targets), self.labels)
        ends = np.frombuffer(self.data, np.uint8, len(first) - 1, self.ends)
        # Transitions stand in order of their state and byte.
        arcs = np.repeat(np.arange(len(first) - 1), np.diff(first)) << 8 | labels
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begins, letters = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(words), np.uint8)
        place, state = np.zeros(len(words), np.int64), np.full(len(words), self.root)
        on_path, depth = np.arange(len(words)), 0
        lost = np.zeros(len(words), bool)
        while len(on_path := on_path[sizes[on_path] > depth]):
            wanted = state[on_path] << 8 | letters[begins[on_path] + depth]
            at = np.searchsorted(arcs, wanted)
            found = at < len(arcs)
            found[found] = arcs[at[found]] == wanted[found]
            lost[on_path[~found]] = True
            on_path, at = on_path[found], at[found]
            place[on_path] += np.asarray(self.numbers)[at]
            state[on_path] = np.asarray(self.targets)[at]
            depth += 1
        known = ~lost & (ends[state] > 0)
        return [self.ids[self.starts[p] : self.starts[p + 1]].tobytes() if k else None for p, k in zip(place.tolist(), known.tolist())]
