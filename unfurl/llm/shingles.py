"""Word shingles of texts as sorted sets of 64-bit hashes, computed in bulk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts are hashed together up to this many bytes; a longer text goes alone. Hashing
#: needs about 100 times as much memory, which a Python worker keeps afterwards.
CHUNK_BYTES = 1 << 17

_STEP = 0xD6E8FEB86659FD93
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that any of their bits can serve as a hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: list[bytes], tables: dict) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, in order, and where each text's words end.

    Words part at ASCII white space, and the case of A-Z does not count.
    ``tables`` keeps the power tables between calls.
    """
    joined = b"\n".join(texts).lower()
    data = np.frombuffer(joined, np.uint8)
    if tables.get("size", 0) < len(data):
        size = max(len(data), CHUNK_BYTES * 2)
        letters = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
        letters[_BLANK] = 0
        tables.update(size=size, up=powers(_STEP, size), down=powers(pow(_STEP, -1, 2**64), size), letters=letters)
    blank = _BLANK[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    starts = np.flatnonzero(begins)
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    if not len(starts):
        return np.empty(0, np.uint64), ends
    values = tables["letters"][data]
    values *= tables["up"][: len(data)]
    return mix(np.add.reduceat(values, starts) * tables["down"][starts]), ends


def shingle_sets(texts: list[str | None], words: int, tables: dict) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words is one run; without words the set is empty.
    """
    chunk: list[bytes] = []
    held = 0
    for k, text in enumerate(texts):
        chunk.append((text or "").encode())
        held += len(chunk[-1])
        if held < CHUNK_BYTES and k + 1 < len(texts):
            continue
        hashes, ends = word_hashes(chunk, tables)
        runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for at in range(words):
            runs = runs * np.uint64(_STEP) + hashes[at : at + len(runs)]
        runs = mix(runs)
        begin = 0
        for end in ends.tolist():
            if end - begin >= words:
                yield np.unique(runs[begin : end - words + 1])
            elif end > begin:
                value = np.zeros(1, np.uint64)
                for h in hashes[begin:end]:
                    value = value * np.uint64(_STEP) + h
                yield mix(value)
            else:
                yield np.empty(0, np.uint64)
            begin = end
        chunk, held = [], 0
