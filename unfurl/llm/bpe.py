"""Byte-level byte-pair vocabularies: loading, splitting text into words, merging one word.

The vocabulary file has the JSON form of the ``tokenizers`` library: a
byte-level model with ranked merges and a few added tokens. Loading happens on
the driver; tasks get the tables by broadcast, whose size the vocabulary
bounds.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
import types
from heapq import heapify, heappop, heappush

import regex

#: How byte-level vocabularies cut text before merging; merges never cross a cut.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A place where words always part: before a space that a non-space character follows.
_PIECE = re.compile(r"(?= \S)")


class Vocabulary(types.SimpleNamespace):
    """Lookup tables of one vocabulary; a pair's key is left id * 2**32 + right id.

    ranks: pair key -> merge rank; left, right, merged: merge rank -> the ids it
    joins and the id it makes; byte_ids: byte value -> id; token_bytes: id -> the
    bytes it stands for; added: strings that are one token wherever they occur;
    digest: tells files with different content apart.
    """

    def __reduce__(self):
        # Workers that cannot import this package still read broadcast vocabularies.
        return types.SimpleNamespace, (vars(self),)


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte value in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 upwards, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def load_vocabulary(path: str) -> Vocabulary:
    with open(path, "rb") as f:
        content = f.read()
    spec = json.loads(content)
    vocab, letters = spec["model"]["vocab"], _byte_letters()
    value = {c: b for b, c in enumerate(letters)}
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    left, right = [vocab[a] for a, _ in merges], [vocab[b] for _, b in merges]
    token_bytes = {i: bytes(value[c] for c in token) for token, i in vocab.items()}
    added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    token_bytes.update({i: content.encode() for content, i in added.items()})
    return Vocabulary(
        ranks={a << 32 | b: rank for rank, (a, b) in enumerate(zip(left, right))},
        left=left,
        right=right,
        merged=[vocab[a + b] for a, b in merges],
        byte_ids=[vocab[c] for c in letters],
        token_bytes=token_bytes,
        added=added,
        digest=hashlib.sha256(content).hexdigest(),
    )


def merge_word(word: bytes, vocab: Vocabulary) -> tuple[list[int], int]:
    """Merge a word's adjacent symbols, lowest rank first and leftmost on ties.

    The symbols form a linked list inside flat arrays, and a heap holds every
    adjacent pair that has a rank, so a word of n bytes takes O(n log n) and
    one very long word does not stall a task. Returns the symbols, with -1
    where one was merged away, and the number of merges.
    """
    rank_of, left, right, merged = vocab.ranks.get, vocab.left, vocab.right, vocab.merged
    symbols = [vocab.byte_ids[b] for b in word]
    size = len(symbols)
    ranks = [rank_of(a << 32 | b) for a, b in zip(symbols, symbols[1:])]
    heap = [rank << 32 | at for at, rank in enumerate(ranks) if rank is not None]
    heapify(heap)
    after, before = list(range(1, size + 1)), list(range(-1, size))
    symbols.append(-1)
    merges = 0
    while heap:
        entry = heappop(heap)
        rank, at = entry >> 32, entry & 0xFFFFFFFF
        gone = after[at]
        # An entry is stale when either side has been merged since it was pushed.
        if symbols[at] != left[rank] or symbols[gone] != right[rank]:
            continue
        joined = symbols[at] = merged[rank]
        symbols[gone] = -1
        merges += 1
        following, previous = after[gone], before[at]
        after[at], before[following] = following, at
        if following < size:
            rank = rank_of(joined << 32 | symbols[following])
            if rank is not None:
                heappush(heap, rank << 32 | at)
        if previous >= 0:
            rank = rank_of(symbols[previous] << 32 | joined)
            if rank is not None:
                heappush(heap, rank << 32 | previous)
    symbols.pop()
    return symbols, merges


def piece_splitter(vocab: Vocabulary):
    """A function that cuts a text into pieces whose tokens do not depend on their neighbours.

    A piece is an added token or starts at a space before a non-space; most
    pieces are one word, so their results repeat and can be remembered.
    """
    cut = _PIECE.split
    longest_first = sorted(vocab.added, key=len, reverse=True)
    added = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if vocab.added else None

    def split(text: str) -> list[str]:
        if not any(token in text for token in longest_first):
            return cut(text)
        out = []
        for k, part in enumerate(added.split(text)):
            out += [part] if k % 2 else cut(part)
        return out

    return split


class PieceMemo(dict):
    """Remembers a value per piece; very long pieces are not kept, and a full memo starts afresh."""

    def __init__(self, value_of, limit: int = 1_000_000):
        self.value_of, self.limit = value_of, limit

    def __missing__(self, piece: str):
        value = self.value_of(piece)
        if len(piece) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = value
        return value


def worker_state() -> dict:
    """Values that a Python worker keeps between the tasks it runs."""
    return sys.modules.setdefault("_unfurl_worker_state", types.ModuleType("_unfurl_worker_state")).__dict__


def drop_worker_tables() -> None:
    """Let a Python worker that ran another step before free what it kept for that step."""
    worker_state().pop("tables", None)


def worker_tables(key, build):
    """What ``build`` returns, kept between the tasks of a Python worker until another key is asked for."""
    state = worker_state()
    if state.get("tables", (None, None))[0] != key:
        drop_worker_tables()
        state["tables"] = key, build()
    return state["tables"][1]
