"""Token ids of many words at once.

Words of the lexicon are found by walking its automaton with all words in step.
The others are merged together: in every round each word makes the one merge that
comes first for it, so the ids are those of merging word by word.
"""

from __future__ import annotations

import numpy as np

from unfurl.llm.bpe import Vocabulary, merge_word
from unfurl.llm.lexicon import Lexicon

#: Longer words (in bytes) are merged one by one, as each would need many rounds.
SHORT_WORD = 48


class WordMerges:
    """Looks up or merges words; ids are packed as 32-bit integers."""

    def __init__(self, vocab: Vocabulary, lexicon: Lexicon):
        self.vocab, self.lexicon = vocab, lexicon
        self.byte_ids, self.merged = np.array(vocab.byte_ids), np.array(vocab.merged)
        self.none = len(vocab.merged)
        keys = np.fromiter(vocab.ranks, np.int64, len(vocab.ranks))
        order = np.argsort(keys)
        # The last entry equals no pair, so that every search ends at an entry.
        self.pairs = np.append(keys[order], -1)
        self.ranks = np.append(np.fromiter(vocab.ranks.values(), np.int64, len(keys))[order], self.none)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs[:-1], pairs)
        return np.where(self.pairs[at] == pairs, self.ranks[at], self.none)

    def __call__(self, words: list[bytes]) -> list[bytes]:
        """The token ids of every word."""
        out = self.lexicon.get_all(words)
        unseen = []
        for k, (word, ids) in enumerate(zip(words, out)):
            if ids is None:
                if len(word) > SHORT_WORD:
                    out[k] = np.array([s for s in merge_word(word, self.vocab)[0] if s >= 0], np.int32).tobytes()
                else:
                    unseen.append(k)
        for k, ids in zip(unseen, self._merge([words[k] for k in unseen])):
            out[k] = ids
        return out

    def _merge(self, words: list[bytes]) -> list[bytes]:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        # ranks[i] belongs to the pair of symbols i and i + 1; a word's last symbol has none.
        ranks = np.full(len(symbols), self.none)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inside] = self._ranks(symbols[inside], symbols[inside + 1])
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(owner)))
            merging = best < self.none
            done.append((owner[~merging], symbols[~merging]))
            owner, symbols, ranks, best = owner[merging], symbols[merging], ranks[merging], best[merging]
            hits = np.flatnonzero(ranks == best)
            at = hits[np.diff(owner[hits], prepend=-1) != 0]  # the leftmost of each word
            symbols[at] = self.merged[ranks[at]]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            owner, symbols, ranks = owner[kept], symbols[kept], ranks[kept]
            at -= np.arange(len(at))
            ranks[at] = self.none
            # Both pairs of the new symbol are new.
            left = np.concatenate([at, at[at > 0] - 1])
            left = left[left + 1 < len(owner)]
            left = left[owner[left] == owner[left + 1]]
            ranks[left] = self._ranks(symbols[left], symbols[left + 1])
        if not done:
            return []
        owner, symbols = (np.concatenate(parts) for parts in zip(*done))
        packed = symbols[np.argsort(owner, kind="stable")].astype(np.int32).tobytes()
        ends = [0, *(4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()]
        return [packed[a:b] for a, b in zip(ends, ends[1:])]
