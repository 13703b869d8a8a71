"""A table of words and their tokens in a few flat arrays, searched for many words at once."""

from __future__ import annotations

import numpy as np


class WordTable:
    """Maps words, given as 64-bit numbers, to runs of tokens.

    An open hash table: a word lies in the slot that its lowest bits name or in the next free one. A
    million words take about 40 MB.
    """

    def __init__(self, slots: int = 1 << 16) -> None:
        self._clear(slots)
        self.tokens, self.used = np.zeros(slots, np.uint32), 0

    def _clear(self, slots: int) -> None:
        self.keys = np.zeros(slots, np.uint64)
        self.starts, self.counts = np.zeros(slots, np.int64), np.zeros(slots, np.int32)
        self.words = 0

    @property
    def size(self) -> int:
        """Bytes in all arrays."""
        return sum(a.nbytes for a in (self.keys, self.starts, self.counts, self.tokens))

    def find(self, words: np.ndarray) -> np.ndarray:
        """The slot of each word, or the free slot where its search ends."""
        last = len(self.keys) - 1
        at = (words & np.uint64(last)).astype(np.int64)
        held = self.keys[at]
        going = np.flatnonzero((held != words) & (held != 0))
        while len(going):
            at[going] = (at[going] + 1) & last
            held = self.keys[at[going]]
            going = going[(held != words[going]) & (held != 0)]
        return at

    def _place(self, words: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> None:
        left = np.arange(len(words))
        while len(left):
            at = self.find(words[left])
            slots, first = np.unique(at, return_index=True)
            own = left[first]
            self.keys[slots], self.starts[slots], self.counts[slots] = words[own], starts[own], counts[own]
            left = np.delete(left, first)
        self.words += len(words)

    def add(self, words: np.ndarray, tokens: np.ndarray, counts: np.ndarray) -> None:
        """Add new, different words other than 0; ``tokens`` holds ``counts`` tokens for each, one after another."""
        if 2 * (self.words + len(words)) > len(self.keys):
            held = self.keys != 0
            old = self.keys[held], self.starts[held], self.counts[held]
            self._clear(1 << int(4 * (self.words + len(words)) - 1).bit_length())
            self._place(*old)
        if self.used + len(tokens) > len(self.tokens):
            self.tokens = np.concatenate([self.tokens[: self.used], np.zeros(self.used + 2 * len(tokens), np.uint32)])
        self.tokens[self.used : self.used + len(tokens)] = tokens
        self._place(words, self.used + np.cumsum(counts) - counts, counts)
        self.used += len(tokens)

    def tokens_at(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of the words in ``slots`` one after another, and where each word's begin (and the end)."""
        counts = self.counts[slots]
        ends = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        return self.tokens[np.repeat(self.starts[slots] - ends[:-1], counts) + np.arange(ends[-1])], ends
