"""A bidirectional FM-index over word numbers that lists all short phrases of a sequence.

The index keeps, for every suffix in sorted order, the word before it, once for the
sequence and once for its reverse. A phrase is an interval of suffixes in both orders. All
phrases of one length are extended at once, by a word on the left or on the right.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Phrases(NamedTuple):
    """Phrases of one length: their words, their intervals' first rows in both orders, their occurrences."""

    words: np.ndarray
    low: tuple[np.ndarray, np.ndarray]
    count: np.ndarray


class SortedSuffixes:
    """Suffixes in the order of their first ``depth`` words, which is all that phrases of that length need."""

    def __init__(self, words: np.ndarray, depth: int):
        order = np.arange(len(words))
        for at in reversed(range(depth)):
            order = order[np.argsort(np.take(words, order + at, mode="wrap"), kind="stable")]
        self.before = words[order - 1]
        # Row of the suffix that starts one word earlier: those of one word keep their order.
        self.earlier = np.empty(len(words), np.int64)
        self.earlier[np.argsort(self.before, kind="stable")] = np.arange(len(words))


class PhraseIndex:
    """``words`` are numbers from 1; 0 separates passages, and no phrase crosses it."""

    def __init__(self, words: np.ndarray, depth: int):
        words = np.concatenate([[0], words, [0]]).astype(np.int64)
        self.depth, self.size, self.symbols = depth, len(words), int(words.max()) + 1
        self.left, self.right = SortedSuffixes(words, depth), SortedSuffixes(words[::-1], depth)

    def extended(self, phrases: Phrases, to_left: bool) -> Phrases:
        """Every phrase that starts (or ends) with one more word than one of ``phrases``."""
        suffixes = self.left if to_left else self.right
        low, other = phrases.low if to_left else phrases.low[::-1]
        parent = np.repeat(np.arange(len(low)), phrases.count)
        row = np.arange(len(parent)) + np.repeat(low - np.cumsum(phrases.count) + phrases.count, phrases.count)
        found, first, count = np.unique(parent * self.symbols + suffixes.before[row], return_index=True, return_counts=True)
        parent, word = np.divmod(found, self.symbols)
        smaller = np.cumsum(count) - count  # occurrences of smaller words, after those of earlier parents
        other = other[parent] + smaller - smaller[np.searchsorted(parent, parent)]
        kept = word > 0
        parent, word = parent[kept], word[kept, None]
        lows = suffixes.earlier[row[first[kept]]], other[kept]
        old = phrases.words[parent]
        return Phrases(np.hstack([word, old] if to_left else [old, word]), lows if to_left else lows[::-1], count[kept])

    def phrases(self) -> Iterator[Phrases]:
        """All phrases of one word, of two words and so on. They grow to the left and to the right by turns."""
        start = np.zeros(1, np.int64)
        found = Phrases(np.empty((1, 0), np.int64), (start, start), np.array([self.size]))
        for length in range(self.depth):
            found = self.extended(found, to_left=length % 2 == 0)
            yield found
