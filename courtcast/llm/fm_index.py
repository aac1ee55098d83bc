"""A bidirectional FM-index over word ids (Lam et al., 2009), searched breadth-first.

A phrase's occurrences form one interval in the text's suffix array and an equally long interval in
that of the reversed text. The Burrows-Wheeler transform (BWT) holds the words preceding the phrase
in the first interval and the words following it in the second. Extending in either direction keeps
both intervals synchronised, so counting never rescans the text.

Suffixes are sorted only up to the maximum phrase length, which is sufficient for these searches
(Culpepper, Petri and Puglisi, "Revisiting bounded context block-sorting transformations", 2012).
"""

from dataclasses import dataclass

import numpy as np

from courtcast.llm.batches import lengths_to_offsets, concat_ranges, find_run_bounds

BOUNDARY = 0


@dataclass(frozen=True)
class Intervals:
    """Equal-length phrases with their ``words``, ``counts`` and interval starts in both indexes."""

    words: np.ndarray
    counts: np.ndarray
    forward: np.ndarray
    backward: np.ndarray


class BidirectionalIndex:
    """Indexes sequences of positive ids separated by ``BOUNDARY``. No phrase crosses a boundary."""

    def __init__(self, ids: np.ndarray, depth: int):
        text = np.concatenate([[BOUNDARY], ids, [BOUNDARY]]).astype(np.int64)
        self._depth, self._length = depth, len(text)
        self._forward = _BurrowsWheelerTransform(text, depth)
        self._backward = _BurrowsWheelerTransform(text[::-1], depth)

    def root(self) -> Intervals:
        """Return the intervals of the empty phrase, which matches at every position."""
        start = np.zeros(1, np.int64)
        return Intervals(np.zeros((1, 0), np.int32), start + self._length, start, start)

    def extend_left(self, phrases: Intervals) -> Intervals:
        """Return all one-word left extensions of ``phrases`` that occur in the text."""
        parents, words, counts, starts, offsets = self._forward.step(
            phrases.forward, phrases.counts
        )
        extended = np.column_stack([words, phrases.words[parents]])
        return Intervals(extended, counts, starts, phrases.backward[parents] + offsets)

    def extend_right(self, phrases: Intervals) -> Intervals:
        """Return all one-word right extensions of ``phrases`` that occur in the text."""
        parents, words, counts, starts, offsets = self._backward.step(
            phrases.backward, phrases.counts
        )
        extended = np.column_stack([phrases.words[parents], words])
        return Intervals(extended, counts, phrases.forward[parents] + offsets, starts)

    def ngrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams, as id rows padded to the depth with ``BOUNDARY``, and counts.

        Phrases are extended from their middle word, alternating between right and left.
        """
        phrases, words, counts = self.root(), [], []
        for length in range(1, self._depth + 1):
            phrases = (
                self.extend_left(phrases) if length % 2 else self.extend_right(phrases)
            )
            padding = [(0, 0), (0, self._depth - length)]
            words.append(np.pad(phrases.words, padding, constant_values=BOUNDARY))
            counts.append(phrases.counts)
        return np.concatenate(words), np.concatenate(counts)


class _BurrowsWheelerTransform:
    """The BWT of a text, with rank queries for backward search."""

    def __init__(self, text: np.ndarray, depth: int):
        self._symbol_bits = int(text.max()).bit_length()
        self._symbols = text[self._sorted_rotations(text, depth) - 1].astype(np.int32)
        # The index of (symbol, row) in this array is C[symbol] + Occ(symbol, row).
        self._occurrences = np.sort(
            self._occurrence(self._symbols, np.arange(len(text)))
        )

    def step(self, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run one backward search step for each distinct word in each interval's BWT range.

        Returns each new interval's parent index, word, size, start and offset. The offset is the
        number of smaller symbols in the parent's BWT range.
        """
        parents = np.repeat(np.arange(len(starts)), counts)
        keys = np.sort(
            parents << self._symbol_bits | self._symbols[concat_ranges(starts, counts)]
        )
        bounds = find_run_bounds(keys)
        words = keys[bounds[:-1]] & ((1 << self._symbol_bits) - 1)
        is_word = words != BOUNDARY
        run_starts = bounds[:-1][is_word]
        words = words[is_word].astype(np.int32)
        parents = parents[run_starts]
        new_starts = np.searchsorted(
            self._occurrences, self._occurrence(words, starts[parents])
        )
        offsets = run_starts - lengths_to_offsets(counts)[parents]
        return parents, words, np.diff(bounds)[is_word], new_starts, offsets

    def _occurrence(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return symbols.astype(np.int64) * len(self._symbols) + rows

    def _sorted_rotations(self, text: np.ndarray, depth: int) -> np.ndarray:
        keys = text
        for shift in range(1, depth):
            if int(keys.max()).bit_length() + self._symbol_bits > 63:
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys << self._symbol_bits | np.roll(text, -shift)
        return np.argsort(keys)
