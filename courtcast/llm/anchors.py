"""Content-defined chunking into overlapping chunks, where identical windows share a minimizer.

A window's minimizer is its fixed-length substring with the smallest hash (Roberts et al., 2004).
It depends only on the window's contents. Consecutive windows usually share a minimizer, and each
such run forms one chunk.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from courtcast.llm.batches import lengths_to_offsets, find_run_bounds
from courtcast.llm.words import mix_hashes

MAX_PIECE_WINDOWS = 256
_BLOCK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64(2 * _BLOCK_WINDOWS - 1)
_BASE = 0x9E3779B97F4A7C15


class AnchorChunker:
    """Assigns every sliding window of ``window`` bytes in a text to exactly one chunk."""

    def __init__(self, window: int):
        self._window = window
        self._n_choices = min(MAX_PIECE_WINDOWS, (2 * window + 2) // 3)
        self._core_bytes = window - self._n_choices + 1
        self._byte_values = mix_hashes(np.arange(1, 257, dtype=np.uint64))
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(_BLOCK_WINDOWS + window, base, np.uint64))
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        )

    def cut(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunk minimizer hashes, starts, lengths, minimizer offsets and extents per block.

        Minimizer offsets are relative to the chunk start. Periodic text produces runs of identical
        chunks. Each run is emitted once, with an extent that covers the whole run.
        """
        for block_start in range(0, len(text) - self._window + 1, _BLOCK_WINDOWS):
            block = text[block_start : block_start + _BLOCK_WINDOWS + self._window - 1]
            hashes = self._rolling_hashes(block)
            anchors = self._least_positions(hashes)
            bounds = find_run_bounds(anchors)
            starts = bounds[:-1]
            anchors = anchors[bounds[:-1]]
            minimizers = hashes[anchors].view(np.int64)
            offsets = anchors - starts
            lengths = bounds[1:] - starts + self._window - 1

            is_run_boundary = np.ones(len(bounds), bool)
            is_run_boundary[1:-1] = ~self._repeats_previous(
                block, minimizers, starts, lengths
            )
            run_indices = np.flatnonzero(is_run_boundary)
            extents = np.diff(bounds[run_indices]) + self._window - 1
            run_indices = run_indices[:-1]
            yield minimizers[run_indices], block_start + starts[run_indices], lengths[
                run_indices
            ], offsets[run_indices], extents

    def _rolling_hashes(self, block: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(
            self._byte_values.take(block) * self._powers[: len(block)],
            out=prefix_sums[1:],
        )
        hashes = prefix_sums[self._core_bytes :] - prefix_sums[: -self._core_bytes]
        hashes *= self._inverse_powers[: len(hashes)]
        return hashes

    def _least_positions(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each window's minimum hash, choosing the leftmost on ties."""
        minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < self._n_choices:
            step = min(span, self._n_choices - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span += step
        return (minima & _POSITION_MASK).view(np.int64)

    def _repeats_previous(
        self,
        block: np.ndarray,
        minimizers: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Check whether each chunk after the first is byte-identical to the previous chunk."""
        is_duplicate = (minimizers[1:] == minimizers[:-1]) & (
            lengths[1:] == lengths[:-1]
        )
        for run_start, run_end in pairwise(
            find_run_bounds(is_duplicate) if is_duplicate.any() else ()
        ):
            if is_duplicate[run_start]:
                length = lengths[run_start]
                period = starts[run_start + 1] - starts[run_start]
                segment = block[starts[run_start] : starts[run_end] + length]
                mismatches = lengths_to_offsets(segment[period:] != segment[:-period])
                offsets = starts[run_start:run_end] - starts[run_start]
                is_duplicate[run_start:run_end] = (
                    mismatches[offsets + length] == mismatches[offsets]
                )
        return is_duplicate
