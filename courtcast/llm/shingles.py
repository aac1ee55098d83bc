"""Sets of word shingles as sorted arrays of 64-bit hashes, and bitmaps that bound their overlap."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtcast.llm.batches import lengths_to_offsets
from courtcast.llm.words import hash_strings, mix_hashes, split_words

_MIN_SIZE_BAND = 5


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer words yields one shingle containing them all; one with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    offsets = lengths_to_offsets(words.counts() + width)
    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.zeros(offsets[-1] + width, np.uint64)
    positions = np.arange(len(words.codes)) + width * words.rows
    padded[positions] = hash_strings(words.vocabulary)[words.codes]
    shingles = padded[: offsets[-1]]
    for shift in range(1, width):
        shingles = mix_hashes(shingles) + padded[shift : shift + offsets[-1]]

    for start, end in pairwise(offsets.tolist()):
        n_words = end - start - width
        hashes = np.sort(
            shingles[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        is_first = np.ones(len(hashes), bool)
        np.not_equal(hashes[1:], hashes[:-1], out=is_first[1:])
        yield hashes[is_first]


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the exact intersection size of two non-empty shingle sets."""
    return int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )


def size_band(size: int) -> int:
    """Return a set's size band, where each band holds sets of up to ``2 ** band`` shingles."""
    return max((size - 1).bit_length(), _MIN_SIZE_BAND)


def build_bitmap(shingles: np.ndarray, band: int) -> bytes:
    """Build an XOR bitmap of ``2 * 2 ** band`` bits, in which each shingle flips one bit.

    Shared shingles cancel out between two bitmaps, so every differing bit implies a shingle found
    in only one set (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
    """
    bits = (shingles >> np.uint64(63 - band)).view(np.int64)
    bitmap = np.zeros(1 << (band - 2), np.uint8)
    np.bitwise_xor.at(bitmap, bits >> 3, np.left_shift(1, bits & 7).astype(np.uint8))
    return bitmap.tobytes()


def overlap_upper_bound(
    size_sums: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's maximum overlap, given its summed set sizes and rows of bitmap words."""
    return (size_sums - np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)) // 2
