"""Canonical, length-limited Huffman codes for token ids."""

from functools import cached_property

import numpy as np

from courtcast.llm.batches import lengths_to_offsets, concat_ranges, find_run_bounds

# The decoder reads 32 byte-aligned bits, and a code can start up to 7 bits into that window.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code length of each id, limited to ``max_bits``. Unused ids get 0.

    Implements the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"Codes of at most {max_bits} bits cannot serve {len(used_ids)} ids"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count]
    leaf_masks, weights = [], leaves[:0]
    for _ in range(max_bits):
        merged = np.concatenate([leaves, weights[:-1:2] + weights[1::2]])
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        leaf_masks.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(leaves) - 2, len(leaves))
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[ids_by_count[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from code lengths, with codes ordered by length, then by id.

    Each document is byte-aligned and has one checkpoint (a bit offset from the document start) per
    ``block_tokens`` ids, so each block can be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_tokens: int):
        self.lengths = lengths
        self.block_tokens = block_tokens
        self._table_bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids_by_code = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._table_widths = 1 << (
            self._table_bits - lengths[self._ids_by_code].astype(np.int64)
        )

    def n_blocks(self, n_tokens: np.ndarray) -> np.ndarray:
        """Return the number of blocks (one checkpoint each) for each document's token count."""
        return -(-n_tokens // self.block_tokens)

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode non-empty documents and return the bytes, byte offsets and checkpoints."""
        n_tokens = np.diff(offsets)
        positions = lengths_to_offsets(self.lengths.take(ids))
        doc_bit_offsets = positions[offsets]
        doc_indices, block_starts = self._blocks(offsets)
        checkpoints = positions[block_starts] - doc_bit_offsets[doc_indices]

        byte_offsets = lengths_to_offsets(-(-np.diff(doc_bit_offsets) // 8))
        positions = positions[:-1]
        positions += np.repeat((8 * byte_offsets - doc_bit_offsets)[:-1], n_tokens)
        # Shift each code into a 64-bit window starting at its 32-bit word. Codes do not overlap, so
        # summing them per word acts as a bitwise OR. The low 32 bits belong to the next word.
        shifted_codes = self._top_aligned_codes.take(ids)
        shifted_codes >>= (positions & 31).view(np.uint64)
        positions >>= 5
        word_starts = find_run_bounds(positions)[:-1]
        packed = np.add.reduceat(shifted_codes, word_starts)
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[positions[word_starts]] = packed >> 32
        words[positions[word_starts] + 1] |= packed.astype(np.uint32)
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            checkpoints,
        )

    def decode(
        self,
        data: np.ndarray,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Decode the output of ``encode`` back into token ids."""
        doc_indices, block_starts = self._blocks(offsets)
        sizes = np.diff(block_starts, append=offsets[-1])
        return self.decode_blocks(
            data, 8 * byte_offsets[doc_indices] + checkpoints, sizes
        )

    def decode_blocks(
        self, data: np.ndarray, bit_pos: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode blocks, given their start bits and token counts, and concatenate the ids.

        Decoding is vectorised across blocks, with one table lookup per id.
        """
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        longest_first = np.argsort(-sizes, kind="stable")
        bit_pos = bit_pos[longest_first]
        output_pos = lengths_to_offsets(sizes)[longest_first]
        ids = np.empty(sizes.sum(), np.uint32)
        mask = (1 << self._table_bits) - 1
        for n_active in np.searchsorted(
            -sizes[longest_first], -np.arange(sizes.max(initial=0))
        ):
            bit_pos = bit_pos[:n_active]
            output_pos = output_pos[:n_active]
            lookahead = windows.take(bit_pos >> 3) >> (
                32 - self._table_bits - (bit_pos & 7)
            )
            entries = self._table.take(lookahead & mask)
            ids[output_pos] = entries >> 5
            bit_pos += entries & 31
            output_pos += 1
        return ids

    @cached_property
    def _top_aligned_codes(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ids_by_code] = lengths_to_offsets(self._table_widths)[:-1]
        return codes << np.uint64(64 - self._table_bits)

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table mapping each lookahead bit pattern to its first token id and code length."""
        entries = self._ids_by_code << 5 | self.lengths[self._ids_by_code]
        return np.repeat(entries.astype(np.uint32), self._table_widths)

    def _blocks(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n_blocks = self.n_blocks(np.diff(offsets))
        doc_indices = np.repeat(np.arange(len(n_blocks)), n_blocks)
        block_indices = concat_ranges(np.zeros_like(n_blocks), n_blocks)
        return doc_indices, offsets[doc_indices] + block_indices * self.block_tokens
