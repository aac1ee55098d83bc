"""Pack tokenised documents into fixed-length windows using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006).
"""

from array import array
from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.batches import (
    split_batches,
    lengths_to_offsets,
    select_texts,
    to_binary,
)
from courtcast.llm.tokenizer import SharedTokenizer

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
_NO_WINDOW = 1 << 30
_TOKENS_PER_BATCH = 1 << 20

# The pieces in one window, as (start token position, length) tuples.
Window = list[tuple[int, int]]


class SumOfSquaresPacker:
    """Online bin packer that minimises the sum of squared open-window counts per fill level.

    This keeps a window open at nearly every level, so most pieces can fill one exactly.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._by_level: list[list[Window]] = [[] for _ in range(capacity + 1)]
        # Cost delta when a window leaves or enters a level. Empty and full windows have zero cost.
        self._leaving = np.full(capacity + 1, _NO_WINDOW, np.int32)
        self._entering = np.ones(capacity + 1, np.int32)
        self._leaving[0] = self._entering[capacity] = 0

    def place(self, position: int, length: int) -> int:
        """Add a piece and return its window's previous fill level. Ties go to the highest level."""
        max_level = self._capacity - length
        cost_deltas = self._leaving[max_level::-1] + self._entering[: length - 1 : -1]
        level = max_level - int(cost_deltas.argmin())
        window = self._by_level[level].pop() if level else []
        window.append((position, length))
        self._by_level[level + length].append(window)
        for changed_level in (level, level + length):
            if 0 < changed_level < self._capacity:
                count = len(self._by_level[changed_level])
                self._leaving[changed_level] = 1 - 2 * count if count else _NO_WINDOW
                self._entering[changed_level] = 1 + 2 * count
        return level

    def close(self, max_gap: int) -> list[Window]:
        """Return all windows, splitting the least full to fill gaps larger than ``max_gap``."""
        closed = []
        remaining = deque(
            window for level in reversed(self._by_level) for window in level
        )
        while remaining:
            window = remaining.popleft()
            gap = self._capacity - sum(length for _, length in window)
            while gap > max_gap and remaining:
                position, length = remaining[-1].pop()
                if length > gap:
                    remaining[-1].append((position + gap, length - gap))
                elif not remaining[-1]:
                    remaining.pop()
                window.append((position, min(length, gap)))
                gap -= min(length, gap)
            closed.append(window)
        return closed


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    *,
    capacity: int = 4096,
    max_gap: int = 16,
    pool_tokens: int = 1 << 24,
) -> DataFrame:
    """Tokenise every document, append ``end_id`` and pack the token ids into sequences.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and ``ids`` as little-endian unsigned 32-bit
    integers. Every token belongs to exactly one piece, and a sequence's pieces are contiguous.

    Packing is online and needs no shuffle. Each partition is processed in ``doc_id`` order, so the
    output is deterministic across task retries but depends on the partitioning. A document is split
    only if it exceeds ``capacity``, or to fill gaps when a token pool is flushed.

    A null or empty text produces only ``end_id``. Rows with a null or duplicate ``doc_id`` are
    packed normally, and empty input produces empty output.

    Args:
        max_gap: maximum padding per sequence. Only the last sequence of a pool can exceed it.
        pool_tokens: number of tokens a task buffers before flushing its windows.
    """
    if capacity < 1 or max_gap < 0:
        raise ValueError("capacity must be positive and max_gap must not be negative")
    pack_fn = partial(
        _pack_partition,
        tokenizer=SharedTokenizer(docs.sparkSession, tokenizer_path),
        end_id=end_id,
        capacity=capacity,
        max_gap=max_gap,
        pool_tokens=pool_tokens,
    )
    return (
        select_texts(docs)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_fn, _PIECE_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Build padded training rows: ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer: SharedTokenizer,
    end_id: int,
    capacity: int,
    max_gap: int,
    pool_tokens: int,
) -> Iterator[pa.RecordBatch]:
    sequence_id = TaskContext.get().partitionId() << 32
    windows_per_batch = max(_TOKENS_PER_BATCH // capacity, 1)
    for doc_ids, ids, offsets in _iter_token_pools(
        batches, tokenizer, end_id, pool_tokens
    ):
        packer = SumOfSquaresPacker(capacity)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            for position in range(start, end, capacity):
                packer.place(position, min(capacity, end - position))
        windows = packer.close(max_gap)
        for start in range(0, len(windows), windows_per_batch):
            batch_windows = windows[start : start + windows_per_batch]
            yield _build_piece_batch(
                batch_windows, sequence_id + start, doc_ids, ids, offsets
            )
        sequence_id += len(windows)


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch],
    tokenizer: SharedTokenizer,
    end_id: int,
    pool_tokens: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    chunks = split_batches(batches)
    while True:
        doc_ids, ids, lengths = [], array("I"), []
        while len(ids) < pool_tokens and (chunk := next(chunks, None)) is not None:
            chunk_ids, offsets = tokenizer.local().encode(chunk["text"], end_id)
            # Copy the column so the pool does not keep the batch's text buffers in memory.
            doc_ids.append(pa.concat_arrays([chunk["doc_id"]]))
            ids.frombytes(chunk_ids.tobytes())
            lengths.append(np.diff(offsets))
        if not doc_ids:
            return
        ids = np.frombuffer(ids, np.uint32)
        yield pa.concat_arrays(doc_ids), ids, lengths_to_offsets(
            np.concatenate(lengths)
        )


def _build_piece_batch(
    windows: list[Window],
    first_id: int,
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
) -> pa.RecordBatch:
    pieces = [piece for window in windows for piece in window]
    positions, lengths = np.array(pieces).T.copy()
    n_pieces = np.array([len(window) for window in windows])
    doc_indices = np.searchsorted(offsets, positions, side="right") - 1
    piece_offsets = lengths_to_offsets(lengths)
    piece_ids = np.concatenate(
        [ids[position : position + length] for position, length in pieces]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": positions - offsets[doc_indices],
            "length": lengths,
            "doc_tokens": np.diff(offsets)[doc_indices],
            "sequence_id": first_id + np.repeat(np.arange(len(windows)), n_pieces),
            "offset": piece_offsets[:-1]
            - np.repeat(piece_offsets[lengths_to_offsets(n_pieces)[:-1]], n_pieces),
            "ids": to_binary(piece_ids, piece_offsets),
        }
    )
