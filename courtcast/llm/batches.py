"""Helpers for processing documents as size-bounded Arrow batches and ragged arrays."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CHUNK_BYTES = 1 << 21
_ROW_OVERHEAD_BYTES = 256


def select_texts(docs: DataFrame, *passthrough_columns: str | Column) -> DataFrame:
    """Select ``doc_id``, the passthrough columns and ``text`` as non-null, valid UTF-8."""
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *passthrough_columns,
        text.alias("text")
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = _CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``max_bytes`` of ``column`` to bound task memory.

    Workers are reused across tasks, so unused Arrow memory is released to the OS at the end.
    """
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        n_chunks = max(round(sizes.sum() / max_bytes), 1)
        for start, end in pairwise(
            find_run_bounds((np.cumsum(sizes) - 1) * n_chunks // sizes.sum())
        ):
            yield batch.slice(start, end - start)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until each reaches ``min_bytes``; the last may be smaller."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= min_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            n_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with their bounds. Input must be sorted by integer keys."""
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        bounds = np.unique(
            np.concatenate([find_run_bounds(batch[key].to_numpy()) for key in keys])
        )
        if len(bounds) > 2:
            yield batch.slice(0, bounds[-2]), bounds[:-1]
        pending_group = batch.slice(bounds[-2]) if len(batch) else None
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def build_batches(
    chunks: Iterable[tuple[np.ndarray, ...]], names: list[str], min_rows: int = 1 << 16
) -> Iterator[pa.RecordBatch]:
    """Concatenate small tuples of column arrays into larger record batches."""
    buffer, n_rows = [], 0
    for chunk in chunks:
        if len(chunk[0]):
            buffer.append(chunk)
            n_rows += len(chunk[0])
        if n_rows >= min_rows:
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*buffer)], names
            )
            buffer, n_rows = [], 0
    if buffer:
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*buffer)], names
        )


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every row."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def from_binary(column: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values (zero-copy) and row offsets of a non-null string or binary column."""
    _, offset_buffer, data = column.buffers()
    is_large = column.type in (pa.large_binary(), pa.large_string())
    offsets = np.frombuffer(offset_buffer, np.int64 if is_large else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and row offsets; the inverse of ``from_binary``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an array column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)
