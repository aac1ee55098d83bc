"""Fixed-length histograms aggregated over the whole corpus."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SLICE_CELLS = 1 << 12

Batches = Iterator[pa.RecordBatch]


def count_cells(
    df: DataFrame,
    extract_cells: Callable[[Batches], Iterator[np.ndarray]],
    n_cells: int,
) -> np.ndarray:
    """Count how often ``extract_cells`` yields each index below ``n_cells`` across all rows."""
    return sum_cells(
        df, lambda batches: ((cells, 1) for cells in extract_cells(batches)), n_cells
    )


def sum_cells(
    df: DataFrame,
    extract_weights: Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray | int]]],
    n_cells: int,
) -> np.ndarray:
    """Sum weights per cell over all ``(cells, weights)`` pairs yielded by ``extract_weights``.

    Each task pre-aggregates locally and shuffles slices of its partial sums to be merged, so
    frequent cells cause no skew and the driver collects exactly one histogram. Weights are
    integers, so the totals do not depend on how the rows are partitioned. Each slice is serialized
    with the narrowest integer type that fits its values.
    """
    n_slices = -(-n_cells // _SLICE_CELLS)

    def to_batch(slice_ids: np.ndarray, totals: Iterable[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            {"slice": slice_ids, "totals": pa.array(map(_pack_totals, totals))}
        )

    def sum_partition(batches: Batches) -> Batches:
        totals = np.zeros((n_slices, _SLICE_CELLS), np.int64)
        for cells, weights in extract_weights(batches):
            np.add.at(totals.ravel(), cells, weights)
        nonzero_ids = np.flatnonzero(totals.any(axis=1))
        for start in range(0, len(nonzero_ids), 64):
            yield to_batch(
                nonzero_ids[start : start + 64], totals[nonzero_ids[start : start + 64]]
            )

    def merge_sums(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_id, packed in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                sums[slice_id] = sums.get(slice_id, 0) + _unpack_totals(packed)
        if sums:
            yield to_batch(np.array(list(sums)), sums.values())

    schema = "slice long, totals binary"
    slices_df = (
        df.mapInArrow(sum_partition, schema)
        .repartition("slice")
        .mapInArrow(merge_sums, schema)
    )
    histogram = np.zeros((n_slices, _SLICE_CELLS), np.int64)
    for slice_id, totals in slices_df.collect():
        histogram[slice_id] = _unpack_totals(totals)
    return histogram.ravel()[:n_cells]


def sum_vectors(
    df: DataFrame,
    extract_vectors: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum integer vectors by group; ``extract_vectors`` returns ``(groups, vectors)`` per batch."""

    def extract_weights(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for groups, vectors in map(extract_vectors, batches):
            cells = groups[:, None] * shape[1] + np.arange(shape[1])
            yield cells.ravel(), vectors.astype(np.int64).ravel()

    return sum_cells(df, extract_weights, shape[0] * shape[1]).reshape(shape)


def _pack_totals(totals: np.ndarray) -> bytes:
    byte_width = np.min_scalar_type(-int(np.abs(totals).max()) - 1).itemsize
    return totals.astype(f"<i{byte_width}").tobytes()


def _unpack_totals(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<i{len(packed) // _SLICE_CELLS}").astype(np.int64)
