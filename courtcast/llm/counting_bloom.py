"""A distributed counting Bloom filter that identifies most unique texts without shuffling them.

The filter is blocked (Putze, Sanders and Singler, 2007): each text increments a few counters in one
word of 32 two-bit counters. It has one block per row, so it is never collected on a single node.
Each input partition builds a sketch of its texts, the sketches are merged by block, and the merged
blocks that each partition uses are written to a file. The task that rescans that partition reads
the file.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.batches import coalesce_batches, find_run_bounds, rebatch_by_group
from courtcast.llm.words import mix_hashes
from courtcast.sources import files
from courtcast.sources.scratch import create_scratch_folder

_NUM_PROBES = 4
_COUNTER_MAX = 3
_SHIFTS = np.arange(0, 64, 2, dtype=np.uint64)
_SKETCH_SCHEMA = "split int, block long, counters long"
_SKETCH_BATCH_BYTES = 8 << 20


@contextmanager
def screened(texts: DataFrame) -> Iterator[DataFrame]:
    """Yield ``texts`` with an ``is_unique`` column, true only if no other row has that ``text``.

    Over 99% of unique texts are flagged. The DataFrame is only valid inside the ``with`` block. If
    its partitioning changes before it is read, fewer texts are flagged, but a duplicate is never
    marked unique.
    """
    spark = texts.sparkSession
    n_blocks = max(texts.count(), 1)
    key_cols = F.spark_partition_id().alias("split"), F.xxhash64("text").alias("hash")
    sketches_df = texts.select(*key_cols).mapInArrow(
        partial(_build_sketches, n_blocks=n_blocks), _SKETCH_SCHEMA
    )
    merged_df = (
        sketches_df.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_merge_sketches, _SKETCH_SCHEMA)
    )
    folder = create_scratch_folder(spark)
    try:
        merged_df.repartition("split").write.partitionBy("split").parquet(
            f"{folder}/blocks"
        )
        filesystem, root = files.locate_for_tasks(spark, f"{folder}/blocks")

        @F.arrow_udf("boolean")
        def is_unique(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            sketch = None
            for partition_ids, hashes in batches:
                sketch = sketch or _load_blocks(
                    filesystem, f"{root}/split={partition_ids[0].as_py()}"
                )
                yield pa.array(
                    is_definitely_unique(
                        *sketch, *positions(hashes.to_numpy(), n_blocks)
                    )
                )

        keyed_df = texts.select("*", *key_cols)
        yield keyed_df.select(
            *texts.columns, is_unique("split", "hash").alias("is_unique")
        )
    finally:
        files.delete_created_path(spark, folder)


def positions(hashes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's block id and a bitmask with a 1 in each counter that it probes."""
    hashes = hashes.view(np.uint64)
    probe_bits = mix_hashes(hashes)
    probe_masks = np.zeros(len(hashes), np.uint64)
    for probe in range(_NUM_PROBES):
        probe_masks |= (
            np.uint64(1) << _SHIFTS[(probe_bits >> (5 * probe)) % len(_SHIFTS)]
        )
    return (hashes % n_blocks).view(np.int64), probe_masks


def add_counters(counters: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the blocks between consecutive bounds counter by counter, saturating at three."""
    sums = np.zeros(len(bounds) - 1, np.uint64)
    for shift in _SHIFTS:
        totals = np.add.reduceat((counters >> shift) & _COUNTER_MAX, bounds[:-1])
        sums |= np.minimum(totals, _COUNTER_MAX) << shift
    return sums


def is_definitely_unique(
    stored_block_ids: np.ndarray,
    counters: np.ndarray,
    block_ids: np.ndarray,
    probe_masks: np.ndarray,
) -> np.ndarray:
    """Check if each text's block is in the sorted ``stored_block_ids`` and a probed counter is 1."""
    if not len(stored_block_ids):
        return np.zeros(len(block_ids), bool)
    indices = np.minimum(
        np.searchsorted(stored_block_ids, block_ids), len(stored_block_ids) - 1
    )
    singleton_masks = counters[indices] & ~(counters[indices] >> 1)
    return (stored_block_ids[indices] == block_ids) & (
        singleton_masks & probe_masks != 0
    )


def _build_sketches(
    batches: Iterator[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, _SKETCH_BATCH_BYTES):
        block_ids, probe_masks = positions(batch["hash"].to_numpy(), n_blocks)
        order = np.argsort(block_ids)
        bounds = find_run_bounds(block_ids[order])
        yield pa.record_batch(
            {
                "split": batch["split"].take(bounds[:-1]),
                "block": block_ids[order[bounds[:-1]]],
                "counters": add_counters(probe_masks[order], bounds).view(np.int64),
            }
        )


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each partition's counters with the block's totals across all partitions."""
    for batch, bounds in rebatch_by_group(batches, ["block"]):
        sums = add_counters(batch["counters"].to_numpy().view(np.uint64), bounds)
        merged = pa.array(np.repeat(sums.view(np.int64), np.diff(bounds)))
        yield batch.drop_columns("counters").append_column("counters", merged)


def _load_blocks(
    filesystem: fs.FileSystem, folder: str
) -> tuple[np.ndarray, np.ndarray]:
    if filesystem.get_file_info(folder).type == fs.FileType.NotFound:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    table = pq.read_table(
        folder, filesystem=filesystem, partitioning=None, use_threads=False
    )
    table = table.sort_by("block")
    return table["block"].to_numpy(), table["counters"].to_numpy().view(np.uint64)
