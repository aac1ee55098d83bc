"""Pairwise comparison within buckets of any size, using tiles of bounded size.

Each bucket is split into groups, and a tile holds one or two groups. Tiles are processed
independently, so even a skewed bucket with a third of all rows is spread across the cluster.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtcast.llm.batches import build_batches, rebatch_by_group

TILE_KEY = ("bucket", "low", "high")

# Maps a batch of complete tiles and their boundaries to chunks of the output columns.
TileFunction = Callable[[pa.RecordBatch, np.ndarray], Iterable[tuple[np.ndarray, ...]]]


def n_groups(n_members: Column, group_size: int) -> Column:
    """Return the number of groups of about ``group_size`` needed to hold ``n_members`` rows."""
    return F.ceil(n_members / group_size)


def replicate_to_tiles(
    members: DataFrame, group: Column, partners: Column
) -> DataFrame:
    """Replicate each row to the tiles that pair its ``group`` with each group in ``partners``.

    Adds a ``group`` column, which ``partners`` may reference, and the tile's ``low`` and ``high``.
    """
    replicated = members.withColumn("group", group).withColumn(
        "partner", F.explode(partners)
    )
    tile_columns = {
        "low": F.least("group", "partner"),
        "high": F.greatest("group", "partner"),
    }
    return replicated.withColumns(tile_columns).drop("partner")


def replicate_to_all_tiles(
    members: DataFrame, row_hash: Column, group_count: Column
) -> DataFrame:
    """Hash rows into ``group_count`` groups per bucket and replicate to cover all group pairs."""
    return replicate_to_tiles(
        members, F.pmod(row_hash, group_count), F.sequence(F.lit(0), group_count - 1)
    )


def map_tiles(
    df: DataFrame,
    tile_fn: TileFunction,
    schema: str,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Partition rows by the tile ``keys``, sort each tile by ``order`` and apply ``tile_fn``."""
    column_names = StructType.fromDDL(schema).names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for tiles in rebatch_by_group(batches, keys)
            for chunk in tile_fn(*tiles)
        )
        return build_batches(chunks, column_names)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def belongs_to_tile(
    tiles: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of this tile's row pairs. Same-group pairs belong only to the diagonal tile."""
    group, low, high = (tiles[name].to_numpy() for name in ("group", "low", "high"))
    return (low[left] == high[left]) | (group[left] != group[right])
