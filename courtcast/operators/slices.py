"""Range-partition the ordered rows of hot keys into consecutive slices of bounded size.

A window partitioned by team sends all of a team's rows to one task, and the guest team's row count
grows with the table. As in a range-partitioned sort, boundaries are estimated from a small sample.
They only determine where a row is processed: no rows are dropped and results are unaffected.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from courtcast.functions.dates import MICROSECOND_FORMAT

# Columns added by `Slices.assign`.
SLICE = "_slice"
IS_COPY = "_is_copy"

MIN_SLICE_ROWS_SETTING = "spark.courtcast.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 32_000
# A table that fits in this many slices is fast to process regardless of skew.
_MIN_SLICES = 4
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
# About one in this many rows is replicated to make slices overlap.
_ROWS_PER_COPY = 16
_EXACT_JSON = {"timestampFormat": MICROSECOND_FORMAT}


def rows_per_slice(spark: SparkSession, row_count: int) -> int:
    """Return the target rows per task for one key: a fraction of an average shuffle partition.

    Deriving the size from the partition count also limits the number of boundaries to about four
    per shuffle partition, regardless of table size.
    """
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(min_rows, row_count // (_SLICES_PER_PARTITION * num_partitions))


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for hot keys, stored as literals so they are stable across task retries.

    Attributes:
        marks: sorted JSON boundaries. Starting at each ``place``, a key's rows are routed to that
            boundary's ``targets``: their own slice and, within an overlap, also the next one.
        is_hot: whether a row's key has any boundary.
    """

    keys: Sequence[str]
    order: Sequence[str]
    marks: Sequence[str]
    marks_type: DataType
    is_hot: Column

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE``, the zero-based slice index within a key. Rows in an overlap are replicated
        into the next slice with ``IS_COPY`` set to true."""
        search_index = F.col("_marks_passed")
        search_df = rows.withColumns(
            {"_place": F.struct(*self.keys, *self.order), "_marks_passed": F.lit(0)}
        )
        # Unroll the binary search into one projection per level so it uses codegen. A loop inside
        # a single expression would be interpreted, which is many times slower.
        for level in reversed(range(len(self.marks).bit_length())):
            midpoints = self._constant(self.marks[2**level - 1 :: 2 ** (level + 1)])
            in_upper_half = F.get(midpoints, search_index)["place"] <= F.col("_place")
            branch = F.when(in_upper_half, 1).otherwise(0)
            search_df = search_df.withColumn("_marks_passed", 2 * search_index + branch)

        boundary = F.col("_mark")
        is_same_key = F.lit(True)
        for key in self.keys:
            is_same_key &= boundary["place"][key].eqNullSafe(F.col(key))
        targets = F.coalesce(F.when(is_same_key, boundary["targets"]), F.lit([0]))
        return (
            search_df.withColumn(
                "_mark", F.get(self._constant(self.marks), search_index - 1)
            )
            .select(*rows.columns, F.posexplode(targets).alias(IS_COPY, SLICE))
            .withColumn(IS_COPY, F.col(IS_COPY) > 0)
        )

    def repeat(self, table: DataFrame) -> DataFrame:
        """Add ``SLICE`` to a table with the same keys, replicating hot-key rows to every slice."""
        max_slice = max(json.loads(boundary)["targets"][-1] for boundary in self.marks)
        slice_ids = F.sequence(F.lit(0), F.when(self.is_hot, max_slice).otherwise(0))
        return table.withColumn(SLICE, F.explode(slice_ids))

    def _constant(self, boundaries: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(boundaries)}]"), self.marks_type, _EXACT_JSON
        )


def find_slices(
    rows: DataFrame,
    row_count: int,
    keys: Sequence[str],
    order: Sequence[str],
    overlap: int = 0,
) -> Slices | None:
    """Estimate slice boundaries for keys too large for one task, or return None if there are none.

    Each slice also receives copies of at least the preceding ``overlap`` rows. This is guaranteed
    because the overlap spans that many sampled rows, provided ``order`` is unique within a key.
    """
    slice_rows = max(rows_per_slice(rows.sparkSession, row_count), overlap + 1)
    if row_count <= _MIN_SLICES * slice_rows:
        return None
    slice_samples = min(max(_SAMPLES_PER_SLICE, _ROWS_PER_COPY * overlap), slice_rows)

    rank = F.col("_rank")
    targets = F.sequence(
        (rank / slice_samples).cast("int"),
        ((rank + overlap) / slice_samples).cast("int"),
    )
    boundary = F.struct(
        F.struct(*keys, *order).alias("place"), targets.alias("targets")
    )
    key_hash = F.xxhash64(F.lit(0), *keys)
    boundaries_df = (
        rows.select(*keys, *order)
        .sample(fraction=slice_samples / slice_rows, seed=0)
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
        )
        .filter((rank > 0) & (rank % slice_samples).isin(0, slice_samples - overlap))
        .agg(
            F.sort_array(F.collect_list(boundary)).alias("all"),
            F.collect_set(key_hash).alias("hot"),
        )
    )
    as_json = F.transform("all", lambda item: F.to_json(item, _EXACT_JSON))
    boundaries, hot_hashes = boundaries_df.select(as_json, "hot").first()
    if not boundaries:
        return None
    return Slices(
        keys,
        order,
        boundaries,
        boundaries_df.schema["all"].dataType,
        key_hash.isin(hot_hashes),
    )
