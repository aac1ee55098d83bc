"""Find tight vector clusters (families) in which every pair meets the similarity threshold.

Two vectors within half the threshold angle of a pivot are within the full angle of each other. A
cluster's similar pairs can therefore be counted from its size, and only pairs that do not share a
cluster need comparing. The choice of clusters affects performance but not results.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.batches import lengths_to_offsets, to_lists
from courtcast.sources.scratch import WorkingTables

# Margin well above cosine rounding error, so every pair in a cluster meets the threshold.
_EPSILON = 1e-9


def find_tight_clusters(
    vectors: DataFrame, groups: DataFrame, threshold: float, work: WorkingTables
) -> DataFrame:
    """Return ``class_id`` and ``family`` (the cluster id) for the vectors in a tight cluster.

    ``vectors`` has ``class_id`` and ``embedding``. ``groups`` lists each ``class_id`` in a candidate
    group (``crowd``), such as a full hash bucket. Each group's seed is its member with the smallest
    hash, so groups containing the same cluster usually pick the same seed. Each vector is assigned
    to its lowest-hash seed that meets ``threshold``, and the assigned vectors' mean is the pivot.
    """

    def min_by_hash(col_name: str) -> Column:
        return F.min_by(col_name, F.xxhash64(col_name)).alias("family")

    seeds = work.store(groups.groupBy("crowd").agg(min_by_hash("class_id")))
    candidates = work.store(
        groups.join(seeds, "crowd").select("class_id", "family").distinct()
    )
    unit_col = F.arrow_udf(_normalize_embeddings, "array<double>")("embedding").alias(
        "unit"
    )
    unit_vectors = work.store(
        vectors.join(candidates, "class_id", "left_semi").select("class_id", unit_col)
    )
    seed_vectors = work.store(
        unit_vectors.toDF("family", "pivot").join(seeds, "family", "left_semi")
    )
    pairs = candidates.join(unit_vectors, "class_id").join(seed_vectors, "family")
    assigned = pairs.filter(_dot("unit", "pivot") >= threshold).groupBy("class_id")
    assigned = work.store(
        assigned.agg(min_by_hash("family")).join(unit_vectors, "class_id")
    )

    components = assigned.select("family", F.posexplode("unit").alias("axis", "value"))
    sums = components.groupBy("family", "axis").agg(F.sum("value").alias("value"))
    pivot = F.sort_array(F.collect_list(F.struct("axis", "value")))["value"]
    pivots = work.store(sums.groupBy("family").agg(pivot.alias("pivot")))
    min_dot = (math.cos(math.acos(threshold) / 2) + _EPSILON) * F.sqrt(
        _dot("pivot", "pivot")
    )
    members = assigned.join(pivots, "family").filter(_dot("unit", "pivot") > min_dot)
    members = work.store(members.select("class_id", "family"))
    work.release(seeds, candidates, unit_vectors, seed_vectors, assigned, pivots)
    return members


def _dot(left: str, right: str) -> Column:
    return F.expr(
        f"aggregate(zip_with(`{left}`, `{right}`, (x, y) -> x * y), 0D, (a, b) -> a + b)"
    )


def _normalize_embeddings(embeddings: pa.Array) -> pa.Array:
    """L2-normalise finite, non-zero vectors, rescaling first to avoid overflow when squaring."""
    values = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = embeddings.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), lengths)
    return to_lists(values, offsets)
