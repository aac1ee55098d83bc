"""Compute connected components of an edge list without collecting a component in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.batches import build_batches, rebatch_by_group
from courtcast.llm.joins import broadcast_if_small
from courtcast.sources.scratch import WorkingTables

LINK_SCHEMA = "node long, parent long"
_LINKS_PER_BATCH = 1 << 20


def connected_components(edges_df: DataFrame, scratch: WorkingTables) -> DataFrame:
    """Assign each ``node`` the smallest id in its component as its ``parent``.

    ``edges_df`` has the same two columns. The result has one row per node, excluding the roots.

    Each task first contracts its own edges into stars, which reduces skew from high-degree nodes.
    Each iteration then points nodes to their grandparents and merges the parents of every node, so
    path lengths shrink geometrically. Edges are partitioned by child, so a large star stays
    distributed. The stars a task produces depend on row order, so they are materialized before any
    shuffle.
    """
    forest_df = scratch.store(
        edges_df.select("node", "parent").mapInArrow(_contract_links, LINK_SCHEMA)
    )
    while not _is_star_forest(forest_df):
        grandparents_df = (
            forest_df.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        reparented_df = forest_df.join(
            broadcast_if_small(grandparents_df, bound=forest_df), "parent", "left"
        ).select("node", F.coalesce("grandparent", "parent").alias("parent"))
        by_child_df = reparented_df.repartition("node").sortWithinPartitions("node")
        previous_df = forest_df
        forest_df = scratch.store(
            by_child_df.mapInArrow(_contract_children, LINK_SCHEMA)
        )
        scratch.release(previous_df)
    return forest_df


def local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted node ids of an edge list and the smallest id in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return nodes, nodes[roots]


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = (
        (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
    )
    for edges in build_batches(columns, ["node", "parent"], _LINKS_PER_BATCH):
        nodes, roots = local_components(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        )
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
        )


def _contract_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges sorted by child, keeping all edges of a child in the same batch."""
    return _contract_links(batch for batch, _ in rebatch_by_group(batches, ["node"]))


def _is_star_forest(forest_df: DataFrame) -> bool:
    """Check that no node has multiple rows (including duplicates) and no parent has a parent."""
    endpoints_df = forest_df.select(
        F.explode(F.array("node", "parent")).alias("end"), "parent"
    )
    is_child = F.col("end") != F.col("parent")
    has_conflict = (F.min("parent") != F.max("parent")) | (F.count_if(is_child) > 1)
    return (
        endpoints_df.groupBy("end")
        .agg(has_conflict.alias("is_torn"))
        .filter("is_torn")
        .count()
        == 0
    )
