"""Solver for sparse symmetric positive definite linear systems stored as DataFrames."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.sources.scratch import WorkingTables

_MAX_ITERATIONS = 1000
_BLOCK_ENTRIES = 8192


def conjugate_gradients(
    unknowns: DataFrame, entries: DataFrame, tolerance: float
) -> DataFrame:
    """Solve each system to a residual within ``tolerance``, returning ``unknown`` and ``value``.

    Uses a Jacobi (diagonal) preconditioner. In the Chronopoulos and Gear (1989) variant, each
    iteration needs one matrix-vector product and collects only three sums per system to the driver.

    Args:
        unknowns: one row per equation, with ``system`` (must be low-cardinality), a unique integer
            ``unknown``, and the equation's ``diagonal`` and ``right_side``.
        entries: the materialized remainder of the matrix in coordinate format: row ``unknown``,
            column ``other`` and coefficient ``value``. Duplicate coordinates are summed. The more
            unknowns the entries of a ``neighbourhood`` share, the less each iteration shuffles.
    """
    state = unknowns.select(
        "system",
        "unknown",
        "diagonal",
        F.col("right_side").cast("double").alias("residual"),
        *(
            F.lit(0.0).alias(name)
            for name in ("solution", "direction", "direction_image")
        ),
    )
    residual = F.col("residual")
    scaled = F.col("scaled")
    matvec = F.col("scaled_image")
    prev_gammas, steps, checkpoint = {}, {}, state
    with WorkingTables(unknowns.sparkSession) as work, _partition_into_blocks(
        entries, work
    ) as matrix:
        for _ in range(_MAX_ITERATIONS):
            prev_checkpoint, checkpoint = checkpoint, work.store(
                _with_scaled_image(state, *matrix)
            )
            work.release(prev_checkpoint)
            dot_products_df = checkpoint.groupBy("system").agg(
                F.sum(residual * residual),
                F.sum(residual * scaled),
                F.sum(matvec * scaled),
            )
            unconverged = [
                row for row in dot_products_df.collect() if row[1] > tolerance**2
            ]
            if not unconverged:
                return work.keep(checkpoint).select(
                    "unknown", F.col("solution").alias("value")
                )

            betas, prev_steps, steps = {}, steps, {}
            for system, _, gamma, curvature in unconverged:
                if system in prev_steps:
                    betas[system] = gamma / prev_gammas[system]
                    curvature -= betas[system] * gamma / prev_steps[system]
                steps[system], prev_gammas[system] = gamma / curvature, gamma
            state = _update_solver_state(
                checkpoint, _lookup_by_system(betas), _lookup_by_system(steps)
            )
    raise ArithmeticError(f"No convergence within {_MAX_ITERATIONS} iterations")


@contextmanager
def _partition_into_blocks(
    entries: DataFrame, work: WorkingTables
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the entries in bounded-size blocks, and each block's ``other``-to-``slot`` index.

    Both are partitioned by their join keys and cached, so each iteration shuffles only vectors.
    """
    block_id = F.floor(F.monotonically_increasing_id() / _BLOCK_ENTRIES).alias("block")
    sorted_df = entries.orderBy("neighbourhood", "unknown", "other")
    blocked_df = work.store(sorted_df.select("unknown", "other", "value", block_id))
    slot = F.dense_rank().over(Window.partitionBy("block").orderBy("other")) - 1
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        blocked_df.rdd.getNumPartitions(),
        min(parallelism, blocked_df.count() // _BLOCK_ENTRIES),
        1,
    )
    blocks = (
        blocked_df.repartition(num_partitions, "block")
        .withColumn("slot", slot)
        .persist()
    )
    slots = blocks.select("block", "slot", "other").distinct()
    slots = slots.repartition(num_partitions, "other").persist()
    try:
        # The planner only uses a cached table's partitioning once the cache is materialized.
        slots.count()
        yield blocks, slots
    finally:
        slots.unpersist()
        blocks.unpersist()


def _with_scaled_image(
    state: DataFrame, blocks: DataFrame, slots: DataFrame
) -> DataFrame:
    """Add the preconditioned residual ``scaled`` and its matrix-vector product ``scaled_image``."""
    state = state.withColumn("scaled", F.col("residual") / F.col("diagonal"))
    # Use a shuffle hash join: a broadcast would collect the vector to the driver every iteration.
    vector_df = state.select(F.col("unknown").alias("other"), "scaled").hint(
        "shuffle_hash"
    )
    subvector = F.sort_array(F.collect_list(F.struct("slot", "scaled")))["scaled"]
    subvectors_df = (
        slots.join(vector_df, "other").groupBy("block").agg(subvector.alias("piece"))
    )
    terms_df = blocks.join(subvectors_df.hint("shuffle_hash"), "block")
    dot_product = F.sum(F.col("value") * F.col("piece")[F.col("slot")])
    off_diagonal_df = (
        terms_df.groupBy("unknown").agg(dot_product.alias("rest")).hint("shuffle_hash")
    )
    matvec = F.col("residual") + F.coalesce("rest", F.lit(0.0))
    return (
        state.join(off_diagonal_df, "unknown", "left")
        .withColumn("scaled_image", matvec)
        .drop("rest")
    )


def _update_solver_state(state: DataFrame, beta: Column, step: Column) -> DataFrame:
    direction = F.col("scaled") + beta * F.col("direction")
    direction_matvec = F.col("scaled_image") + beta * F.col("direction_image")
    return state.select(
        "system",
        "unknown",
        "diagonal",
        (F.col("residual") - step * direction_matvec).alias("residual"),
        (F.col("solution") + step * direction).alias("solution"),
        direction.alias("direction"),
        direction_matvec.alias("direction_image"),
    )


def _lookup_by_system(values: Mapping[str, float]) -> Column:
    """Look up each row's value by system, defaulting to 0 so converged solutions do not change."""
    cases = (
        F.when(F.col("system") == system, value) for system, value in values.items()
    )
    return F.coalesce(*cases, F.lit(0.0))
