"""Iterative proportional fitting (Deming and Stephan, 1940) of sampling probabilities.

Cells and margins stay in DataFrames, so dimensions can have any cardinality. Small inputs are
fitted in one task and large ones with aggregations and joins, with identical steps and results.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.sources.scratch import WorkingTables

# Stop when an iteration changes no probability by more than this fraction of the mean probability.
_CONVERGENCE_TOLERANCE = 1e-5
_MAX_ITERATIONS = 500
_MAX_CELLS_PER_TASK = 1_000_000
# Clamp the factors, which would otherwise diverge when targets conflict.
_MAX_FACTOR = 1e30


def allocate_token_budget(margins: DataFrame, budget: float) -> DataFrame:
    """Add a ``target`` token count to stored rows of ``dimension``, ``supply`` and ``weight``.

    Within each dimension, the budget is split by weight. A value with insufficient supply is capped
    at that supply, and the shortfall is redistributed to the other values by weight.
    """
    target = F.lit(0.0)
    capped, prev_capped = {}, None
    while capped != prev_capped:
        is_capped = target >= F.col("supply")
        remaining_budget = budget - F.sum(
            F.when(is_capped, F.col("supply")).otherwise(0)
        )
        tokens_per_weight = remaining_budget / F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        stats = (
            margins.groupBy("dimension")
            .agg(F.count_if(is_capped), tokens_per_weight)
            .collect()
        )
        prev_capped = capped
        capped = {dimension: n_capped for dimension, n_capped, _ in stats}
        rate_cases = [
            F.when(F.col("dimension") == name, F.lit(rate)) for name, _, rate in stats
        ]
        allocation = F.coalesce(*rate_cases, F.lit(None).cast("double")) * F.col(
            "weight"
        )
        target = F.greatest(target, F.least(allocation, F.col("supply")))
    return margins.withColumn("target", target)


def rake(
    cells: DataFrame,
    margins: DataFrame,
    dimensions: Sequence[str],
    mean_probability: float,
    scratch: WorkingTables,
) -> DataFrame:
    """Fit a ``probability`` per cell so that sampled ``tokens`` meet each margin's ``target``.

    Each probability is the product of one factor per dimension, capped at 1. Dimensions are scaled
    in turn, so a value's other cells compensate for its saturated ones. If targets conflict, the
    last dimension takes precedence. Cells without a matching margin are dropped.
    """
    for name in dimensions:
        targets = margins.filter(F.col("dimension") == name).select("value", "target")
        cells = cells.join(targets.toDF(name, f"{name}_tokens"), name)
    cells = scratch.store(cells.withColumn("factor", F.lit(mean_probability)))
    tolerance = _CONVERGENCE_TOLERANCE * mean_probability
    if cells.count() > _MAX_CELLS_PER_TASK:
        fitted = _rake_distributed(cells, dimensions, tolerance, scratch)
    else:
        rake_fn = partial(_rake_partition, dimensions=dimensions, tolerance=tolerance)
        fitted = cells.coalesce(1).mapInArrow(rake_fn, cells.schema)
    return fitted.select(
        *dimensions, F.least("factor", F.lit(1.0)).alias("probability")
    )


def _rake_distributed(
    cells: DataFrame,
    dimensions: Sequence[str],
    tolerance: float,
    scratch: WorkingTables,
) -> DataFrame:
    probability = F.least("factor", F.lit(1.0))
    for _ in range(_MAX_ITERATIONS):
        updated = cells.withColumn("before", probability)
        for name in dimensions:
            scales = updated.groupBy(name).agg(
                _scaling_factor(F.min(f"{name}_tokens")).alias("scale")
            )
            factor = F.least(F.col("factor") * F.col("scale"), F.lit(_MAX_FACTOR))
            factor = F.greatest(factor, F.lit(1 / _MAX_FACTOR))
            updated = (
                updated.join(scales, name).withColumn("factor", factor).drop("scale")
            )
        prev_cells, cells = cells, scratch.store(updated)
        scratch.release(prev_cells)
        if cells.filter(F.abs(probability - F.col("before")) > tolerance).isEmpty():
            break
    return cells


def _scaling_factor(target: Column) -> Column:
    """Return the multiplier that moves a value's factors toward its target without overshooting."""
    tokens, factor = F.col("tokens"), F.col("factor")
    saturated = F.sum(F.when(factor >= 1, tokens).otherwise(0))
    unsaturated = F.sum(F.when(factor < 1, tokens * factor).otherwise(0.0))
    return (
        F.when(target >= F.sum(tokens), 1 / F.min(factor))
        .when(saturated + unsaturated < target, (target - saturated) / unsaturated)
        .otherwise(
            target / (saturated + unsaturated) / F.greatest(F.min(factor), F.lit(1.0))
        )
    )


def _rake_partition(
    batches: Iterator[pa.RecordBatch], dimensions: Sequence[str], tolerance: float
) -> Iterator[pa.RecordBatch]:
    if not (all_batches := list(batches)):
        return
    cells = pa.concat_batches(all_batches)
    tokens, factors = (cells[name].to_numpy() for name in ("tokens", "factor"))
    margins = [
        (
            cells[name].dictionary_encode().indices.to_numpy(),
            cells[f"{name}_tokens"].to_numpy(),
        )
        for name in dimensions
    ]

    def compute_scales(codes: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the NumPy equivalent of ``_scaling_factor`` for each cell's dimension value."""
        weights = tokens, tokens * (factors >= 1), tokens * factors * (factors < 1)
        supply, saturated, unsaturated = (
            np.bincount(codes, weight)[codes] for weight in weights
        )
        min_factors = np.full(codes.max() + 1, np.inf)
        np.minimum.at(min_factors, codes, factors)
        scales = targets / (saturated + unsaturated) / np.maximum(min_factors[codes], 1)
        np.divide(
            targets - saturated,
            unsaturated,
            out=scales,
            where=saturated + unsaturated < targets,
        )
        return np.where(targets >= supply, 1 / min_factors[codes], scales)

    for _ in range(_MAX_ITERATIONS):
        prev_probabilities = np.minimum(factors, 1)
        for margin in margins:
            factors = np.clip(
                factors * compute_scales(*margin), 1 / _MAX_FACTOR, _MAX_FACTOR
            )
        if np.abs(np.minimum(factors, 1) - prev_probabilities).max() <= tolerance:
            break
    yield cells.drop_columns("factor").append_column("factor", pa.array(factors))
