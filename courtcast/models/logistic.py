"""The baseline model: logistic regression on standardised features.

With only fifteen weights, Newton's method reaches the unique optimum to machine precision in about
six passes over the data. MLlib's quasi-Newton solver needs thirty passes for seven digits of
precision and cannot share passes between models.
"""

from collections.abc import Iterator, Mapping, Sequence
from operator import add

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.numbers import sigmoid
from courtcast.models import newton
from courtcast.models.dataset import FEATURES, LABEL
from courtcast.models.passes import aggregation_depth
from courtcast.models.scaling import moments, scaled_features


class LogisticModel(
    Model, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """A pipeline stage that scales its input columns and adds the home-win probability."""

    means = Param(Params._dummy(), "means", "per input", TypeConverters.toListFloat)
    deviations = Param(
        Params._dummy(), "deviations", "per input", TypeConverters.toListFloat
    )
    weights = Param(
        Params._dummy(), "weights", "intercept last", TypeConverters.toListFloat
    )

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def training_mean(self, feature: str) -> float:
        """Return a feature's mean over the training data."""
        return self.getOrDefault(self.means)[self.getInputCols().index(feature)]

    def scaled_inputs(self) -> dict[str, Column]:
        """Return the input columns, standardised with the training statistics."""
        means, stddevs = (
            F.lit(self.getOrDefault(name)) for name in ("means", "deviations")
        )
        return scaled_features(means, stddevs, self.getInputCols())

    def weight_array(self) -> Column:
        """Return the weights of the scaled inputs, followed by the intercept."""
        return F.lit(self.getOrDefault(self.weights))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prob = win_probability(self.scaled_inputs(), self.weight_array())
        return dataset.withColumn(self.getOutputCol(), prob)


def win_probability(scaled: Mapping[str, Column], weights: Column) -> Column:
    """Compute the win probability from scaled features and a weight array (intercept last)."""
    terms = (value * weights[index] for index, value in enumerate(scaled.values()))
    return sigmoid(sum(terms, start=weights[len(scaled)]))


def fit_logistic_models(
    train: DataFrame, subsets: Sequence[Sequence[str]]
) -> list[LogisticModel]:
    """Fit one model per feature subset, sharing passes over the materialized training data.

    The data must contain both classes. Features excluded from a subset get a weight of 0.
    """
    means, stddevs = train.agg(*moments()).first()
    scales = (
        np.array([[name in subset for name in FEATURES] for subset in subsets])
        / stddevs
    )
    states = [newton.init_solver_state(np.zeros(len(FEATURES) + 1)) for _ in subsets]
    blocks = _centred_blocks(train, means).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(newton.MAX_STEPS):
            candidates = [state["weights"] for state in states]
            if all(state["settled"] for state in states):
                scaling = {
                    "inputCols": list(FEATURES),
                    "means": means,
                    "deviations": stddevs,
                }
                return [
                    LogisticModel(**scaling, weights=weights) for weights in candidates
                ]
            totals = _sum_loss_terms(blocks, scales, candidates)
            states = [
                newton.newton_step(state, terms) for state, terms in zip(states, totals)
            ]
    finally:
        blocks.unpersist()
    raise ArithmeticError(f"No convergence within {newton.MAX_STEPS} steps")


def _centred_blocks(train: DataFrame, means: Sequence[float]) -> RDD:
    """Pack centred features and labels into matrices to avoid converting rows on every pass."""
    centre = np.append(means, 0.0)

    def pack_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {"block": [(batch.to_numpy(float) - centre).T.tobytes()]}
            )

    packed = train.select(*FEATURES, LABEL).mapInPandas(pack_batches, "block binary")
    return packed.rdd.map(
        lambda row: np.frombuffer(row.block).reshape(len(centre), -1).T
    )


def _sum_loss_terms(
    blocks: RDD, scales: np.ndarray, candidates: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum each model's loss terms at its candidate weights, without shuffling the training rows."""

    def compute_block_terms(block: np.ndarray) -> np.ndarray:
        centred, labels = block[:, :-1], block[:, -1]
        terms = [
            newton.loss_terms(newton.with_intercept(centred * scale), labels, weights)
            for scale, weights in zip(scales, candidates)
        ]
        return np.array(terms)

    return blocks.map(compute_block_terms).treeReduce(
        add, aggregation_depth(blocks.getNumPartitions())
    )
