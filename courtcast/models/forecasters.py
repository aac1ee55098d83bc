"""Forecasters that supply win probabilities to the betting and slate jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.numbers import clamp

# Adds `model_prob` to a feature DataFrame. For a fitted model use `partial(score, model)`.
Forecaster = Callable[[DataFrame], DataFrame]


def rating_forecast(games: DataFrame) -> DataFrame:
    """Add a heuristic forecast from the net-rating difference, for use without a trained model.

    Evenly matched teams give the home side about 55%, and each rating point adds about 1.6%.
    """
    return games.withColumn(
        "model_prob", clamp((70 + 2 * F.col("power_diff")) / 128, 0.01, 0.99)
    )
