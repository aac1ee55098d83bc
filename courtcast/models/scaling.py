"""Scale features to zero mean and unit population variance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.models.dataset import FEATURES


def moments(features: Sequence[str] = FEATURES) -> list[Column]:
    """Return ``means`` and ``deviations`` array aggregates. Constant features get a stddev of 1."""
    stddevs = (
        F.when(F.min(name) == F.max(name), 1.0).otherwise(F.stddev_pop(name))
        for name in features
    )
    return [
        F.array(*map(F.avg, features)).alias("means"),
        F.array(*stddevs).alias("deviations"),
    ]


def scaled_features(
    means: Column, stddevs: Column, features: Sequence[str] = FEATURES
) -> dict[str, Column]:
    """Return each feature standardised by its entries in the ``means`` and ``stddevs`` arrays."""
    return {
        name: (F.col(name) - means[index]) / stddevs[index]
        for index, name in enumerate(features)
    }


def standardize(
    df: DataFrame, train: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Scale ``features`` in ``df`` by training statistics; return no rows if ``train`` is empty."""
    n_rows, means, stddevs = train.agg(F.count("*"), *moments(features)).first()
    if n_rows == 0:
        return df.filter(F.lit(False))
    return df.withColumns(scaled_features(F.lit(means), F.lit(stddevs), features))
