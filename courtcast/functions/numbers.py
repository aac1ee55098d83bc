"""Numeric helpers. Throughout the library a missing number is null, never NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinities with 0."""
    return F.when(is_finite(value), value).otherwise(0)


def strictly_between(value: Column, bounds: tuple[float, float]) -> Column:
    """Check whether ``value`` is in the open interval; ``Column.between`` is inclusive."""
    low, high = bounds
    return (value > low) & (value < high)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def sigmoid(log_odds: Column) -> Column:
    """Convert ``log_odds`` to a probability."""
    return 1 / (1 + F.exp(-log_odds))
