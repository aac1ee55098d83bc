"""Platt scaling: a monotonic mapping from model probabilities to observed win rates."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.numbers import clamp, sigmoid
from courtcast.models.classifiers import fit_ensemble, score
from courtcast.models.dataset import LABEL, count_trainable_rows
from courtcast.models.settings import Ensemble
from courtcast.sources.scratch import materialize

# Training rows on or after this date are held out for calibration.
CALIBRATION_DATE = date(2020, 10, 1)

_MIN_PROBABILITY = 1e-12


@dataclass(frozen=True)
class Calibration:
    """A linear transform of log odds. The slope is non-negative, preserving forecast order."""

    slope: float
    offset: float

    def apply(self, prob: Column) -> Column:
        """Return the calibrated probability."""
        return sigmoid(self.slope * _log_odds(prob) + self.offset)


def fit_calibration(scored: DataFrame) -> Calibration | None:
    """Fit a calibration on held-out ``model_prob`` values; return None if a class is missing."""
    holdout = materialize(
        scored.select(LABEL, _log_odds(F.col("model_prob")).alias("log_odds"))
    )
    n_rows = count_trainable_rows(holdout)
    if n_rows == 0:
        return None
    regression = LogisticRegression(
        labelCol=LABEL,
        regParam=1 / n_rows,
        lowerBoundsOnCoefficients=Matrices.dense(1, 1, [0.0]),
    )
    model = regression.fit(
        holdout.withColumn("features", array_to_vector(F.array("log_odds")))
    )
    return Calibration(float(model.coefficients[0]), model.intercept)


def calibrated_forecasts(
    train: DataFrame,
    test: DataFrame,
    calibration_date: date = CALIBRATION_DATE,
    settings: Ensemble = Ensemble(),
) -> DataFrame:
    """Add an ensemble's ``raw_prob`` and its calibrated ``model_prob`` to the test rows.

    The ensemble is fitted on training rows before ``calibration_date`` and calibrated on the rest.
    The result is empty unless both splits contain both classes.
    """
    is_before_cutoff = F.col("game_date") < calibration_date
    model = fit_ensemble(train.filter(is_before_cutoff), settings)
    calibration = fit_calibration(score(model, train.filter(~is_before_cutoff)))
    scored = (
        score(model, test)
        .withColumn("raw_prob", F.col("model_prob"))
        .drop("predicted_win")
    )
    if calibration is None:
        return scored.filter(F.lit(False))
    return scored.withColumn("model_prob", calibration.apply(F.col("raw_prob")))


def _log_odds(prob: Column) -> Column:
    prob = clamp(prob, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    return F.log(prob / (1 - prob))
