"""Least-squares forecasts of the winning margin and total points, compared with market lines."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.features.form import measure_column
from courtcast.history.games import SIDES
from courtcast.models.dataset import FEATURES, require_features
from courtcast.models.fitting import fit_estimator

# Total points depend on each team's absolute stats, which cancel out in the `FEATURES` differences.
TOTALS_INPUTS = tuple(
    measure_column(measure, side)
    for side in SIDES
    for measure in ("off_rating", "def_rating", "pace", "pts_last5")
)

# A small L2 penalty keeps the normal equations solvable when inputs are constant or collinear.
_RIDGE = 1e-6


def predict_margins(train: DataFrame, test: DataFrame) -> DataFrame:
    """Add ``predicted_margin`` and ``spread_edge``, the points by which it beats the spread."""
    predicted = _fit_predict_least_squares(
        train, test, FEATURES, "margin_home", "predicted_margin"
    )
    return predicted.withColumn(
        "spread_edge", F.col("predicted_margin") + F.col("home_spread")
    )


def predict_totals(train: DataFrame, test: DataFrame) -> DataFrame:
    """Add ``predicted_total`` and ``total_call``: ``OVER`` or ``UNDER``, null without a line."""
    predicted = _fit_predict_least_squares(
        train, test, TOTALS_INPUTS, "total_points", "predicted_total"
    )
    is_over = F.col("predicted_total") > F.col("total_line")
    return predicted.withColumn(
        "total_call", F.when(is_over, "OVER").when(~is_over, "UNDER")
    )


def _fit_predict_least_squares(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    label_col: str,
    prediction_col: str,
) -> DataFrame:
    """Fit in one pass and predict, imputing missing feature values with the training mean."""
    require_features(train, features)
    n_rows, *means = train.agg(F.count("*"), *map(F.avg, features)).first()
    if n_rows == 0:
        return test.filter(F.lit(False)).withColumn(prediction_col, F.lit(0.0))
    fill_values = {name: mean or 0.0 for name, mean in zip(features, means)}
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = LinearRegression(
        labelCol=label_col,
        predictionCol=prediction_col,
        solver="normal",
        regParam=_RIDGE,
    )
    model = fit_estimator(regression, assembler.transform(train.fillna(fill_values)))
    return model.transform(assembler.transform(test.fillna(fill_values))).drop(
        "features"
    )
