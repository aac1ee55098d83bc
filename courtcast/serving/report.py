"""Predicted winners, bet signals and formatted report lines for a day's games."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.betting.edges import BetRules, bet_signal, pick_favourite
from courtcast.features.differences import HISTORY_FEATURES
from courtcast.functions.odds import market_probability
from courtcast.functions.text import format_fixed_point
from courtcast.models.forecasters import Forecaster


def forecast_slate(
    slate: DataFrame,
    forecaster: Forecaster,
    unpriced_market_prob: float = 0.5,
    rules: BetRules = BetRules(),
) -> DataFrame:
    """Forecast a slate enriched with team names, features, live odds and injuries.

    ``status`` is ``no_history`` (no forecast), ``no_odds`` (a forecast with
    ``unpriced_market_prob`` as its market feature, but no signal) or ``priced``. The market feature
    includes the bookmaker margin, as in training, while the edge uses the fair probability.
    """
    has_history = F.col("has_history")
    has_odds = F.col("has_odds")
    status = (
        F.when(~has_history, "no_history").when(has_odds, "priced").otherwise("no_odds")
    )
    market = F.coalesce(
        market_probability(F.col("home_moneyline")), F.lit(unpriced_market_prob)
    )
    # Score games without history on zero-filled features, then null out their predictions.
    inputs = slate.withColumn("market_prob", market).fillna(0.0, list(HISTORY_FEATURES))
    forecast = forecaster(inputs).withColumns(
        {
            name: F.when(has_history, F.col(name))
            for name in ("market_prob", "model_prob")
        }
    )
    edge = F.col("model_prob") - F.col("fair_home_prob")
    return forecast.select(
        "game_id",
        "home_name",
        "away_name",
        status.alias("status"),
        "fair_home_prob",
        "home_injury",
        "away_injury",
        "market_prob",
        "model_prob",
        pick_favourite(
            F.col("model_prob"), F.col("home_name"), F.col("away_name")
        ).alias("winner"),
        edge.alias("edge"),
        F.when(has_history & has_odds, bet_signal(edge, rules)).alias("bet_signal"),
    ).withColumn("report_line", _report_line())


def _report_line() -> Column:
    def add_label(label: str, value: Column) -> Column:
        return F.concat(F.lit(f"{label}: "), value)

    def format_line(*fields: Column) -> Column:
        names = (F.coalesce(name, F.lit("nan")) for name in ("home_name", "away_name"))
        return F.concat_ws(" | ", F.concat_ws(" vs ", *names), *fields)

    model = add_label("Model", format_fixed_point(F.col("model_prob"), 2))
    market = add_label("Vegas", format_fixed_point(F.col("fair_home_prob"), 2))
    edge = add_label("Edge", format_fixed_point(F.col("edge"), 2, signed=True))
    prediction = add_label("Prediction", F.col("winner"))
    home = format_fixed_point(F.col("home_injury"), 1)
    away = format_fixed_point(F.col("away_injury"), 1)
    injuries = F.format_string("Injuries H:%s A:%s", home, away)
    signal = F.col("bet_signal")
    status = F.col("status")
    return (
        F.when(
            status == "priced",
            format_line(model, market, edge, prediction, injuries, signal),
        )
        .when(
            status == "no_odds",
            format_line(model, prediction, injuries, F.lit("Vegas: not found")),
        )
        .otherwise(format_line(F.lit("Not enough feature history")))
    )
