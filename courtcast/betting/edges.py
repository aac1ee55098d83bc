"""Betting edges: differences between model and market probabilities."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.numbers import strictly_between
from courtcast.models.forecasters import Forecaster


@dataclass(frozen=True)
class BetRules:
    """Thresholds for placing a bet. Both ranges have exclusive bounds.

    Attributes:
        min_edge: minimum difference between the model and market probabilities.
        market_range: market probabilities included in the analysis.
        bet_range: market probabilities eligible for a bet.
    """

    min_edge: float = 0.05
    market_range: tuple[float, float] = (0.10, 0.90)
    bet_range: tuple[float, float] = (0.20, 0.80)


def add_market_edges(
    dataset: DataFrame, forecaster: Forecaster, rules: BetRules = BetRules()
) -> DataFrame:
    """Add ``model_prob``, ``edge``, ``pick``, ``in_range`` and ``is_bet`` to a training set.

    Only test rows keep their forecast, since the model was trained on the others. Bets are on the
    home team. The forecaster scores all of ``dataset``, so pass only test rows if it is expensive.
    """
    is_test = F.col("data_split") == "test"
    model_prob = F.col("model_prob")
    market_prob = F.col("market_prob")
    edge = model_prob - market_prob
    is_bet = (
        is_test
        & (edge > rules.min_edge)
        & strictly_between(market_prob, rules.bet_range)
    )
    return (
        forecaster(dataset)
        .withColumn("model_prob", F.when(is_test, model_prob))
        .withColumns(
            {
                "edge": edge,
                "pick": pick_favourite(model_prob, F.lit("home"), F.lit("away")),
                "in_range": is_test & strictly_between(market_prob, rules.market_range),
                "is_bet": is_bet,
            }
        )
    )


def pick_favourite(home_prob: Column, home: Column, away: Column) -> Column:
    """Return ``home`` if ``home_prob`` is above 0.5, else ``away``; null if ``home_prob`` is null."""
    return F.when(home_prob > 0.5, home).when(home_prob <= 0.5, away)


def bet_signal(edge: Column, rules: BetRules = BetRules()) -> Column:
    """Return the live betting signal for an edge.

    Unlike the backtest, this bets on either side and treats ``min_edge`` as inclusive.
    """
    return (
        F.when(edge >= rules.min_edge, "BET HOME")
        .when(edge <= -rules.min_edge, "BET AWAY")
        .otherwise("NO BET")
    )


def upset_alerts(edges: DataFrame) -> DataFrame:
    """Return games where the model picks the market ``underdog``, flagging ``upset`` if it won."""
    model_prob = F.col("model_prob")
    market_prob = F.col("market_prob")
    margin = F.col("margin_home")
    picks_underdog = ((model_prob > 0.5) & (market_prob < 0.5)) | (
        (model_prob < 0.5) & (market_prob > 0.5)
    )
    return edges.filter(picks_underdog).withColumns(
        {
            "underdog": F.col("pick"),
            "underdog_team_id": pick_favourite(
                model_prob, F.col("team_id_home"), F.col("team_id_away")
            ),
            "upset": pick_favourite(model_prob, margin > 0, margin < 0),
        }
    )
