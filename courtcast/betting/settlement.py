"""Settle live betting signals, on either side, against historical results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.betting.edges import BetRules, bet_signal
from courtcast.functions.odds import market_probability, stake_profit
from courtcast.history.games import GAME_KEY
from courtcast.models.forecasters import Forecaster
from courtcast.operators.joins import join_summary
from courtcast.serving.slate import SLATE_TEAM_COLUMNS


def generate_live_signals(
    slates: DataFrame, forecaster: Forecaster, rules: BetRules = BetRules()
) -> DataFrame:
    """Return games with features and odds, adding ``model_prob``, ``edge`` and ``bet_signal``."""
    market_prob = market_probability(F.col("home_moneyline"))
    scored = forecaster(
        slates.filter("has_history AND has_odds").withColumn("market_prob", market_prob)
    )
    edge = F.col("model_prob") - F.col("fair_home_prob")
    return scored.withColumns({"edge": edge, "bet_signal": bet_signal(edge, rules)})


def settle_bets(signals: DataFrame, games: DataFrame) -> DataFrame:
    """Add the final ``margin_home``, and the ``outcome`` and ``profit`` of a unit stake.

    A bet is ``open`` if its game has no log, ``void`` on a tie or a moneyline of 0, and otherwise
    ``won`` or ``lost``. If a game has duplicate logs, the latest rows are used.
    """
    join_keys = ["game_id", "game_date", *SLATE_TEAM_COLUMNS.values()]
    results = games.withColumnsRenamed(
        {f"team_id_{side}": name for side, name in SLATE_TEAM_COLUMNS.items()}
    )
    latest_margin = F.max_by("margin_home", F.struct(*GAME_KEY)).alias("margin_home")

    margin = F.col("margin_home")
    is_home_bet = F.col("bet_signal") == "BET HOME"
    moneyline = F.when(is_home_bet, F.col("home_moneyline")).otherwise(
        F.col("away_moneyline")
    )
    bet_won = is_home_bet == (margin > 0)
    outcome = (
        F.when(F.col("bet_signal") == "NO BET", "no_bet")
        .when(margin.isNull(), "open")
        .when((margin == 0) | (moneyline == 0), "void")
        .when(bet_won, "won")
        .otherwise("lost")
    )
    is_decided = outcome.isin("won", "lost")
    profit = F.when(is_decided, stake_profit(moneyline, bet_won)).when(
        outcome != "open", 0.0
    )
    signals_with_results = join_summary(
        signals, results.groupBy(*join_keys).agg(latest_margin), join_keys
    )
    return signals_with_results.withColumns({"outcome": outcome, "profit": profit})


def summarize_by_side(settled_bets: DataFrame) -> DataFrame:
    """Aggregate bet count, win rate of decided bets, mean edge and total profit per signal."""
    outcome = F.col("outcome")
    win_rate = F.try_divide(
        F.count_if(outcome == "won"), F.count_if(outcome.isin("won", "lost"))
    )
    return (
        settled_bets.filter(outcome != "no_bet")
        .groupBy("bet_signal")
        .agg(
            F.count("*").alias("bets"),
            win_rate.alias("win_rate"),
            F.avg("edge").alias("avg_edge"),
            F.sum("profit").alias("profit"),
        )
    )
