"""Queries that compare the fixed rating forecast with the market on holdout games.

The training job applies the same ``courtcast.betting`` functions to a trained model's forecasts.
"""

from pyspark.sql import DataFrame, SparkSession

from courtcast.betting import backtest, edges
from courtcast.models.dataset import ROW_IDS, split_rows
from courtcast.operators.metrics import forecast_metrics
from courtcast.plans.inputs import Inputs


def market_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all games with odds, adding the forecast, edge, pick and bet flag for holdout games."""
    game_cols = [*ROW_IDS, "game_date", "data_split", "home_win", "market_prob"]
    edges_df = Inputs(spark, data_dir).rating_edges()
    return edges_df.select(
        *game_cols, "model_prob", "edge", "pick", "in_range", "is_bet"
    )


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact accuracy, log loss, ROC AUC and the forecast range on the holdout set."""
    _, test_df = split_rows(Inputs(spark, data_dir).rating_edges())
    return forecast_metrics(test_df, "model_prob").drop("std_prob")


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize selected bets: count, mean probabilities, mean edge, win rate and share of games."""
    return backtest.summary(Inputs(spark, data_dir).rating_edges())


def top_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten bets with the largest edge over the market."""
    return backtest.top_bets(Inputs(spark, data_dir).rating_edges())


def backtest_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bets and flat-stake profit per season for edge thresholds from 0 to 15%."""
    return backtest.threshold_sweep(Inputs(spark, data_dir).rating_edges())


def backtest_profit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strategy's daily flat-stake profit, cumulative profit and drawdown."""
    return backtest.profit_curve(Inputs(spark, data_dir).rating_edges())


def backtest_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the return per bet to assess its significance."""
    return backtest.return_interval(Inputs(spark, data_dir).rating_edges())


def upset_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout games where the forecast picks the market underdog, and whether it won."""
    alerts_df = edges.upset_alerts(Inputs(spark, data_dir).rating_edges())
    return alerts_df.select(
        *ROW_IDS,
        "game_date",
        "underdog",
        "underdog_team_id",
        "model_prob",
        "market_prob",
        "upset"
    )
