"""Streaming jobs for live odds polls."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.betting.edges import BetRules, bet_signal
from courtcast.features.differences import HISTORY_FEATURES
from courtcast.functions.odds import market_probability
from courtcast.market.live import (
    POLL_ORDER,
    first_quoted,
    last_quoted,
    polls_of_day,
    priced_polls,
)
from courtcast.models.forecasters import Forecaster
from courtcast.serving.slate import NAME_KEYS, with_name_keys
from courtcast.sources.keyed import KeyedTable
from courtcast.streaming.job import StreamJob, append_to, upsert_into


def latest_odds(events: DataFrame, path: str) -> StreamJob:
    """Upsert each event's latest quote. The table ignores stale quotes, so the job is stateless."""
    quotes = priced_polls(events).drop("commence_time")
    quotes = quotes.select(
        "event_id", *(name for name in quotes.columns if name != "event_id")
    )
    table = KeyedTable(
        events.sparkSession, path, quotes.schema, ["event_id"], POLL_ORDER
    )
    return upsert_into(quotes, table)


def odds_windows(events: DataFrame, path: str, period: str = "6 hours") -> StreamJob:
    """Maintain each event's open, close, low and high fair probability per tumbling UTC window.

    Windows are written while still open and are updated when late polls arrive.
    """
    window_stats = (
        priced_polls(events)
        .groupBy(
            "event_id", F.window("fetched_at", period)["start"].alias("window_start")
        )
        .agg(
            F.count("*").alias("quotes"),
            first_quoted("fair_home_prob").alias("open_prob"),
            last_quoted("fair_home_prob").alias("close_prob"),
            F.min("fair_home_prob").alias("low_prob"),
            F.max("fair_home_prob").alias("high_prob"),
        )
    )
    table = KeyedTable(
        events.sparkSession, path, window_stats.schema, ["event_id", "window_start"]
    )
    return upsert_into(window_stats, table)


def bet_signals(
    events: DataFrame,
    slate: DataFrame,
    day: date,
    forecaster: Forecaster,
    path: str,
    rules: BetRules = BetRules(),
) -> StreamJob:
    """Append a forecast, edge and signal for every poll for ``day`` that matches a game.

    ``slate`` is a materialized table of the day's games with names and features. Each poll is scored
    with its own market probability, so a trained model's predictions reflect line movement.
    """
    games = with_name_keys(slate.filter("has_history"), "market_name")
    matched_polls = (
        with_name_keys(polls_of_day(events, day), "team_name")
        .join(games.select(*NAME_KEYS, "game_id", *HISTORY_FEATURES), NAME_KEYS)
        .withColumn("market_prob", market_probability(F.col("home_moneyline")))
    )
    edge = F.col("model_prob") - F.col("fair_home_prob")
    signals = forecaster(matched_polls).select(
        "source_pos",
        "game_id",
        "fetched_at",
        "fair_home_prob",
        "model_prob",
        edge.alias("edge"),
        bet_signal(edge, rules).alias("bet_signal"),
    )
    return append_to(signals, path)
