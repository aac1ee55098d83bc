"""Build an odds history by matching live feed events to scheduled games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.dates import utc_day
from courtcast.market.live import (
    POLL_ORDER,
    filter_before_start,
    first_offered_point,
    usable_polls,
)
from courtcast.operators.joins import join_summary
from courtcast.serving.slate import NAME_KEYS, SLATE_TEAM_COLUMNS, with_name_keys

_FIXTURE_KEY = ["game_date", *NAME_KEYS]
_CLOSING_COLUMNS = (
    "event_id",
    "source_pos",
    "fetched_at",
    "home_moneyline",
    "away_moneyline",
    "fair_home_prob",
    "home_spread",
    "total_line",
)


def closing_lines(games: DataFrame, events: DataFrame) -> DataFrame:
    """Return the poll count (``polls``) and latest lines for each game with pre-game odds.

    A poll matches every game with the same two team names on the event's UTC start date.
    """
    closing = F.max_by(F.struct(*_CLOSING_COLUMNS), F.struct(*POLL_ORDER)).alias(
        "closing"
    )
    fixtures = (
        _prepare_polls(events)
        .groupBy(*_FIXTURE_KEY)
        .agg(F.count("*").alias("polls"), closing)
    )
    matched = join_summary(
        with_name_keys(games, "market_name"), fixtures, _FIXTURE_KEY, "inner"
    )
    return matched.select(
        "game_date", "game_id", *SLATE_TEAM_COLUMNS.values(), "polls", "closing.*"
    )


def find_unmatched_events(games: DataFrame, events: DataFrame) -> DataFrame:
    """Return each ``event_id`` with no usable pre-game poll that matches a game."""
    event_keys = _prepare_polls(events).select("event_id", *_FIXTURE_KEY).distinct()
    matched = event_keys.join(
        with_name_keys(games, "market_name"), _FIXTURE_KEY, "left_semi"
    )
    return events.select("event_id").distinct().join(matched, "event_id", "left_anti")


def _prepare_polls(events: DataFrame) -> DataFrame:
    polls = usable_polls(
        filter_before_start(events),
        utc_day(F.col("commence_time")).alias("game_date"),
        first_offered_point("spreads", F.col("home_team")).alias("home_spread"),
        first_offered_point("totals", F.lit("Over")).alias("total_line"),
    )
    return with_name_keys(polls, "team_name")
