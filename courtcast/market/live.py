"""Moneyline prices from the live feed, where each poll nests bookmakers, markets and outcomes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.dates import on_utc_day
from courtcast.functions.numbers import finite_or_null, is_finite
from courtcast.functions.odds import fair_probability
from courtcast.operators.latest import last_per_key
from courtcast.operators.timeline import Timeline, previous
from courtcast.sources.scratch import materialize

WINNER_MARKET = "h2h"
POLL_ORDER = ("fetched_at", "source_pos")


def usable_polls(events: DataFrame, *extra_cols: Column) -> DataFrame:
    """Extract moneylines and fair probabilities from each poll's first ``h2h`` bookmaker.

    A poll is dropped if that bookmaker lacks either price, with no fallback to later bookmakers.
    There is no shuffle, so this also works on streams. ``extra_cols`` are passed through.
    """
    moneyline_books = F.filter(
        "bookmakers", lambda book: _last_market(book).isNotNull()
    )
    home = F.col("home_moneyline")
    away = F.col("away_moneyline")
    return events.select(
        "source_pos",
        "event_id",
        "fetched_at",
        "commence_time",
        F.col("home_team").alias("home_team_name"),
        F.col("away_team").alias("away_team_name"),
        *extra_cols,
        F.inline(_complete_prices(F.slice(moneyline_books, 1, 1))),
    ).withColumns(
        {
            "fair_home_prob": fair_probability(home, away),
            "fair_away_prob": fair_probability(away, home),
        }
    )


def polls_of_day(events: DataFrame, day: date) -> DataFrame:
    """Return the usable polls fetched on ``day`` (UTC)."""
    return usable_polls(events.filter(on_utc_day(F.col("fetched_at"), day)))


def priced_polls(events: DataFrame) -> DataFrame:
    """Return the usable polls that have a fair probability."""
    return usable_polls(events).filter(F.col("fair_home_prob").isNotNull())


def first_quoted(column: str) -> Column:
    """Return an aggregate expression for the value in a group's earliest poll."""
    return F.min_by(column, F.struct(*POLL_ORDER))


def last_quoted(column: str) -> Column:
    """Return an aggregate expression for the value in a group's latest poll."""
    return F.max_by(column, F.struct(*POLL_ORDER))


def closing_consensus(events: DataFrame) -> DataFrame:
    """Summarise the fair probabilities and best prices in each event's last pregame poll.

    Includes every bookmaker in that poll with a fair probability. Events whose last poll has no
    such bookmaker are dropped.
    """

    def to_prob(price: Column) -> Column:
        return fair_probability(price["home_moneyline"], price["away_moneyline"])

    prices = F.filter(
        _complete_prices(F.col("bookmakers")), lambda p: to_prob(p).isNotNull()
    )
    polls = filter_before_start(events).select(
        "event_id", *POLL_ORDER, prices.alias("prices")
    )
    closing = (
        last_per_key(polls, ["event_id"], POLL_ORDER)
        .withColumn("books", F.size("prices"))
        .filter(F.col("books") > 0)
        .withColumn("chances", F.sort_array(F.transform("prices", to_prob)))
    )
    lower, upper = (
        F.get("chances", ((F.col("books") - i) / 2).cast("int")) for i in (1, 0)
    )
    return closing.select(
        "event_id",
        "source_pos",
        "books",
        ((lower + upper) / 2).alias("median_prob"),
        F.array_min("chances").alias("min_prob"),
        F.array_max("chances").alias("max_prob"),
        F.array_max("prices.home_moneyline").alias("best_home_moneyline"),
        F.array_max("prices.away_moneyline").alias("best_away_moneyline"),
    )


def line_movement(events: DataFrame) -> DataFrame:
    """Summarise movement in each event's fair home probability from first quote to game start."""
    series = priced_polls(filter_before_start(events)).select(
        "event_id", *POLL_ORDER, "fair_home_prob"
    )
    lagged = Timeline.of(materialize(series)).measure(
        ["event_id"], POLL_ORDER, {"previous_prob": previous("fair_home_prob")}
    )
    opening = first_quoted("fair_home_prob")
    closing = last_quoted("fair_home_prob")
    return lagged.rows.groupBy("event_id").agg(
        F.count("*").alias("quotes"),
        F.min("fetched_at").alias("opened_at"),
        F.max("fetched_at").alias("closed_at"),
        opening.alias("open_prob"),
        closing.alias("close_prob"),
        (closing - opening).alias("net_move"),
        F.max(F.abs(F.col("fair_home_prob") - F.col("previous_prob"))).alias(
            "max_step"
        ),
    )


def closing_probabilities(events: DataFrame) -> DataFrame:
    """Return only each event's ``close_prob``, as defined in ``line_movement``."""
    by_event = priced_polls(filter_before_start(events)).groupBy("event_id")
    return by_event.agg(last_quoted("fair_home_prob").alias("close_prob"))


def filter_before_start(events: DataFrame) -> DataFrame:
    """Return the polls fetched at or before their game's start time."""
    return events.filter(F.col("fetched_at") <= F.col("commence_time"))


def first_offered_point(market: str, outcome: Column) -> Column:
    """Return an outcome's finite spread or total from the first bookmaker with that market."""
    markets = F.array_compact(
        F.transform("bookmakers", lambda book: _last_market(book, market))
    )
    matching = F.filter(
        F.get(markets, 0)["outcomes"], lambda item: item["name"] == outcome
    )
    return finite_or_null(F.try_element_at(matching, F.lit(-1))["point"])


def _last_market(book: Column, key: str = WINNER_MARKET) -> Column:
    """Return a bookmaker's last market with the given key, or null."""
    markets = F.filter(book["markets"], lambda market: market["key"] == key)
    return F.try_element_at(markets, F.lit(-1))


def _complete_prices(books: Column) -> Column:
    """Return moneylines for bookmakers that price both sides, using the last duplicate outcome."""
    home = F.col("home_team")
    away = F.col("away_team")

    def extract_moneylines(book: Column) -> Column:
        def get_price(team: Column) -> Column:
            matching = F.filter(
                _last_market(book)["outcomes"], lambda item: item["name"] == team
            )
            return F.try_element_at(matching, F.lit(-1))["price"]

        return F.struct(
            get_price(home).alias("home_moneyline"),
            get_price(away).alias("away_moneyline"),
        )

    def is_complete(price: Column) -> Column:
        both_finite = is_finite(price["home_moneyline"]) & is_finite(
            price["away_moneyline"]
        )
        return both_finite & (home != away)

    return F.filter(F.transform(books, extract_moneylines), is_complete)
