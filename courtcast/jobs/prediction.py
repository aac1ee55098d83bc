"""Score scheduled games with the saved model, for one day or as a backtest over all past days."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.betting import settlement
from courtcast.betting.edges import BetRules
from courtcast.defaults import SPLIT_DATE
from courtcast.features.form import FormOptions, compute_home_away_form
from courtcast.features.table import RATED_GAME_COLUMNS
from courtcast.functions.dates import utc_day
from courtcast.jobs.history import load_stored_games
from courtcast.jobs.reports import publish_reports, quarantine_rows
from courtcast.market.cache import cached_odds
from courtcast.market.live import closing_probabilities, usable_polls
from courtcast.models.classifiers import load_model, score, training_mean
from courtcast.models.forecasters import Forecaster
from courtcast.operators.joins import sieve
from courtcast.serving import slate
from courtcast.serving.injuries import injury_scores
from courtcast.serving.report import forecast_slate
from courtcast.serving.snapshots import (
    SNAPSHOT_FORM,
    backfill_features,
    slate_snapshots,
    with_features,
)
from courtcast.sources.scratch import materialize
from courtcast.sources.tables import Tables


def predict(
    tables: Tables,
    day: date,
    history_path: str,
    model_path: str,
    cache_path: str,
    refresh_odds: bool = False,
    options: FormOptions = FormOptions(),
    rules: BetRules = BetRules(),
    rejects_path: str | None = None,
) -> DataFrame:
    """Return predicted winners, edges, bet signals and report lines for the games on ``day``.

    No model is trained. Live odds are cached per day under ``cache_path``. For games without odds,
    the market probability is imputed with its mean over the model's training data.
    """
    model = load_model(tables.spark, model_path)
    played = load_stored_games(tables.spark, history_path, rejects_path).games
    scheduled = slate.games_of_day(tables.read("scoreboard"), day)
    snapshots = slate_snapshots(played, day, scheduled, options)
    odds = cached_odds(tables, f"{cache_path}/{day.isoformat()}", day, refresh_odds)
    games = add_history_features(
        load_market_slate(tables, day, odds), snapshots, rejects_path
    )
    return forecast_slate(
        games, partial(score, model), training_mean(model, "market_prob"), rules
    )


def settle_past_signals(
    tables: Tables,
    played: DataFrame,
    forecaster: Forecaster,
    reports_path: str,
    start_date: date = SPLIT_DATE,
    rules: BetRules = BetRules(),
    has_form: bool = False,
) -> DataFrame:
    """Replay ``predict`` for each scoreboard date and settle its signals against the rated games.

    All dates are replayed in one job. Each game includes the closing probability alongside the
    probability at bet time, and a summary of home and away bets is written as the ``live_bets``
    report. Set ``has_form`` if the games are stored with ``SNAPSHOT_FORM``, to skip recomputing it.
    """
    scoreboard = tables.read("scoreboard").filter(F.col("game_date") >= start_date)
    scheduled = slate.announced_games(scoreboard).drop("source_pos")
    form = (
        played
        if has_form
        else compute_home_away_form(played, SNAPSHOT_FORM, RATED_GAME_COLUMNS)
    )
    games = backfill_features(scheduled, form, is_stored=has_form)
    events = tables.read_or_empty("odds_events")
    polls = usable_polls(events, utc_day(F.col("fetched_at")).alias("game_date"))
    games = slate.with_live_odds(slate.with_names(games, tables.read("teams")), polls)
    games = materialize(games.join(closing_probabilities(events), "event_id", "left"))

    results = sieve(played, games.filter("has_odds"), ["game_id"])
    bets = settlement.settle_bets(
        settlement.generate_live_signals(games, forecaster, rules), results
    ).select(
        *("game_date", "game_id", "odds_pos", "home_moneyline", "away_moneyline"),
        *("fair_home_prob", "close_prob", "margin_home", "model_prob", "edge"),
        *("bet_signal", "outcome", "profit"),
    )
    bets = materialize(bets)
    publish_reports({"live_bets": settlement.summarize_by_side(bets)}, reports_path)
    return bets


def load_slate(tables: Tables, day: date) -> DataFrame:
    """Load the games scheduled for ``day``, with team names."""
    games = slate.games_of_day(tables.read("scoreboard"), day)
    return slate.with_names(games, tables.read("teams"))


def load_market_slate(tables: Tables, day: date, odds: DataFrame) -> DataFrame:
    """Load the slate with live ``odds`` and injury scores (0 if no reports were ingested)."""
    scores = injury_scores(tables.read_or_empty("injury_reports"), tables.read("teams"))
    return slate.with_injuries(
        slate.with_live_odds(load_slate(tables, day), odds), scores, day
    )


def add_history_features(
    games: DataFrame, snapshots: DataFrame, rejects_path: str | None = None
) -> DataFrame:
    """Materialize a slate with its features and copy games missing team history to quarantine."""
    games = materialize(with_features(games, snapshots))
    games_without_history = games.filter(~F.col("has_history")).select(
        "game_id", *slate.SLATE_TEAM_COLUMNS.values()
    )
    quarantine_rows(
        games_without_history,
        "games lack a team's history",
        "games_without_history",
        rejects_path,
    )
    return games
