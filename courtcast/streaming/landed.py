"""Builders that connect the streaming jobs to the input tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame

from courtcast.jobs.prediction import add_history_features, load_slate
from courtcast.models.forecasters import Forecaster
from courtcast.serving.snapshots import slate_snapshots
from courtcast.sources.tables import Tables
from courtcast.streaming import injuries, logs, odds
from courtcast.streaming.job import StreamJob


def history(tables: Tables, path: str) -> StreamJob:
    """Build the ``logs.ingest_history`` job from the raw game logs."""
    log_stream = tables.stream("team_game_logs")
    ratings = tables.read("season_ratings")
    return logs.ingest_history(log_stream, ratings, path)


def games(tables: Tables, path: str) -> StreamJob:
    """Build the ``logs.pair_games`` job from the raw game logs."""
    return logs.pair_games(tables.stream("team_game_logs"), path)


def team_form(tables: Tables, path: str) -> StreamJob:
    """Build the ``logs.team_form`` job from the raw game logs."""
    return logs.team_form(tables.stream("team_game_logs"), path)


def latest_odds(tables: Tables, path: str) -> StreamJob:
    """Build the ``odds.latest_odds`` job from the raw odds polls."""
    return odds.latest_odds(tables.stream("odds_events"), path)


def odds_windows(tables: Tables, path: str) -> StreamJob:
    """Build the ``odds.odds_windows`` job from the raw odds polls."""
    return odds.odds_windows(tables.stream("odds_events"), path)


def injury_scores(tables: Tables, path: str) -> StreamJob:
    """Build the ``injuries.latest_injury_scores`` job from the raw injury reports."""
    reports = tables.stream("injury_reports")
    teams = tables.read("teams")
    return injuries.latest_injury_scores(reports, teams, path)


def bet_signals(
    tables: Tables, path: str, played: DataFrame, day: date, forecaster: Forecaster
) -> StreamJob:
    """Build the ``odds.bet_signals`` job for games on ``day``, using snapshots from ``played``."""
    slate = load_slate(tables, day)
    slate = add_history_features(slate, slate_snapshots(played, day, slate))
    return odds.bet_signals(tables.stream("odds_events"), slate, day, forecaster, path)
