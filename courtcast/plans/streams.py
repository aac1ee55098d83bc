"""Queries that run a streaming job over all available input files and return its output table."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from courtcast.defaults import SLATE_DAY
from courtcast.models.forecasters import rating_forecast
from courtcast.plans.inputs import Inputs
from courtcast.sources.scratch import create_scratch_folder
from courtcast.sources.tables import Tables
from courtcast.streaming import landed
from courtcast.streaming.job import StreamJob


def stream_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the game history with ratings, dropping records that are redelivered unchanged."""
    return _run_stream_catch_up(spark, data_dir, landed.history)


def stream_pair_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each labelled game once both teams' log rows have arrived."""
    return _run_stream_catch_up(spark, data_dir, landed.games)


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's form over its five latest games, with corrections applied."""
    return _run_stream_catch_up(spark, data_dir, landed.team_form)


def stream_latest_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid odds for each game in the live feed."""
    return _run_stream_catch_up(spark, data_dir, landed.latest_odds)


def stream_odds_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's open, high, low and close fair probability per six-hour window."""
    return _run_stream_catch_up(spark, data_dir, landed.odds_windows)


def stream_bet_signals(
    spark: SparkSession, data_dir: str, day: date = SLATE_DAY
) -> DataFrame:
    """Compute the fixed rating forecast's edge and bet signal for every quote on a day's games."""
    rated_games = Inputs(spark, data_dir).rated_games()
    job = partial(
        landed.bet_signals, played=rated_games, day=day, forecaster=rating_forecast
    )
    return _run_stream_catch_up(spark, data_dir, job)


def stream_injury_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest injury score for each team."""
    return _run_stream_catch_up(spark, data_dir, landed.injury_scores)


def _run_stream_catch_up(
    spark: SparkSession, data_dir: str, job: Callable[[Tables, str], StreamJob]
) -> DataFrame:
    scratch_dir = create_scratch_folder(spark)
    return job(Tables(spark, data_dir), f"{scratch_dir}/table").catch_up(
        f"{scratch_dir}/progress"
    )
