"""Queries on team strength."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtcast.defaults import SEASONS, SLATE_DAY
from courtcast.jobs.projection import project
from courtcast.plans.inputs import Inputs
from courtcast.ratings import adjusted, elo
from courtcast.ratings import season as seasons


def season_to_date_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season-to-date efficiency and pace before each game day."""
    return seasons.season_to_date(Inputs(spark, data_dir).games())


def home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute home and away performance per team and season."""
    return seasons.home_away_splits(Inputs(spark, data_dir).games())


def schedule_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute strength of schedule per team and season."""
    return seasons.schedule_difficulty(Inputs(spark, data_dir).rated_games())


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' pregame Elo ratings and the home-win probability for every game."""
    return elo.elo_ratings(Inputs(spark, data_dir).games())


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each season's teams on a common points scale, adjusted for opponents and home court."""
    return adjusted.opponent_adjusted_ratings(Inputs(spark, data_dir).games())


def season_projection(
    spark: SparkSession, data_dir: str, season: str = SEASONS[-1], day: date = SLATE_DAY
) -> DataFrame:
    """Project each team's final wins and chance of finishing first in its league as of ``day``."""
    return project(Inputs(spark, data_dir), season, day)
