"""Game history queries. Any writes go to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.history import audit
from courtcast.history.games import build_wide_games
from courtcast.history.logs import read_history
from courtcast.jobs import history as jobs
from courtcast.models.dataset import with_split
from courtcast.plans.inputs import Inputs
from courtcast.sources.csv import read_csv
from courtcast.sources.scratch import create_scratch_folder, create_scratch_output_path


def build_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five regular seasons of team logs with season ratings, written as CSV and read back."""
    return read_history(spark, Inputs(spark, data_dir).store_history())


def model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored history as one wide row per game with both sides, and read it back."""
    history_path = Inputs(spark, data_dir).store_history()
    dataset_path = create_scratch_output_path(spark)
    jobs.export_dataset(spark, history_path, dataset_path)
    return read_csv(
        spark, dataset_path, build_wide_games(read_history(spark, history_path)).schema
    )


def load_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored history as labelled home-versus-away games with plausible scores."""
    return jobs.load_stored_games(spark, Inputs(spark, data_dir).store_history()).games


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the history batch by batch, keeping the latest row per game and team."""
    return jobs.upsert_history(
        Inputs(spark, data_dir).history(), create_scratch_folder(spark)
    )


def log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each game is loaded once, duplicated or dropped, and why."""
    return audit.audit_games(Inputs(spark, data_dir).logs())


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows after each pipeline stage, from the raw logs to the train and test sets."""
    inputs = Inputs(spark, data_dir)
    games_with_odds_df = with_split(inputs.with_odds(inputs.games()))
    return audit.stage_counts(
        inputs.logs(), games_with_odds_df, inputs.read("team_game_logs")
    )


def approx_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw log rows and approximate distinct games, teams and matchups per season."""
    return audit.approximate_counts(Inputs(spark, data_dir).read("team_game_logs"))
