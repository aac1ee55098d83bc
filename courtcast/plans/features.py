"""Game feature queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.features import box_score, point_in_time
from courtcast.features import team_form as both_roles
from courtcast.features.differences import difference_features
from courtcast.features.form import measure_column, measured, compute_home_away_form
from courtcast.features.head_to_head import compute_head_to_head
from courtcast.features.store import FeatureStore
from courtcast.features.table import FEATURE_COLUMNS
from courtcast.functions.dates import start_of_day
from courtcast.history.games import FIXTURE_COLUMNS, GAME_IDS, SIDES
from courtcast.jobs.history import load_stored_games
from courtcast.plans.inputs import Inputs
from courtcast.sources.scratch import create_scratch_folder

REFRESH_DAY = date(2024, 3, 1)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 13 pre-game history features for every game from the stored history."""
    stored_games = load_stored_games(spark, Inputs(spark, data_dir).store_history())
    return stored_games.features().select(*FEATURE_COLUMNS)


def full_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features with both sides' box scores, ratings, rest and form, and the four factors."""
    return load_stored_games(
        spark, Inputs(spark, data_dir).store_history()
    ).feature_table()


def feature_table_refresh(
    spark: SparkSession, data_dir: str, day: date = REFRESH_DAY
) -> DataFrame:
    """Store features from logs fetched before ``day``, then refresh incrementally with the rest."""
    inputs = Inputs(spark, data_dir)
    is_new = F.col("fetched_at") >= start_of_day(day)
    store = FeatureStore(spark, create_scratch_folder(spark))
    store.rebuild(inputs.history().filter(~is_new))
    store.refresh(inputs.history(), inputs.logs().filter(is_new), day.isoformat())
    return store.read(day.isoformat())


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 13 history features using only data available before each game date."""
    inputs = Inputs(spark, data_dir)
    features_df = point_in_time.point_in_time_features(
        inputs.games(), inputs.read("season_ratings")
    )
    return features_df.select(*FEATURE_COLUMNS)


def rating_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute season rating and pace differences between the two sides of each game."""
    columns = box_score.rating_differences()
    return (
        Inputs(spark, data_dir)
        .rated_games()
        .withColumns(columns)
        .select(*GAME_IDS, *columns)
    )


def four_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's four factors: shooting, turnovers, rebounding and free throws."""
    columns = box_score.four_factors()
    return (
        Inputs(spark, data_dir).games().withColumns(columns).select(*GAME_IDS, *columns)
    )


def rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each side's days since its last game, split by home/away, and the rest advantage."""
    return _compare_sides(
        Inputs(spark, data_dir).games(), ["rest_days"], FIXTURE_COLUMNS
    )


def schedule_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each side's seven-day game count, split by home/away, and the difference."""
    return _compare_sides(
        Inputs(spark, data_dir).games(), ["games_last7"], FIXTURE_COLUMNS
    )


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each side's points and rebounds over its last five games, split by home/away."""
    games = Inputs(spark, data_dir).games()
    return _compare_sides(
        games, ["pts_last5", "reb_last5"], [*FIXTURE_COLUMNS, "home_win"]
    )


def efficiency_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each side's last ten offensive and defensive ratings, split by home/away."""
    return _compare_sides(
        Inputs(spark, data_dir).rated_games(), ["off_last10", "def_last10"]
    )


def win_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home win rate in each side's last five and ten games, split by home/away."""
    return _compare_sides(Inputs(spark, data_dir).games(), ["win_last5", "win_last10"])


def full_window_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shooting, turnovers and rebounds over full ten-game windows, split by home/away."""
    return _compare_sides(
        Inputs(spark, data_dir).games(), ["efg_last10", "tov_last10", "reb_last10"]
    )


def team_schedule_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's pre-game rest and recent workload across home and away games."""
    return both_roles.compute_schedule_load(Inputs(spark, data_dir).games())


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rolling points, rebounds, assists and wins across home and away games."""
    return both_roles.compute_team_form(Inputs(spark, data_dir).games())


def head_to_head_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the last five meetings between the two teams before each game."""
    return compute_head_to_head(Inputs(spark, data_dir).games())


def _compare_sides(
    games: DataFrame, measures: Sequence[str], base_cols: Sequence[str] = GAME_IDS
) -> DataFrame:
    """Select ``base_cols``, each measure's home and away values, and then their differences."""
    diff_cols = difference_features(measures, measured)
    side_cols = [measure_column(name, side) for name in measures for side in SIDES]
    form_df = compute_home_away_form(
        games, measures, keep=[*FIXTURE_COLUMNS, *base_cols]
    )
    return form_df.withColumns(diff_cols).select(*base_cols, *side_cols, *diff_cols)
