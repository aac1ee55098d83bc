"""Test feature shuffle counts on large tables, and that skew handling preserves results."""

import re

import pytest

from courtcast.features.table import FEATURE_COLUMNS, build_game_features
from courtcast.operators.slices import MIN_SLICE_ROWS_SETTING
from courtcast.plans import catalog
from courtcast.plans.inputs import Inputs
from tests.support import assert_same_rows, executed_plan, run_sql, settings


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast joins and treat teams with more than a few dozen games as hot keys."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        MIN_SLICE_ROWS_SETTING: "40",
    }
    with settings(spark, overrides):
        yield


def get_shuffle_keys(df):
    """Run the query and return the keys of each hash-partitioned shuffle in its plan."""
    matches = re.findall(
        r"- Exchange hashpartitioning\((.*?), \d+\)", executed_plan(df)
    )
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


def test_rest_days_reshuffle_only_skewed_away_teams(spark, odd_dir, as_if_large):
    features = build_game_features(Inputs(spark, odd_dir).rated_games()).select(
        *FEATURE_COLUMNS
    )
    keys = get_shuffle_keys(features)
    assert "team_id_away, _slice" in keys
    assert "team_id_away" in keys and "Union" in executed_plan(features)
    assert_same_rows(features, run_sql(odd_dir, "feature_table"))


def test_training_set_avoids_extra_game_shuffles_for_ratings_and_names(
    spark, odd_dir, as_if_large
):
    training_df = catalog()["training_set"](spark, odd_dir)
    keys = get_shuffle_keys(training_df)
    assert {"_rated_team_id", "_rated_team_id, _rated__slice"} <= set(keys)
    assert keys.count("game_date, team_id_home, team_id_away") == 2
    assert_same_rows(training_df, run_sql(odd_dir, "training_set"))


def test_odds_join_reuses_point_in_time_feature_partitioning(
    spark, odd_dir, as_if_large
):
    features = catalog()["point_in_time_features"](spark, odd_dir)
    keys = get_shuffle_keys(
        Inputs(spark, odd_dir).with_odds(features, keep_unquoted=False)
    )
    assert keys.count("game_date, team_id_home, team_id_away") == 2
    assert not [key for key in keys if key.startswith(("team_id_home", "team_id_away"))]
    assert_same_rows(features, run_sql(odd_dir, "point_in_time_features"))


def test_dropping_games_without_odds_preserves_matched_rows(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    matched_df = inputs.with_odds(inputs.games()).filter("odds_id IS NOT NULL")
    assert_same_rows(
        inputs.with_odds(inputs.games(), keep_unquoted=False), matched_df, tolerance=0
    )
