"""Check schemas, key uniqueness and invariants of catalog queries that have no SQL equivalent."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType
from courtcast.models.dataset import FEATURES, ROW_KEY
from courtcast.plans import catalog
from tests.support import (
    log_loss,
    run_sql,
)

ID_FIELDS = "log_id_home bigint, log_id_away bigint, odds_id bigint, game_id bigint"


def make_double_fields(names):
    return ", ".join(f"{name} double" for name in names.split())


@pytest.fixture
def result_of(spark, odd_dir):
    def run_and_validate(name, schema_ddl, key_cols, data_dir=odd_dir, **options):
        result_df = catalog()[name](spark, data_dir, **options)
        assert (
            result_df.schema.simpleString()
            == StructType.fromDDL(schema_ddl).simpleString()
        )
        result_pdf = result_df.toPandas()
        assert len(result_pdf) > 0 and not result_pdf.duplicated(list(key_cols)).any()
        return result_pdf.sort_values(list(key_cols), ignore_index=True)

    return run_and_validate


@pytest.fixture(scope="module")
def held_out(odd_dir):
    games = run_sql(odd_dir, "training_set").to_pandas().query("data_split == 'test'")
    return games.sort_values(list(ROW_KEY), ignore_index=True)


def assert_one_row_per_game(result, held_out):
    shared_cols = [
        name
        for name in (*ROW_KEY, "game_id", "league_id", "home_win")
        if name in result
    ]
    assert result[shared_cols].equals(held_out[shared_cols])


def test_league_models(result_of, held_out):
    model_fields = "league_id bigint, home_win int, model_scope string, train_rows bigint, model_prob double"
    result = result_of("league_models", f"{ID_FIELDS}, {model_fields}", ROW_KEY)
    assert_one_row_per_game(result, held_out)
    assert (result.groupby("league_id").train_rows.nunique() == 1).all()


def test_margin_model(result_of, held_out):
    schema_ddl = f"{ID_FIELDS}, margin_home bigint, {make_double_fields('home_spread predicted_margin spread_edge')}"
    result = result_of("margin_model", schema_ddl, ROW_KEY)
    assert_one_row_per_game(result, held_out)
    assert np.isfinite(result.predicted_margin).all()
    np.testing.assert_allclose(
        result.spread_edge, result.predicted_margin + result.home_spread
    )


def test_feature_ablation(result_of, held_out):
    count_fields = "train_rows bigint, test_rows bigint"
    schema_ddl = f"dropped_feature string, {count_fields}, {make_double_fields('log_loss roc_auc')}"
    result = result_of("feature_ablation", schema_ddl, ["dropped_feature"])
    assert set(result.dropped_feature) == {*FEATURES, "none"}
    assert set(result.test_rows) == {len(held_out)}


def test_approximate_history_counts(result_of, odd_tables):
    key_cols = ["season", "season_type"]
    count_fields = "log_rows bigint, games bigint, team_count bigint, matchups bigint"
    result = result_of(
        "approx_history_counts",
        f"season string, season_type string, {count_fields}",
        key_cols,
    )
    groups = pd.DataFrame(odd_tables["team_game_logs"]).groupby(key_cols)
    assert result.log_rows.tolist() == groups.size().tolist()
    exact_counts = groups[["game_id", "team_id", "matchup"]].nunique().to_numpy()
    assert (
        np.abs(result.iloc[:, 3:].to_numpy() - exact_counts)
        <= np.maximum(0.05 * exact_counts, 2)
    ).all()
