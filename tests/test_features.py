from datetime import date

import pytest
from pyspark.sql import functions as F

from courtcast.features.differences import HISTORY_FEATURES
from courtcast.features.form import FormOptions, compute_home_away_form
from courtcast.features.head_to_head import compute_head_to_head
from courtcast.features.point_in_time import point_in_time_features
from courtcast.features.store import FeatureStore
from courtcast.features.table import build_full_feature_table, build_game_features
from courtcast.history.games import GAME_KEY
from courtcast.plans import features as queries
from courtcast.plans.inputs import Inputs
from courtcast.sources.runs import RunFolder
from tests.support import (
    assert_same_rows,
    make_game_rows,
    create_games_df,
    parse_utc_timestamp,
    run_sql,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def eight_games(spark):
    """Sample games; 4 and 8 total exactly 150 and 300 points, so they are filtered out."""
    return create_games_df(
        spark,
        (1, "2021-01-01", 2, 3, 100, 90),
        (2, "2021-01-03", 1, 3, 110, 112),
        (3, "2021-01-05", 1, 2, 120, 100),
        (4, "2021-01-06", 1, 3, 75, 75),
        (5, "2021-01-08", 2, 3, 104, 99),
        (6, "2021-01-11", 1, 2, 100, 100),
        (7, "2021-01-12", 1, 3, 90, 95),
        (8, "2021-01-13", 3, 1, 151, 149),
    )


def collect_columns(df):
    return df.toArrow().sort_by("game_id").to_pydict()


def test_form_matches_hand_calculated_values(eight_games):
    form = collect_columns(compute_home_away_form(eight_games))
    assert form["home_rest_days"] == [None, None, 2, 7, 6, 1]
    assert form["away_rest_days"] == [-11, None, None, 7, 6, 9]
    assert form["home_games_last7"] == [0, 0, 1, 1, 2, 2]
    assert form["away_games_last7"] == [0, 1, 0, 2, 1, 2]
    assert form["home_pts_last5"] == [None, None, 110, 100, 115, 110]
    assert form["away_pts_last5"] == pytest.approx([None, 90, None, 101, 100, 301 / 3])
    assert form["away_win_last5"] == pytest.approx([None, 1, None, 0.5, 1, 2 / 3])


def test_form_with_strict_options(eight_games):
    options = FormOptions(away_rest_by_date=True, prior_days_only=True, own_wins=True)
    form = collect_columns(compute_home_away_form(eight_games, options=options))
    assert form["away_rest_days"] == [None, 2, None, 5, 6, 4]
    assert form["home_games_last7"] == [0, 0, 1, 1, 1, 2]
    assert form["away_win_last5"] == pytest.approx([None, 0, None, 0.5, 0, 1 / 3])


def test_nulls_are_zero_filled_after_computing_differences(eight_games):
    features = collect_columns(build_full_feature_table(eight_games))
    assert features["points_form_diff"] == pytest.approx([0, 0, 0, -1, 15, 29 / 3])
    assert features["momentum_diff"] == pytest.approx([0, 0, 0, 0.5, -0.5, -1 / 3])
    assert features["home_pts_last5"][:3] == [0, 0, 110]
    assert {"poss_diff", "ft_rate_away", "win_pct_last10_diff", "pace_home"} <= set(
        features
    )
    assert not any(None in column for column in features.values())


def test_zero_attempt_game_nulls_shooting_form_for_ten_games(spark):
    games = [
        make_game_rows(n, f"2021-01-{n:02d}", 1, 2, tov=n, fga=0 if n == 2 else 90)
        for n in range(1, 14)
    ]
    form = collect_columns(
        compute_home_away_form(
            create_games_df(spark, *games), ["tov_last10", "efg_last10"]
        )
    )
    assert form["home_tov_last10"] == [None] * 10 + [5.5, 6.5, 7.5]
    assert form["home_efg_last10"] == [None] * 12 + [0.5]


def test_box_score_does_not_leak_into_same_or_earlier_game_features(spark, odd_dir):
    games = Inputs(spark, odd_dir).rated_games()
    last_game = games.orderBy(*map(F.desc, ("game_date", "game_id", *GAME_KEY))).first()
    is_last = F.col("log_id_home") == last_game.log_id_home
    is_last &= F.col("log_id_away") == last_game.log_id_away
    overrides = {
        name: F.when(is_last, 1).otherwise(F.col(name))
        for name in ("pts_home", "reb_away")
    }
    assert_same_rows(
        build_game_features(games.withColumns(overrides).repartition(5)),
        build_game_features(games),
    )


def test_point_in_time_features_ignore_other_same_day_and_future_games(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    cutoff = date(2024, 3, 12)
    games = inputs.games()
    ratings = inputs.read("season_ratings")
    is_known = (F.col("game_date") < cutoff) | (
        (F.col("game_date") == cutoff) & (F.col("game_id") > 7000)
    )
    assert_same_rows(
        point_in_time_features(games.where(is_known), ratings),
        point_in_time_features(games, ratings).where(is_known),
    )


def test_head_to_head_counts_both_venues_and_excludes_same_day_games(spark):
    games = create_games_df(
        spark,
        (1, "2021-01-01", 1, 2, 100, 90),
        (2, "2021-01-02", 2, 1, 100, 100),
        (3, "2021-01-02", 1, 2, 96, 100),
        (4, "2021-01-03", 2, 1, 100, 90),
        (5, "2021-01-04", 1, 1, 100, 90),
    )
    assert values(
        compute_head_to_head(games), "meetings", "h2h_win_rate", "h2h_margin"
    ) == [
        (0, None, None),
        (1, 0.0, -10.0),
        (1, 1.0, 10.0),
        (3, 1 / 3, -2.0),
    ]


def test_incremental_refresh_matches_full_rebuild_and_classifies_changes(
    spark, odd_tables, odd_dir, tmp_path, thin_slices
):
    early_logs = [
        r
        for r in odd_tables["team_game_logs"]
        if r["fetched_at"] < parse_utc_timestamp("2024-03-01")
    ]
    early_dir = write_tables(tmp_path, **{**odd_tables, "team_game_logs": early_logs})
    before = run_sql(early_dir, "feature_table").to_pandas().set_index(list(GAME_KEY))
    after = run_sql(odd_dir, "feature_table")

    def classify_change(row):
        key = row["log_id_home"], row["log_id_away"]
        if key not in before.index:
            return "inserted"
        has_changed = any(
            abs(row[name] - before.at[key, name]) > 1e-9 for name in HISTORY_FEATURES
        )
        return "updated" if has_changed else "unchanged"

    change_kinds = [classify_change(row) for row in after.to_pylist()]
    assert set(change_kinds) == {"inserted", "updated", "unchanged"}
    refreshed = queries.feature_table_refresh(spark, odd_dir)
    assert_same_rows(refreshed, after.append_column("change_kind", [change_kinds]))


def test_late_arriving_game_refresh_is_incremental_and_idempotent(
    spark, sample_dir, tmp_path
):
    history = Inputs(spark, sample_dir).history()
    expected = run_sql(sample_dir, "feature_table")
    games = expected.to_pandas()
    late_log_id = int(
        games.log_id_away[games.team_id_away == games.team_id_away.mode()[0]].min()
    )
    FeatureStore(spark, str(tmp_path)).rebuild(
        history.where(F.col("log_id") != late_log_id)
    )
    for _ in range(2):
        store = FeatureStore(spark, str(tmp_path))
        store.refresh(history, history.where(F.col("log_id") == late_log_id), "late")
    assert_same_rows(store.read(), expected)
    _, incremental_run = RunFolder(spark, str(tmp_path)).live()
    assert 0 < spark.read.parquet(incremental_run.path).count() < 50
