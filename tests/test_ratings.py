from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from courtcast.history.games import FIXTURE_COLUMNS, GAME_ORDER
from courtcast.operators import linear_system
from courtcast.operators.slices import MIN_SLICE_ROWS_SETTING
from courtcast.plans import ratings as queries
from courtcast.ratings.adjusted import opponent_adjusted_ratings
from courtcast.ratings.elo import EloRules, elo_ratings
from tests.support import (
    assert_same_rows,
    executed_plan,
    create_games_df,
    run_sql,
    settings,
    values,
)


def brute_force_elo(data_dir):
    games = run_sql(data_dir, "load_games").sort_by(
        [(name, "ascending") for name in GAME_ORDER]
    )
    ratings, rows = defaultdict(lambda: 1500.0), []
    for game in games.to_pylist():
        home, away = (
            (game["league_id"], game[f"team_id_{side}"]) for side in ("home", "away")
        )
        home_prob = 1 / (1 + 10 ** ((ratings[away] - ratings[home] - 100) / 400))
        pregame = {
            "elo_home": ratings[home],
            "elo_away": ratings[away],
            "elo_prob": home_prob,
        }
        rows.append(
            {name: game[name] for name in (*FIXTURE_COLUMNS, "league_id")} | pregame
        )
        ratings[home] += 20 * (game["home_win"] - home_prob)
        ratings[away] -= 20 * (game["home_win"] - home_prob)
    return pa.Table.from_pylist(rows)


def brute_force_ridge(data_dir):
    rows = []
    for season, games in run_sql(data_dir, "load_games").to_pandas().groupby("season"):
        teams = np.unique([games.team_id_home, games.team_id_away])
        home, away = (
            games[f"team_id_{s}"].to_numpy()[:, None] == teams for s in ("home", "away")
        )
        design = np.column_stack([1.0 * home - away, np.ones(len(games))])
        penalty = np.diag([1.0] * len(teams) + [0.0])
        *ratings, edge = np.linalg.solve(
            design.T @ design + penalty, design.T @ games.margin_home
        )
        rows += [
            {
                "season": season,
                "team_id": team,
                "games": count,
                "rating": rating,
                "home_edge": edge,
            }
            for team, count, rating in zip(teams, home.sum(0) + away.sum(0), ratings)
        ]
    return pa.Table.from_pylist(rows)


def test_elo_matches_hand_computed_values(spark):
    games = (1, "2021-01-01", 1, 2), (2, "2021-01-02", 1, 1), (3, "2021-01-03", 2, 1)
    ratings = elo_ratings(create_games_df(spark, *games), EloRules(home_advantage=0.0))
    assert values(ratings, "elo_home", "elo_away") == [
        (1500, 1500),
        (1510, 1510),
        (1490, 1510),
    ]


@pytest.mark.parametrize("min_slice_rows", [90, 1_000_000], ids=["sliced", "whole"])
def test_elo_matches_sequential_replay(spark, odd_dir, min_slice_rows):
    small_batches = {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    with settings(
        spark, {MIN_SLICE_ROWS_SETTING: str(min_slice_rows), **small_batches}
    ):
        assert_same_rows(queries.elo_ratings(spark, odd_dir), brute_force_elo(odd_dir))


def test_elo_on_sample_tables(spark, sample_dir):
    assert_same_rows(
        queries.elo_ratings(spark, sample_dir), brute_force_elo(sample_dir)
    )


def test_adjusted_ratings_match_dense_ridge_regression(spark, odd_dir):
    ratings = queries.opponent_adjusted_ratings(spark, odd_dir)
    assert_same_rows(ratings, brute_force_ridge(odd_dir), tolerance=1e-5)


def test_adjusted_ratings_on_sample_tables(spark, sample_dir):
    ratings = queries.opponent_adjusted_ratings(spark, sample_dir)
    assert_same_rows(ratings, brute_force_ridge(sample_dir), tolerance=1e-5)


def test_empty_input_returns_no_ratings(spark):
    assert elo_ratings(create_games_df(spark)).isEmpty()
    assert opponent_adjusted_ratings(create_games_df(spark)).isEmpty()


def test_solver_aggregates_across_blocks_without_broadcasting_vectors(
    spark, monkeypatch
):
    plans = []
    original_multiply = linear_system._with_scaled_image

    def spy_multiply(*dfs):
        plans.append(executed_plan(original_multiply(*dfs)))
        return original_multiply(*dfs)

    monkeypatch.setattr(linear_system, "_with_scaled_image", spy_multiply)
    monkeypatch.setattr(linear_system, "_BLOCK_ENTRIES", 2)
    games = create_games_df(
        spark, (1, "2021-01-01", 1, 2, 110, 90), (2, "2021-01-02", 2, 1, 90, 95)
    )
    ratings = values(
        opponent_adjusted_ratings(games), "rating", "home_edge", by="team_id"
    )
    np.testing.assert_allclose(ratings, [(5, 7.5), (-5, 7.5)], atol=1e-9)
    assert plans and "BroadcastExchange" not in "".join(plans)
