from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from courtcast.betting.edges import BetRules, bet_signal, add_market_edges
from courtcast.plans import betting as queries
from courtcast.plans.models import ensemble_backtest
from tests.support import run_sql, values

GAMES_SCHEMA = (
    "game_id int, game_date date, data_split string, model_prob double, market_prob double, "
    "moneyline_home double, home_win int"
)


def create_edges_df(spark, *games, rules=BetRules()):
    """Build market edges from (split, model_prob, market_prob, moneyline, home_win), one game per day."""
    rows = [(n, date(2021, 1, n), *game) for n, game in enumerate(games, start=1)]
    return add_market_edges(
        spark.createDataFrame(rows, GAMES_SCHEMA), lambda x: x, rules
    )


def test_bets_require_held_out_games_and_use_exclusive_thresholds(spark):
    edges = create_edges_df(
        spark,
        ("test", 0.875, 0.5, 100.0, 1),
        ("test", 0.75, 0.5, 100.0, 1),
        ("test", 0.875, 0.2, 400.0, 1),
        ("test", 0.875, 0.1, 900.0, 1),
        ("train", 0.875, 0.5, 100.0, 1),
        rules=BetRules(min_edge=0.25),
    )
    assert values(edges, "is_bet") == [True, False, False, False, False]
    assert values(edges, "in_range") == [True, True, True, False, False]
    assert values(edges, "model_prob", "edge", "pick")[-1] == (None, None, None)


def test_live_signal_uses_inclusive_min_edge_for_both_sides(spark):
    edges = spark.createDataFrame([(None,), (-0.05,), (0.049,), (0.05,)], "edge double")
    signals = values(edges, bet_signal(F.col("edge")), by="edge")
    assert signals == ["NO BET", "BET AWAY", "NO BET", "BET HOME"]


def test_roi_confidence_interval_matches_normal_approximation(spark, sample_dir):
    games = run_sql(sample_dir, "staked_games").to_pandas()
    profits = games.earned[games.is_bet]
    roi = profits.mean()
    std_error = profits.std(ddof=0) / np.sqrt(len(profits))
    row = queries.backtest_confidence(spark, sample_dir).first()
    assert row[:2] == (len(profits), pytest.approx(roi, abs=1e-12))
    assert row[2:] == pytest.approx(
        (roi - 1.96 * std_error, roi + 1.96 * std_error), abs=std_error / 2
    )
