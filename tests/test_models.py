from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtcast.models import diagnostics, newton, regression, validation
from courtcast.models.calibration import fit_calibration
from courtcast.models.dataset import FEATURES, ROW_KEY, split_rows, training_set
from courtcast.models.leagues import score_by_league
from courtcast.models.scaling import standardize
from courtcast.plans import models as queries
from courtcast.plans.inputs import Inputs
from tests.support import (
    log_loss,
    pairwise_auc,
    run_sql,
    values,
)


@pytest.fixture(scope="module")
def dataset(spark, sample_dir):
    extra_cols = ["league_id", "margin_home", "home_spread"]
    return Inputs(spark, sample_dir).stored_training_set(extra_cols)


@pytest.fixture(scope="module")
def train(dataset):
    return split_rows(dataset)[0]


@pytest.fixture(scope="module")
def held_out(dataset):
    return split_rows(dataset)[1]


def local(df):
    return df.toPandas().sort_values(list(ROW_KEY), ignore_index=True)


def predict_reference_logistic(train, test, features=FEATURES):
    """Return test probabilities from an L2 logistic regression fit in NumPy by bound optimisation."""
    x_train, x_test = train[list(features)].to_numpy(), test[list(features)].to_numpy()
    mean = x_train.mean(0)
    std = np.where(np.ptp(x_train, axis=0) == 0, 1, x_train.std(0))
    x_train, x_test = (
        np.column_stack([np.ones(len(m)), (m - mean) / std]) for m in (x_train, x_test)
    )
    penalty = np.diag([0.0] + [1.0] * len(features))
    inv_hessian_bound = np.linalg.inv(x_train.T @ x_train / 4 + penalty)
    weights = np.zeros(x_train.shape[1])
    for _ in range(3000):
        residuals = 1 / (1 + np.exp(-x_train @ weights)) - train.home_win.to_numpy()
        weights -= inv_hessian_bound @ (x_train.T @ residuals + penalty @ weights)
    return 1 / (1 + np.exp(-x_test @ weights))


def assert_auc_near_baseline(scored, train):
    baseline = predict_reference_logistic(local(train), scored)
    labels = scored.home_win
    assert scored.model_prob.between(0, 1).all()
    assert log_loss(labels, scored.model_prob) < log_loss(labels, baseline) + 0.06
    assert (
        pairwise_auc(labels, scored.model_prob) > pairwise_auc(labels, baseline) - 0.06
    )


def test_standardize_uses_train_statistics_and_handles_constant_columns(spark):
    df = spark.createDataFrame(
        [(1.0, 0.1), (3.0, 0.1), (8.0, 2.1)], "x double, flat double"
    )
    scaled = standardize(df, df.where("x < 5"), ["x", "flat"])
    assert values(scaled, "x", "flat", by="x") == [(-1, 0), (1, 0), (6, 2)]
    assert standardize(df, df.where("false"), ["x"]).isEmpty()


def test_logistic_baseline_matches_reference_solution(
    spark, sample_dir, train, held_out
):
    scored = local(queries.logistic_model(spark, sample_dir))
    np.testing.assert_allclose(
        scored.model_prob,
        predict_reference_logistic(local(train), local(held_out)),
        0,
        1e-12,
    )
    assert (scored.predicted_win == (scored.model_prob > 0.5)).all()


@pytest.mark.parametrize(
    "shard_rows", [60, 1_000_000], ids=["many shards", "one shard"]
)
def test_league_models_and_pooled_fallback_match_reference(
    spark, train, held_out, shard_rows
):
    single_class_league = train.agg(F.min("league_id")).first()[0]
    train = train.where(
        (F.col("league_id") != single_class_league) | (F.col("home_win") == 1)
    )
    scored = local(score_by_league(train, held_out, shard_rows))
    assert len(scored) == held_out.count()
    assert set(scored.model_scope) == {"league", "pooled"}
    pooled_train = local(train)
    for league_id, group in scored.groupby("league_id"):
        league_train = pooled_train[pooled_train.league_id == league_id]
        train_pdf, scope = (
            (league_train, "league")
            if league_train.home_win.nunique() == 2
            else (pooled_train, "pooled")
        )
        assert set(zip(group.model_scope, group.train_rows)) == {
            (scope, len(train_pdf))
        }
        np.testing.assert_allclose(
            group.model_prob, predict_reference_logistic(train_pdf, group), 0, 1e-12
        )


def test_newton_solver_converges_from_poor_initial_weights():
    inputs = newton.with_intercept(np.array([[-2.0], [-1.0], [1.0], [2.0]]))
    labels = np.array([0, 0, 1, 1])

    def solve_from(*initial_weights):
        state = newton.init_solver_state(np.array(initial_weights))
        for _ in range(60):
            state = newton.newton_step(
                state, newton.loss_terms(inputs, labels, state["weights"])
            )
        return state["weights"]

    np.testing.assert_allclose(solve_from(-3.0, 12.0), solve_from(0.0, 0.0), atol=1e-9)


def test_ablation_refits_without_each_feature(train, held_out):
    train_pdf = local(train)
    test_pdf = local(held_out)
    rows = diagnostics.feature_ablation(train, held_out).collect()
    assert {row.dropped_feature for row in rows} == {*FEATURES, "none"}
    for row in rows:
        remaining_features = [name for name in FEATURES if name != row.dropped_feature]
        probs = predict_reference_logistic(train_pdf, test_pdf, remaining_features)
        labels = test_pdf.home_win
        expected = log_loss(labels, probs), pairwise_auc(labels, probs)
        assert row[1:] == pytest.approx(
            (len(train_pdf), len(test_pdf), *expected), abs=1e-12
        )


def test_leakage_comparison_swaps_only_history_features(spark, odd_dir):
    standard = run_sql(odd_dir, "training_set").to_pandas()
    leak_free = standard[[*ROW_KEY, "data_split", "market_prob"]].merge(
        run_sql(odd_dir, "point_in_time_features").to_pandas()
    )
    actual = {
        row[0]: row[1:4] for row in queries.leakage_comparison(spark, odd_dir).collect()
    }
    for name, pdf in {"standard": standard, "point_in_time": leak_free}.items():
        train = pdf[pdf.data_split == "train"]
        test = pdf[pdf.data_split == "test"]
        loss = log_loss(test.home_win, predict_reference_logistic(train, test))
        assert actual[name] == pytest.approx((len(train), len(test), loss), abs=1e-6)


def test_folds_are_equal_sized_with_remainder_in_first_training_block(held_out):
    folds = validation.split_folds(held_out.limit(20))
    assert folds.starts == [5, 8, 11, 14, 17]
    expected = [None] * 5 + [fold for fold in range(1, 6) for _ in range(3)]
    assert values(folds.rows, "test_fold", by="row_pos") == expected


@pytest.mark.parametrize("true_chance, calibrated", [(0.7, 0.7), (0.2, 0.5)])
def test_calibration_reduces_overconfidence_without_inverting_predictions(
    spark, true_chance, calibrated
):
    labels = [int(n < 1000 * true_chance) for n in range(1000)]
    rows = [(label, 0.99) for label in labels] + [(1 - label, 0.01) for label in labels]
    calibration = fit_calibration(
        spark.createDataFrame(rows, "home_win int, model_prob double")
    )
    actual = spark.range(1).select(calibration.apply(F.lit(0.99))).first()[0]
    assert actual == pytest.approx(calibrated, abs=0.01)


def predict_least_squares(train, test, features, target):
    def build_design_matrix(pdf):
        return np.column_stack(
            [pdf[features].fillna(train[features].mean()), np.ones(len(pdf))]
        )

    return (
        build_design_matrix(test)
        @ np.linalg.lstsq(build_design_matrix(train), train[target])[0]
    )


def test_margin_predictions_match_least_squares_with_collinear_features(
    train, held_out
):
    collinear_cols = {"pace_diff": F.lit(0.0), "matchup_diff": 2 * F.col("power_diff")}
    train = train.withColumns(collinear_cols)
    held_out = held_out.withColumns(collinear_cols)
    predicted = local(regression.predict_margins(train, held_out))
    expected = predict_least_squares(
        local(train), predicted, list(FEATURES), "margin_home"
    )
    np.testing.assert_allclose(predicted.predicted_margin, expected, atol=1e-3)
    np.testing.assert_allclose(
        predicted.spread_edge, expected + predicted.home_spread, atol=1e-3
    )
    assert regression.predict_margins(train.where("false"), held_out).isEmpty()


def test_totals_model_imputes_missing_features_with_train_means(spark, odd_dir):
    form = run_sql(odd_dir, "recent_form").to_pandas()
    games = (
        run_sql(odd_dir, "priced_games")
        .to_pandas()
        .merge(form)
        .sort_values(list(ROW_KEY))
    )
    train = games[games.data_split == "train"]
    test = games[games.data_split == "test"]
    expected = predict_least_squares(
        train, test, list(regression.TOTALS_INPUTS), "total_points"
    )
    predicted = local(queries.totals_model(spark, odd_dir))
    np.testing.assert_allclose(predicted.predicted_total, expected, atol=1e-3)
    assert (predicted.total_call.isna() == predicted.total_line.isna()).all()
    assert ((predicted.total_call == "OVER") == (expected > predicted.total_line)).all()


def test_approximate_feature_quantiles_are_within_rank_tolerance(spark, odd_dir):
    games = run_sql(odd_dir, "training_set").to_pandas()
    rows = queries.approx_feature_quantiles(spark, odd_dir).collect()
    assert len(rows) == 2 * 14 * 5
    for split, feature, pct, count, value in rows:
        feature_values = games.loc[games.data_split == split, feature]
        min_rank = (feature_values < value - 1e-9).sum() + 1
        max_rank = (feature_values <= value + 1e-9).sum()
        assert count == len(feature_values) and min_rank <= max_rank
        assert min_rank - 1 <= count * pct / 100 <= max_rank + 1


def test_ablation_groups_metrics_by_single_int_key(train, held_out, monkeypatch):
    key_types = []
    original_metrics = diagnostics.forecast_metrics

    def metrics_spy(scored, prob, by):
        key_types.extend(dtype for _, dtype in scored.select(*by).dtypes)
        return original_metrics(scored, prob, by=by)

    monkeypatch.setattr(diagnostics, "forecast_metrics", metrics_spy)
    assert diagnostics.feature_ablation(train, held_out).count() == 15
    assert key_types == ["int"]
