"""Queries that train models on games before the split date and evaluate them on the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtcast.betting import backtest, dashboard
from courtcast.defaults import SPLIT_DATE
from courtcast.features.form import compute_home_away_form
from courtcast.features.point_in_time import point_in_time_features
from courtcast.features.table import LOGGED_GAME_COLUMNS, RATED_GAME_COLUMNS
from courtcast.jobs import training
from courtcast.jobs.reports import publish_reports
from courtcast.market.historical import filter_priced
from courtcast.models import classifiers, dataset, diagnostics, regression
from courtcast.models.calibration import calibrated_forecasts
from courtcast.models.dataset import FEATURES, LABEL, ROW_IDS, split_rows
from courtcast.models.leagues import score_by_league
from courtcast.models.scaling import standardize
from courtcast.models.settings import STANDALONE_BOOSTING, Boosting, Ensemble, Forest
from courtcast.models.tuning import SearchSpace
from courtcast.operators.quantiles import approximate_quantiles
from courtcast.plans.inputs import Inputs
from courtcast.sources.scratch import (
    materialize,
    create_scratch_folder,
    create_scratch_output_path,
)

_SCORED_COLUMNS = (*ROW_IDS, LABEL, "model_prob", "predicted_win")


def training_set(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Return priced games with their 14 model features, label and date-based train/test split."""
    df = Inputs(spark, data_dir).training_set(split_date)
    return df.select(
        *ROW_IDS, "game_date", "season", "league_id", "data_split", LABEL, *FEATURES
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the 14 features to zero mean and unit variance using train split statistics only."""
    df = Inputs(spark, data_dir).stored_training_set()
    return standardize(df, split_rows(df)[0]).select(*ROW_IDS, "data_split", *FEATURES)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate feature quantiles to detect drift between the train and test splits."""
    df = Inputs(spark, data_dir).training_set()
    quantiles = approximate_quantiles(df, ["data_split"], FEATURES, (1, 25, 50, 75, 99))
    return quantiles.withColumnRenamed("column", "feature").select(
        "data_split", "feature", "pct", "row_count", "quantile_value"
    )


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the held-out games chronologically into five expanding-window folds."""
    folds = Inputs(spark, data_dir).priced_folds()
    return folds.rows.select(*ROW_IDS, "game_date", "row_pos", "test_fold")


def logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline logistic regression and score the test set."""
    train_df, test_df = split_rows(Inputs(spark, data_dir).stored_training_set())
    return classifiers.score(classifiers.fit_logistic(train_df), test_df).select(
        *_SCORED_COLUMNS
    )


def boosted_model(
    spark: SparkSession, data_dir: str, settings: Boosting = STANDALONE_BOOSTING
) -> DataFrame:
    """Fit the standalone gradient-boosted trees and score the test set."""
    train_df, test_df = split_rows(Inputs(spark, data_dir).stored_training_set())
    return classifiers.score(
        classifiers.fit_boosted(train_df, settings), test_df
    ).select(*_SCORED_COLUMNS)


def forest_model(
    spark: SparkSession, data_dir: str, settings: Forest = Forest()
) -> DataFrame:
    """Fit the random forest and score the test set."""
    train_df, test_df = split_rows(Inputs(spark, data_dir).stored_training_set())
    return classifiers.score(
        classifiers.fit_forest(train_df, settings), test_df
    ).select(*_SCORED_COLUMNS)


def ensemble_model(
    spark: SparkSession, data_dir: str, settings: Ensemble = Ensemble()
) -> DataFrame:
    """Fit, save and reload the weighted ensemble; return ensemble and member test predictions."""
    train_df, test_df = split_rows(Inputs(spark, data_dir).stored_training_set())
    path = create_scratch_output_path(spark)
    model = training.fit_and_save(train_df, path, settings) and classifiers.load_model(
        spark, path
    )
    member_columns = [f"{member}_prob" for member in classifiers.MEMBERS]
    predictions = classifiers.score(model, test_df)
    return predictions.select(
        *ROW_IDS, LABEL, *member_columns, "model_prob", "predicted_win"
    )


def ensemble_backtest(
    spark: SparkSession, data_dir: str, settings: Ensemble = Ensemble()
) -> DataFrame:
    """Backtest the ensemble against the market on the test set, selecting and grading home bets."""
    df = Inputs(spark, data_dir).stored_training_set()
    edges = training.model_edges(
        classifiers.fit_ensemble(split_rows(df)[0], settings), df
    )
    publish_reports(training.backtest_reports(edges), create_scratch_folder(spark))
    return backtest.graded_games(edges)


def forecast_dashboard(
    spark: SparkSession, data_dir: str, settings: Ensemble = Ensemble()
) -> DataFrame:
    """Store ensemble forecasts and compare them with the market by league, season and month."""
    df = Inputs(spark, data_dir).stored_training_set(
        ["league_id", "season", "moneyline_home"]
    )
    edges = training.model_edges(
        classifiers.fit_ensemble(split_rows(df)[0], settings), df
    )
    return dashboard.build_forecast_dashboard(
        training.store_forecasts(edges, create_scratch_output_path(spark))
    )


def walk_forward_cv(
    spark: SparkSession, data_dir: str, settings: Ensemble = Ensemble()
) -> DataFrame:
    """Refit and evaluate the ensemble on each of five expanding-window folds of the test set."""
    _, test_df = split_rows(Inputs(spark, data_dir).stored_training_set())
    reports = training.validate_ensemble(test_df, settings)
    return publish_reports(reports, create_scratch_folder(spark))["walk_forward"]


def training_run(
    spark: SparkSession,
    data_dir: str,
    settings: training.TrainingSettings = training.TrainingSettings(),
) -> DataFrame:
    """Run the full training job on stored history and return the comparison of the three models."""
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    paths = inputs.store_history(), f"{scratch_dir}/model", f"{scratch_dir}/reports"
    return training.train(inputs, *paths, settings)["model_comparison"]


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Boosting = STANDALONE_BOOSTING
) -> DataFrame:
    """Rank the 14 features by their share of split gain in the boosted model."""
    train_df = Inputs(spark, data_dir).stored_train_rows()
    return classifiers.feature_importance(
        spark, classifiers.fit_boosted(train_df, settings)
    )


def league_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one baseline model per league and score the test set."""
    train_df, test_df = split_rows(
        Inputs(spark, data_dir).stored_training_set(["league_id"])
    )
    predictions = score_by_league(train_df, test_df)
    return predictions.select(
        *ROW_IDS, "league_id", LABEL, "model_scope", "train_rows", "model_prob"
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's contribution by refitting the baseline model without it."""
    return diagnostics.feature_ablation(
        *split_rows(Inputs(spark, data_dir).stored_training_set())
    )


def leakage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline model's test metrics using standard and point-in-time features."""
    inputs = Inputs(spark, data_dir)
    games = materialize(inputs.games(own_seasons=True).select(*LOGGED_GAME_COLUMNS))
    standard_df = inputs.stored_training_set(games=games)
    features = point_in_time_features(games, inputs.read("season_ratings"))
    joined_df = inputs.with_odds(features, keep_unquoted=False)
    point_in_time_df = dataset.training_set(joined_df).select(*standard_df.columns)
    return diagnostics.compare_feature_sets(
        {"standard": standard_df, "point_in_time": materialize(point_in_time_df)}
    )


def calibrated_model(
    spark: SparkSession, data_dir: str, settings: Ensemble = Ensemble()
) -> DataFrame:
    """Return ensemble test predictions before and after calibration on the later training games."""
    train_df, test_df = split_rows(Inputs(spark, data_dir).stored_training_set())
    predictions = calibrated_forecasts(train_df, test_df, settings=settings)
    return predictions.select(*ROW_IDS, LABEL, "raw_prob", "model_prob")


def margin_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home margin of each test game and compare it with the market spread."""
    output_columns = ["margin_home", "home_spread"]
    df = Inputs(spark, data_dir).stored_training_set(output_columns)
    predictions = regression.predict_margins(*split_rows(df))
    return predictions.select(
        *ROW_IDS, *output_columns, "predicted_margin", "spread_edge"
    )


def totals_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict total points for each test game and pick over or under against the market line."""
    inputs = Inputs(spark, data_dir)
    output_columns = [*ROW_IDS, "total_points", "total_line"]
    form = compute_home_away_form(
        inputs.rated_games(), ["pts_last5"], RATED_GAME_COLUMNS
    )
    df = dataset.with_split(filter_priced(inputs.with_odds(form)))
    df = materialize(
        df.select(*output_columns, "data_split", *regression.TOTALS_INPUTS)
    )
    predictions = regression.predict_totals(*split_rows(df))
    return predictions.select(*output_columns, "predicted_total", "total_call")


def ensemble_tuning(
    spark: SparkSession,
    data_dir: str,
    space: SearchSpace = SearchSpace(),
    model_path: str | None = None,
) -> DataFrame:
    """Rank tree hyperparameters and voting weights by walk-forward log loss; save the best model.

    ``model_path`` defaults to ``tuned_ensemble`` in the session's warehouse directory.
    """
    train_df, _ = split_rows(Inputs(spark, data_dir).stored_training_set())
    model_path = (
        model_path or f"{spark.conf.get('spark.sql.warehouse.dir')}/tuned_ensemble"
    )
    return training.tune_and_save(train_df, model_path, space)
