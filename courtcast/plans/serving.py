"""Queries on a day's upcoming games."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from courtcast.defaults import SLATE_DAY
from courtcast.features.form import MODEL_MEASURES, compute_home_away_form
from courtcast.features.table import RATED_GAME_COLUMNS, filled_features
from courtcast.jobs import prediction
from courtcast.jobs.training import fit_and_save
from courtcast.market.live import polls_of_day
from courtcast.models.classifiers import load_model, score
from courtcast.models.concurrency import side_by_side
from courtcast.models.forecasters import Forecaster, rating_forecast
from courtcast.models.settings import Ensemble
from courtcast.plans.inputs import Inputs
from courtcast.serving import injuries, slate, snapshots
from courtcast.serving.report import forecast_slate
from courtcast.sources.scratch import materialize, create_scratch_folder


def daily_slate(spark: SparkSession, data_dir: str, day: date = SLATE_DAY) -> DataFrame:
    """Return a day's deduplicated games with display and market names for both teams."""
    return prediction.load_slate(Inputs(spark, data_dir), day)


def team_snapshots(
    spark: SparkSession, data_dir: str, day: date = SLATE_DAY
) -> DataFrame:
    """Return each team's latest ratings and form as of ``day``, for scoring its next game."""
    return snapshots.team_snapshots(Inputs(spark, data_dir).rated_games(), day)


def slate_features(
    spark: SparkSession, data_dir: str, day: date = SLATE_DAY
) -> DataFrame:
    """Build the 13 history features for a day's games where both teams have a snapshot."""
    games = slate.games_of_day(Inputs(spark, data_dir).read("scoreboard"), day)
    games = prediction.add_history_features(
        games, _slate_snapshots(spark, data_dir, day)
    )
    return games.filter("has_history").drop("source_pos", "has_history")


def slate_history_gaps(
    spark: SparkSession, data_dir: str, day: date = SLATE_DAY
) -> DataFrame:
    """Return the teams whose missing history prevents a forecast for their games on ``day``."""
    inputs = Inputs(spark, data_dir)
    games = slate.games_of_day(inputs.read("scoreboard"), day)
    return snapshots.history_gaps(games, inputs.games(), day)


def injury_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listed injuries into one weighted score per team and daily report."""
    inputs = Inputs(spark, data_dir)
    return injuries.injury_scores(
        inputs.read_or_empty("injury_reports"), inputs.read("teams")
    )


def slate_market(
    spark: SparkSession, data_dir: str, day: date = SLATE_DAY
) -> DataFrame:
    """Return a day's games with live odds, joined on team names, and injury scores."""
    odds_columns = ["odds_pos", "home_moneyline", "away_moneyline", "fair_home_prob"]
    return _market_slate(spark, data_dir, day).select(
        "game_id",
        "home_name",
        "away_name",
        "has_odds",
        *odds_columns,
        "home_injury",
        "away_injury",
    )


def slate_report(
    spark: SparkSession, data_dir: str, day: date = SLATE_DAY
) -> DataFrame:
    """Return a day's winner picks, bet signals and report lines from the fixed rating forecast."""
    return _forecast(spark, data_dir, day, rating_forecast).select(
        "game_id", "status", "model_prob", "winner", "edge", "bet_signal", "report_line"
    )


def predict_slate(
    spark: SparkSession,
    data_dir: str,
    day: date = SLATE_DAY,
    settings: Ensemble = Ensemble(),
) -> DataFrame:
    """Save the history and a fitted ensemble, then run the prediction job on them for ``day``."""
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    model_path = f"{scratch_dir}/model"
    cache_path = f"{scratch_dir}/odds"
    tasks = [
        lambda: fit_and_save(inputs.stored_train_rows(), model_path, settings),
        inputs.store_history,
    ]
    model, history_path = side_by_side(spark, tasks)
    if model is None:
        return _forecast(spark, data_dir, day, partial(score, None))
    return prediction.predict(inputs, day, history_path, model_path, cache_path)


def settle_live_bets(
    spark: SparkSession, data_dir: str, settings: Ensemble = Ensemble()
) -> DataFrame:
    """Settle the saved ensemble's live signals for every scoreboard day against final scores."""
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    form = inputs.stored_form()
    train_df = inputs.stored_train_rows(form.withColumns(filled_features()))
    model = fit_and_save(train_df, f"{scratch_dir}/model", settings)
    forecaster = partial(score, model and load_model(spark, f"{scratch_dir}/model"))
    return prediction.settle_past_signals(
        inputs, form, forecaster, scratch_dir, has_form=True
    )


def slate_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the features that live prediction would have used on every scoreboard day."""
    inputs = Inputs(spark, data_dir)
    return snapshots.backfill_features(
        _read_announced_games(inputs), inputs.snapshot_form()
    )


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew by comparing both sets of features for the same games."""
    inputs = Inputs(spark, data_dir)
    form = materialize(
        compute_home_away_form(inputs.rated_games(), MODEL_MEASURES, RATED_GAME_COLUMNS)
    )
    serving_features = snapshots.backfill_features(_read_announced_games(inputs), form)
    return snapshots.serving_skew(serving_features, form.withColumns(filled_features()))


def _market_slate(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    odds = polls_of_day(inputs.read_or_empty("odds_events"), day)
    return prediction.load_market_slate(inputs, day, odds)


def _slate_snapshots(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    games = slate.games_of_day(inputs.read("scoreboard"), day)
    return snapshots.slate_snapshots(inputs.rated_games(), day, games)


def _forecast(
    spark: SparkSession, data_dir: str, day: date, forecaster: Forecaster
) -> DataFrame:
    games = _market_slate(spark, data_dir, day)
    games = snapshots.with_features(games, _slate_snapshots(spark, data_dir, day))
    return forecast_slate(games, forecaster)


def _read_announced_games(inputs: Inputs) -> DataFrame:
    return slate.announced_games(inputs.read("scoreboard")).drop("source_pos")
