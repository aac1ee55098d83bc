"""Command-line interface: one subcommand per job, plus ``query`` for the predefined reports."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast import plans
from courtcast.betting.dashboard import build_forecast_dashboard
from courtcast.defaults import SEASONS, SPLIT_DATE
from courtcast.features.store import FeatureStore
from courtcast.functions.dates import start_of_day
from courtcast.jobs import history, odds, prediction, projection, training
from courtcast.models.classifiers import load_model, score
from courtcast.models.dataset import split_rows
from courtcast.plans.inputs import Inputs
from courtcast.session import get_or_create_session
from courtcast.sources import schemas
from courtcast.sources.outputs import overwrite_parquet, require_output
from courtcast.streaming import landed

_PREVIEW_ROWS = 50

_STREAMS = {
    "history": landed.history,
    "games": landed.games,
    "team-form": landed.team_form,
    "latest-odds": landed.latest_odds,
    "odds-windows": landed.odds_windows,
    "injuries": landed.injury_scores,
}

# A command's parameters become its options; those without a default are required.
_OPTIONS = {
    "data": {"help": "folder of the landed tables"},
    "data_path": {"help": "folder of the landed tables"},
    "multiline": {
        "nargs": "+",
        "choices": list(schemas.RAW_TABLES),
        "metavar": "TABLE",
        "help": "landed CSV tables with line breaks in quoted values, whose files cannot be split",
    },
    "history_path": {"help": "the stored CSV history"},
    "model": {"help": "the saved model"},
    "reports": {"help": "folder for the training reports"},
    "cache": {"help": "folder of the live odds cache"},
    "table": {"help": "the stored table to keep current"},
    "progress": {"help": "folder where a stream saves its progress"},
    "output": {"help": "where to store the result"},
    "rejects": {"help": "where to store the rows that are left out"},
    "season": {"help": "the season to project, such as 2023-24"},
    "seasons": {"nargs": "+", "help": "seasons to collect, such as 2023-24"},
    "season_lag": {"type": int, "help": "1 attaches the previous season's ratings"},
    "day": {"type": date.fromisoformat, "help": "the day of the games, as yyyy-mm-dd"},
    "since": {
        "type": date.fromisoformat,
        "help": "first UTC day of the newly fetched logs",
    },
    "split_date": {
        "type": date.fromisoformat,
        "help": "first day of the held-out games",
    },
    "refresh_odds": {
        "action": "store_true",
        "help": "read the feed even if the day is cached",
    },
    "interval": {
        "help": "poll for files this often, such as '1 minute', instead of stopping"
    },
    "job": {"choices": list(_STREAMS), "help": "the table to maintain"},
    "name": {"help": "a name that the list command shows"},
}


def collect(spark, data, history_path, seasons=SEASONS, season_lag=0):
    """Write the history of rated regular-season logs."""
    history.collect_history(data, history_path, seasons, season_lag)


def upsert(spark, data, table):
    """Merge new, late and corrected logs into a history with one row per game and team."""
    history.upsert_history(data.history(), table)


def dataset(spark, history_path, output):
    """Export both sides of every game as one wide CSV row."""
    history.export_dataset(spark, history_path, output)


def features(spark, history_path, output=None, rejects=None):
    """Build the full feature table."""
    _write_or_preview(
        history.load_stored_games(spark, history_path, rejects).feature_table(), output
    )


def refresh(spark, data, table, since=None):
    """Incrementally update a stored feature table with newly fetched logs, or rebuild it."""
    store = FeatureStore(spark, table)
    if since is None:
        store.rebuild(data.history())
    else:
        new_logs = data.logs().filter(F.col("fetched_at") >= start_of_day(since))
        store.refresh(data.history(), new_logs, since.isoformat())


def train(spark, data, history_path, model, reports, split_date=SPLIT_DATE):
    """Fit and compare the models, save the ensemble and backtest it."""
    settings = training.TrainingSettings(split_date=split_date)
    training.train(data, history_path, model, reports, settings)


def tune(spark, data, model, output=None):
    """Tune the ensemble's hyperparameters and save the best model."""
    train_rows, _ = split_rows(data.stored_training_set())
    _write_or_preview(training.tune_and_save(train_rows, model), output)


def dashboard(spark, reports, output=None):
    """Aggregate a training run's forecasts by league, season and month."""
    forecasts = spark.read.parquet(require_output(spark, f"{reports}/forecasts"))
    _write_or_preview(build_forecast_dashboard(forecasts), output)


def predict(
    spark,
    data,
    day,
    history_path,
    model,
    cache,
    refresh_odds=False,
    output=None,
    rejects=None,
):
    """Forecast a day's games with the saved model, and print a line for each or store them."""
    paths = history_path, model, cache
    games = prediction.predict(data, day, *paths, refresh_odds, rejects_path=rejects)
    if output:
        overwrite_parquet(games, output)
    else:
        for game in games.orderBy("game_id").select("report_line").toLocalIterator():
            print(game.report_line)


def settle(spark, data, model, reports, output=None):
    """Settle the saved model's betting signals for all historical scoreboard dates."""
    forecaster = partial(score, load_model(spark, model))
    bets = prediction.settle_past_signals(data, data.rated_games(), forecaster, reports)
    _write_or_preview(bets, output)


def project(spark, data, season, day, output=None, rejects=None):
    """Project each team's final win total and probability of finishing first in its league."""
    _write_or_preview(projection.project(data, season, day, rejects), output)


def archive(spark, data, output, rejects=None):
    """Store each scheduled game's closing lines from the live feed."""
    odds.archive_feed(data, output, rejects)


def decode(spark, data, rejects, output=None):
    """Decode the archived odds feed responses."""
    _write_or_preview(odds.decode_archive(data.read("odds_responses"), rejects), output)


def stream(spark, job, data, table, progress, interval=None):
    """Run a streaming job that updates a table as new files arrive."""
    _STREAMS[job](data, table).start(progress, interval).awaitTermination()


def signals(spark, data, day, model, table, progress, interval=None):
    """Score each incoming odds quote for a day's games with the saved model."""
    forecaster = partial(score, load_model(spark, model))
    job = landed.bet_signals(data, table, data.rated_games(), day, forecaster)
    job.start(progress, interval).awaitTermination()


def query(spark, name, data_path, day=None, output=None):
    """Run one of the ready-made queries."""
    query_fn = plans.catalog().get(name)
    if query_fn is None:
        raise SystemExit(f"There is no query {name}; the list command shows them all")
    if day and "day" not in inspect.signature(query_fn).parameters:
        raise SystemExit(f"The query {name} takes no --day")
    _write_or_preview(
        query_fn(spark, data_path, day=day) if day else query_fn(spark, data_path),
        output,
    )


_COMMANDS = (
    collect,
    upsert,
    dataset,
    features,
    refresh,
    train,
    tune,
    dashboard,
    predict,
    settle,
    project,
    archive,
    decode,
    stream,
    signals,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command", None)
    if command is None:
        for name, query_fn in plans.catalog().items():
            print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("courtcast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_or_create_session()
    if "data" in options:
        options["data"] = Inputs(spark, options["data"], options.pop("multiline"))
    command(spark, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="courtcast", description="Basketball forecasts on Spark."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in _COMMANDS:
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            subparser.add_argument(
                "--" + name.removesuffix("_path").replace("_", "-"),
                dest=name,
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[name],
            )
            if name == "data":
                subparser.add_argument(
                    "--multiline", default=(), **_OPTIONS["multiline"]
                )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _write_or_preview(result: DataFrame, output: str | None) -> None:
    """Write the full result as Parquet, or show a preview if no output path is given."""
    if output:
        overwrite_parquet(result, output)
    else:
        result.show(_PREVIEW_ROWS, truncate=False)
