"""Jobs that write and read the stored game history."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courtcast.defaults import SEASONS
from courtcast.features.form import FormOptions
from courtcast.features.table import build_full_feature_table, build_game_features
from courtcast.functions.dates import utc_day
from courtcast.history.games import (
    load_games,
    select_invalid_date_rows,
    build_wide_games,
)
from courtcast.history.logs import (
    attach_ratings,
    read_history,
    count_rows_per_season,
    select_logs,
)
from courtcast.jobs.reports import quarantine_rows
from courtcast.sources import schemas
from courtcast.sources.csv import overwrite_csv
from courtcast.sources.keyed import KeyedTable
from courtcast.sources.scratch import materialize
from courtcast.sources.tables import Tables, repartition_if_underparallelized

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CollectionResult:
    """The row count written by ``collect_history`` and the requested seasons with missing data."""

    rows: int
    seasons_without_logs: list[str]
    seasons_without_ratings: list[str]


@dataclass(frozen=True)
class StoredGames:
    """A stored history, its paired games and its rows with invalid dates."""

    history: DataFrame
    games: DataFrame
    undated: DataFrame

    def feature_table(self, options: FormOptions = FormOptions()) -> DataFrame:
        """Build the model features plus both sides' box scores, ratings, rest and form."""
        return build_full_feature_table(self.games, options)

    def features(self, options: FormOptions = FormOptions()) -> DataFrame:
        """Build just the model features, shuffling only the columns they require."""
        return build_game_features(self.games, options)


def collect_history(
    tables: Tables,
    history_path: str,
    seasons: Sequence[str] = SEASONS,
    season_lag: int = 0,
    gzip: bool = True,
) -> CollectionResult:
    """Overwrite the CSV history with the regular-season logs of ``seasons``, joined to ratings.

    Seasons with no logs or ratings are reported and do not prevent the others from being written.
    """
    logs = select_logs(tables.read("team_game_logs"), seasons)
    ratings = tables.read_or_empty("season_ratings")
    history = attach_ratings(
        repartition_if_underparallelized(logs, "log_id"), ratings, season_lag
    )
    observation = Observation()
    count_exprs = (
        F.count_if(F.col("season") == season).alias(season) for season in seasons
    )
    overwrite_csv(history.observe(observation, *count_exprs), history_path, gzip)

    log_counts = {season: count for season, count in observation.get.items() if count}
    rating_counts = count_rows_per_season(ratings, seasons)
    result = CollectionResult(
        rows=sum(log_counts.values()),
        seasons_without_logs=[season for season in seasons if season not in log_counts],
        seasons_without_ratings=[
            season for season in seasons if season not in rating_counts
        ],
    )
    for season in result.seasons_without_logs:
        logger.warning("Season %s has no logs", season)
    for season in result.seasons_without_ratings:
        logger.warning("Season %s has no ratings", season)
    logger.info("Wrote %d history rows to %s", result.rows, history_path)
    return result


def export_dataset(
    spark: SparkSession, history_path: str, dataset_path: str, gzip: bool = True
) -> None:
    """Overwrite the CSV dataset with both sides of each game in the stored history."""
    overwrite_csv(
        build_wide_games(read_history(spark, history_path)), dataset_path, gzip
    )


def load_stored_games(
    spark: SparkSession, history_path: str, rejects_path: str | None = None
) -> StoredGames:
    """Parse the CSV history once, quarantine invalid-date rows and pair the rest into games."""
    unused_columns = ("team_name", "rating_team_name", "season_type", "fetched_at")
    history = materialize(read_history(spark, history_path).drop(*unused_columns))
    reason = "history rows have no readable day and are left out"
    invalid_date_rows = quarantine_rows(
        select_invalid_date_rows(history), reason, "undated_logs", rejects_path
    )
    return StoredGames(history, load_games(history), invalid_date_rows)


def open_history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the history table, which keeps the most recently fetched row per game and team."""
    return KeyedTable(
        spark,
        path,
        schemas.HISTORY,
        ["game_id", "team_id"],
        newest_by=["fetched_at", "log_id"],
    )


def upsert_history(history: DataFrame, path: str) -> DataFrame:
    """Upsert history rows into the table at ``path``, one batch per UTC year of ``fetched_at``.

    Batch IDs include a content fingerprint, so a restart skips committed batches but reprocesses
    any year that has since gained rows. Returns the stored table.
    """
    table = open_history_table(history.sparkSession, path)
    fetched_at = F.col("fetched_at")
    batches = history.groupBy(F.year(utc_day(fetched_at)).alias("year")).agg(
        F.concat_ws("-", F.count("*"), F.hex(F.bit_xor(F.xxhash64("log_id")))),
        F.unix_micros(F.min(fetched_at)),
        F.unix_micros(F.max(fetched_at)),
    )
    for year, fingerprint, *time_range in sorted(batches.collect()):
        batch_id = f"{year}-{fingerprint}"
        if not table.has_delivery(batch_id):
            start, end = (F.timestamp_micros(F.lit(micros)) for micros in time_range)
            table.upsert(history.filter(fetched_at.between(start, end)), batch_id)
            logger.info("Merged delivery %s into %s", batch_id, path)
    return table.read()
