"""The game history: regular-season team logs with each team's season ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.defaults import SEASON_TYPE, SEASONS
from courtcast.functions.dates import earlier_season
from courtcast.functions.numbers import finite_or_null
from courtcast.sources import schemas
from courtcast.sources.csv import read_csv

RATINGS = ("off_rating", "def_rating", "net_rating", "pace")
BOX_SCORE = ("pts", "fgm", "fga", "fg3m", "ftm", "fta", "oreb", "reb", "ast", "tov")

# No model feature needs these, so a history exported by another tool may omit them.
_OPTIONAL_COLUMNS = (
    "league_id",
    "season_type",
    "team_name",
    "ftm",
    "oreb",
    "ast",
    "fetched_at",
    "rating_team_name",
)


def select_logs(logs: DataFrame, seasons: Sequence[str] = SEASONS) -> DataFrame:
    """Select regular-season rows for ``seasons``, keeping duplicates and nulling empty strings."""
    season_filter = (F.col("season_type") == SEASON_TYPE) & F.col("season").isin(
        *seasons
    )
    return _empty_text_as_null(
        logs.filter(season_filter), "game_date", "team_name", "matchup"
    )


def attach_ratings(
    df: DataFrame,
    ratings: DataFrame,
    season_lag: int = 0,
    suffix: str = "",
    season_column: str = "season",
    partition_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Left join ``ratings`` (one row per team and season), replacing non-finite values with null.

    Ratings cover the full season, so they leak games played after a given row. ``season_lag=1``
    uses the previous season's ratings instead. A ``suffix`` such as ``_home`` applies to the
    ``team_id`` column and to the added columns.

    ``partition_keys`` are additional join keys. If given, both tables are shuffled by only the team
    and those keys, so a window partitioned by the same columns needs no extra shuffle.
    """
    season = F.col(season_column)
    season = earlier_season(season, season_lag) if season_lag else season
    join_keys = {"team_id": F.col(f"team_id{suffix}"), "season": season}
    join_keys |= {name: F.col(name) for name in partition_keys or ()}
    cleaned_ratings = ratings.select(
        *(F.col(key).alias(f"_rated_{key}") for key in join_keys),
        F.nullif("team_name", F.lit("")).alias(f"rating_team_name{suffix}"),
        *(finite_or_null(F.col(name)).alias(name + suffix) for name in RATINGS),
    )
    join_conditions = {
        key: expr == F.col(f"_rated_{key}") for key, expr in join_keys.items()
    }
    if partition_keys is not None:
        # Spark shuffles by every equi-join key; a range predicate keeps season out of those keys.
        join_conditions["season"] = season.between(
            F.col("_rated_season"), F.col("_rated_season")
        )
    return df.join(cleaned_ratings, [*join_conditions.values()], "left").drop(
        *(f"_rated_{key}" for key in join_keys)
    )


def count_rows_per_season(df: DataFrame, seasons: Sequence[str]) -> dict[str, int]:
    """Count the rows for each of ``seasons``, omitting seasons with no rows."""
    return dict(
        df.filter(F.col("season").isin(*seasons)).groupBy("season").count().collect()
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV history with the declared schema, matching columns by header name."""
    return read_csv(
        spark, path, schemas.HISTORY, optional=_OPTIONAL_COLUMNS, row_id="log_id"
    )


def _empty_text_as_null(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: F.nullif(name, F.lit("")) for name in columns})
