"""Point-in-time history features, using only data available at the start of each game day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.features.differences import HISTORY_FEATURES
from courtcast.features.form import (
    MODEL_MEANS,
    MODEL_MEASURES,
    DAYS_PER_WEEK,
    select_form_inputs,
    measure_column,
    rating_lookup,
    exclude_rating_measures,
)
from courtcast.features.table import filled_features
from courtcast.features.team_form import team_rolling_means
from courtcast.history.games import (
    APPEARANCE_ORDER,
    GAME_COLUMNS,
    MATCHUP_KEY,
    explode_appearances,
)
from courtcast.history.logs import RATINGS
from courtcast.operators.timeline import RunningCount, Timeline, days_since_previous
from courtcast.sources.scratch import materialize

_PREGAME_MEASURES = (*RATINGS, *MODEL_MEASURES)


def point_in_time_features(games: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build the ``build_game_features`` columns without leaking data from the game date or later.

    ``games`` has no ratings and is joined to the previous season's. Form, rest and workload cover
    the team's home and away games on earlier dates. Unless its team is a skewed key, each side is
    shuffled twice: by team for ratings and form, then by matchup to pair it with its opponent.
    """
    games = materialize(select_form_inputs(games, exclude_rating_measures(MODEL_MEANS)))
    appearances = explode_appearances(games, ["pts", "reb", "tov", "efg"])
    non_skewed, skewed = Timeline.of(appearances).split(["team_id"], APPEARANCE_ORDER)
    sides = _add_day_start_form(non_skewed, ratings)
    if skewed is not None:
        sides = sides.unionByName(_add_day_start_form_skewed(skewed, ratings))
    return (
        _pair_sides(sides)
        .withColumns(filled_features())
        .select(*GAME_COLUMNS, *HISTORY_FEATURES)
    )


def _add_day_start_form(played: Timeline, ratings: DataFrame) -> DataFrame:
    """Add ratings and forward-fill the ``morning`` struct from each team's first game of the day."""
    form = _add_first_game_form(played, ratings)
    team_window = Window.partitionBy("team_id").orderBy(*APPEARANCE_ORDER)
    running_window = team_window.rowsBetween(Window.unboundedPreceding, 0)
    return form.withColumn(
        "morning", F.last("morning", ignorenulls=True).over(running_window)
    )


def _add_day_start_form_skewed(played: Timeline, ratings: DataFrame) -> DataFrame:
    """Add ratings and ``morning`` using a join, since a skewed team's day may span several slices."""
    form = materialize(_add_first_game_form(played, ratings))
    day_start_form = form.select("team_id", "game_date", "morning").dropna()
    return form.drop("morning").join(day_start_form, ["team_id", "game_date"], "left")


def _add_first_game_form(played: Timeline, ratings: DataFrame) -> DataFrame:
    """Add ratings to all appearances, and a ``morning`` struct to each team's first game of the day.

    Only that game has a history made up entirely of earlier dates.
    """
    measures = {
        **team_rolling_means(MODEL_MEANS),
        "rest_days": days_since_previous("game_date"),
        "games_last7": RunningCount(days=DAYS_PER_WEEK + 1),
    }
    lookup = rating_lookup(ratings, season_lag=1)
    form = played.measure(["team_id"], APPEARANCE_ORDER, measures, lookup).rows
    is_first_of_day = F.col("team_id").isNotNull() & ~F.col("rest_days").eqNullSafe(0)
    return form.withColumn("games_last7", F.col("games_last7") - 1).select(
        *(
            name
            for name in GAME_COLUMNS
            if name not in ("team_id_home", "team_id_away")
        ),
        *("side_no", "team_id", "opponent_id", *RATINGS),
        F.when(is_first_of_day, F.struct(*MODEL_MEASURES)).alias("morning"),
    )


def _pair_sides(sides: DataFrame) -> DataFrame:
    """Return one row per home appearance with both sides' ratings and measures.

    The output is partitioned by ``MATCHUP_KEY``, as required for a join with the odds.
    """
    is_home = F.col("side_no") == 0
    team_id = F.col("team_id")
    opponent_id = F.col("opponent_id")
    partition_keys = [*MATCHUP_KEY, "season"]
    projected = sides.select(
        "game_date",
        F.when(is_home, team_id).otherwise(opponent_id).alias("team_id_home"),
        F.when(is_home, opponent_id).otherwise(team_id).alias("team_id_away"),
        "season",
        "side_no",
        *(
            F.when(is_home, F.col(name)).alias(name)
            for name in GAME_COLUMNS
            if name not in partition_keys
        ),
        *RATINGS,
        "morning.*",
    )
    away_first_window = Window.partitionBy(*partition_keys).orderBy(F.desc("side_no"))
    running_window = away_first_window.rowsBetween(Window.unboundedPreceding, 0)
    home_columns = {
        measure_column(name, "home"): F.col(name) for name in _PREGAME_MEASURES
    }
    away_columns = {
        measure_column(name, "away"): F.first(name).over(running_window)
        for name in _PREGAME_MEASURES
    }
    return (
        projected.repartition(*MATCHUP_KEY)
        .withColumns({**home_columns, **away_columns})
        .filter(is_home)
    )
