"""Team rest and form features, computed across both home and away games."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.features.form import ROLLING_MEANS, DAYS_PER_WEEK
from courtcast.history.games import (
    APPEARANCE_ORDER,
    FIXTURE_COLUMNS,
    GAME_IDS,
    SIDES,
    explode_appearances,
    stat_column,
)
from courtcast.operators.timeline import Lookback, Timeline, trailing_mean
from courtcast.sources.scratch import materialize

_APPEARANCE_COLUMNS = (*GAME_IDS, "side", "team_id", "game_date")


def team_rolling_means(measures: Sequence[str]) -> dict[str, Lookback]:
    """Return lookbacks for the named ``ROLLING_MEANS`` over a team's own per-appearance stats."""
    return {name: trailing_mean(*ROLLING_MEANS[name]) for name in measures}


def compute_team_form(games: DataFrame) -> DataFrame:
    """Compute each appearance's mean points, rebounds, assists and wins over the previous five."""
    stats = ("pts", "reb", "ast")
    rolling_means = team_rolling_means(
        ["pts_last5", "reb_last5", "ast_last5", "win_last5"]
    )
    side_columns = [stat_column(stat, side) for side in SIDES for stat in stats]
    appearances = explode_appearances(
        materialize(games.select(*FIXTURE_COLUMNS, "margin_home", *side_columns)), stats
    )
    form = (
        Timeline.of(appearances)
        .measure(["team_id"], APPEARANCE_ORDER, rolling_means)
        .rows
    )
    return form.select(*_APPEARANCE_COLUMNS, *rolling_means)


def compute_schedule_load(games: DataFrame) -> DataFrame:
    """Compute the team's rest days and prior-week game count for each appearance.

    Only earlier dates count. Games are pre-aggregated by team and date, so each window partition
    holds at most one row per calendar day.
    """
    appearances = explode_appearances(
        materialize(games.select(*FIXTURE_COLUMNS, "margin_home"))
    ).select(*_APPEARANCE_COLUMNS)
    team_window = Window.partitionBy("team_id").orderBy("day_no")
    games_prior = F.sum("count").over(team_window.rangeBetween(-DAYS_PER_WEEK, -1))
    schedule_load = (
        appearances.groupBy("team_id", "game_date")
        .count()
        .withColumn("day_no", F.unix_date("game_date"))
        .select(
            "team_id",
            "game_date",
            (F.col("day_no") - F.lag("day_no").over(team_window)).alias("rest_days"),
            F.coalesce(games_prior, F.lit(0)).alias("games_prior7"),
        )
    )
    return appearances.join(schedule_load, ["team_id", "game_date"]).select(
        *_APPEARANCE_COLUMNS,
        "rest_days",
        "games_prior7",
        F.col("rest_days").eqNullSafe(1).alias("back_to_back"),
    )
