"""Rest, schedule and recent form measures for both sides, as used in model training.

Each side's window covers its team's earlier games in the same role: home games for the home team
and away games for the away team. Windows do not reset between seasons. For form across both home
and away games, see ``team_form``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.features.box_score import effective_field_goals, logged
from courtcast.history.games import (
    GAME_COLUMNS,
    GAME_ORDER,
    SEASON_COLUMN_BY_SIDE,
    SIDES,
    stat_column,
)
from courtcast.history.logs import RATINGS, attach_ratings
from courtcast.operators.timeline import (
    Lookup,
    Measure,
    RunningCount,
    Timeline,
    days_since_previous,
    trailing_mean,
)
from courtcast.sources.scratch import materialize

DAYS_PER_WEEK = 7


class RollingMeanSpec(NamedTuple):
    """Rolling mean of ``stat`` over the last ``games`` games, requiring ``min_values`` values."""

    stat: str
    games: int
    min_values: int = 1


ROLLING_MEANS = {
    "pts_last5": RollingMeanSpec("pts", 5),
    "reb_last5": RollingMeanSpec("reb", 5),
    "ast_last5": RollingMeanSpec("ast", 5),
    "off_last10": RollingMeanSpec("off_rating", 10),
    "def_last10": RollingMeanSpec("def_rating", 10),
    "win_last5": RollingMeanSpec("win", 5),
    "win_last10": RollingMeanSpec("win", 10),
    "efg_last10": RollingMeanSpec("efg", 10, min_values=10),
    "tov_last10": RollingMeanSpec("tov", 10, min_values=10),
    "reb_last10": RollingMeanSpec("reb", 10, min_values=10),
}

# The rolling means used by the model's features.
MODEL_MEANS = (
    "pts_last5",
    "reb_last5",
    "off_last10",
    "def_last10",
    "efg_last10",
    "tov_last10",
    "reb_last10",
    "win_last5",
)
MODEL_MEASURES = (*MODEL_MEANS, "games_last7", "rest_days")


@dataclass(frozen=True)
class FormOptions:
    """Flags for stricter definitions of three measures. Use the same ones to train and predict.

    Attributes:
        away_rest_by_date: compute away rest from the chronologically previous game. By default
            games are ordered by opponent first, so the previous row may be a later game and rest
            may be negative.
        prior_days_only: ``games_last7`` counts games 1 to 7 days back. By default it counts
            games 0 to 6 days back, up to the current row, excluding the team's first game ever.
        own_wins: compute the away win rate from the away team's wins. By default both sides
            average ``home_win``, so the away value is actually a loss rate.
    """

    away_rest_by_date: bool = False
    prior_days_only: bool = False
    own_wins: bool = False


def measure_column(measure: str, side: str) -> str:
    """Return the column name for one side's rating or form measure."""
    return stat_column(measure, side) if measure in RATINGS else f"{side}_{measure}"


def measured(measure: str, side: str) -> Column:
    """Return the column for one side's rating or form measure."""
    return F.col(measure_column(measure, side))


def exclude_rating_measures(measures: Sequence[str]) -> list[str]:
    """Return the ``measures`` that do not depend on ratings."""
    return [
        name
        for name in measures
        if name not in ROLLING_MEANS or ROLLING_MEANS[name].stat not in RATINGS
    ]


def rating_lookup(
    ratings: DataFrame,
    season_lag: int = 0,
    suffix: str = "",
    season_column: str = "season",
) -> Lookup:
    """Build a lookup that applies ``attach_ratings`` to a timeline keyed by team."""

    def join_ratings(
        df: DataFrame, ratings_df: DataFrame, extra_keys: Sequence[str]
    ) -> DataFrame:
        return attach_ratings(
            df, ratings_df, season_lag, suffix, season_column, extra_keys
        )

    return Lookup(
        ratings.withColumn(f"team_id{suffix}", F.col("team_id")), join_ratings
    )


def select_form_inputs(
    games: DataFrame,
    measures: Sequence[str],
    keep: Sequence[str] = GAME_COLUMNS,
    options: FormOptions = FormOptions(),
) -> DataFrame:
    """Select the ``keep`` columns and the per-side stats that ``measures`` average."""

    def stat_expr(stat: str, side: str) -> Column:
        if stat == "efg":
            return effective_field_goals(side)
        if stat == "win" and side == "away" and options.own_wins:
            return (F.col("margin_home") < 0).cast("int")
        return F.col("home_win") if stat == "win" else logged(stat, side)

    stats = [ROLLING_MEANS[name].stat for name in measures if name in ROLLING_MEANS]
    inputs = {
        stat_column(stat, side): stat_expr(stat, side)
        for stat in stats
        for side in SIDES
    }
    return games.withColumns(inputs).select(*dict.fromkeys([*keep, *inputs]))


def compute_home_away_form(
    games: DataFrame,
    measures: Sequence[str] = MODEL_MEASURES,
    keep: Sequence[str] = GAME_COLUMNS,
    options: FormOptions = FormOptions(),
    ratings: DataFrame | None = None,
    before: date | None = None,
) -> DataFrame:
    """Return the ``keep`` columns of ``games`` plus ``home_<measure>`` and ``away_<measure>``.

    ``measures`` are ``rest_days``, ``games_last7`` or keys of ``ROLLING_MEANS``. A measure is null
    when there is too little history. Each side needs one shuffle. If ``ratings`` is given, it is
    joined to games loaded with ``own_seasons`` as part of that shuffle, which moves far less data
    than joining beforehand. If ``before`` is given, only earlier games are returned, with the same
    values as in an unfiltered run.
    """
    if ratings is None:
        inputs = select_form_inputs(games, measures, keep, options)
    else:
        inputs = select_form_inputs(
            games,
            exclude_rating_measures(measures),
            [*keep, *SEASON_COLUMN_BY_SIDE.values()],
            options,
        )
    materialized = materialize(inputs)
    if before is None:
        return _add_form_for_both_sides(
            Timeline.of(materialized), measures, options, ratings
        )
    is_before_cutoff = F.col("game_date") < before
    # Only away rest depends on later games, and it needs just the latest date per opponent.
    later_matchups = materialized.filter(~is_before_cutoff).groupBy(
        "team_id_home", "team_id_away"
    )
    latest_dates = later_matchups.agg(F.max("game_date").alias("game_date"))
    required_rows = materialized.filter(is_before_cutoff).unionByName(
        latest_dates, allowMissingColumns=True
    )
    timeline = Timeline.of(materialize(required_rows))
    return _add_form_for_both_sides(timeline, measures, options, ratings).filter(
        is_before_cutoff
    )


def _add_form_for_both_sides(
    timeline: Timeline,
    measures: Sequence[str],
    options: FormOptions,
    ratings: DataFrame | None,
) -> DataFrame:
    add_form = partial(
        measure_side, measures=measures, options=options, ratings=ratings
    )
    non_skewed, skewed = timeline, None
    if "rest_days" in measures and len(measures) > 1 and not options.away_rest_by_date:
        non_skewed, skewed = timeline.split(["team_id_away"], GAME_ORDER)
    if skewed is None:
        return add_form(add_form(non_skewed, "home"), "away").rows
    # Away rest uses a different sort order; only the skewed teams' games are reshuffled for it.
    away_form = add_form(non_skewed, "away").rows.unionByName(
        add_form(skewed, "away").rows
    )
    return add_form(replace(timeline, rows=away_form), "home").rows


def measure_side(
    timeline: Timeline,
    side: str,
    measures: Sequence[str],
    options: FormOptions = FormOptions(),
    ratings: DataFrame | None = None,
) -> Timeline:
    """Add one side's measures, and ``ratings`` if given, to a ``select_form_inputs`` timeline."""
    partition_keys = [f"team_id_{side}"]
    rest_measure = {f"{side}_rest_days": days_since_previous("game_date")}
    rest_in_game_order = side == "home" or options.away_rest_by_date

    game_order_measures: dict[str, Measure] = {}
    for name in measures:
        if name == "games_last7":
            game_order_measures |= _schedule_counts(options)
        elif name != "rest_days":
            stat, window_size, min_values = ROLLING_MEANS[name]
            rolling_mean = trailing_mean(
                stat_column(stat, side), window_size, min_values
            )
            game_order_measures[measure_column(name, side)] = rolling_mean
        elif rest_in_game_order:
            game_order_measures |= rest_measure

    lookup = None
    if ratings is not None:
        lookup = rating_lookup(
            ratings, suffix=f"_{side}", season_column=SEASON_COLUMN_BY_SIDE[side]
        )
    if game_order_measures or lookup:
        timeline = timeline.measure(
            partition_keys, GAME_ORDER, game_order_measures, lookup
        )
    if "games_last7" in measures:
        density = {f"{side}_games_last7": _schedule_density(options)}
        timeline = timeline.derive(density, drop=list(_schedule_counts(options)))
    if "rest_days" in measures and not rest_in_game_order:
        timeline = timeline.measure(
            partition_keys, ["team_id_home", *GAME_ORDER], rest_measure
        )
    return timeline


def _schedule_counts(options: FormOptions) -> dict[str, Measure]:
    if options.prior_days_only:
        return {
            "_recent": RunningCount(days=DAYS_PER_WEEK + 1),
            "_today": RunningCount(days=1),
        }
    return {"_recent": RunningCount(days=DAYS_PER_WEEK), "_ever": RunningCount()}


def _schedule_density(options: FormOptions) -> Column:
    recent_count = F.col("_recent")
    if options.prior_days_only:
        return recent_count - F.col("_today")
    includes_first_game = recent_count == F.col("_ever")
    return recent_count - includes_first_game.cast("int")
