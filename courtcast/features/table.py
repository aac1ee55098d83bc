"""The feature table: one row per game with the 13 history features.

Five features use full-season ratings and one uses the away team's rest by opponent, so they leak
future games. ``point_in_time`` builds the same features without data leakage.
"""

from datetime import date

from pyspark.sql import Column, DataFrame

from courtcast.features.box_score import four_factors, rating_differences
from courtcast.features.differences import (
    HISTORY_FEATURES,
    difference_features,
    history_features,
)
from courtcast.features.form import (
    MODEL_MEASURES,
    FormOptions,
    measure_column,
    measured,
    compute_home_away_form,
)
from courtcast.functions.numbers import finite_or_zero
from courtcast.history.games import (
    FIXTURE_COLUMNS,
    GAME_COLUMNS,
    SEASON_COLUMN_BY_SIDE,
    SIDES,
    stat_column,
)
from courtcast.history.logs import RATINGS

RATED_GAME_COLUMNS = (
    *GAME_COLUMNS,
    *(stat_column(rating, side) for side in SIDES for rating in RATINGS),
)
# The game columns required to compute the history features, excluding ratings.
LOGGED_GAME_COLUMNS = (
    *GAME_COLUMNS,
    SEASON_COLUMN_BY_SIDE["away"],
    *(
        stat_column(stat, side)
        for side in SIDES
        for stat in "pts fgm fga fg3m reb tov".split()
    ),
)
FEATURE_COLUMNS = (*FIXTURE_COLUMNS, "home_win", *HISTORY_FEATURES)


def filled_features() -> dict[str, Column]:
    """Return the history feature expressions, defaulting to 0 if either side lacks the measure."""
    return {
        name: finite_or_zero(expr) for name, expr in history_features(measured).items()
    }


def build_game_features(
    games: DataFrame,
    options: FormOptions = FormOptions(),
    ratings: DataFrame | None = None,
    before: date | None = None,
) -> DataFrame:
    """Return each game's IDs, outcomes and history features, with no missing values.

    Ratings for both sides must be in ``games`` or, as in ``compute_home_away_form``, are joined
    from ``ratings``. If ``before`` is set, only games before that date are returned.
    """
    passthrough_columns = RATED_GAME_COLUMNS if ratings is None else GAME_COLUMNS
    form = compute_home_away_form(
        games, MODEL_MEASURES, passthrough_columns, options, ratings, before
    )
    return form.withColumns(filled_features()).select(*GAME_COLUMNS, *HISTORY_FEATURES)


def build_full_feature_table(
    games: DataFrame, options: FormOptions = FormOptions()
) -> DataFrame:
    """Build the game features plus both sides' box scores, ratings, rest, form and four factors.

    Extends the output of ``build_game_features``. Numeric nulls are filled with 0 only after the
    differences are computed.
    """
    measures = [*MODEL_MEASURES, "win_last10"]
    form = compute_home_away_form(games, measures, games.columns, options)
    derived_features = {
        **rating_differences(),
        **four_factors(),
        **difference_features(["win_last10"], measured),
    }
    numeric_columns = [
        *(name for name in games.columns if name not in GAME_COLUMNS),
        *(measure_column(name, side) for side in SIDES for name in measures),
        *(name for name in derived_features if name not in HISTORY_FEATURES),
    ]
    features = form.withColumns({**derived_features, **filled_features()})
    return features.select(*GAME_COLUMNS, *HISTORY_FEATURES, *numeric_columns).fillna(
        0, numeric_columns
    )
