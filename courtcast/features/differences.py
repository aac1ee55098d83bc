"""The model's history features, each the difference in one measure between the two sides.

Training, live prediction and the point-in-time variant all build their features here and differ
only in where the measures come from.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column

# The 13 history features in the order that the models expect.
HISTORY_FEATURES = (
    "power_diff",
    "matchup_diff",
    "efg_diff_roll",
    "tov_diff_roll",
    "reb_diff_roll",
    "pace_diff",
    "rest_diff",
    "schedule_diff",
    "points_form_diff",
    "reb_form_diff",
    "off_form_diff",
    "def_form_diff",
    "momentum_diff",
)

# Maps each measure to the name of its difference feature.
DIFF_FEATURE_NAMES = {
    "net_rating": "power_diff",
    "def_rating": "def_rating_diff",
    "pace": "pace_diff",
    "rest_days": "rest_diff",
    "games_last7": "schedule_diff",
    "pts_last5": "points_form_diff",
    "reb_last5": "reb_form_diff",
    "off_last10": "off_form_diff",
    "def_last10": "def_form_diff",
    "win_last5": "momentum_diff",
    "win_last10": "win_pct_last10_diff",
    "efg_last10": "efg_diff_roll",
    "tov_last10": "tov_diff_roll",
    "reb_last10": "reb_diff_roll",
}

# Lower is better for these measures, so the difference is away minus home.
_LOWER_IS_BETTER = ("def_rating", "tov_last10")

# Maps a measure and a side ("home" or "away") to its column expression.
SideValue = Callable[[str, str], Column]


def measure_difference(measure: str, get_value: SideValue) -> Column:
    """Return the difference in a measure between the sides; null if either value is null."""
    home = get_value(measure, "home")
    away = get_value(measure, "away")
    return away - home if measure in _LOWER_IS_BETTER else home - away


def difference_features(
    measures: Sequence[str], get_value: SideValue
) -> dict[str, Column]:
    """Return the difference for each of ``measures``, keyed by feature name."""
    return {
        DIFF_FEATURE_NAMES[measure]: measure_difference(measure, get_value)
        for measure in measures
    }


def matchup_difference(get_value: SideValue) -> Column:
    """Return the home minus away difference in offensive rating net of the opposing defence."""
    home_matchup = get_value("off_rating", "home") - get_value("def_rating", "away")
    away_matchup = get_value("off_rating", "away") - get_value("def_rating", "home")
    return home_matchup - away_matchup


def history_features(get_value: SideValue) -> dict[str, Column]:
    """Return ``HISTORY_FEATURES`` as doubles, null where either side's measure is null."""
    measures = [
        measure
        for measure, name in DIFF_FEATURE_NAMES.items()
        if name in HISTORY_FEATURES
    ]
    features = {
        **difference_features(measures, get_value),
        "matchup_diff": matchup_difference(get_value),
    }
    return {name: features[name].cast("double") for name in HISTORY_FEATURES}
