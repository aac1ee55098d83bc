"""Box-score and rating features computed from a single game row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtcast.features.differences import measure_difference, matchup_difference
from courtcast.history.games import SIDES, stat_column

# The share of free throws that end a possession.
_POSSESSIONS_PER_FREE_THROW = 0.44


def logged(stat: str, side: str) -> Column:
    """Return the column for one side's box-score stat or season rating."""
    return F.col(stat_column(stat, side))


def effective_field_goals(side: str) -> Column:
    """Compute effective field goal percentage (threes weighted 1.5); null with no attempts."""
    return F.try_divide(
        logged("fgm", side) + 0.5 * logged("fg3m", side), logged("fga", side)
    )


def estimate_possessions() -> Column:
    """Estimate a game's possessions per team as the mean of the home and away estimates."""
    home, away = (
        logged("fga", side).cast("double")
        - logged("oreb", side)
        + logged("tov", side)
        + _POSSESSIONS_PER_FREE_THROW * logged("fta", side)
        for side in SIDES
    )
    return (home + away) / 2


def rating_differences() -> dict[str, Column]:
    """Return the season rating and pace differences between the two sides."""
    return {
        "power_diff": measure_difference("net_rating", logged),
        "matchup_diff": matchup_difference(logged),
        "def_rating_diff": measure_difference("def_rating", logged),
        "pace_diff": measure_difference("pace", logged),
        "home_team": F.lit(1),
    }


def four_factors() -> dict[str, Column]:
    """Compute shooting, free throw, turnover and rebound factors; positive differences favour home.

    These describe the game itself, so using them to forecast that game would leak the target.
    """
    efg_home, efg_away = map(effective_field_goals, SIDES)
    ft_rate_home, ft_rate_away = (
        F.try_divide(logged("fta", side), logged("fga", side)) for side in SIDES
    )
    turnover_diff = F.col("tov_away").cast("bigint") - F.col("tov_home")
    rebound_diff = F.col("reb_home").cast("bigint") - F.col("reb_away")
    return {
        "efg_home": efg_home,
        "efg_away": efg_away,
        "efg_diff": efg_home - efg_away,
        "ft_rate_home": ft_rate_home,
        "ft_rate_away": ft_rate_away,
        "ft_rate_diff": ft_rate_home - ft_rate_away,
        "tov_diff": turnover_diff,
        "reb_diff": rebound_diff,
        "poss_diff": rebound_diff + turnover_diff,
    }
