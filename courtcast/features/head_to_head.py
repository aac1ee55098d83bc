"""Head-to-head features from recent games between two teams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.history.games import FIXTURE_COLUMNS, GAME_ORDER
from courtcast.operators.timeline import Lookback, Timeline, previous
from courtcast.sources.scratch import materialize

_TEAM_PAIR_KEY = ("first_team", "second_team")


def compute_head_to_head(games: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute the home team's record over the last ``window_size`` head-to-head games, per game.

    Only games on earlier dates count, at either venue. Games of a team against itself are excluded.
    """
    home_id = F.col("team_id_home")
    away_id = F.col("team_id_away")

    def select_by_team_order(if_home_first: Column, if_home_second: Column) -> Column:
        return F.when(home_id < away_id, if_home_first).otherwise(if_home_second)

    def rolling_agg(agg_expr: Column) -> Lookback:
        return Lookback(
            window_size,
            lambda window: agg_expr.over(window.rowsBetween(-window_size, -1)),
        )

    keyed_games = materialize(
        games.filter(home_id != away_id).select(
            *FIXTURE_COLUMNS,
            F.least(home_id, away_id).alias("first_team"),
            F.greatest(home_id, away_id).alias("second_team"),
            select_by_team_order(F.col("margin_home"), -F.col("margin_home")).alias(
                "lead"
            ),
        )
    )
    measures = {
        "meetings": rolling_agg(F.count("lead")),
        "first_wins": rolling_agg(F.count_if(F.col("lead") > 0)),
        "second_wins": rolling_agg(F.count_if(F.col("lead") < 0)),
        "total_lead": rolling_agg(F.sum("lead")),
        "last_meeting": previous("game_date"),
    }
    # Use the stats as of a pair's first game of the day for all of its games that day.
    day_start_stats = (
        Timeline.of(keyed_games)
        .measure(_TEAM_PAIR_KEY, GAME_ORDER, measures)
        .rows.filter(~F.col("last_meeting").eqNullSafe(F.col("game_date")))
        .select(*_TEAM_PAIR_KEY, "game_date", *measures)
    )
    home_wins = select_by_team_order(F.col("first_wins"), F.col("second_wins"))
    home_total_margin = select_by_team_order(F.col("total_lead"), -F.col("total_lead"))
    return keyed_games.join(
        day_start_stats, [*_TEAM_PAIR_KEY, "game_date"], "left"
    ).select(
        *FIXTURE_COLUMNS,
        F.col("meetings").cast("int"),
        F.try_divide(home_wins, "meetings").alias("h2h_win_rate"),
        F.try_divide(home_total_margin, "meetings").alias("h2h_margin"),
        "last_meeting",
    )
