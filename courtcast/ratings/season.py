"""Per-season team statistics. All functions pre-aggregate a team's games before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.features.box_score import estimate_possessions
from courtcast.history.games import SIDES, explode_appearances
from courtcast.operators.joins import join_summary
from courtcast.sources.scratch import materialize


def season_to_date(games: DataFrame) -> DataFrame:
    """Compute season-to-date pace and efficiency per 100 possessions by team and game date.

    Only games on earlier dates with a positive possession estimate are included.
    """
    appearances = explode_appearances(
        games.withColumn("possessions", estimate_possessions()), ["pts"]
    )
    metrics = {
        "games": F.lit(1),
        "scored": F.col("pts"),
        "allowed": F.col("pts") - F.col("margin"),
        "possessions": F.col("possessions"),
    }
    is_valid = F.col("possessions") > 0
    daily = appearances.groupBy("team_id", "season", "game_date").agg(
        *(F.sum(F.when(is_valid, expr)).alias(name) for name, expr in metrics.items())
    )
    season_window = Window.partitionBy("team_id", "season").orderBy("game_date")
    prior_days = season_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = daily.withColumns({name: F.sum(name).over(prior_days) for name in metrics})
    offence, defence = (
        100 * F.col(name) / F.col("possessions") for name in ("scored", "allowed")
    )
    return totals.select(
        "team_id",
        "season",
        "game_date",
        F.coalesce("games", F.lit(0)).alias("games"),
        offence.alias("off_rating"),
        defence.alias("def_rating"),
        (offence - defence).alias("net_rating"),
        (F.col("possessions") / F.col("games")).alias("pace"),
    )


def home_away_splits(games: DataFrame) -> DataFrame:
    """Compute home and away game counts, win rates and mean margins by team and season."""

    def when_side(side: str, column: str) -> Column:
        return F.when(F.col("side") == side, F.col(column))

    return (
        explode_appearances(games)
        .groupBy("team_id", "season")
        .agg(
            *(F.count(when_side(side, "win")).alias(f"{side}_games") for side in SIDES),
            *(
                F.avg(when_side(side, "win")).alias(f"{side}_win_rate")
                for side in SIDES
            ),
            *(
                F.avg(when_side(side, "margin")).alias(f"{side}_margin")
                for side in SIDES
            ),
        )
        .withColumn("home_advantage", F.col("home_margin") - F.col("away_margin"))
    )


def schedule_difficulty(games: DataFrame) -> DataFrame:
    """Compute opponents' mean net rating and win rate against other teams, by team and season.

    Each opponent is weighted by the number of head-to-head games.
    """
    is_home = F.col("side") == "home"
    opp_rating = F.when(is_home, F.col("net_rating_away")).otherwise(
        F.col("net_rating_home")
    )
    matchups = materialize(
        explode_appearances(games)
        .groupBy("team_id", "opponent_id", "season")
        .agg(
            F.count("*").alias("meetings"),
            F.count_if(F.col("margin") < 0).alias("defeats"),
            F.sum(opp_rating).alias("rating_total"),
            F.count(opp_rating).alias("rated"),
        )
    )
    # Summing all teams' losses to an opponent gives that opponent's wins.
    opp_records = matchups.groupBy("opponent_id", "season").agg(
        F.sum("meetings").alias("opponent_games"),
        F.sum("defeats").alias("opponent_wins"),
    )
    meetings = F.col("meetings")
    opp_win_rate = F.try_divide(
        F.col("opponent_wins") - F.col("defeats"), F.col("opponent_games") - meetings
    )
    total_weight = F.sum(F.when(opp_win_rate.isNotNull(), meetings))
    return (
        join_summary(matchups, opp_records, ["opponent_id", "season"])
        .groupBy("team_id", "season")
        .agg(
            F.sum(meetings).alias("games"),
            F.try_divide(F.sum("rating_total"), F.sum("rated")).alias("opp_net_rating"),
            (F.sum(opp_win_rate * meetings) / total_weight).alias("opp_win_rate"),
        )
    )
