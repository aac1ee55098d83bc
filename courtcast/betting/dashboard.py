"""Model versus market metrics by league, season and month, with subtotals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.betting.backtest import home_profit
from courtcast.operators.metrics import surprise

_ROLLUP_LEVELS = (["season", "month"], ["season"], [])


def build_forecast_dashboard(forecasts: DataFrame) -> DataFrame:
    """Aggregate held-out forecasts by month, season and all time, per league and across leagues.

    Keys outside a row's grouping set are null. All six grouping sets share one scan and one shuffle.
    """
    home_won = F.col("home_win") == 1
    is_bet = F.col("is_bet")

    def classification_metrics(prefix: str, prob_column: str) -> list:
        home_prob = F.col(prob_column)
        outcome_prob = F.when(home_won, home_prob).otherwise(1 - home_prob)
        return [
            F.avg(((home_prob > 0.5) == home_won).cast("int")).alias(
                f"{prefix}accuracy"
            ),
            F.avg(surprise(outcome_prob)).alias(f"{prefix}log_loss"),
        ]

    grouping_sets = [
        [*league, *period]
        for league in (["league_id"], [])
        for period in _ROLLUP_LEVELS
    ]
    return (
        forecasts.withColumn("month", F.trunc("game_date", "month"))
        .groupingSets(grouping_sets, "league_id", "season", "month")
        .agg(
            F.count("*").alias("games"),
            F.avg("home_win").alias("win_rate"),
            *classification_metrics("market_", "market_prob"),
            F.avg("model_prob").alias("avg_prob"),
            *classification_metrics("", "model_prob"),
            F.count_if(is_bet).alias("bets"),
            F.count_if(is_bet & home_won).alias("wins"),
            F.sum(F.when(is_bet, home_profit()).otherwise(0.0)).alias("profit"),
        )
    )
