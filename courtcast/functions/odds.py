"""Arithmetic on American moneylines: -150 stakes 150 to win 100, and 130 wins 130 on 100."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def implied_probability(moneyline: Column, at_zero: float = 0.0) -> Column:
    """Return the implied win probability of a finite moneyline, including the bookmaker's margin.

    A moneyline of 0 is not a valid price and returns ``at_zero``: the live feed treats it as
    probability 0, while the model's market feature treats it as probability 1.
    """
    return (
        F.when(moneyline < 0, -moneyline / (100 - moneyline))
        .when(moneyline > 0, 100 / (moneyline + 100))
        .when(moneyline == 0, at_zero)
    )


def market_probability(home_moneyline: Column) -> Column:
    """Compute the model's market feature, shared by training and live prediction."""
    return implied_probability(home_moneyline, at_zero=1.0)


def fair_probability(moneyline: Column, opponent_moneyline: Column) -> Column:
    """Return one side's no-vig win probability, or null if both implied probabilities are 0."""
    implied = implied_probability(moneyline)
    return F.try_divide(implied, implied + implied_probability(opponent_moneyline))


def stake_profit(moneyline: Column, won: Column) -> Column:
    """Return the profit on a unit stake at ``moneyline``: the net payout if ``won``, else -1."""
    payout = F.when(moneyline > 0, moneyline / 100).when(
        moneyline < 0, 100 / -moneyline
    )
    return F.when(won, payout).otherwise(-1.0)
