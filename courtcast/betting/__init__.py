"""Compare forecasts with the betting market and evaluate the resulting bets."""
