"""Default parameter values shared across jobs."""

from datetime import date

# Filters that select the game history from the raw logs.
SEASONS = ("2019-20", "2020-21", "2021-22", "2022-23", "2023-24")
SEASON_TYPE = "Regular Season"

# Models are trained on games before this date and evaluated on the rest.
SPLIT_DATE = date(2021, 1, 1)

# Default date for slate reports. No job reads the system clock.
SLATE_DAY = date(2024, 3, 15)

SEED = 42
