"""Job that builds season projections from the raw tables."""

from datetime import date

from pyspark.sql import DataFrame

from courtcast.defaults import SEASONS
from courtcast.history.games import load_games
from courtcast.history.logs import select_logs
from courtcast.jobs.reports import quarantine_rows
from courtcast.ratings.projection import project_season
from courtcast.sources.tables import Tables


def project(
    tables: Tables, season: str, day: date, rejects_path: str | None = None
) -> DataFrame:
    """Return each team's projection as of ``day``, quarantining games that cannot be forecast."""
    games = load_games(
        select_logs(tables.read("team_game_logs"), sorted({*SEASONS, season}))
    )
    projection = project_season(games, tables.read("scoreboard"), season, day)
    reason = "scheduled games lack two teams with played games and are left out"
    quarantine_rows(projection.skipped, reason, "unprojected_games", rejects_path)
    return projection.teams
