"""Forecast the rest of a season from results to date, Elo ratings and the schedule."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.history.games import (
    APPEARANCE_ORDER,
    GAME_COLUMNS,
    GAME_ORDER,
    explode_appearances,
)
from courtcast.operators.latest import first_per_key, last_per_key
from courtcast.ratings.elo import EloRules, closing_ratings, home_win_probability
from courtcast.ratings.first_place import TRIALS, first_place_probabilities
from courtcast.serving.slate import SLATE_TEAM_COLUMNS
from courtcast.sources.scratch import materialize


@dataclass(frozen=True)
class Projection:
    """Current standings and projected final results for a season.

    Attributes:
        teams: one row per team that has played, with ``league_id``, ``games``, ``wins``, ``elo``,
            ``games_left``, final ``expected_wins`` and first-place probability ``first_prob``.
        skipped: the scheduled games that cannot be forecast, with the ``reason``.
    """

    teams: DataFrame
    skipped: DataFrame


def project_season(
    games: DataFrame,
    scoreboard: DataFrame,
    season: str,
    day: date,
    rules: EloRules = EloRules(),
    trials: int = TRIALS,
) -> Projection:
    """Project ``season`` as of the start of ``day``, given the loaded games of all seasons.

    Games are deduplicated to their latest record, and each team is assigned the league of its last
    game. Remaining games are unplayed games listed on or after ``day``; the first such listing
    determines the teams. Ratings are held constant and games are assumed to be independent.
    """
    past = materialize(games.filter(F.col("game_date") < day).select(*GAME_COLUMNS))
    season_games = past.filter(F.col("season") == season)
    ratings = closing_ratings(past, rules)
    standings = materialize(
        _build_standings(last_per_key(season_games, ["game_id"], GAME_ORDER), ratings)
    )

    scheduled = first_per_key(
        scoreboard.filter(F.col("game_date") >= day), ["game_id"], ["source_pos"]
    )
    remaining = scheduled.join(
        season_games.select("game_id").distinct(), "game_id", "left_anti"
    )
    remaining = materialize(_with_win_probabilities(remaining, standings, rules))
    sides = F.posexplode(F.array(*SLATE_TEAM_COLUMNS.values())).alias(
        "side_no", "team_id"
    )
    schedule = remaining.filter("reason IS NULL").select("game_id", "home_prob", sides)
    schedule = schedule.withColumn("is_home", F.col("side_no") == 0).drop("side_no")

    win_prob = F.when(F.col("is_home"), F.col("home_prob")).otherwise(
        1 - F.col("home_prob")
    )
    aggs = {"games_left": F.count("*"), "wins_ahead": F.sum(win_prob)}
    remaining_totals = schedule.groupBy("team_id").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    teams = materialize(
        standings.join(remaining_totals, "team_id", "left").fillna(0, list(aggs))
    )
    teams = teams.join(
        first_place_probabilities(teams, schedule, trials), "team_id", "left"
    ).select(
        *standings.columns,
        "games_left",
        (F.col("wins") + F.col("wins_ahead")).alias("expected_wins"),
        F.coalesce("first_prob", F.lit(0.0)).alias("first_prob"),
    )
    return Projection(teams, remaining.filter("reason IS NOT NULL").drop("home_prob"))


def _build_standings(played: DataFrame, ratings: DataFrame) -> DataFrame:
    records = explode_appearances(played).groupBy("team_id")
    records = records.agg(
        F.max_by("league_id", F.struct(*APPEARANCE_ORDER)).alias("league_id"),
        F.count("*").alias("games"),
        F.sum("win").alias("wins"),
    )
    # A struct key makes the join null-safe, so teams without a league still match their rating.
    join_key = F.struct("league_id", "team_id")
    rated = records.join(
        ratings.select(join_key.alias("_stint"), "elo"), join_key == F.col("_stint")
    )
    return rated.drop("_stint")


def _with_win_probabilities(
    games: DataFrame, standings: DataFrame, rules: EloRules
) -> DataFrame:
    """Add ``home_prob``, and a ``reason`` for games that cannot be forecast."""
    for side, team_col in SLATE_TEAM_COLUMNS.items():
        ratings = standings.select(
            F.col("team_id").alias(team_col), F.col("elo").alias(f"elo_{side}")
        )
        games = games.join(ratings, team_col, "left")
    home, away = map(F.col, SLATE_TEAM_COLUMNS.values())
    home_prob = home_win_probability(F.col("elo_home"), F.col("elo_away"), rules)
    reason = (
        F.when(home.isNull() | away.isNull(), "no_team")
        .when(home == away, "same_team")
        .when(home_prob.isNull(), "no_games")
    )
    output_columns = home_prob.alias("home_prob"), reason.alias("reason")
    return games.select(
        "game_id", "game_date", *SLATE_TEAM_COLUMNS.values(), *output_columns
    )
