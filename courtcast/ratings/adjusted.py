"""Opponent-adjusted ratings from a ridge regression of point margins on team indicators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.history.games import explode_appearances
from courtcast.operators.linear_system import conjugate_gradients
from courtcast.sources.scratch import WorkingTables

_TOTAL_COLUMNS = ("games", "home_surplus", "margin", "home_margin")


def opponent_adjusted_ratings(
    games: DataFrame, penalty: float = 1.0, tolerance: float = 1e-5
) -> DataFrame:
    """Return ``games``, ``rating`` and the season's ``home_edge`` for each season and team.

    The fit covers all leagues jointly and minimizes the sum of squared errors of
    ``margin_home = home_edge + home rating - away rating`` plus ``penalty`` times the sum of
    squared ratings. With a penalty of 1, ``tolerance`` approximates the maximum rating error.

    There are too many teams for a dense regression, so the sparse normal equations are built by
    aggregation and solved by conjugate gradients, one system per season.
    """
    with WorkingTables(games.sparkSession) as working_tables:
        matchups = working_tables.store(
            explode_appearances(games)
            .groupBy("season", "team_id", "opponent_id")
            .agg(
                F.count("*").alias("games"),
                F.sum(1 - 2 * F.col("side_no")).alias("home_surplus"),
                F.sum("margin").alias("margin"),
                F.sum("margin_home").alias("home_margin"),
                F.xxhash64("season", F.min("league_id")).alias("neighbourhood"),
            )
        )
        # The season-level subtotal row represents that season's home advantage variable.
        is_home_edge = (F.grouping("team_id") == 1).alias("is_edge")
        unknowns = working_tables.store(
            matchups.groupingSets(
                [["season", "team_id"], ["season"]], "season", "team_id"
            )
            .agg(is_home_edge, *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
            .withColumn("unknown", F.monotonically_increasing_id())
        )
        entries = working_tables.store(_off_diagonal_entries(matchups, unknowns))
        solution = conjugate_gradients(
            _build_equations(unknowns, penalty), entries, tolerance
        )
        coefficients = working_tables.keep(unknowns).join(solution, "unknown")
    home_edges = coefficients.filter("is_edge").select(
        "season", F.col("value").alias("home_edge")
    )
    teams = coefficients.filter("NOT is_edge").withColumnRenamed("value", "rating")
    return teams.join(home_edges, "season").select(
        "season", "team_id", "games", "rating", "home_edge"
    )


def _build_equations(unknowns: DataFrame, penalty: float) -> DataFrame:
    """Build the diagonal and right-hand side of the normal equations.

    The home advantage totals are halved because each game contributes two appearance rows.
    """
    is_home_edge = F.col("is_edge")
    game_count = F.col("games")
    return unknowns.select(
        F.col("season").alias("system"),
        "unknown",
        F.when(is_home_edge, game_count / 2)
        .otherwise(game_count + penalty)
        .alias("diagonal"),
        F.when(is_home_edge, F.col("home_margin") / 2)
        .otherwise(F.col("margin"))
        .alias("right_side"),
    )


def _off_diagonal_entries(matchups: DataFrame, unknowns: DataFrame) -> DataFrame:
    """Build the matrix entries that couple each team to its opponents and to home advantage."""
    teams = unknowns.filter("NOT is_edge")
    team_index = teams.select("season", "team_id", "unknown")
    opponent_entries = (
        matchups.join(team_index, ["season", "team_id"])
        .join(
            team_index.toDF("season", "opponent_id", "other"), ["season", "opponent_id"]
        )
        .select("unknown", "other", (-F.col("games")).alias("value"), "neighbourhood")
    )
    home_edges = unknowns.filter("is_edge").select(
        "season", F.col("unknown").alias("other")
    )
    home_entries = teams.join(home_edges, "season").select(
        "unknown", "other", "home_surplus"
    )
    symmetric_entries = home_entries.union(
        home_entries.select("other", "unknown", "home_surplus")
    )
    return opponent_entries.union(
        symmetric_entries.withColumn("neighbourhood", F.lit(None))
    )
