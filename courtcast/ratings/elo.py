"""Elo ratings per league.

Each update depends on the ratings from earlier games, so games are replayed in order: Spark sorts
each partition and a task iterates over it, keeping only the current ratings as state.

Each league is split into time slices according to its size, and all slices are replayed in
parallel. The first slice starts from the initial ratings. Opening ratings for later slices are
estimated and then corrected from earlier slices' results, and a slice is recomputed only if its
opening ratings change. This is the parareal algorithm (Lions, Maday and Turinici, 2001): after
iteration ``n`` at least the first ``n`` slices are exact, and the rest usually converge much sooner
because the influence of the starting ratings decays.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtcast.history.games import (
    FIXTURE_COLUMNS,
    GAME_ORDER,
    SIDES,
    explode_appearances,
)
from courtcast.operators.slices import IS_COPY, SLICE, find_slices
from courtcast.sources.scratch import WorkingTables, materialize
from courtcast.sources.tables import empty_table

_LEAGUE_SLICE_KEY = ["league_id", SLICE]
_TEAM_SLICE_SCHEMA = (
    f"league_id bigint, {SLICE} int, team_id bigint, opening double, closing double, "
    "retained double, corrected double"
)
# Approximate magnitude of the floating-point rounding error in a rating.
_CONVERGENCE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class EloRules:
    """Elo parameters: initial rating, K-factor, home advantage and logistic scale."""

    initial: float = 1500.0
    k_factor: float = 20.0
    home_advantage: float = 100.0
    scale: float = 400.0


def elo_ratings(games: DataFrame, rules: EloRules = EloRules()) -> DataFrame:
    """Return each game's pregame ``elo_home``, ``elo_away`` and home-win probability ``elo_prob``.

    A team has a separate rating in each league it plays in, and ratings carry over across seasons.
    """
    return _rate_games(games, rules).select(
        *FIXTURE_COLUMNS, "league_id", "elo_home", "elo_away", "elo_prob"
    )


def closing_ratings(games: DataFrame, rules: EloRules = EloRules()) -> DataFrame:
    """Return the final ``elo`` per ``league_id`` and ``team_id`` after all of ``games``."""
    appearances = explode_appearances(_rate_games(games, rules), ["elo"])
    final_rating = F.max_by(F.col("elo") + _rating_delta(rules), F.struct(*GAME_ORDER))
    return appearances.groupBy("league_id", "team_id").agg(final_rating.alias("elo"))


def home_win_probability(
    elo_home: Column, elo_away: Column, rules: EloRules = EloRules()
) -> Column:
    """Return the probability that the home team wins."""
    return 1 / (
        1 + F.pow(10.0, (elo_away - elo_home - rules.home_advantage) / rules.scale)
    )


def _rate_games(games: DataFrame, rules: EloRules) -> DataFrame:
    games = materialize(games.select(*FIXTURE_COLUMNS, "league_id", "margin_home"))
    slices = find_slices(games, games.count(), ["league_id"], GAME_ORDER)
    games = (
        slices.assign(games).drop(IS_COPY)
        if slices
        else games.withColumn(SLICE, F.lit(0))
    )
    return _replay_slices(
        _with_opening_ratings(games, _solve_opening_ratings(games, rules), rules), rules
    )


def _zero_if_self_match(value: Column) -> Column:
    return F.when(F.col("team_id") != F.col("opponent_id"), value).otherwise(0.0)


def _rating_delta(rules: EloRules) -> Column:
    """Return the team's rating change for one appearance in a rated game."""
    home_delta = rules.k_factor * (
        (F.col("margin_home") > 0).cast("int") - F.col("elo_prob")
    )
    return _zero_if_self_match(
        F.when(F.col("side") == "home", home_delta).otherwise(-home_delta)
    )


def _with_opening_ratings(
    games: DataFrame, team_slices: DataFrame, rules: EloRules
) -> DataFrame:
    """Add both teams' ratings at the start of the game's slice, defaulting to ``rules.initial``."""
    for side in SIDES:
        team_column = f"team_id_{side}"
        join_key = F.struct(
            *_LEAGUE_SLICE_KEY, F.col("team_id").alias(team_column)
        ).alias("_stint")
        join_condition = F.struct(*_LEAGUE_SLICE_KEY, team_column) == F.col("_stint")
        games = (
            games.join(
                team_slices.select(join_key, "corrected"), join_condition, "left"
            )
            .withColumn(
                f"opening_{side}", F.coalesce("corrected", F.lit(rules.initial))
            )
            .drop("_stint", "corrected")
        )
    return games


def _replay_slices(games: DataFrame, rules: EloRules) -> DataFrame:
    """Apply Elo updates in game order within each slice, starting from its opening ratings."""
    k_factor = rules.k_factor
    home_advantage = rules.home_advantage
    scale = rules.scale
    input_columns = [
        SLICE,
        "team_id_home",
        "team_id_away",
        "opening_home",
        "opening_away",
        "margin_home",
    ]
    output_columns = ["elo_home", "elo_away", "elo_prob"]

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, ratings = None, {}
        for batch in batches:
            columns = (batch[name].to_numpy().tolist() for name in input_columns)
            rows = zip(batch["league_id"].to_pylist(), *columns)
            pregame_values = []
            for (
                league,
                slice_id,
                home,
                away,
                opening_home,
                opening_away,
                margin,
            ) in rows:
                if (league, slice_id) != current_key:
                    current_key, ratings = (league, slice_id), {}
                elo_home = ratings.get(home, opening_home)
                elo_away = ratings.get(away, opening_away)
                home_prob = 1 / (
                    1 + 10 ** ((elo_away - elo_home - home_advantage) / scale)
                )
                pregame_values.append((elo_home, elo_away, home_prob))
                if home != away:
                    home_delta = k_factor * ((margin > 0) - home_prob)
                    ratings[home], ratings[away] = (
                        elo_home + home_delta,
                        elo_away - home_delta,
                    )
            for name, values in zip(output_columns, zip(*pregame_values)):
                batch = batch.append_column(name, pa.array(values, pa.float64()))
            yield batch

    elo_schema = StructType.fromDDL(
        ", ".join(f"{name} double" for name in output_columns)
    )
    return (
        games.repartition(*_LEAGUE_SLICE_KEY)
        .sortWithinPartitions(*_LEAGUE_SLICE_KEY, *GAME_ORDER)
        .mapInArrow(replay_partition, StructType([*games.schema, *elo_schema]))
    )


def _solve_opening_ratings(games: DataFrame, rules: EloRules) -> DataFrame:
    """Iteratively solve for each team's opening rating per slice, in multi-slice leagues."""

    def filter_by_keys(
        df: DataFrame, keys_df: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        # A struct key makes the join null-safe, so games with a null league form their own group.
        distinct_keys = keys_df.select(F.struct(*keys).alias("_listed")).distinct()
        return df.join(distinct_keys, F.struct(*keys) == F.col("_listed"), how)

    team_slices = empty_table(games.sparkSession, _TEAM_SLICE_SCHEMA)
    stale_df = games.filter(F.col(SLICE) > 0)
    pending_games = filter_by_keys(games, stale_df, ["league_id"], "left_semi")
    with WorkingTables(games.sparkSession) as working_tables:
        while not stale_df.isEmpty():
            replayed_df = _summarize_team_slices(
                _replay_slices(
                    _with_opening_ratings(pending_games, team_slices, rules), rules
                ),
                rules,
            )
            unchanged_df = filter_by_keys(
                team_slices, stale_df, _LEAGUE_SLICE_KEY, "left_anti"
            ).drop("corrected")
            corrected_df = _correct_opening_ratings(
                unchanged_df.unionByName(replayed_df), rules
            )
            previous_slices, team_slices = team_slices, working_tables.store(
                corrected_df
            )
            working_tables.release(previous_slices)
            stale_df = team_slices.filter(
                F.abs(F.col("corrected") - F.col("opening")) > _CONVERGENCE_TOLERANCE
            )
            pending_games = filter_by_keys(
                games, stale_df, _LEAGUE_SLICE_KEY, "left_semi"
            )
        return working_tables.keep(team_slices)


def _summarize_team_slices(rated_games: DataFrame, rules: EloRules) -> DataFrame:
    """Compute the opening rating, closing rating and ``retained`` factor per team and slice.

    ``retained`` is the fraction of an opening rating error that remains at the end of the slice.
    An overrated team gains fewer rating points, so each game slightly damps the error.
    """
    home_prob = F.col("elo_prob")
    damping = rules.k_factor * math.log(10) / rules.scale * home_prob * (1 - home_prob)
    return (
        explode_appearances(rated_games, ["opening"])
        .groupBy(*_LEAGUE_SLICE_KEY, "team_id")
        .agg(
            F.min("opening").alias("opening"),
            (F.min("opening") + F.sum(_rating_delta(rules))).alias("closing"),
            F.product(1 - _zero_if_self_match(damping)).alias("retained"),
        )
    )


def _correct_opening_ratings(team_slices: DataFrame, rules: EloRules) -> DataFrame:
    """Add ``corrected`` opening ratings by propagating ratings and corrections across slices."""
    initial_rating = rules.initial
    input_columns = ["league_id", "team_id", "opening", "closing", "retained"]

    def propagate_ratings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, rating = None, initial_rating
        for batch in batches:
            rows = zip(*(batch[name].to_pylist() for name in input_columns))
            corrected = []
            for league, team, opening, closing, retained in rows:
                if (league, team) != current_key:
                    current_key = (league, team)
                    rating = initial_rating
                corrected.append(rating)
                rating = closing + retained * (rating - opening)
            yield batch.append_column("corrected", pa.array(corrected, pa.float64()))

    return (
        team_slices.repartition("league_id", "team_id")
        .sortWithinPartitions("league_id", "team_id", SLICE)
        .mapInArrow(
            propagate_ratings,
            StructType([*team_slices.schema]).add("corrected", "double"),
        )
    )
