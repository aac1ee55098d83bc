"""Estimate each team's probability of finishing first in its league by Monte Carlo simulation.

A game's random draws depend only on its id and the seed, so both teams get the same outcomes in any
task. Every step can therefore be partitioned: a team's games are simulated in buckets (``lot``), a
league's teams are compared in buckets (``pool``), and only one vector per bucket is merged.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.defaults import SEED
from courtcast.operators.joins import join_summary
from courtcast.sources.scratch import WorkingTables

# Keeps the standard error of each probability at or below 0.005.
TRIALS = 10_000

_GAMES_PER_LOT = 2048
_TEAMS_PER_POOL = 512
_TEAM_COLUMNS = ["league", "pool", "team_id", "wins", "all_games"]


def first_place_probabilities(
    standings: DataFrame, schedule: DataFrame, trials: int = TRIALS, seed: int = SEED
) -> DataFrame:
    """Return ``first_prob`` for each ``team_id`` that can still finish first in its league.

    Teams that tie in a trial split it equally, so each league's probabilities sum to 1.

    Args:
        standings: materialized ``team_id``, ``league_id``, ``games``, ``wins``, ``games_left``.
        schedule: per remaining game and ``team_id``: ``game_id``, ``is_home`` and ``home_prob``.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def encode_counts(counts: np.ndarray) -> bytes:
        return counts.astype(np.min_scalar_type(counts.max())).tobytes()

    def decode_counts(counts: bytes) -> np.ndarray:
        return np.frombuffer(counts, f"u{len(counts) // trials}").astype(np.int64)

    def final_win_rate(team: dict) -> np.ndarray:
        return (team["wins"] + decode_counts(team["gained"])) / team["all_games"]

    def simulate_games(games: Iterator[dict]) -> list[bytes]:
        wins = np.zeros(trials, np.int64)
        for game in games:
            if game["game_id"] is not None:
                draws = np.random.default_rng([seed, game["game_id"] % 2**64]).random(
                    trials
                )
                wins += (draws < game["home_prob"]) == game["is_home"]
        return [encode_counts(wins)]

    def sum_wins(partials: Iterator[dict]) -> list[bytes]:
        return [encode_counts(sum(decode_counts(row["gained"]) for row in partials))]

    def reduce_leaders(
        candidates: Iterator[tuple[np.ndarray, np.ndarray | int]],
    ) -> list[bytes]:
        best = np.zeros(trials)
        ties = np.zeros(trials, np.int64)
        for win_rate, n_teams in candidates:
            ties = ties * (best >= win_rate) + n_teams * (win_rate >= best)
            best = np.maximum(best, win_rate)
        return [best.tobytes(), encode_counts(ties)]

    def reduce_teams(teams: Iterator[dict]) -> list[bytes]:
        return reduce_leaders((final_win_rate(team), 1) for team in teams)

    def reduce_pools(pools: Iterator[dict]) -> list[bytes]:
        return reduce_leaders(
            (np.frombuffer(pool["best"]), decode_counts(pool["ties"])) for pool in pools
        )

    def compute_first_probs(pool: pa.Table, leaders: pa.Table) -> pa.Table:
        (league,) = leaders.to_pylist()
        best = np.frombuffer(league["best"])
        ties = decode_counts(league["ties"])
        probs = [
            np.mean((final_win_rate(team) == best) / ties) for team in pool.to_pylist()
        ]
        return pa.table({"team_id": pool["team_id"], "first_prob": probs})

    with WorkingTables(standings.sparkSession) as work:
        contenders = work.store(_filter_contenders(standings))
        finished = contenders.filter("games_left = 0")
        games = schedule.join(contenders, "team_id").unionByName(
            finished, allowMissingColumns=True
        )
        games = games.withColumn(
            "lot", _hash_bucket("game_id", F.col("games_left"), _GAMES_PER_LOT)
        )
        partial_wins = _fold_groups(
            games, [*_TEAM_COLUMNS, "lot"], simulate_games, ["gained"]
        )
        teams = work.store(
            _fold_groups(partial_wins, _TEAM_COLUMNS, sum_wins, ["gained"])
        )
        pools = _fold_groups(teams, ["league", "pool"], reduce_teams, ["best", "ties"])
        leagues = _fold_groups(pools, ["league"], reduce_pools, ["best", "ties"])
        # League vectors are large, so replicate them once per pool rather than once per team.
        leaders = join_summary(
            contenders.select("league", "pool").distinct(), leagues, ["league"]
        )
        cogrouped = teams.groupBy("league", "pool").cogroup(
            leaders.groupBy("league", "pool")
        )
        probs = cogrouped.applyInArrow(
            compute_first_probs, "team_id bigint, first_prob double"
        )
        return work.keep(work.store(probs))


def _filter_contenders(standings: DataFrame) -> DataFrame:
    """Keep teams whose best possible win rate reaches their league's highest guaranteed rate."""
    all_games = F.col("games") + F.col("games_left")
    # Use a non-null string key so that teams without a league form their own group.
    league = F.coalesce(F.col("league_id").cast("string"), F.lit(""))
    teams = standings.withColumns({"all_games": all_games, "league": league})
    guaranteed_rate = F.max(F.col("wins") / all_games).alias("secured")
    leagues = teams.groupBy("league").agg(
        guaranteed_rate, F.count("*").alias("n_teams")
    )
    teams = join_summary(teams, leagues, ["league"])
    contenders = teams.filter(
        (F.col("wins") + F.col("games_left")) / all_games >= F.col("secured")
    )
    bucketed = contenders.withColumn(
        "pool", _hash_bucket("team_id", F.col("n_teams"), _TEAMS_PER_POOL)
    )
    return bucketed.select(*_TEAM_COLUMNS, "games_left")


def _hash_bucket(key: str, n_rows: Column, rows_per_bucket: int) -> Column:
    return F.pmod(F.xxhash64(key), F.floor(n_rows / rows_per_bucket) + 1)


def _fold_groups(
    rows: DataFrame,
    keys: Sequence[str],
    fold: Callable[[Iterator[dict]], list[bytes]],
    output_columns: Sequence[str],
) -> DataFrame:
    """Stream each group's rows through ``fold`` to produce its binary ``output_columns``."""

    def fold_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches)
        folded = fold(
            row for part in ([first], batches) for b in part for row in b.to_pylist()
        )
        group_key = {key: first[key][:1] for key in keys}
        yield pa.record_batch(
            group_key | {name: [value] for name, value in zip(output_columns, folded)}
        )

    schema = rows.select(
        *keys, *(F.lit(b"").alias(name) for name in output_columns)
    ).schema
    return rows.groupBy(*keys).applyInArrow(fold_group, schema)
