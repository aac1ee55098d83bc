"""Streaming jobs for team game logs."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.history.games import (
    FIXTURE_COLUMNS,
    OUTCOMES,
    parse_game_dates,
    load_games,
)
from courtcast.history.logs import attach_ratings, select_logs
from courtcast.operators.latest import last_per_key
from courtcast.sources.keyed import KeyedTable
from courtcast.streaming.job import StreamJob, append_to, upsert_into

_FORM_GAMES = 5
_FORM_STATS = ("pts", "reb", "ast")
_RECENT_GAME_COLUMNS = ("game_date", "game_id", "fetched_at", "log_id", *_FORM_STATS)
_FORM_SCHEMA = (
    "team_id bigint, games_used int, last_game_date date, last_game_id bigint, pts_last5 double, "
    "reb_last5 double, ast_last5 double, recent array<struct<game_date: date, game_id: bigint, "
    "fetched_at: timestamp, log_id: bigint, pts: int, reb: int, ast: int>>"
)


def ingest_history(logs: DataFrame, ratings: DataFrame, path: str) -> StreamJob:
    """Append deduplicated history rows, joined with ratings, to a table keyed by content hash.

    An identical redelivery adds no row, while a corrected row is stored alongside the original.
    The job is stateless: rows are deduplicated map-side before the shuffle, and ratings are joined
    per micro-batch, where Spark handles skewed team keys automatically. Digests are incompressible,
    so they are added last.
    """
    content = select_logs(logs).drop("log_id", "fetched_at")
    digest = F.unhex(F.sha2(F.to_json(F.struct(*content.columns)), 256))
    # See `join_summary` for why the rebalance hint is needed.
    unique_ratings = ratings.dropDuplicates(["team_id", "season"]).hint("rebalance")

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        return attach_ratings(batch_df.distinct(), unique_ratings).withColumn(
            "digest", digest
        )

    table = KeyedTable(
        logs.sparkSession, path, prepare_batch(content).schema, ["digest"]
    )
    job = upsert_into(content, table, prepare_batch, unique=True)
    return replace(job, read=lambda: table.read().drop("digest"))


def pair_games(logs: DataFrame, path: str) -> StreamJob:
    """Append each labelled game as soon as both teams' rows have arrived, in either order."""
    games = load_games(select_logs(logs)).select(
        *FIXTURE_COLUMNS, "pts_home", "pts_away", *OUTCOMES
    )
    return append_to(games, path)


def team_form(logs: DataFrame, path: str) -> StreamJob:
    """Maintain each team's average points, rebounds and assists over its last five games.

    Each team's row also stores those five games. Older games can never re-enter that window, so
    late or corrected rows only need to be merged with the stored games. Rows for a skewed team are
    reduced in parallel, whereas a per-team stateful function would process them all in one task.
    """
    table = KeyedTable(logs.sparkSession, path, _FORM_SCHEMA, ["team_id"])

    def compute_form_updates(batch_df: DataFrame) -> DataFrame:
        stored_games = table.read(matching=batch_df).select(
            "team_id", F.inline("recent")
        )
        return _compute_recent_form(batch_df.unionByName(stored_games))

    played = parse_game_dates(select_logs(logs)).select(
        "team_id", *_RECENT_GAME_COLUMNS
    )
    job = upsert_into(played, table, compute_form_updates)
    return replace(job, read=lambda: table.read().drop("recent"))


def _compute_recent_form(played: DataFrame) -> DataFrame:
    latest_logs = last_per_key(
        played, ["team_id", "game_date", "game_id"], ["fetched_at", "log_id"]
    )
    recency_window = Window.partitionBy("team_id").orderBy(
        F.desc("game_date"), F.desc("game_id")
    )
    return (
        latest_logs.withColumn("place", F.row_number().over(recency_window))
        .filter(F.col("place") <= _FORM_GAMES)
        .groupBy("team_id")
        .agg(
            F.count("*").cast("int").alias("games_used"),
            F.max("game_date").alias("last_game_date"),
            F.min_by("game_id", "place").alias("last_game_id"),
            *(F.avg(stat).alias(f"{stat}_last5") for stat in _FORM_STATS),
            F.collect_list(F.struct(*_RECENT_GAME_COLUMNS)).alias("recent"),
        )
    )
