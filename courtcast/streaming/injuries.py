"""Streaming job for injury reports."""

from pyspark.sql import DataFrame

from courtcast.serving.injuries import resolve_team_ids, scores_by_code
from courtcast.sources.keyed import KeyedTable
from courtcast.streaming.job import StreamJob, upsert_into

_SCORES_SCHEMA = "team_id bigint, report_date date, listed bigint, injury_score double"


def latest_injury_scores(reports: DataFrame, teams: DataFrame, path: str) -> StreamJob:
    """Upsert each team's score for its latest report date. A report may span micro-batches."""
    # Reports are append-only, so for the same date the score with the higher `listed` is newer.
    table = KeyedTable(
        reports.sparkSession,
        path,
        _SCORES_SCHEMA,
        ["team_id"],
        ["report_date", "listed"],
    )
    return upsert_into(
        scores_by_code(reports), table, lambda df: resolve_team_ids(df, teams)
    )
