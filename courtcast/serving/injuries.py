"""Injury scores, which are reported alongside forecasts but are not model inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each listed player's contribution to the team score, by exact status. Other statuses count as 0.
STATUS_WEIGHTS = {"Out": 1.0, "Doubtful": 0.8, "Questionable": 0.5, "Probable": 0.1}


def injury_scores(reports: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the ``listed`` row count and total ``injury_score`` per report date and known team."""
    return resolve_team_ids(scores_by_code(reports), teams)


def scores_by_code(reports: DataFrame) -> DataFrame:
    """Aggregate injury scores by report date and source team code. Supports streaming input."""
    weights = F.map_from_arrays(
        F.lit(list(STATUS_WEIGHTS)), F.lit(list(STATUS_WEIGHTS.values()))
    )
    # Sum as decimals so that the result does not depend on row order.
    weight = F.coalesce(F.try_element_at(weights, "status"), F.lit(0)).cast(
        "decimal(6, 3)"
    )
    return reports.groupBy("report_date", F.col("team").alias("code")).agg(
        F.count("*").alias("listed"), F.sum(weight).cast("double").alias("injury_score")
    )


def resolve_team_ids(scores: DataFrame, teams: DataFrame) -> DataFrame:
    """Replace ``code`` with the ``team_id`` of each team whose code matches exactly."""
    return scores.join(teams, "code").select(
        "report_date", "team_id", "listed", "injury_score"
    )
