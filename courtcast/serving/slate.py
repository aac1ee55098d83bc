"""Build a day's slate of announced games and enrich it with team names, live odds and injuries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.text import normalize_team_name
from courtcast.history.games import SIDES
from courtcast.operators.joins import join_summary
from courtcast.operators.latest import first_per_key

# Maps each side to its team id column in the scoreboard.
SLATE_TEAM_COLUMNS = {"home": "home_team_id", "away": "visitor_team_id"}
NAME_KEYS = ["home_key", "away_key"]


def announced_games(scoreboard: DataFrame) -> DataFrame:
    """Deduplicate by date and game, keeping the first listing even if later ones differ."""
    return first_per_key(scoreboard, ["game_date", "game_id"], ["source_pos"])


def games_of_day(scoreboard: DataFrame, day: date) -> DataFrame:
    """Return the deduplicated games announced for ``day``."""
    games = announced_games(scoreboard.filter(F.col("game_date") == day))
    return games.select("game_id", *SLATE_TEAM_COLUMNS.values(), "source_pos")


def with_names(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Add each side's display name and market name, falling back to the id for unknown teams."""
    enriched = games
    for side, team_col in SLATE_TEAM_COLUMNS.items():
        name_lookup = teams.select(
            F.col("team_id").alias(team_col), "nickname", "full_name"
        )
        id_text = F.col(team_col).cast("string")
        enriched = (
            enriched.join(name_lookup, team_col, "left")
            .withColumn(f"{side}_name", F.coalesce("nickname", id_text))
            .withColumn(f"{side}_market_name", F.coalesce("full_name", id_text))
            .drop("nickname", "full_name")
        )
    name_columns = [
        f"{side}_{suffix}" for suffix in ("name", "market_name") for side in SIDES
    ]
    return enriched.select(*games.columns, *name_columns)


def with_name_keys(df: DataFrame, suffix: str) -> DataFrame:
    """Normalize each ``<side>_<suffix>`` into ``NAME_KEYS``, the join keys for games and odds."""
    return df.withColumns(
        {
            f"{side}_key": normalize_team_name(F.col(f"{side}_{suffix}"))
            for side in SIDES
        }
    )


def with_live_odds(slate: DataFrame, odds: DataFrame) -> DataFrame:
    """Add ``has_odds`` and the prices from the first ingested poll matching both team names.

    If ``odds`` has a ``game_date`` column, it is included in the join key.
    """
    join_keys = [*NAME_KEYS, *({"game_date"} & set(odds.columns))]
    polls = with_name_keys(odds, "team_name").select(
        *join_keys,
        F.col("source_pos").alias("odds_pos"),
        "event_id",
        "home_moneyline",
        "away_moneyline",
        "fair_home_prob",
    )
    first_polls = first_per_key(polls, join_keys, ["odds_pos"])
    joined = join_summary(with_name_keys(slate, "market_name"), first_polls, join_keys)
    return joined.withColumn("has_odds", F.col("odds_pos").isNotNull()).drop(*NAME_KEYS)


def with_injuries(slate: DataFrame, scores: DataFrame, day: date) -> DataFrame:
    """Add ``home_injury`` and ``away_injury`` from the reports for ``day``, defaulting to 0."""
    day_scores = scores.filter(F.col("report_date") == day)
    for side, team_col in SLATE_TEAM_COLUMNS.items():
        side_scores = day_scores.select(
            F.col("team_id").alias(team_col),
            F.col("injury_score").alias(f"{side}_injury"),
        )
        slate = slate.join(side_scores, team_col, "left").fillna(
            {f"{side}_injury": 0.0}
        )
    return slate
