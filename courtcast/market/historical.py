"""Historical closing lines. They have no game id, so they are joined on date and team names.

The team lookup tables grow with the number of leagues, so they are joined without a broadcast
hint. Spark broadcasts them only while they are below the size threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.dates import parse_day
from courtcast.functions.numbers import finite_or_null
from courtcast.functions.odds import (
    fair_probability,
    implied_probability,
    market_probability,
)
from courtcast.history.games import GAME_KEY, MATCHUP_KEY, SIDES
from courtcast.operators.joins import join_summary
from courtcast.operators.latest import last_per_key
from courtcast.operators.quantiles import describe_exactly
from courtcast.sources.scratch import materialize

LINE_COLUMNS = ("moneyline_home", "moneyline_away", "home_spread", "total_line")
ALL_SEASONS = "all"

_JOIN_KEYS = ["game_date", "home_team_name", "away_team_name"]


def with_team_names(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Add the lowercase full names of the home and away teams; null for unknown teams."""
    for side in SIDES:
        games = games.join(_team_names_for_side(teams, side), f"team_id_{side}", "left")
    return games


def resolve_odds(odds: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each quote with its date parsed, team names resolved and non-finite lines nulled.

    Aliases map to full names case-insensitively; unmatched names are left unchanged.
    """
    for side in SIDES:
        lookup = aliases.select(
            F.col("alias").alias("_alias"), F.col("full_name").alias("_name")
        )
        odds = (
            odds.join(lookup, F.lower(side) == F.col("_alias"), "left")
            .withColumn(f"{side}_team_name", F.coalesce("_name", side))
            .drop("_alias", "_name")
        )
    return _select_quotes(odds)


def resolve_odds_team_ids(
    odds: DataFrame, teams: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return the ``resolve_odds`` rows that match known teams, with each side's ``team_id``.

    Aliases and teams are joined first, so the quotes need only one join per side.
    """
    team_names = teams.select(
        F.col("team_id").alias("_id"), F.lower("full_name").alias("_name")
    )
    alias_lookup = aliases.select("alias", "full_name")
    by_alias = team_names.join(
        alias_lookup, F.col("_name") == F.col("full_name")
    ).select(
        "_id",
        "_name",
        F.col("alias").alias("_spelling"),
        F.lit(True).alias("_any_case"),
    )
    by_name = (
        team_names.join(alias_lookup, F.lower("_name") == F.col("alias"), "left")
        .filter(F.col("full_name").isNull())
        .select("_id", "_name", F.lower("_name"), F.lit(False))
    )
    team_lookup = materialize(by_alias.union(by_name))
    for side in SIDES:
        is_alias_or_exact = F.col("_any_case") | (F.col(side) == F.col("_name"))
        odds = (
            odds.join(
                team_lookup, (F.lower(side) == F.col("_spelling")) & is_alias_or_exact
            )
            .withColumnsRenamed(
                {"_id": f"team_id_{side}", "_name": f"{side}_team_name"}
            )
            .drop("_spelling", "_any_case")
        )
    return _select_quotes(odds, "team_id_home", "team_id_away")


def merge_odds(
    games: DataFrame,
    odds: DataFrame,
    teams: DataFrame,
    aliases: DataFrame,
    devig: bool = False,
    dedup: bool = False,
    keep_unquoted: bool = True,
) -> DataFrame:
    """Add team names, ``odds_id``, lines and ``market_prob`` to games; odds are null if unquoted.

    Args:
        devig: remove the bookmaker's margin from ``market_prob``. Requires both moneylines.
        dedup: keep only each game's last ingested quote with a non-null probability. By default
            there is one row per quote.
        keep_unquoted: if false, drop games without a quote. The team lookup is then joined to
            the narrower quotes table, so the games are shuffled at most once.
    """
    home = F.col("moneyline_home")
    away = F.col("moneyline_away")
    market_prob = fair_probability(home, away) if devig else market_probability(home)
    quotes = resolve_odds(odds, aliases)
    join = join_summary if dedup else DataFrame.join
    if dedup:
        quotes = last_per_key(
            quotes.filter(market_prob.isNotNull()), _JOIN_KEYS, ["odds_id"]
        )
    if keep_unquoted:
        merged = join(with_team_names(games, teams), quotes, _JOIN_KEYS, "left")
    elif dedup:
        for side in SIDES:
            quotes = quotes.join(_team_names_for_side(teams, side), f"{side}_team_name")
        merged = games.join(quotes, list(MATCHUP_KEY))
    else:
        merged = games.join(
            resolve_odds_team_ids(odds, teams, aliases), list(MATCHUP_KEY)
        )
    return merged.select(
        *games.columns,
        "home_team_name",
        "away_team_name",
        "odds_id",
        *LINE_COLUMNS,
        market_prob.alias("market_prob"),
    )


def filter_priced(merged: DataFrame) -> DataFrame:
    """Return the merged rows that have a market probability."""
    return merged.filter(F.col("market_prob").isNotNull())


def fair_odds(odds: DataFrame) -> DataFrame:
    """Return each quote's implied probabilities, their sum and the de-vigged probabilities."""
    home, away = (finite_or_null(F.col(f"moneyline_{side}")) for side in SIDES)
    return odds.select(
        "odds_id",
        implied_probability(home).alias("implied_home"),
        implied_probability(away).alias("implied_away"),
        (implied_probability(home) + implied_probability(away)).alias("implied_total"),
        fair_probability(home, away).alias("fair_home_prob"),
        fair_probability(away, home).alias("fair_away_prob"),
    )


def audit_matches(
    games: DataFrame, odds: DataFrame, teams: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return the number of matching games and the match status for each quote.

    ``verdict`` is ``matched``, ``bad_date``, ``unknown_team``, ``sides_swapped`` or ``no_game``.
    """

    def build_matchup(home: str, away: str, swapped: bool):
        return F.struct(
            F.col(f"{home}_team_name").alias("home_team_name"),
            F.col(f"{away}_team_name").alias("away_team_name"),
            F.lit(swapped).alias("swapped"),
        )

    matchups = F.array(
        build_matchup("home", "away", False), build_matchup("away", "home", True)
    )
    game_counts = (
        with_team_names(games, teams)
        .select("game_date", F.inline(matchups))
        .groupBy(*_JOIN_KEYS)
        .agg(F.count_if(~F.col("swapped")).alias("games"))
    )
    audited = join_summary(resolve_odds(odds, aliases), game_counts, _JOIN_KEYS)
    for side in SIDES:
        key = f"{side}_team_name"
        lookup = teams.select(F.lower("full_name").alias(key)).distinct()
        audited = join_summary(
            audited, lookup.withColumn(f"{side}_listed", F.lit(True)), [key]
        )
    match_status = (
        F.when(F.col("games") > 0, "matched")
        .when(F.col("game_date").isNull(), "bad_date")
        .when(
            F.col("home_listed").isNull() | F.col("away_listed").isNull(),
            "unknown_team",
        )
        .when(F.col("games").isNotNull(), "sides_swapped")
        .otherwise("no_game")
    )
    return audited.select(
        "odds_id",
        F.col("game_date").alias("odds_day"),
        F.col("home_team_name").alias("home_name"),
        F.col("away_team_name").alias("away_name"),
        F.coalesce("games", F.lit(0)).alias("games"),
        match_status.alias("verdict"),
    )


def coverage(merged: DataFrame) -> DataFrame:
    """Return game and row counts and the fraction of priced rows, per season and for ``all``."""
    seasons = merged.groupBy("season").agg(
        F.count_distinct(*GAME_KEY).alias("games"),
        F.count("*").alias("merged_rows"),
        F.count("odds_id").alias("matched_rows"),
        F.count("market_prob").alias("priced_rows"),
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in seasons.columns[1:]
    )
    overall = seasons.agg(F.lit(ALL_SEASONS).alias("season"), *totals)
    priced_fraction = F.try_divide("priced_rows", "merged_rows")
    return seasons.unionByName(overall).withColumn("coverage", priced_fraction)


def market_summary(merged: DataFrame) -> DataFrame:
    """Return one row of exact summary statistics for the market's home-win probability."""
    renames = {stat: f"{stat}_prob" for stat in ("mean", "std", "min", "max")}
    return describe_exactly(merged, "market_prob").withColumnsRenamed(
        {"count": "games", **renames}
    )


def _select_quotes(resolved_odds: DataFrame, *extra_cols: str) -> DataFrame:
    return resolved_odds.select(
        "odds_id",
        parse_day(F.col("game_date")).alias("game_date"),
        "home_team_name",
        "away_team_name",
        *(finite_or_null(F.col(line)).alias(line) for line in LINE_COLUMNS),
        *extra_cols,
    )


def _team_names_for_side(teams: DataFrame, side: str) -> DataFrame:
    return teams.select(
        F.col("team_id").alias(f"team_id_{side}"),
        F.lower("full_name").alias(f"{side}_team_name"),
    )
