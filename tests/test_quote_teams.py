"""Resolving the team names in odds quotes to team IDs."""

from itertools import product

from courtcast.market.historical import merge_odds
from tests.support import (
    assert_same_rows,
    executed_plan,
    create_games_df,
    create_raw_df,
    settings,
)


def test_quote_team_names_and_aliases_resolve_in_one_join_per_side(spark):
    names = {1: "Owls", 2: "Bats", 3: "BATS", 4: "Elks", 5: "Rams", 6: None}
    teams = [{"team_id": team_id, "full_name": name} for team_id, name in names.items()]
    # Alias edge cases: duplicate, ambiguous, shadowing a team name, null, uppercase, unknown team.
    alias_pairs = [
        ("o", "owls"),
        ("o", "owls"),
        ("b", "bats"),
        ("b", "elks"),
        ("elks", "owls"),
    ]
    alias_pairs += [
        ("rams", None),
        ("rams", None),
        ("R", "rams"),
        ("x", "Owls"),
        (None, "owls"),
    ]
    aliases = [{"alias": alias, "full_name": name} for alias, name in alias_pairs]
    spellings = [
        "o",
        "O",
        "owls",
        "Owls",
        "B",
        "bats",
        "elks",
        "rams",
        "RAMS",
        "R",
        "x",
        "",
        None,
    ]
    odds = [
        {"odds_id": odds_id, "game_date": "2021-01-01", "home": home, "away": away}
        for odds_id, (home, away) in enumerate(product(spellings, repeat=2))
    ]
    matchups = enumerate(product(names, repeat=2))
    tables = (
        create_games_df(
            spark, *((game_id, "2021-01-01", *pair) for game_id, pair in matchups)
        ),
        create_raw_df(spark, "historical_odds", odds),
        create_raw_df(spark, "teams", teams),
        create_raw_df(spark, "team_aliases", aliases),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        quoted = merge_odds(*tables, keep_unquoted=False)
        # Two joins resolve team names, one pairs the game logs, and one matches odds to games.
        assert executed_plan(quoted).count("SortMergeJoin") == 4
    assert_same_rows(
        quoted, merge_odds(*tables).filter("odds_id IS NOT NULL"), tolerance=0
    )
