from collections import Counter, defaultdict
from datetime import date
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courtcast import cli
from courtcast.defaults import SLATE_DAY
from courtcast.history.games import GAME_ORDER
from courtcast.plans.ratings import season_projection
from courtcast.ratings import first_place
from courtcast.sources import schemas
from tests.support import (
    assert_same_rows,
    make_game_rows,
    run_sql,
    values,
    write_tables,
)

EMPTY_TABLES = {table: [] for table in schemas.RAW_TABLES}


def brute_force_projection(data_dir, season="2023-24", day=SLATE_DAY):
    """Compute a reference projection: exact for up to 12 remaining games, else Monte Carlo."""
    games = run_sql(data_dir, "load_games").sort_by(
        [(name, "ascending") for name in GAME_ORDER]
    )
    ratings, played = defaultdict(lambda: 1500.0), {}

    def home_win_prob(home, away):
        return 1 / (1 + 10 ** ((ratings[away] - ratings[home] - 100) / 400))

    for game in (game for game in games.to_pylist() if game["game_date"] < day):
        home, away = (
            (game["league_id"], game[f"team_id_{side}"]) for side in ("home", "away")
        )
        elo_delta = 20 * (game["home_win"] - home_win_prob(home, away))
        ratings[home] += elo_delta
        ratings[away] -= elo_delta
        if game["season"] == season:
            played.pop(game["game_id"], None)
            played[game["game_id"]] = (home, game["margin_home"]), (
                away,
                -game["margin_home"],
            )

    team_results = [
        result for game_results in played.values() for result in game_results
    ]
    leagues = {team: league for (league, team), _ in team_results}
    game_counts = Counter(team for (_, team), _ in team_results)
    wins = Counter(team for (_, team), margin in team_results if margin > 0)
    scheduled = {}
    for row in (
        pq.read_table(f"{data_dir}/scoreboard.parquet")
        .sort_by("source_pos")
        .to_pylist()
    ):
        if row["game_date"] >= day and row["game_id"] not in played:
            scheduled.setdefault(
                row["game_id"], (row["home_team_id"], row["visitor_team_id"])
            )
    remaining = np.array(
        [pair for pair in scheduled.values() if len(set(pair) & set(leagues)) == 2]
    )
    home_probs = np.array(
        [home_win_prob(*((leagues[team], team) for team in pair)) for pair in remaining]
    )

    if len(remaining) <= 12:
        outcomes = np.array(list(product([True, False], repeat=len(remaining)))).T
        weights = np.where(outcomes, home_probs[:, None], 1 - home_probs[:, None]).prod(
            axis=0
        )
    else:
        outcomes = (
            np.random.default_rng(7).random((len(remaining), 30_000), "f4")
            < home_probs[:, None]
        )
        weights = np.full(30_000, 1 / 30_000)
    rows, win_pcts = {}, {}
    for team, league in leagues.items():
        home, away = (remaining == team).T
        n_remaining = int(home.sum() + away.sum())
        future_wins = outcomes[home].sum(axis=0) + (~outcomes[away]).sum(axis=0)
        win_pcts[team] = (wins[team] + future_wins) / (game_counts[team] + n_remaining)
        expected_wins = (
            wins[team] + home_probs[home].sum() + (1 - home_probs[away]).sum()
        )
        record = game_counts[team], wins[team], ratings[league, team]
        rows[team] = [team, league, *record, n_remaining, expected_wins]
    for team, league in leagues.items():
        league_pcts = np.array(
            [win_pcts[rival] for rival in leagues if leagues[rival] == league]
        )
        n_leaders = (league_pcts == league_pcts.max(axis=0)).sum(axis=0)
        rows[team].append(
            weights @ ((win_pcts[team] == league_pcts.max(axis=0)) / n_leaders)
        )
    columns = (
        "team_id league_id games wins elo games_left expected_wins first_prob".split()
    )
    return pa.table(list(zip(*rows.values())), columns)


def assert_projection_matches(actual, expected):
    assert_same_rows(actual.drop("first_prob"), expected.drop_columns("first_prob"))
    assert_same_rows(actual, expected, tolerance=0.025)
    totals = actual.groupBy("league_id").sum("first_prob").collect()
    assert [total for _, total in totals] == pytest.approx([1] * len(totals))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_projection_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_projection_matches(
        season_projection(spark, data_dir), brute_force_projection(data_dir)
    )


def test_probabilities_are_independent_of_batch_sizes(spark, odd_dir, monkeypatch):
    baseline = season_projection(spark, odd_dir, day=date(2024, 3, 12))
    monkeypatch.setattr(first_place, "_GAMES_PER_LOT", 3)
    monkeypatch.setattr(first_place, "_TEAMS_PER_POOL", 1)
    assert_same_rows(season_projection(spark, odd_dir, day=date(2024, 3, 12)), baseline)
    assert baseline.filter("first_prob BETWEEN 0.01 AND 0.99").count() > 1


def test_project_command_splits_ties_and_reports_skipped_games(spark, tmp_path):
    logs = [
        row
        for n in (1, 2, 3)
        for row in make_game_rows(n, f"2021-01-0{n}", n, n % 3 + 1)
    ]
    logs += make_game_rows(4, "2021-01-04", 8, 9, 90, 90, league_id=2)
    logs += make_game_rows(10, "2021-01-10", 1, 2) + make_game_rows(
        5, "2020-01-01", 7, 1, season="2019-20"
    )
    matchups = [
        (10, 1, 2),
        (10, 2, 1),
        (11, 2, 1),
        (12, 3, 1),
        (13, 2, 3),
        (14, 1, 3),
        (1, 1, 2),
    ]
    matchups += [(15, 1, 1), (16, None, 2), (17, 7, 2)]
    columns = "source_pos", "game_id", "home_team_id", "visitor_team_id", "game_date"
    scheduled = [
        dict(zip(columns, (n, *game, date(2021, 1, 10))))
        for n, game in enumerate(matchups)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        **EMPTY_TABLES | dict(team_game_logs=logs, scoreboard=scheduled),
    )

    path_args = [
        f"--{name}={tmp_path / name}" for name in ("data", "output", "rejects")
    ]
    cli.main(["project", "--season=2020-21", "--day=2021-01-10", *path_args])
    actual = spark.read.parquet(str(tmp_path / "output"))
    assert_projection_matches(
        actual, brute_force_projection(data_dir, "2020-21", date(2021, 1, 10))
    )
    assert values(actual.filter("league_id = 2"), "first_prob", by="team_id") == [
        0.5,
        0.5,
    ]
    skipped = spark.read.parquet(str(tmp_path / "rejects" / "unprojected_games"))
    assert values(skipped, "reason") == ["same_team", "no_team", "no_games"]


def test_empty_input_returns_empty_projection(spark, tmp_path):
    assert (
        season_projection(spark, write_tables(tmp_path, **EMPTY_TABLES)).collect() == []
    )


def test_league_vectors_are_replicated_per_pool_not_per_team(spark, monkeypatch):
    row_counts = []
    original_join = first_place.join_summary

    def spy_join(df, summary, on):
        if "best" in summary.columns:
            row_counts.append(df.count())
        return original_join(df, summary, on)

    monkeypatch.setattr(first_place, "join_summary", spy_join)
    tied_record_exprs = (
        "1L AS league_id",
        "2L AS games",
        "1L AS wins",
        "0L AS games_left",
    )
    standings = spark.range(40).selectExpr("id AS team_id", *tied_record_exprs)
    games_schema = "team_id bigint, game_id bigint, is_home boolean, home_prob double"
    probs = first_place.first_place_probabilities(
        standings, spark.createDataFrame([], games_schema)
    )
    assert values(probs, "first_prob", by="team_id") == pytest.approx([1 / 40] * 40)
    assert row_counts == [1]
