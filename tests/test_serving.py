from datetime import date

import pytest
from pyspark.sql import functions as F

from courtcast.features.differences import HISTORY_FEATURES
from courtcast.features.form import FormOptions
from courtcast.features.table import build_full_feature_table
from courtcast.models.forecasters import rating_forecast
from courtcast.plans import serving as queries
from courtcast.plans.inputs import Inputs
from courtcast.serving import slate
from courtcast.serving.injuries import injury_scores
from courtcast.serving.report import forecast_slate
from courtcast.serving.snapshots import SNAPSHOT_FORM, team_snapshots
from tests.support import assert_same_rows, create_games_df, create_raw_df, values

DAY = date(2024, 3, 15)
TEAMS = [(1, "Port Gulls", "Gulls", "GUL")]


def test_slate_keeps_first_row_per_game_and_unknown_team_names_fall_back_to_id(spark):
    listings = [
        (5, DAY, 1, 1, 2),
        (4, DAY, 1, 77, None),
        (3, date(2024, 3, 14), 1, 1, 2),
    ]
    games = slate.games_of_day(
        create_raw_df(spark, "scoreboard", [*listings, (6, DAY, 2, 1, 2)]), DAY
    )
    named_games = slate.with_names(games, create_raw_df(spark, "teams", TEAMS))
    assert values(named_games, "home_name", "home_market_name", "away_name") == [
        ("77", "77", None),
        ("Gulls", "Port Gulls", "2"),
    ]


def test_injury_team_codes_and_statuses_require_exact_match(spark):
    entries = [("GUL", status) for status in ("Out", "Questionable", "out", None)] + [
        ("gul", "Out")
    ]
    reports = create_raw_df(
        spark, "injury_reports", [(None, *entry, None, DAY) for entry in entries]
    )
    assert [
        *map(
            tuple,
            injury_scores(reports, create_raw_df(spark, "teams", TEAMS)).collect(),
        )
    ] == [(DAY, 1, 4, 1.5)]


def test_snapshot_uses_pregame_form_of_latest_game_before_slate_date(spark):
    games = create_games_df(
        spark,
        (1, "2024-03-01", 1, 2, 100, 90),
        (2, "2024-03-10", 1, 3, 120, 90),
        (3, "2024-03-11", 2, 2, 100, 100),
        (4, "2024-03-15", 4, 1, 100, 90),
    )
    snapshots = team_snapshots(games, DAY)
    assert values(
        snapshots, "side", "last_game_id", "rest_days", "pts_last5", by="team_id"
    ) == [
        ("home", 2, 5, 100.0),
        ("home", 3, 4, 0.0),
        ("away", 2, 5, 0.0),
    ]


def test_snapshots_match_feature_table_with_strict_form_options(spark, odd_dir):
    games = Inputs(spark, odd_dir).rated_games()
    options = FormOptions(prior_days_only=True, own_wins=True)
    rows = (
        build_full_feature_table(games, options)
        .orderBy("log_id_home", "log_id_away")
        .collect()
    )
    for snapshot in team_snapshots(games, DAY, options=options).collect():
        key = snapshot.last_game_id, snapshot.last_game_date, snapshot.team_id
        team_col = f"team_id_{snapshot.side}"
        last_game = [
            row for row in rows if (row.game_id, row.game_date, row[team_col]) == key
        ][-1]
        expected = [last_game[f"{snapshot.side}_{name}"] for name in SNAPSHOT_FORM]
        assert [snapshot[name] for name in SNAPSHOT_FORM] == pytest.approx(expected)


def test_report_lines(spark):
    schema = (
        "game_id int, has_history boolean, has_odds boolean, power_diff double, "
        "home_moneyline double, fair_home_prob double"
    )
    games = [
        (1, True, True, 5.0, 100.0, 0.5),
        (2, True, True, -3.0, -150.0, 0.501),
        (3, True, True, 40.0, 0.0, None),
        (4, True, False, -27.0, None, None),
        (5, False, True, None, 100.0, 0.5),
    ]
    display_values = {
        "home_name": "Gulls",
        "away_name": "Owls",
        "home_injury": 1.5,
        "away_injury": 0.0,
    }
    literals = {**dict.fromkeys(HISTORY_FEATURES[1:], 0.0), **display_values}
    df = spark.createDataFrame(games, schema).withColumns(
        {k: F.lit(v) for k, v in literals.items()}
    )
    report = forecast_slate(df, rating_forecast, unpriced_market_prob=0.58)
    assert values(report, "market_prob") == [0.5, 0.6, 1.0, 0.58, None]
    injuries = "Injuries H:1.5 A:0.0"
    assert [
        line.removeprefix("Gulls vs Owls | ") for line in values(report, "report_line")
    ] == [
        f"Model: 0.62 | Vegas: 0.50 | Edge: +0.12 | Prediction: Gulls | {injuries} | BET HOME",
        f"Model: 0.50 | Vegas: 0.50 | Edge: -0.00 | Prediction: Owls | {injuries} | NO BET",
        f"Model: 0.99 | Vegas: nan | Edge: +nan | Prediction: Gulls | {injuries} | NO BET",
        f"Model: 0.12 | Prediction: Owls | {injuries} | Vegas: not found",
        "Not enough feature history",
    ]


def test_replay_matches_slate_features_for_past_date(spark, odd_dir):
    day = date(2024, 3, 12)
    replayed = queries.slate_replay(spark, odd_dir).filter(F.col("game_date") == day)
    assert_same_rows(
        replayed.filter("has_history").drop("game_date", "has_history"),
        queries.slate_features(spark, odd_dir, day),
    )
