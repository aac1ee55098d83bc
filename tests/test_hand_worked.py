"""Check queries against hand-calculated results for a small synthetic league."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from courtcast.betting import settlement
from courtcast.plans import catalog
from tests.support import (
    make_bookmaker,
    make_game_rows,
    create_games_df,
    parse_utc_timestamp,
    values,
    write_tables,
)

DAY = date(2024, 3, 15)


def make_poll(source_pos, at, home_price):
    return {
        "source_pos": source_pos,
        "event_id": "e",
        "fetched_at": parse_utc_timestamp(f"2024-03-15T{at}"),
        "commence_time": parse_utc_timestamp("2024-03-15T19:00"),
        "home_team": "A",
        "away_team": "C",
        "bookmakers": [make_bookmaker(("A", home_price), ("C", -home_price))],
    }


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    """Return a function that runs a named query on the synthetic league.

    Teams 1, 2 and 3 have net ratings 5, 0 and -5. Every game has 90.8 possessions.
    """
    games = [
        (1, "2024-03-01", 1, 2, 100, 90),
        (2, "2024-03-03", 2, 3, 110, 80),
        (3, "2024-03-05", 3, 1, 95, 91),
        (4, "2024-03-15", 1, 3, 120, 100),
    ]
    logs = [row for game in games for row in make_game_rows(*game, season="2023-24")]
    logs.append({**logs[0], "log_id": 99, "season_type": "Playoffs"})
    quotes = [(1, "2024-03-01", "a", "b", 150.0), (2, "2024-03-05", "c", "a", -150.0)]
    injuries = [
        (date(2024, 3, 14), "Out"),
        (DAY, "Out"),
        (DAY, "Questionable"),
        (DAY, "out"),
    ]
    upcoming_game = dict(
        source_pos=1, game_date=DAY, game_id=4, home_team_id=1, visitor_team_id=3
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("league"),
        team_game_logs=logs,
        season_ratings=[
            {"team_id": team, "season": "2023-24", "net_rating": 10.0 - 5 * team}
            for team in (1, 2, 3)
        ],
        teams=[
            {"team_id": n, "full_name": name, "code": name}
            for n, name in enumerate("ABC", 1)
        ],
        team_aliases=[],
        historical_odds=[
            dict(zip(("odds_id", "game_date", "home", "away", "moneyline_home"), quote))
            for quote in quotes
        ],
        odds_events=[
            make_poll(1, "07:00", -300.0),
            make_poll(2, "01:00", 100.0),
            make_poll(3, "05:00", 300.0),
        ],
        scoreboard=[upcoming_game],
        injury_reports=[
            {"team": "A", "report_date": day, "status": status}
            for day, status in injuries
        ],
    )
    return lambda name: catalog()[name](spark, data_dir)


@pytest.mark.parametrize(
    "name, condition, expected",
    [
        (
            "home_away_splits",
            "team_id = 1",
            dict(
                home_games=2,
                home_win_rate=1,
                home_margin=15,
                away_margin=-4,
                home_advantage=19,
            ),
        ),
        # Excluding games against team 1, team 2 won and team 3 lost. Team 1 played team 3 twice.
        (
            "schedule_difficulty",
            "team_id = 1",
            dict(opp_net_rating=-10 / 3, opp_win_rate=1 / 3),
        ),
        (
            "season_to_date_ratings",
            "team_id = 1 AND game_date = '2024-03-15'",
            dict(
                games=2, off_rating=19100 / 181.6, def_rating=18500 / 181.6, pace=90.8
            ),
        ),
        # Training compares 100 home points with 80 away points. Serving uses the features of each
        # team's first game in that home/away role, which has no prior form.
        (
            "serving_skew",
            "feature = 'points_form_diff'",
            dict(mean_training=20, max_abs_gap=20),
        ),
        (
            "upset_alerts",
            "game_id = 1",
            dict(underdog_team_id=1, model_prob=0.625, upset=True),
        ),
        (
            "upset_alerts",
            "game_id = 3",
            dict(underdog_team_id=1, market_prob=0.6, upset=False),
        ),
        (
            "backtest_threshold_sweep",
            "threshold_pct = 15",
            dict(bets=1, wins=1, profit=1.5),
        ),
        (
            "stream_history_ingest",
            "game_id = 1 AND team_id = 1",
            dict(pts=100, net_rating=5),
        ),
        (
            "stream_pair_games",
            "game_id = 3",
            dict(total_points=186, margin_home=4, home_win=1),
        ),
        (
            "stream_team_form",
            "team_id = 1",
            dict(games_used=3, last_game_id=4, pts_last5=311 / 3),
        ),
        ("stream_latest_odds", "true", dict(source_pos=1, fair_home_prob=0.75)),
        (
            "stream_odds_windows",
            "quotes = 2",
            dict(open_prob=0.5, close_prob=0.25, high_prob=0.5),
        ),
        # A rating gap of 10 gives a win probability of 90/128, within 0.05 of the last poll's 3/4.
        (
            "stream_bet_signals",
            "bet_signal = 'NO BET'",
            dict(source_pos=1, edge=90 / 128 - 0.75),
        ),
        ("stream_injury_scores", "true", dict(team_id=1, listed=3, injury_score=1.5)),
    ],
)
def test_query_row_matches_expected_values(query, name, condition, expected):
    (row,) = query(name).filter(condition).select(*expected).collect()
    assert row.asDict() == pytest.approx(expected)


def test_bets_settle_at_selected_side_moneyline(spark):
    scores = {
        1: (100, 90),
        2: (100, 90),
        3: (90, 100),
        4: (95, 95),
        5: (100, 90),
        6: (100, 90),
    }
    games = create_games_df(
        spark, *((n, "2024-03-15", 1, 2, *pts) for n, pts in scores.items())
    )
    bets = [
        (1, "HOME", -200.0),
        (2, "AWAY", 1.0),
        (3, "AWAY", 1.0),
        (4, "HOME", -200.0),
    ]
    bets += [(5, "HOME", 0.0), (7, "HOME", -200.0)]
    rows = [(n, f"BET {side}", moneyline) for n, side, moneyline in bets] + [
        (6, "NO BET", 1.0)
    ]
    constants = dict(
        game_date=DAY,
        home_team_id=1,
        visitor_team_id=2,
        away_moneyline=170.0,
        edge=0.25,
    )
    signals = spark.createDataFrame(
        rows, "game_id long, bet_signal string, home_moneyline double"
    )
    signals = signals.withColumns(
        {name: F.lit(value) for name, value in constants.items()}
    )

    settled = settlement.settle_bets(signals, games)
    assert values(settled, "outcome") == "won lost won void void no_bet open".split()
    assert values(settled, "profit") == [0.5, -1, 1.7, 0, 0, 0, None]
    summary = settlement.summarize_by_side(settled)
    actual = values(summary, "bets", "win_rate", "avg_edge", "profit", by="bet_signal")
    assert actual == [(2, 0.5, 0.25, pytest.approx(0.7)), (4, 1, 0.25, 0.5)]
