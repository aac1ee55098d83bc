from datetime import date

import pandas as pd
import pytest
from courtcast.history.games import explode_appearances, build_wide_games
from courtcast.history.logs import read_history
from courtcast.jobs.history import (
    collect_history,
    open_history_table,
    export_dataset,
    load_stored_games,
    upsert_history,
)
from courtcast.sources import schemas
from courtcast.sources.keyed import KeyedTable
from courtcast.sources.tables import Tables
from tests.support import (
    make_game_rows,
    create_games_df,
    parse_utc_timestamp,
    make_log_row,
    values,
    write_tables,
)


def test_implausible_totals_are_dropped_and_ties_are_not_home_wins(spark):
    scores = [
        (75, 75),
        (76, 75),
        (100, 100),
        (149, 150),
        (150, 150),
        (None, 200),
        (2**31 - 1, 200),
    ]
    games = create_games_df(
        spark, *((n, "2021-01-01", 1, 2, *score) for n, score in enumerate(scores))
    )
    assert values(games, "total_points", "margin_home", "home_win") == [
        (151, 1, 1),
        (200, 0, 0),
        (299, -1, 0),
    ]


def test_home_away_join_drops_unmatched_logs_and_fans_out_duplicates(spark):
    unmatched = [make_log_row(1, 1, 1, "A vs. B", 100)]
    duplicates = [
        make_log_row(2 + n, 2, 1 + n // 2, ["A vs B", "B @ A"][n // 2], 100)
        for n in range(4)
    ]
    ambiguous = [make_log_row(9, 3, 1, "A vs. @ B", 100)]
    games = create_games_df(spark, unmatched, duplicates, ambiguous)
    pairs = sorted(values(games, "log_id_home", "log_id_away"))
    assert pairs == [(2, 4), (2, 5), (3, 4), (3, 5), (9, 9)]


def test_export_treats_unrecognized_matchups_as_away(spark):
    rows = [make_log_row(1, 1, 1, "A vs. B", None, game_date="TBD")]
    rows += [
        make_log_row(n, 1, 2, matchup, 10)
        for n, matchup in [(2, "B at A"), (3, "B VS. A"), (4, None)]
    ]
    wide_games = build_wide_games(spark.createDataFrame(rows, schemas.HISTORY))
    assert values(
        wide_games, "log_id_away", "total_points", "home_win", by="log_id_away"
    ) == [
        (2, None, 0),
        (3, None, 0),
    ]
    assert create_games_df(spark, rows).isEmpty()


def test_explode_appearances_returns_per_team_values(spark):
    appearances = explode_appearances(
        create_games_df(spark, (1, "2021-01-01", 7, 8, 90, 95)), ["pts"]
    )
    columns = ["side", "team_id", "opponent_id", "margin", "win", "pts"]
    assert values(appearances, *columns, by="side_no") == [
        ("home", 7, 8, -5, 0, 90),
        ("away", 8, 7, 5, 1, 95),
    ]


def test_collect_history_reports_missing_seasons_and_continues(spark, tmp_path, caplog):
    logs = make_game_rows(1, "2021-01-01", 1, 2) + make_game_rows(
        2, "2022-01-01", 1, 2, season="2021-22"
    )
    logs += make_game_rows(
        3, "2020-05-01", 1, 2, season="2019-20", season_type="Playoffs"
    )
    ratings = [
        {"team_id": 1, "season": "2020-21", "pace": 99.0, "net_rating": float("nan")}
    ]
    tables = Tables(
        spark, write_tables(tmp_path, team_game_logs=logs, season_ratings=ratings)
    )
    path = str(tmp_path / "history")

    report = collect_history(tables, path, ["2019-20", "2020-21", "2021-22"])
    assert report.rows == 4
    assert report.seasons_without_logs == ["2019-20"]
    assert report.seasons_without_ratings == ["2019-20", "2021-22"]
    assert "Season 2019-20 has no logs" in caplog.text
    assert values(read_history(spark, path), "pace", by="log_id") == [
        99.0,
        None,
        None,
        None,
    ]

    collect_history(tables, path, ["2021-22"], season_lag=1)
    assert values(read_history(spark, path), "pace", "net_rating", by="log_id") == [
        (99.0, None),
        (None, None),
    ]


def test_loads_external_history_csv_and_reports_unparseable_dates(
    spark, tmp_path, caplog
):
    header = (
        "GAME_ID, GAME_DATE ,TEAM_ID,MATCHUP,PTS,SEASON,FGM,FGA,FG3M,FTA,REB,TOV,WL,"
    )
    common_fields = "2020-21,40,80,10,20,40,12,W,110.5,108.0,2.5,99.1"
    (tmp_path / "games.csv").write_text(
        f"{header}OFF_RATING,DEF_RATING,NET_RATING,PACE\n"
        f"0022000001,2021-01-01,1,A vs. B,100,{common_fields}\n"
        f"0022000001,2021-01-01,2,B @ A,90,{common_fields}\n"
        f"0022000002,TBD,1,A vs. B,100,{common_fields}\n"
    )
    stored_games = load_stored_games(spark, str(tmp_path / "games.csv"))
    assert values(
        stored_games.feature_table(), "game_id", "game_date", "home_win", "pace_away"
    ) == [(22000001, date(2021, 1, 1), 1, 99.1)]
    assert values(stored_games.undated, "game_date") == ["TBD"]
    assert "1 history rows have no readable day" in caplog.text


@pytest.fixture
def deliveries(spark):
    def make_fetched_log(log_id, game_id, fetched_at, pts):
        return make_log_row(
            log_id,
            game_id,
            1,
            "A vs. B",
            pts,
            fetched_at=parse_utc_timestamp(fetched_at),
        )

    rows = [
        make_fetched_log(9, 1, "2020-12-31T23:59:59.999999", 90),
        make_fetched_log(1, 1, "2021-01-01", None),
        make_fetched_log(2, 2, "2022-05-05", 80),
        make_fetched_log(3, 2, "2022-05-05", 81),
    ]
    return spark.createDataFrame(rows, schemas.HISTORY)


def test_upsert_is_order_independent_and_idempotent(spark, deliveries, tmp_path):
    for predicate in ("log_id in (1, 2)", "log_id = 9", "true", "log_id = 9"):
        table = upsert_history(deliveries.where(predicate), str(tmp_path))
    assert values(table, "log_id", "pts") == [(1, None), (3, 81)]
    paths_before = set(tmp_path.rglob("*"))
    upsert_history(deliveries, str(tmp_path))
    assert set(tmp_path.rglob("*")) == paths_before


def test_restart_skips_committed_batches(spark, deliveries, tmp_path, monkeypatch):
    attempted_years = []
    original_upsert = KeyedTable.upsert

    def fail_second_upsert(table, rows, delivery):
        attempted_years.append(delivery[:4])
        if len(attempted_years) == 2:
            rows = rows.where("raise_error('stopped')")
        original_upsert(table, rows, delivery)

    monkeypatch.setattr(KeyedTable, "upsert", fail_second_upsert)
    with pytest.raises(Exception, match="stopped"):
        upsert_history(deliveries, str(tmp_path))
    assert values(open_history_table(spark, str(tmp_path)).read(), "log_id") == [9]
    assert values(upsert_history(deliveries, str(tmp_path)), "log_id") == [1, 3]
    assert attempted_years == ["2020", "2021", "2021", "2022"]


def test_history_is_gzipped_csv_readable_by_pandas(spark, odd_dir, tmp_path):
    report = collect_history(Tables(spark, odd_dir), str(tmp_path / "history"))
    history_pdf = pd.concat(map(pd.read_csv, tmp_path.glob("history/*.csv.gz")))
    assert history_pdf.log_id.nunique() == len(history_pdf) == report.rows


def test_export_is_gzipped_when_history_is_uncompressed(spark, odd_dir, tmp_path):
    history_path = str(tmp_path / "history")
    collect_history(Tables(spark, odd_dir), history_path, gzip=False)
    export_dataset(spark, history_path, str(tmp_path / "dataset"))
    exported_pdf = pd.concat(map(pd.read_csv, tmp_path.glob("dataset/*.csv.gz")))
    assert any(tmp_path.glob("history/*.csv"))
    assert (
        len(exported_pdf) == build_wide_games(read_history(spark, history_path)).count()
    )
