import json
import math
import os
from datetime import date

import pytest
from courtcast.market.cache import cached_odds
from courtcast.market.historical import audit_matches, merge_odds
from courtcast.market.live import closing_consensus, usable_polls
from courtcast.market.responses import decode_responses, flat_prices
from courtcast.plans import market as queries
from courtcast.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    make_bookmaker,
    create_games_df,
    parse_utc_timestamp,
    create_raw_df,
    pairwise_auc,
    run_sql,
    values,
    write_tables,
)

DAY = date(2024, 3, 15)


def make_poll(source_pos, *bookmakers, at="2024-03-15T10:00"):
    return {
        "source_pos": source_pos,
        "event_id": "e",
        "fetched_at": parse_utc_timestamp(at),
        "commence_time": parse_utc_timestamp("2024-03-15T19:00"),
        "home_team": "H",
        "away_team": "A",
        "bookmakers": list(bookmakers),
    }


@pytest.fixture
def quoted(spark, tmp_path):
    quotes = [
        ("2021-01-01", "AAA", "bbb", -300.0),
        ("2021-01-01T20:00", "aaa", "b town", -150.0),
        ("TBD", "aaa", "bbb", -150.0),
        ("2021-01-01", "aaa", "B Town", -150.0),
        ("2021-01-01", "bbb", "aaa", -150.0),
        ("2021-01-09", "aaa", "bbb", -150.0),
    ]
    columns = (
        "odds_id",
        "game_date",
        "home",
        "away",
        "moneyline_home",
        "moneyline_away",
    )
    data_dir = write_tables(
        tmp_path,
        historical_odds=[
            dict(zip(columns, (n, *quote, 150.0))) for n, quote in enumerate(quotes)
        ],
        teams=[
            {"team_id": 1, "full_name": "Å City"},
            {"team_id": 2, "full_name": "B Town"},
        ],
        team_aliases=[
            {"alias": "aaa", "full_name": "å city"},
            {"alias": "bbb", "full_name": "b town"},
        ],
    )
    tables = Tables(spark, data_dir)
    games = create_games_df(spark, (1, "2021-01-01", 1, 2), (2, "2021-01-01", 1, 3))
    return tables, [
        games,
        *map(tables.read, ("historical_odds", "teams", "team_aliases")),
    ]


def test_merge_odds_options_deduplicate_quotes_and_remove_vig(quoted):
    merged = merge_odds(*quoted[1], devig=True, dedup=True)
    assert values(merged, "odds_id", "market_prob") == [(1, 0.6), (None, None)]
    first_quote = merge_odds(*quoted[1], devig=True).where("odds_id = 0").first()
    assert first_quote.market_prob == pytest.approx(0.75 / 1.15)


def test_audit_assigns_first_applicable_verdict_to_each_quote(quoted):
    verdicts = values(audit_matches(*quoted[1]), "verdict", by="odds_id")
    assert verdicts == [
        *["matched"] * 2,
        "bad_date",
        "unknown_team",
        "sides_swapped",
        "no_game",
    ]


def test_uses_only_first_bookmaker_with_moneyline_market(spark):
    valid_bookmaker = make_bookmaker(("H", -120.0), ("A", 100.0))
    polls = [
        make_poll(
            1,
            None,
            make_bookmaker(("H", -110.0), ("A", -110.0), market="spreads"),
            valid_bookmaker,
        ),
        make_poll(2, make_bookmaker(("H", -500.0)), valid_bookmaker),
        make_poll(3, make_bookmaker(("H", -500.0), ("A", 300.0), ("H", -400.0))),
        make_poll(4, make_bookmaker(("H", math.nan), ("A", 300.0))),
        {**make_poll(5, make_bookmaker(("H", -120.0))), "away_team": "H"},
        make_poll(6),
    ]
    valid_polls = usable_polls(create_raw_df(spark, "odds_events", polls))
    assert values(valid_polls, "source_pos", "home_moneyline", by="source_pos") == [
        (1, -120),
        (3, -400),
    ]


def test_consensus_uses_only_last_pregame_poll(spark):
    even_odds = make_bookmaker(("H", 100.0), ("A", 100.0))
    home_favored = make_bookmaker(("H", -300.0), ("A", 300.0))
    polls = [
        make_poll(1, even_odds),
        make_poll(2, even_odds, home_favored),
        make_poll(3, home_favored, at="2024-03-15T19:01"),
    ]
    row = closing_consensus(create_raw_df(spark, "odds_events", polls)).first()
    assert tuple(row) == ("e", 2, 2, 0.625, 0.5, 0.75, 100.0, 300.0)
    assert closing_consensus(
        create_raw_df(spark, "odds_events", [*polls, make_poll(4)])
    ).isEmpty()


def test_odds_are_served_from_cache_until_refresh(spark, tmp_path):
    def write_odds_feed(moneyline):
        write_tables(
            tmp_path,
            odds_events=[make_poll(1, make_bookmaker(("H", moneyline), ("A", 100.0)))],
        )

    tables = Tables(spark, str(tmp_path))
    cache_path = str(tmp_path / "cache")
    empty_df = cached_odds(tables, cache_path, DAY)
    write_odds_feed(-120.0)
    initial_df = cached_odds(tables, cache_path, DAY)
    assert empty_df.isEmpty() and empty_df.dtypes == initial_df.dtypes

    (tmp_path / "odds_events.parquet").write_text("unreadable, made up for the test")
    assert_same_rows(cached_odds(tables, cache_path, DAY), initial_df)
    write_odds_feed(-200.0)
    assert (
        cached_odds(tables, cache_path, DAY, refresh=True).first().home_moneyline
        == -200
    )


def test_reads_odds_feed_from_raw_json_response(spark, tmp_path):
    event = {
        "id": "e",
        "home_team": "H",
        "away_team": "A",
        "commence_time": "2024-03-15T19:00:00Z",
    }
    response = [
        event,
        {**event, "bookmakers": [make_bookmaker(("H", -300), ("A", 300))]},
    ]
    path = tmp_path / "odds_events.json"
    path.write_text(json.dumps(response, indent=2))
    os.utime(path, (0, parse_utc_timestamp("2024-03-15T10:00").timestamp()))
    tables = Tables(spark, str(tmp_path))
    assert (
        tables.read("odds_events").dtypes
        == create_raw_df(spark, "odds_events", []).dtypes
    )
    (row,) = cached_odds(tables, str(tmp_path / "cache"), DAY).collect()
    assert tuple(row) == (1, "e", "H", "A", -300.0, 300.0, 0.75, 0.25)


def test_reads_external_cache_with_spreads_and_no_ids(spark, tmp_path):
    (tmp_path / "cache.csv").write_text(
        "home_team_name,away_team_name,home_moneyline,away_moneyline,home_spread,away_spread,"
        "vegas_home_prob,vegas_away_prob\nH,A,-300,300,-7.5,7.5,0.75,0.25\n"
    )
    row = cached_odds(
        Tables(spark, str(tmp_path)), str(tmp_path / "cache.csv"), DAY
    ).first()
    assert tuple(row) == (0, None, "H", "A", -300.0, 300.0, 0.75, 0.25)


def test_single_file_cache_can_be_refreshed(spark, tmp_path):
    (tmp_path / "cache.csv").write_text("home_team_name,home_spread\nH,-7.5\n")
    feed = [make_poll(1, make_bookmaker(("H", -200), ("A", 200)))]
    tables = Tables(spark, write_tables(tmp_path, odds_events=feed))
    (row,) = cached_odds(
        tables, str(tmp_path / "cache.csv"), DAY, refresh=True
    ).collect()
    assert row.home_moneyline == -200


def test_decode_accepts_only_single_json_array_matching_schema(spark):
    event = {
        "commence_time": "20240223T183000Z",
        "bookmakers": [make_bookmaker(("H", -120))],
    }
    valid = json.dumps([event])
    # Synthetic payloads: one valid edge case, then deliberately malformed ones.
    edge_case = json.dumps([{**event, "home_team": 'a": {', "extra": {"id": [1]}}])
    malformed = [
        f'{valid},"x":1',
        f'{valid},"ended":true}} junk',
        f'null,"events":{valid}',
    ]
    malformed += [
        f"{valid}}}}} junk",
        f'{valid}}},"body":{{"x":[]',
        f'{valid},"x":[]',
        f"{valid},[]",
    ]
    malformed += [
        json.dumps([{**event, **override}])
        for override in ({"home_team": {"a": 1}}, {"id": [1, 2]})
    ]
    malformed += [valid.replace("-120", "NaN"), valid.replace('"H"', "[]"), f"{valid}]"]
    responses = [
        {"response_id": n, "payload": p}
        for n, p in enumerate([valid, edge_case, *malformed])
    ]
    prices = flat_prices(
        decode_responses(create_raw_df(spark, "odds_responses", responses))
    ).toArrow()
    assert sorted(prices["response_id"].to_pylist()) == [0, 1]
    assert set(prices["commence_time"].to_pylist()) == {
        parse_utc_timestamp("2024-02-23T18:30")
    }


def test_closing_odds_have_one_row_per_game_despite_duplicate_logs(spark, odd_dir):
    game_ids = run_sql(odd_dir, "load_games")["game_id"].to_pylist()
    assert len(set(game_ids)) < len(game_ids)
    assert values(queries.fair_closing_odds(spark, odd_dir), "game_id") == sorted(
        set(game_ids)
    )


def test_approximate_market_auc_per_season_and_overall(spark, odd_dir):
    games = run_sql(odd_dir, "training_set").to_pandas()
    estimates = queries.approx_market_auc(spark, odd_dir).collect()
    assert {row.season for row in estimates} == {*games.season, "all"}
    for row in estimates:
        subset = games if row.season == "all" else games[games.season == row.season]
        assert (row.games, row.home_wins) == (len(subset), subset.home_win.sum())
        assert row.roc_auc == pytest.approx(
            pairwise_auc(subset.home_win, subset.market_prob), abs=0.002
        )
