"""Synthetic test data for three small leagues, with far more quality issues than real data.

The data is deliberately skewed: a guest team plays in two thirds of the games, one league and one
date are hot keys, and one log row and one event's polls are repeated dozens of times.
"""

import json
import math
import random
from datetime import date, timedelta

from tests.support import make_bookmaker, parse_utc_timestamp, make_log_row

GUEST_TEAM_ID = 99
LEAGUES = {1: [1, 2, 3, 4, 5, 6], 2: [7, 8, 9], 3: [10, 11, 12]}
ALL_TEAM_IDS = [GUEST_TEAM_ID, *(team for teams in LEAGUES.values() for team in teams)]
SLATE_DAY = date(2024, 3, 15)

_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf]
_EDGE_CASE_DATES = [
    None,
    "",
    "TBD",
    "2021-02-30",
    "0000-00-00",
    "2021-1-5",
    " 2021-01-05",
    "20210105",
]
_EDGE_CASE_MATCHUPS = [
    None,
    "",
    "A at B",
    "A VS. B",
    "A vs B",
    "A vs",
    "A vs\nB",
    "A vs\rB",
    "A vs. @ B",
]
_EDGE_CASE_NAMES = [
    None,
    "",
    " padded ",
    'a "quoted", name',
    "two\r\nlines",
    "back\\slash\\",
    "null",
]
_MONEYLINES = [
    -900.0,
    -250.0,
    -150.0,
    -110.0,
    -100.0,
    100.0,
    120.0,
    135.5,
    300.0,
    400.0,
]


def full_name(team):
    """Return the team's full name. The names of teams 5 and 6 differ only in case."""
    return {5: "St. Émile Twins", 6: "ST. ÉMILE TWINS"}.get(
        team, f"Port Å-{team} Gulls"
    )


def team_code(team):
    """Return the team's code. Teams 8 and 9 share a code."""
    return f"T{8 if team == 9 else team}"


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    games = list(_generate_schedule(rng))
    lookup_team_ids = [team for team in [*ALL_TEAM_IDS, 50] if team != 12]
    polls = list(_generate_polls(rng))
    return {
        "team_game_logs": _assign_row_ids(
            rng, "log_id", _generate_game_logs(rng, games)
        ),
        "season_ratings": list(_generate_ratings(rng)),
        "teams": [
            {
                "team_id": t,
                "full_name": full_name(t),
                "nickname": f"Gulls {t % 4}",
                "code": team_code(t),
            }
            for t in lookup_team_ids
        ],
        "team_aliases": [
            {"alias": f"a{t}", "full_name": full_name(t).lower()} for t in ALL_TEAM_IDS
        ],
        "historical_odds": _assign_row_ids(
            rng, "odds_id", _generate_closing_lines(rng, games)
        ),
        "odds_events": _assign_row_ids(rng, "source_pos", polls),
        "odds_responses": _assign_row_ids(
            rng, "response_id", _generate_responses(rng, polls)
        ),
        "scoreboard": _assign_row_ids(
            rng, "source_pos", _generate_scoreboard(rng, games)
        ),
        "injury_reports": list(_generate_injuries(rng)),
    }


def _assign_row_ids(rng, id_column, rows):
    rows = list(rows)
    rng.shuffle(rows)
    return [{**row, id_column: 3 * index} for index, row in enumerate(rows)]


def _sample_with_edge_cases(rng, default, edge_cases, edge_case_rate=0.06):
    return rng.choice(edge_cases) if rng.random() < edge_case_rate else default


def _format_season(year):
    return f"{year}-{(year + 1) % 100}"


def _sample_opponents(rng):
    league = rng.choice([1, 1, 1, 2, 3])
    teams = rng.sample(LEAGUES[league], 2)
    if rng.random() < 2 / 3:
        teams[rng.randrange(2)] = GUEST_TEAM_ID
    return league, *teams


def _generate_schedule(rng):
    for game_id in rng.sample(range(10_000), 1200):
        year = rng.randrange(2018, 2024)
        day = date(year, 11, 20) + timedelta(days=rng.randrange(125))
        if rng.random() < 0.2:
            year, day = 2023, SLATE_DAY - timedelta(days=3)
        league, home, away = _sample_opponents(rng)
        if league != 3 or year > 2020:
            yield game_id, league, _format_season(year), day, home, away


def _generate_game_logs(rng, games):
    for index, (game_id, league, season, day, home, away) in enumerate(games):
        for team, matchup in ((home, "H vs. A"), (away, "A @ H")):
            n_copies = (
                40
                if (index, team) == (3, home)
                else _sample_with_edge_cases(rng, 1, [0, 2, 2, 3], 0.1)
            )
            points = 100 + team % 7 * 2 + rng.randrange(-12, 13)
            stats = {
                name: rng.randrange(5, 45)
                for name in ("fgm", "fta", "reb", "ast", "tov")
            }
            for _ in range(n_copies):
                fetch_delay = timedelta(
                    days=rng.choice([1, 1, 1, 40, 400]), microseconds=index % 3
                )
                yield make_log_row(
                    0,
                    game_id,
                    team,
                    _sample_with_edge_cases(rng, matchup, _EDGE_CASE_MATCHUPS),
                    _sample_with_edge_cases(
                        rng, points, [None, 45, 100, 195, 2**31 - 1]
                    ),
                    league_id=league,
                    season=_sample_with_edge_cases(
                        rng, season, ["2020-21", "2020-21 ", "unknown"], 0.01
                    ),
                    season_type=_sample_with_edge_cases(
                        rng, "Regular Season", ["Playoffs", "regular season"]
                    ),
                    game_date=_sample_with_edge_cases(
                        rng, str(day), [*_EDGE_CASE_DATES, *[f"{day}T19:30:00"] * 8]
                    ),
                    team_name=_sample_with_edge_cases(
                        rng, full_name(team), _EDGE_CASE_NAMES
                    ),
                    fga=_sample_with_edge_cases(rng, 85, [None, 0], 0.03),
                    oreb=_sample_with_edge_cases(rng, 10, [None, 500], 0.03),
                    fetched_at=parse_utc_timestamp(str(day)) + fetch_delay,
                    **{
                        name: _sample_with_edge_cases(rng, n, [None, n + 1], 0.03)
                        for name, n in stats.items()
                    },
                )


def _generate_ratings(rng):
    for team in ALL_TEAM_IDS:
        for year in range(2018, 2024):
            offence = 105 + team % 7 + rng.random()
            defence = 105 + 6 * rng.random()
            ratings = {
                "off_rating": offence,
                "def_rating": defence,
                "net_rating": offence - defence,
            }
            ratings["pace"] = 95 + 10 * rng.random()
            if rng.random() < 0.9:
                yield {
                    "team_id": team,
                    "season": _format_season(year),
                    "team_name": _sample_with_edge_cases(
                        rng, full_name(team), _EDGE_CASE_NAMES, 0.2
                    ),
                    **{
                        name: _sample_with_edge_cases(rng, n, _EDGE_CASE_NUMBERS)
                        for name, n in ratings.items()
                    },
                }


def _generate_closing_lines(rng, games):
    def sample_team_alias(team):
        edge_cases = [
            None,
            f"A{team}",
            f" a{team}",
            "zzz",
            full_name(team),
            full_name(team).lower(),
        ]
        return _sample_with_edge_cases(rng, f"a{team}", edge_cases, 0.1)

    for day, home, away in dict.fromkeys(game[3:] for game in games):
        home, away = _sample_with_edge_cases(rng, (home, away), [(away, home)])
        for _ in range(_sample_with_edge_cases(rng, 1, [0, 2], 0.15)):
            yield {
                "game_date": _sample_with_edge_cases(
                    rng, str(day), [*_EDGE_CASE_DATES, f"{day} 19:30:00"]
                ),
                "home": sample_team_alias(home),
                "away": sample_team_alias(away),
                "moneyline_home": _sample_price(rng),
                "moneyline_away": _sample_price(rng),
                "home_spread": _sample_with_edge_cases(
                    rng, rng.randrange(-9, 9) / 2, _EDGE_CASE_NUMBERS
                ),
                "total_line": _sample_with_edge_cases(
                    rng, rng.randrange(400, 450) / 2, _EDGE_CASE_NUMBERS
                ),
            }


def _sample_price(rng):
    return _sample_with_edge_cases(
        rng, rng.choice(_MONEYLINES), [*_EDGE_CASE_NUMBERS, 0.0, 0.0], 0.1
    )


def _generate_bookmaker(rng, home, away):
    default = make_bookmaker((home, _sample_price(rng)), (away, _sample_price(rng)))
    with_duplicates = make_bookmaker(
        (away, 110.0), (home, -120.0), ("Draw", 900.0), (home, _sample_price(rng))
    )
    edge_cases = [
        None,
        {"key": "book", "markets": None},
        {"key": None, "markets": [None, {"key": "h2h", "outcomes": None}]},
        {
            "key": "book",
            "markets": [{"key": "h2h", "outcomes": [None, {"name": home}]}],
        },
        {"key": "book", "markets": with_duplicates["markets"] + default["markets"]},
        make_bookmaker((home, -110.0), (away, -110.0), market="spreads"),
        make_bookmaker((home, 0.0), (away, 0.0)),
        make_bookmaker((home, -130.0)),
        with_duplicates,
    ]
    return _sample_with_edge_cases(rng, default, edge_cases, 0.35)


def _generate_polls(rng):
    def sample_team_name(team):
        name = full_name(team)
        edge_cases = [
            None,
            name.upper(),
            name.replace(".", ""),
            name.replace(" ", "\xa0"),
            str(team),
        ]
        return _sample_with_edge_cases(rng, name, edge_cases, 0.2)

    for event in range(60):
        _, home, away = _sample_opponents(rng)
        start = parse_utc_timestamp(str(SLATE_DAY)) + timedelta(
            hours=rng.randrange(6, 30)
        )
        for _ in range(150 if event == 0 else rng.randrange(1, 8)):
            names = sample_team_name(home), sample_team_name(
                _sample_with_edge_cases(rng, away, [home], 0.03)
            )
            bookmakers = [
                _generate_bookmaker(rng, *names) for _ in range(rng.randrange(5))
            ]
            lead_time = timedelta(
                hours=rng.randrange(-3, 24), microseconds=rng.randrange(2)
            )
            yield {
                "event_id": f"event-{event}" if event != 1 else "",
                "fetched_at": start - lead_time,
                "commence_time": start,
                "home_team": names[0],
                "away_team": names[1],
                "bookmakers": _sample_with_edge_cases(rng, bookmakers, [None]),
            }


def _generate_responses(rng, polls):
    for offset in range(0, len(polls), 5):
        events = [
            {
                **poll,
                "id": poll["event_id"],
                "commence_time": _sample_with_edge_cases(
                    rng, "2024-03-15T18:30:00Z", [None, "soon"], 0.2
                ),
            }
            for poll in polls[offset : offset + 5]
        ]
        text = json.dumps([*events, None], default=str, indent=rng.choice([None, 1]))
        for literal in ("NaN", "-Infinity", "Infinity"):
            text = text.replace(literal, "null")
        edge_cases = [
            None,
            "",
            "[]",
            "null",
            text[:-1],
            text[:200],
            text + text,
            '{"message": "no"}',
        ]
        yield {
            "fetched_at": parse_utc_timestamp("2024-03-01"),
            "payload": _sample_with_edge_cases(rng, text, edge_cases, 0.4),
        }


def _generate_scoreboard(rng, games):
    upcoming = [(20_000 + n, SLATE_DAY, *_sample_opponents(rng)[1:]) for n in range(50)]
    played = [
        (game[0], *game[3:]) for game in games if game[2] in ("2019-20", "2023-24")
    ]
    for game_id, day, home, away in upcoming + played:
        for _ in range(_sample_with_edge_cases(rng, 1, [2, 3], 0.3)):
            yield {
                "game_date": _sample_with_edge_cases(
                    rng, day, [day + timedelta(days=1)]
                ),
                "game_id": game_id,
                "home_team_id": _sample_with_edge_cases(
                    rng, home, [None, away, 50, 777], 0.15
                ),
                "visitor_team_id": _sample_with_edge_cases(
                    rng, away, [None, home, 50, 777], 0.15
                ),
            }


def _generate_injuries(rng):
    statuses = [
        "Out",
        "Doubtful",
        "Questionable",
        "Probable",
        "Day-To-Day",
        "out",
        " Out",
        None,
    ]
    for index in range(400):
        team = team_code(
            _sample_with_edge_cases(
                rng, rng.choice(ALL_TEAM_IDS), [GUEST_TEAM_ID], 1 / 3
            )
        )
        row = {
            "player": _sample_with_edge_cases(rng, f"Player {index}", [None]),
            "team": _sample_with_edge_cases(
                rng, team, [None, team.lower(), f"{team} ", "ZZZ"], 0.1
            ),
            "status": rng.choice(statuses),
            "injury": _sample_with_edge_cases(rng, "Sore knee", _EDGE_CASE_NAMES),
            "report_date": SLATE_DAY + timedelta(days=rng.randrange(-3, 2)),
        }
        yield from [row] * _sample_with_edge_cases(rng, 1, [2])
