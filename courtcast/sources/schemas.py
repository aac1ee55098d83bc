"""Explicit schemas for the raw and stored tables. Readers never use schema inference."""

_OUTCOMES_TYPE = "array<struct<name: string, price: double, point: double>>"
_MARKETS_TYPE = f"array<struct<key: string, outcomes: {_OUTCOMES_TYPE}>>"
_BOOKMAKERS_TYPE = f"array<struct<key: string, markets: {_MARKETS_TYPE}>>"
_RATING_FIELDS = "off_rating double, def_rating double, net_rating double, pace double"

RAW_TABLES = {
    "team_game_logs": (
        "log_id bigint, game_id bigint, league_id bigint, season string, season_type string, "
        "game_date string, team_id bigint, team_name string, matchup string, pts int, fgm int, "
        "fga int, fg3m int, ftm int, fta int, oreb int, reb int, ast int, tov int, "
        "fetched_at timestamp"
    ),
    "season_ratings": f"team_id bigint, season string, team_name string, {_RATING_FIELDS}",
    "teams": "team_id bigint, full_name string, nickname string, code string",
    "team_aliases": "alias string, full_name string",
    "historical_odds": (
        "odds_id bigint, game_date string, home string, away string, moneyline_home double, "
        "moneyline_away double, home_spread double, total_line double"
    ),
    "odds_events": (
        "source_pos bigint, event_id string, fetched_at timestamp, commence_time timestamp, "
        f"home_team string, away_team string, bookmakers {_BOOKMAKERS_TYPE}"
    ),
    "odds_responses": "response_id bigint, fetched_at timestamp, payload string",
    "scoreboard": (
        "source_pos bigint, game_date date, game_id bigint, home_team_id bigint, "
        "visitor_team_id bigint"
    ),
    "injury_reports": "player string, team string, status string, injury string, report_date date",
}

# Schema of one element of the JSON array returned by the odds feed.
FEED_EVENT = (
    "struct<id: string, commence_time: string, home_team: string, away_team: string, "
    f"bookmakers: {_BOOKMAKERS_TYPE}>"
)

HISTORY = f"{RAW_TABLES['team_game_logs']}, rating_team_name string, {_RATING_FIELDS}"

ODDS_CACHE = (
    "source_pos bigint, event_id string, home_team_name string, away_team_name string, "
    "home_moneyline double, away_moneyline double, fair_home_prob double, fair_away_prob double"
)
