"""Join home and away log rows into games, and explode games into per-team appearances."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.dates import parse_day
from courtcast.functions.numbers import strictly_between
from courtcast.history.logs import BOX_SCORE, RATINGS

SIDES = ("home", "away")

# Logs can contain duplicates, so a game row is keyed by its two source log rows.
GAME_KEY = ("log_id_home", "log_id_away")
GAME_IDS = (*GAME_KEY, "game_id")
GAME_ORDER = ("game_date", "game_id", *GAME_KEY)
MATCHUP_KEY = ("game_date", "team_id_home", "team_id_away")
FIXTURE_COLUMNS = (*GAME_IDS, *MATCHUP_KEY)
OUTCOMES = ("total_points", "margin_home", "home_win")
GAME_COLUMNS = (*FIXTURE_COLUMNS, "season", "league_id", *OUTCOMES)
APPEARANCE_ORDER = (*GAME_ORDER, "side_no")
# Each side's ratings are joined on the season from its own log row. The two seasons may differ.
SEASON_COLUMN_BY_SIDE = {"home": "season", "away": "season_away"}

# A total at or beyond these bounds is treated as a data error.
PLAUSIBLE_TOTAL_RANGE = (150, 300)


def is_home() -> Column:
    """Check whether the matchup denotes a home game, as in ``AAA vs. BBB`` or ``AAA vs BBB``."""
    return F.col("matchup").rlike(r"vs[^\n]")


def is_away() -> Column:
    """Check whether the matchup denotes an away game, as in ``BBB @ AAA``."""
    return F.col("matchup").contains("@")


def has_plausible_total(bounds: tuple[int, int] = PLAUSIBLE_TOTAL_RANGE) -> Column:
    """Check whether a game's total points are strictly within ``bounds``."""
    return strictly_between(F.col("total_points"), bounds)


def parse_game_dates(df: DataFrame) -> DataFrame:
    """Parse ``game_date`` as a date and drop rows where it is invalid."""
    return df.withColumn("game_date", parse_day(F.col("game_date"))).dropna(
        subset="game_date"
    )


def select_invalid_date_rows(df: DataFrame) -> DataFrame:
    """Return the rows that ``parse_game_dates`` drops, unchanged."""
    return df.filter(parse_day(F.col("game_date")).isNull())


def pair_games(history: DataFrame, own_seasons: bool = False) -> DataFrame:
    """Join home and away rows with valid dates on ``game_id`` and add the outcome columns.

    Unmatched rows are dropped and duplicate rows produce one game each. Date, season and league
    come from the home row. Ratings are included if present; ``own_seasons`` keeps the
    ``SEASON_COLUMN_BY_SIDE`` columns so that ratings can be joined later. Also supports streaming
    DataFrames.
    """
    home = parse_game_dates(history.filter(is_home()))
    away = parse_game_dates(history.filter(is_away()))
    stats = [
        "team_id",
        *(name for name in (*BOX_SCORE, *RATINGS) if name in history.columns),
    ]
    shared_columns = ["game_id", "game_date", "season", "league_id"]
    home = home.selectExpr(
        *shared_columns, *_alias_with_side_suffix(["log_id", *stats], "home")
    )
    away = away.selectExpr(
        "game_id", *_alias_with_side_suffix(["log_id", *stats, "season"], "away")
    )
    side_columns = [f"{name}_{side}" for side in SIDES for name in stats]
    if own_seasons:
        side_columns.append(SEASON_COLUMN_BY_SIDE["away"])
    return (
        home.join(away, "game_id")
        .select(*GAME_KEY, *shared_columns, *side_columns)
        .withColumns(outcome_columns())
    )


def load_games(
    history: DataFrame,
    plausible_total: tuple[int, int] = PLAUSIBLE_TOTAL_RANGE,
    own_seasons: bool = False,
) -> DataFrame:
    """Return paired games with a plausible total score, the input to every feature and report."""
    return pair_games(history, own_seasons).filter(has_plausible_total(plausible_total))


def build_wide_games(history: DataFrame) -> DataFrame:
    """Build a wide export table with all history columns per side, total points and the label.

    Unlike ``load_games``, this does not filter by date or score, and it treats any non-home
    matchup as away.
    """
    columns = [name for name in history.columns if name != "game_id"]
    home = history.filter(is_home()).selectExpr(
        "game_id", *_alias_with_side_suffix(columns, "home")
    )
    away = history.filter(~is_home()).selectExpr(
        "game_id", *_alias_with_side_suffix(columns, "away")
    )
    return home.join(away, "game_id").withColumns(outcome_columns()).drop("margin_home")


def outcome_columns() -> dict[str, Column]:
    """Return total points, home margin and the label, which is 0 for a tie or missing score."""
    home_points = F.col("pts_home").cast("bigint")
    away_points = F.col("pts_away").cast("bigint")
    return {
        "total_points": home_points + away_points,
        "margin_home": home_points - away_points,
        "home_win": F.when(home_points > away_points, 1).otherwise(0),
    }


def stat_column(stat: str, side: str) -> str:
    """Return the name of the game column that holds ``stat`` for ``side``."""
    return f"{stat}_{side}"


def explode_appearances(
    games: DataFrame,
    team_stats: Sequence[str] = (),
    resolve_column: Callable[[str, str], str] = stat_column,
) -> DataFrame:
    """Explode each game into two rows, one per team.

    Adds ``side``, ``side_no`` (0 for home), ``team_id``, ``opponent_id``, the team's ``margin``,
    ``win`` (1 if it outscored the opponent) and its ``team_stats``. Each stat is read from the
    column named by ``resolve_column`` and takes the place of a column of the same name.
    """

    def build_appearance(side_no: int) -> Column:
        side = SIDES[side_no]
        opponent_side = SIDES[1 - side_no]
        margin = -F.col("margin_home") if side_no else F.col("margin_home")
        columns = {
            "side": F.lit(side),
            "side_no": F.lit(side_no),
            "team_id": F.col(f"team_id_{side}"),
            "opponent_id": F.col(f"team_id_{opponent_side}"),
            "margin": margin,
            "win": (margin > 0).cast("int"),
            **{name: F.col(resolve_column(name, side)) for name in team_stats},
        }
        return F.struct(*(expr.alias(name) for name, expr in columns.items()))

    return games.select(
        "*", F.inline(F.array(build_appearance(0), build_appearance(1)))
    )


def _alias_with_side_suffix(columns: Sequence[str], side: str) -> list[str]:
    return [f"{name} AS {stat_column(name, side)}" for name in columns]
