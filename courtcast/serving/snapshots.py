"""Snapshots of each team's latest measures, and the serving features built from them.

A snapshot holds a team's form going into its last game, for the side (home or away) it played.
Training instead uses the form going into the target game, for the team's side in that game;
``serving_skew`` measures the resulting training-serving skew.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.features.differences import HISTORY_FEATURES, history_features
from courtcast.features.form import (
    MODEL_MEANS,
    ROLLING_MEANS,
    DAYS_PER_WEEK,
    FormOptions,
    select_form_inputs,
    measure_column,
)
from courtcast.features.table import RATED_GAME_COLUMNS
from courtcast.functions.numbers import finite_or_zero
from courtcast.history.games import GAME_KEY, GAME_ORDER, explode_appearances
from courtcast.history.logs import RATINGS
from courtcast.operators.joins import join_summary, sieve, latest_state_before
from courtcast.operators.latest import last_per_key
from courtcast.serving.slate import SLATE_TEAM_COLUMNS
from courtcast.sources.scratch import materialize

# Form measures required to build snapshots from a table, in addition to the ratings.
SNAPSHOT_FORM = (
    *(name for name in MODEL_MEANS if name != "win_last5"),
    "games_last7",
    "win_last5",
)

_MEASURES = (*RATINGS, *SNAPSHOT_FORM)
_ROLE_KEY = ["team_id", "side"]


def team_snapshots(
    games: DataFrame,
    day: date,
    teams: DataFrame | None = None,
    options: FormOptions = FormOptions(),
) -> DataFrame:
    """Return each team's last rated game before ``day``, with its rest days and measures.

    The input is first filtered by date and ``teams``, then materialized so that games are paired
    only once. Only the last few games and the daily game counts per team and side are shuffled,
    so a long history does not add to the sort.
    """
    stats = list(
        dict.fromkeys([*RATINGS, *(ROLLING_MEANS[name].stat for name in MODEL_MEANS)])
    )
    past = games.filter(F.col("game_date") < day)
    sides = explode_appearances(
        select_form_inputs(past, MODEL_MEANS, RATED_GAME_COLUMNS, options), stats
    )
    sides = sides.select(*_ROLE_KEY, *GAME_ORDER, *stats)
    if teams is not None:
        sides = sides.join(teams, "team_id", "left_semi")
    sides = materialize(sides)
    side_snapshots = _latest_form(sides).join(_latest_load(sides, options), _ROLE_KEY)
    filled = side_snapshots.withColumns(
        {name: finite_or_zero(F.col(name)) for name in _MEASURES}
    )
    latest = _latest(filled, ["team_id"])
    rest_days = F.datediff(F.lit(day), "last_game_date").alias("rest_days")
    return latest.select(
        "team_id", "side", "last_game_id", "last_game_date", rest_days, *_MEASURES
    )


def slate_snapshots(
    games: DataFrame, day: date, slate: DataFrame, options: FormOptions = FormOptions()
) -> DataFrame:
    """Build snapshots for the teams in ``slate``, materialized for the home and away joins."""
    teams = slate.select(
        F.explode(F.array(*SLATE_TEAM_COLUMNS.values())).alias("team_id")
    )
    return materialize(team_snapshots(games, day, teams, options))


def with_features(slate: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``has_history`` and the history features, which are null unless both teams have history.

    If ``snapshots`` has a ``game_date`` column, it is included in the join key.
    """
    date_key = ["game_date"] if "game_date" in snapshots.columns else []
    joined = slate
    for side, team_col in SLATE_TEAM_COLUMNS.items():
        snapshot = F.struct("rest_days", *_MEASURES).alias(side)
        side_snapshots = snapshots.select(
            F.col("team_id").alias(team_col), *date_key, snapshot
        )
        joined = join_summary(joined, side_snapshots, [team_col, *date_key])
    features = history_features(lambda measure, side: F.col(side)[measure])
    return joined.select(
        *slate.columns,
        (F.col("home").isNotNull() & F.col("away").isNotNull()).alias("has_history"),
        *(value.alias(name) for name, value in features.items()),
    )


def history_gaps(slate: DataFrame, games: DataFrame, day: date) -> DataFrame:
    """Return the slate sides that block a forecast, with reason ``no_team`` or ``no_games``."""
    known_teams = (
        explode_appearances(games.filter(F.col("game_date") < day))
        .select("team_id")
        .distinct()
    )
    teams = slate.withColumnsRenamed(
        {team_col: side for side, team_col in SLATE_TEAM_COLUMNS.items()}
    )
    sides = teams.unpivot("game_id", list(SLATE_TEAM_COLUMNS), "side", "team_id")
    reason = F.when(F.col("team_id").isNull(), "no_team").otherwise("no_games")
    return join_summary(sides, known_teams, ["team_id"], "left_anti").select(
        "game_id", "side", "team_id", reason.alias("reason")
    )


def backfill_features(
    announced: DataFrame, form: DataFrame, is_stored: bool = False
) -> DataFrame:
    """Apply ``with_features`` to all announced games, each as of the start of its game date.

    If ``is_stored``, ``form`` is scanned an extra time to avoid sorting its older history.
    """
    # Only a team's last game before the first announced date matters, so clamp earlier dates to
    # the day before it, which lets those games be reduced to one row before the shuffle.
    cutoff_date = announced.agg(F.date_sub(F.min("game_date"), 1)).first()[0]
    sides = _unpivot_sides(form).withColumn(
        "game_date", F.greatest("last_game_date", F.lit(cutoff_date))
    )
    if is_stored:
        sides = _prune_stale_snapshots(sides, cutoff_date)
    daily = _latest(sides, ["team_id", "game_date"]).drop(
        "side", "last_game_id", *GAME_KEY
    )
    teams = F.explode(F.array(*SLATE_TEAM_COLUMNS.values())).alias("team_id")
    snapshots = latest_state_before(
        announced.select(teams, "game_date"), daily, "team_id", "game_date"
    )
    with_rest_days = snapshots.withColumn(
        "rest_days", F.datediff("game_date", "last_game_date")
    )
    return with_features(announced, materialize(with_rest_days))


def serving_skew(backfilled: DataFrame, features: DataFrame) -> DataFrame:
    """Compute each feature's training and serving means and absolute gaps over the same games."""
    join_keys = ["game_id", "game_date", "team_id_home", "team_id_away"]
    values = F.struct(*HISTORY_FEATURES)
    served = (
        backfilled.filter("has_history")
        .withColumnsRenamed(
            {
                team_col: f"team_id_{side}"
                for side, team_col in SLATE_TEAM_COLUMNS.items()
            }
        )
        .select(*join_keys, values.alias("serving"))
    )
    pairs = features.select(*join_keys, values.alias("training")).join(
        served, join_keys
    )

    def summarize_skew(feature: str) -> Column:
        training = F.col("training")[feature]
        serving = F.col("serving")[feature]
        return F.struct(
            F.lit(feature).alias("feature"),
            F.count("*").alias("pairs"),
            F.avg(training).alias("mean_training"),
            F.avg(serving).alias("mean_serving"),
            F.avg(F.abs(training - serving)).alias("mean_abs_gap"),
            F.max(F.abs(training - serving)).alias("max_abs_gap"),
        )

    metrics = pairs.agg(
        F.array(*map(summarize_skew, HISTORY_FEATURES)).alias("figures")
    )
    return metrics.select(F.inline("figures"))


def _latest_form(sides: DataFrame) -> DataFrame:
    """Return the last game per team and side, with its ratings and pre-game rolling means."""
    newest_first = Window.partitionBy(*_ROLE_KEY).orderBy(*map(F.desc, GAME_ORDER))
    rank = F.col("place")
    lookback = max(ROLLING_MEANS[name].games for name in MODEL_MEANS)

    def latest_value(name: str) -> Column:
        return F.max(F.when(rank == 1, F.col(name)))

    def lagged_mean(stat: str, games: int, min_values: int) -> Column:
        value = F.when(rank.between(2, games + 1), F.col(stat))
        return F.when(F.count(value) >= min_values, F.avg(value))

    recent = sides.withColumn("place", F.row_number().over(newest_first)).filter(
        rank <= lookback + 1
    )
    return recent.groupBy(*_ROLE_KEY).agg(
        latest_value("game_id").alias("last_game_id"),
        latest_value("game_date").alias("last_game_date"),
        *(latest_value(name).alias(name) for name in (*GAME_KEY, *RATINGS)),
        *(lagged_mean(*ROLLING_MEANS[name]).alias(name) for name in MODEL_MEANS),
    )


def _latest_load(sides: DataFrame, options: FormOptions) -> DataFrame:
    """Compute ``games_last7`` for the last game per team and side, as ``FormOptions`` defines."""
    last_day = F.max("game_date").over(Window.partitionBy(*_ROLE_KEY))
    daily = sides.groupBy(*_ROLE_KEY, "game_date").count()
    daily = daily.withColumn("age", F.datediff(last_day, "game_date"))
    min_age = int(options.prior_days_only)
    n_games = F.sum(
        F.when(
            F.col("age").between(min_age, min_age + DAYS_PER_WEEK - 1), F.col("count")
        )
    )
    if not options.prior_days_only:
        n_games -= (F.max("age") < DAYS_PER_WEEK).cast("int")
    return daily.groupBy(*_ROLE_KEY).agg(n_games.alias("games_last7"))


def _unpivot_sides(form: DataFrame) -> DataFrame:
    """Unpivot each game into one candidate snapshot per side, filling missing measures with 0."""
    return explode_appearances(form, _MEASURES, measure_column).select(
        "team_id",
        "side",
        F.col("game_id").alias("last_game_id"),
        F.col("game_date").alias("last_game_date"),
        *GAME_KEY,
        *(finite_or_zero(F.col(name)).alias(name) for name in _MEASURES),
    )


def _prune_stale_snapshots(sides: DataFrame, cutoff_date: date | None) -> DataFrame:
    """Drop nearly all snapshots superseded as of ``cutoff_date``, without shuffling ``sides``."""
    day = F.least("last_game_date", F.date_add(F.lit(cutoff_date), 1))
    dated = sides.withColumn("_day", day)
    periods = dated.groupBy("team_id", F.col("_day") > F.lit(cutoff_date))
    last_days = periods.agg(F.max("_day").alias("_day"))
    return sieve(dated, last_days, ["team_id", "_day"]).drop("_day")


def _latest(sides: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest row per key in game order, preferring home if a team is on both sides."""
    order = ["last_game_date", "last_game_id", *GAME_KEY, F.col("side") == "home"]
    return last_per_key(sides, keys, order)
