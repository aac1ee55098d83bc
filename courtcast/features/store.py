"""A persisted feature table, updated incrementally from new and late-arriving logs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.features.form import (
    MODEL_MEASURES,
    select_form_inputs,
    measure_column,
    measure_side,
)
from courtcast.features.table import (
    FEATURE_COLUMNS,
    RATED_GAME_COLUMNS,
    filled_features,
)
from courtcast.history.games import GAME_KEY, SIDES, load_games
from courtcast.operators.joins import join_summary, sieve
from courtcast.operators.timeline import Timeline
from courtcast.sources import schemas
from courtcast.sources.keyed import KeyedTable
from courtcast.sources.scratch import materialize
from courtcast.sources.tables import empty_table

_CHANGE_TOLERANCE = 1e-9


class FeatureStore:
    """Manages the feature table stored at a given path.

    Each row also stores its form inputs and both sides' measures. A new game affects only the home
    team's home form and the away team's away form, so a refresh recomputes those from the stored
    inputs and upserts only the changed rows. Season ratings are assumed to be fixed; call
    ``rebuild`` if they change.
    """

    def __init__(self, spark: SparkSession, path: str):
        empty_inputs = _load_form_inputs(empty_table(spark, schemas.HISTORY))
        self._input_columns = empty_inputs.columns
        schema = _build_feature_rows(
            Timeline(empty_inputs, empty_inputs, size=0)
        ).schema
        self._table = KeyedTable(spark, path, schema, GAME_KEY)

    def rebuild(self, history: DataFrame) -> None:
        """Replace the table with the features of all games in ``history``."""
        self._table.replace(
            _build_feature_rows(Timeline.of(materialize(_load_form_inputs(history))))
        )

    def refresh(self, history: DataFrame, new_logs: DataFrame, revision: str) -> None:
        """Upsert the games that the rows in ``new_logs`` complete or duplicate.

        ``history`` contains both existing and new rows. The result matches a full rebuild. All
        changes are committed atomically, so a refresh can be rerun or restarted at any point.
        An empty table is backfilled from all of ``history``. ``revision`` identifies the refresh
        for ``read``.
        """
        stored = self._table.read()
        affected_logs = (
            history if stored.isEmpty() else _semi_join(history, new_logs, "game_id")
        )
        candidates = _load_form_inputs(affected_logs)
        new_games = materialize(candidates.join(stored, list(GAME_KEY), "left_anti"))
        if new_games.isEmpty():
            return

        games = stored.unionByName(new_games, allowMissingColumns=True)
        home_updates, away_updates = (
            self._measure_again(games, new_games, side) for side in SIDES
        )
        updates = materialize(home_updates.join(away_updates, list(GAME_KEY), "full"))
        changed_games = sieve(games, updates, GAME_KEY).join(updates, list(GAME_KEY))
        changed_games = changed_games.withColumns(
            {**_current_measures("home"), **_current_measures("away")}
        )
        features = filled_features()
        change_metadata = {
            "change_kind": _classify_change(features),
            "revision": F.lit(revision),
        }
        self._table.upsert(changed_games.withColumns({**change_metadata, **features}))

    def read(self, revision: str | None = None) -> DataFrame:
        """Read the feature table.

        If the latest ``revision`` is given, ``change_kind`` marks each row as ``inserted``,
        ``updated`` or ``unchanged`` by that refresh.
        """
        stored = self._table.read()
        if revision is None:
            return stored.select(*FEATURE_COLUMNS)
        change_kind = F.when(
            F.col("revision") == revision, F.col("change_kind")
        ).otherwise("unchanged")
        return stored.select(*FEATURE_COLUMNS, change_kind.alias("change_kind"))

    def _measure_again(
        self, games: DataFrame, new_games: DataFrame, side: str
    ) -> DataFrame:
        """Recompute one side's measures and return them as a struct for new or changed games."""
        affected_games = sieve(games, new_games, [f"team_id_{side}"])
        inputs = affected_games.select(
            *self._input_columns, F.struct(*_measure_columns(side)).alias("stored")
        )
        form = measure_side(Timeline.of(inputs), side, MODEL_MEASURES).rows
        # A new game has no stored measures, so it always counts as changed.
        recomputed = F.struct(*_measure_columns(side))
        return form.filter(recomputed != F.col("stored")).select(
            *GAME_KEY, recomputed.alias(f"fresh_{side}")
        )


def _load_form_inputs(history: DataFrame) -> DataFrame:
    return select_form_inputs(load_games(history), MODEL_MEASURES, RATED_GAME_COLUMNS)


def _semi_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of ``left`` whose ``join_key`` occurs in ``right``."""
    distinct_keys = right.select(join_key).distinct()
    return join_summary(
        sieve(left, right, [join_key]), distinct_keys, [join_key], "left_semi"
    )


def _build_feature_rows(timeline: Timeline) -> DataFrame:
    for side in SIDES:
        timeline = measure_side(timeline, side, MODEL_MEASURES)
    change_metadata = {"change_kind": F.lit("unchanged"), "revision": F.lit("")}
    return timeline.rows.withColumns({**filled_features(), **change_metadata})


def _measure_columns(side: str) -> list[str]:
    return [measure_column(name, side) for name in MODEL_MEASURES]


def _current_measures(side: str) -> dict[str, Column]:
    """Return a side's recomputed measures, falling back to the stored values."""
    recomputed = F.col(f"fresh_{side}")
    names = _measure_columns(side)
    return {
        name: F.when(recomputed.isNotNull(), recomputed[name]).otherwise(F.col(name))
        for name in names
    }


def _classify_change(features: dict[str, Column]) -> Column:
    """Classify a row by comparing ``features`` with its stored values; a null revision is an insert."""
    max_abs_diff = F.greatest(
        *(F.abs(value - F.col(name)) for name, value in features.items())
    )
    return (
        F.when(F.col("revision").isNull(), "inserted")
        .when(max_abs_diff > _CHANGE_TOLERANCE, "updated")
        .otherwise("unchanged")
    )
