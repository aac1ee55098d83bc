"""Shared input datasets for the queries, derived directly from the raw tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from courtcast.betting.edges import add_market_edges
from courtcast.defaults import SPLIT_DATE
from courtcast.features.differences import measure_difference
from courtcast.features.form import (
    MODEL_MEASURES,
    measure_column,
    measured,
    compute_home_away_form,
)
from courtcast.features.table import RATED_GAME_COLUMNS, build_game_features
from courtcast.functions.numbers import finite_or_zero
from courtcast.history.games import FIXTURE_COLUMNS, SIDES, load_games
from courtcast.history.logs import RATINGS, attach_ratings, select_logs
from courtcast.jobs.history import collect_history
from courtcast.market.historical import merge_odds, filter_priced
from courtcast.models.dataset import (
    FEATURES,
    LABEL,
    ROW_IDS,
    split_rows,
    training_set,
    with_split,
)
from courtcast.models.forecasters import rating_forecast
from courtcast.models.validation import Folds, split_folds
from courtcast.serving.snapshots import SNAPSHOT_FORM
from courtcast.sources.scratch import materialize, create_scratch_output_path
from courtcast.sources.tables import Tables


class Inputs(Tables):
    """Raw and derived datasets for a data directory. Each method reads only the tables it needs."""

    def logs(self) -> DataFrame:
        """Return the team game logs without ratings."""
        return select_logs(self.read("team_game_logs"))

    def history(self) -> DataFrame:
        """Return the team game logs joined with season ratings."""
        return attach_ratings(self.logs(), self.read("season_ratings"))

    def store_history(self) -> str:
        """Run the history collection job and return its scratch output path."""
        path = create_scratch_output_path(self.spark)
        collect_history(self, path)
        return path

    def games(self, own_seasons: bool = False) -> DataFrame:
        """Return games without ratings."""
        return load_games(self.logs(), own_seasons=own_seasons)

    def rated_games(self) -> DataFrame:
        """Return games with home and away team ratings."""
        return load_games(self.history())

    def with_odds(self, games: DataFrame, keep_unquoted: bool = True) -> DataFrame:
        """Join ``games`` with the historical odds."""
        tables = map(self.read, ("historical_odds", "teams", "team_aliases"))
        return merge_odds(games, *tables, keep_unquoted=keep_unquoted)

    def priced_games(self) -> DataFrame:
        """Return the training set rows without the history features."""
        return with_split(filter_priced(self.with_odds(self.games())))

    def priced_folds(self) -> Folds:
        """Split the held-out priced games into walk-forward folds, without history features."""
        _, test_df = split_rows(self.priced_games())
        return split_folds(test_df.select(*ROW_IDS, "game_date", LABEL, "market_prob"))

    def training_set(
        self, split_date: date = SPLIT_DATE, games: DataFrame | None = None
    ) -> DataFrame:
        """Return priced games with all model features. Pass ``games`` to reuse paired logs."""
        games = self.games(own_seasons=True) if games is None else games
        features = build_game_features(games, ratings=self.read("season_ratings"))
        return training_set(self.with_odds(features, keep_unquoted=False), split_date)

    def stored_training_set(
        self, extra_columns: Sequence[str] = (), games: DataFrame | None = None
    ) -> DataFrame:
        """Materialize the training set's model columns and ``extra_columns`` for repeated scans."""
        columns = [
            *ROW_IDS,
            "game_date",
            "data_split",
            LABEL,
            *FEATURES,
            *extra_columns,
        ]
        return materialize(self.training_set(games=games).select(*columns))

    def stored_train_rows(self, features: DataFrame | None = None) -> DataFrame:
        """Materialize only the train split. Pass ``features`` to avoid recomputing them."""
        if features is None:
            games = self.games(own_seasons=True)
            ratings = self.read("season_ratings")
            features = build_game_features(games, ratings=ratings, before=SPLIT_DATE)
        train_features = features.filter(features.game_date < SPLIT_DATE)
        train_df = training_set(self.with_odds(train_features, keep_unquoted=False))
        return materialize(train_df.select(*ROW_IDS, LABEL, *FEATURES))

    def stored_form(self) -> DataFrame:
        """Materialize rated games with form measures for reuse by both features and snapshots."""
        games = self.games(own_seasons=True)
        ratings = self.read("season_ratings")
        game_columns = [*FIXTURE_COLUMNS, "margin_home", LABEL]
        form = compute_home_away_form(
            games, MODEL_MEASURES, game_columns, ratings=ratings
        )
        measures = [*RATINGS, *MODEL_MEASURES]
        side_columns = [
            measure_column(name, side) for side in SIDES for name in measures
        ]
        return materialize(form.select(*game_columns, *side_columns))

    def rating_edges(self) -> DataFrame:
        """Compute market edges for the fixed rating forecast, which needs no window features."""
        power_diff = finite_or_zero(measure_difference("net_rating", measured))
        games = self.rated_games().withColumn("power_diff", power_diff)
        return add_market_edges(
            with_split(filter_priced(self.with_odds(games))), rating_forecast
        )

    def snapshot_form(self) -> DataFrame:
        """Return games with the form measures used to build team snapshots."""
        return compute_home_away_form(
            self.rated_games(), SNAPSHOT_FORM, RATED_GAME_COLUMNS
        )
