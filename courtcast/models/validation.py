"""Walk-forward validation: each fold is tested on games that follow all of its training games."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.history.games import GAME_ORDER
from courtcast.models.classifiers import score
from courtcast.models.concurrency import side_by_side
from courtcast.models.passes import shared_passes
from courtcast.operators.metrics import forecast_metrics
from courtcast.operators.timeline import RunningCount, Timeline
from courtcast.sources.scratch import materialize

FOLD_METRICS = ("accuracy", "log_loss", "roc_auc", "avg_prob", "std_prob")


@dataclass(frozen=True)
class Folds:
    """A dataset split into expanding-window folds.

    Attributes:
        rows: the data with ``row_pos``, a zero-based chronological index, and ``test_fold``, which
            is null for the initial training-only rows.
        starts: the position of each fold's first test row, which is also its training set size.
    """

    rows: DataFrame
    starts: list[int]


def split_folds(df: DataFrame, num_folds: int = 5) -> Folds:
    """Split games with odds into an initial training block and ``num_folds`` test blocks.

    Test blocks are assigned by row position and are equal in size, so a boundary may fall within a
    day. If there are fewer rows than blocks, the result has no folds and no rows.
    """
    timeline = Timeline.of(materialize(df))
    test_size = timeline.size // (num_folds + 1)
    test_start = timeline.size - num_folds * test_size
    numbered_df = timeline.measure(
        [], [*GAME_ORDER, "odds_id"], {"row_pos": RunningCount()}
    ).rows
    position = F.col("row_pos") - 1
    fold = F.when(
        position >= test_start,
        F.floor(F.try_divide(position - test_start, F.lit(test_size))) + 1,
    )
    folds_df = numbered_df.withColumns(
        {"row_pos": position, "test_fold": fold.cast("int")}
    )
    if test_size == 0:
        return Folds(folds_df.filter(F.lit(False)), [])
    return Folds(
        folds_df, [test_start + index * test_size for index in range(num_folds)]
    )


def score_out_of_fold(
    folds: Folds, fit: Callable[[DataFrame], PipelineModel | None]
) -> Folds:
    """Score each fold's test rows with a new model fitted on all preceding rows.

    Folds are fitted concurrently. If a fold cannot be fitted, its test rows are returned unscored.
    """
    df = materialize(folds.rows)

    def fit_and_score(fold: int, start: int) -> DataFrame:
        model = fit(df.filter(F.col("row_pos") < start))
        test_df = df.filter(F.col("test_fold") == fold)
        return test_df if model is None else score(model, test_df)

    tasks = [
        partial(fit_and_score, fold, start)
        for fold, start in enumerate(folds.starts, start=1)
    ]
    with shared_passes():
        scored_dfs = [score(None, df), *side_by_side(df.sparkSession, tasks)]
    return Folds(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scored_dfs),
        folds.starts,
    )


def fold_metrics(folds: Folds, prob_col: str = "model_prob") -> DataFrame:
    """Return each fold's train and test sizes and its test metrics for ``prob_col``."""
    test_df = folds.rows.filter(F.col("test_fold").isNotNull())
    return forecast_metrics(test_df, prob_col, by=["test_fold"]).select(
        F.col("test_fold").alias("fold"),
        F.lit(folds.starts)
        .cast("array<bigint>")[F.col("test_fold") - 1]
        .alias("train_rows"),
        F.col("games").alias("test_rows"),
        *FOLD_METRICS,
    )


def summarize_fold_metrics(metrics_df: DataFrame) -> DataFrame:
    """Return one row of metric means and sample standard deviations of accuracy and log loss."""
    return metrics_df.agg(
        F.count("*").cast("int").alias("folds"),
        *(F.avg(name).alias(f"mean_{name}") for name in FOLD_METRICS),
        *(
            F.stddev_samp(name).alias(f"std_{name}")
            for name in ("accuracy", "log_loss")
        ),
    )
