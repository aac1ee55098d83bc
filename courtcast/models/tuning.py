"""Tune the ensemble's tree hyperparameters and voting weights with walk-forward validation."""

from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.models.classifiers import (
    Member,
    boosted_member,
    fit_members,
    forest_member,
    logistic_member,
)
from courtcast.models.dataset import LABEL
from courtcast.models.settings import Boosting, Ensemble, Forest
from courtcast.models.validation import split_folds, score_out_of_fold
from courtcast.models.vote import weighted_mean
from courtcast.operators.metrics import forecast_metrics
from courtcast.sources.scratch import materialize

_LEADERBOARD_SCHEMA = (
    "candidate_rank int, boosted_trees int, boosted_depth int, learning_rate double, "
    "forest_trees int, forest_depth int, logistic_weight double, boosted_weight double, "
    "forest_weight double, folds int, mean_log_loss double, std_log_loss double, "
    "mean_accuracy double, mean_roc_auc double, is_best boolean"
)


@dataclass(frozen=True)
class SearchSpace:
    """The hyperparameter grid to search. The default grid includes the default ensemble."""

    boosting: tuple[Boosting, ...] = (
        Ensemble().boosting,
        Boosting(trees=100, depth=2, learning_rate=0.05, sampling=0.8),
    )
    forests: tuple[Forest, ...] = (
        Forest(),
        Forest(trees=100, depth=4),
        Forest(trees=300, depth=7),
    )
    weights: tuple[tuple[float, float, float], ...] = (
        Ensemble().weights,
        (1.0, 1.0, 1.0),
        (3.0, 1.0, 2.0),
        (4.0, 1.0, 1.0),
    )
    folds: int = 5

    def candidates(self) -> list[Ensemble]:
        """Return every hyperparameter combination in the grid."""
        return [
            Ensemble(*params)
            for params in product(self.boosting, self.forests, self.weights)
        ]


@dataclass(frozen=True)
class TuningResult:
    """Candidates ranked by mean log loss, and the best one (None if no fold could be fitted)."""

    leaderboard: DataFrame
    best: Ensemble | None


def tune_ensemble(
    train_df: DataFrame, space: SearchSpace = SearchSpace()
) -> TuningResult:
    """Evaluate every candidate on walk-forward folds of ``train_df``.

    Each member configuration is fitted once per fold. Candidates are scored as weighted means of
    the materialized member probabilities, so extra combinations require no extra fits.
    """
    members = _build_members(space)
    candidates = space.candidates()
    scored_df = score_out_of_fold(
        split_folds(train_df, space.folds), partial(fit_members, members=members)
    ).rows
    prob_cols = [f"{name}_prob" for name in members]

    results = []
    if set(prob_cols) <= set(scored_df.columns):
        candidate_probs = F.array(
            *(_soft_vote(space, candidate) for candidate in candidates)
        )
        forecasts_df = (
            materialize(scored_df.select("test_fold", LABEL, *prob_cols))
            .dropna()
            .select(
                "test_fold",
                LABEL,
                F.posexplode(candidate_probs).alias("candidate", "model_prob"),
            )
        )
        results = (
            forecast_metrics(forecasts_df, "model_prob", by=["candidate", "test_fold"])
            .groupBy("candidate")
            .agg(
                F.count("*"),
                F.avg("log_loss").alias("mean_log_loss"),
                F.stddev_samp("log_loss"),
                F.avg("accuracy"),
                F.avg("roc_auc"),
            )
            .orderBy("mean_log_loss", "candidate")
            .collect()
        )
    leaderboard = [
        (rank, *_candidate_params(candidates[index]), *metrics, rank == 1)
        for rank, (index, *metrics) in enumerate(results, start=1)
    ]
    best = candidates[results[0].candidate] if results else None
    return TuningResult(
        train_df.sparkSession.createDataFrame(leaderboard, _LEADERBOARD_SCHEMA), best
    )


def _build_members(space: SearchSpace) -> dict[str, Member]:
    return {
        "logistic": logistic_member,
        **{
            f"boosted{n}": partial(boosted_member, params)
            for n, params in enumerate(space.boosting)
        },
        **{
            f"forest{n}": partial(forest_member, params)
            for n, params in enumerate(space.forests)
        },
    }


def _soft_vote(space: SearchSpace, candidate: Ensemble) -> Column:
    member_names = [
        "logistic",
        f"boosted{space.boosting.index(candidate.boosting)}",
        f"forest{space.forests.index(candidate.forest)}",
    ]
    return weighted_mean(
        [F.col(f"{name}_prob") for name in member_names], list(candidate.weights)
    )


def _candidate_params(candidate: Ensemble) -> tuple:
    boosting = candidate.boosting
    forest = candidate.forest
    tree_params = (
        boosting.trees,
        boosting.depth,
        boosting.learning_rate,
        forest.trees,
        forest.depth,
    )
    return (*tree_params, *map(float, candidate.weights))
