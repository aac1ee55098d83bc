"""Per-league baseline models, kept in a DataFrame because there are too many to collect."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.numbers import strictly_between
from courtcast.models import newton
from courtcast.models.classifiers import fit_logistic, score
from courtcast.models.dataset import FEATURES, LABEL, ROW_KEY
from courtcast.models.logistic import win_probability
from courtcast.models.scaling import moments, scaled_features
from courtcast.sources.scratch import WorkingTables

_SOLVER_STATE_SCHEMA = (
    "league_id bigint, shards bigint, weights array<double>, accepted array<double>, "
    "loss double, settled boolean"
)
# A shard is held in a Python worker's memory, at about 130 bytes per row.
SHARD_ROWS = 100_000


def score_by_league(
    train: DataFrame, test: DataFrame, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Add ``model_scope``, ``train_rows`` and ``model_prob`` to a materialized test set.

    Leagues with both classes in their training data use their own model, with scope ``league``.
    The rest fall back to a baseline model fitted on all leagues, with scope ``pooled``.
    """
    models = fit_league_models(train, shard_rows)
    prob = win_probability(
        scaled_features(F.col("means"), F.col("deviations")), F.col("weights")
    )
    league_scored = test.join(models, "league_id").select(
        *test.columns,
        F.lit("league").alias("model_scope"),
        "train_rows",
        prob.alias("model_prob"),
    )
    unmatched = test.join(models, "league_id", "left_anti")
    if unmatched.isEmpty():
        return league_scored
    pooled_scored = score(fit_logistic(train), unmatched).withColumns(
        {
            "model_scope": F.lit("pooled"),
            "train_rows": F.lit(train.count()).cast("bigint"),
        }
    )
    return league_scored.unionByName(pooled_scored.select(*league_scored.columns))


def fit_league_models(train: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Fit per-league models, returning ``train_rows``, ``means``, ``deviations`` and ``weights``.

    Only leagues with both classes are fitted. Each is hashed into shards of about ``shard_rows``
    rows. Newton steps run for all leagues together, aggregating over shards, until convergence.
    """
    with WorkingTables(train.sparkSession) as scratch:
        league_stats = scratch.store(
            train.groupBy("league_id")
            .agg(
                F.count("*").alias("train_rows"),
                F.avg(LABEL).alias("win_rate"),
                *moments(),
            )
            .where(strictly_between(F.col("win_rate"), (0, 1)))
            .withColumn("shards", F.ceil(F.col("train_rows") / shard_rows))
        )
        shard = F.pmod(F.xxhash64(*ROW_KEY), F.col("shards")).alias("shard")
        sharded = scratch.store(
            train.join(league_stats, "league_id")
            .withColumns(scaled_features(F.col("means"), F.col("deviations")))
            .select("league_id", shard, LABEL, *FEATURES)
        )
        initial = newton.init_solver_state(np.zeros(len(FEATURES) + 1))
        states = league_stats.select(
            "league_id",
            "shards",
            *(F.lit(value).alias(name) for name, value in initial.items()),
        )
        for _ in range(newton.MAX_STEPS):
            unconverged = states.where(~F.col("settled"))
            if unconverged.isEmpty():
                models = league_stats.join(
                    states.select("league_id", "weights"), "league_id"
                )
                return scratch.keep(scratch.store(models.drop("win_rate", "shards")))
            updated = _run_newton_step(sharded, unconverged).unionByName(
                states.where("settled")
            )
            previous_states, states = states, scratch.store(updated)
            scratch.release(previous_states)
    raise ArithmeticError(f"No convergence within {newton.MAX_STEPS} steps")


def _run_newton_step(sharded: DataFrame, states: DataFrame) -> DataFrame:
    """Advance each league's solver state by one Newton step."""

    def aggregate_shard(pdf: pd.DataFrame) -> pd.DataFrame:
        inputs = newton.with_intercept(pdf[list(FEATURES)].to_numpy())
        terms = newton.loss_terms(inputs, pdf[LABEL].to_numpy(), pdf["weights"].iloc[0])
        return pdf[["league_id"]].iloc[:1].assign(terms=[terms])

    def update_state(shards: pd.DataFrame) -> pd.DataFrame:
        state = shards.drop(columns="terms").iloc[0].to_dict()
        return pd.DataFrame(
            [{**state, **newton.newton_step(state, shards["terms"].sum())}]
        )

    # Joining on league alone would cause skew by sending all of a league's shards to one partition.
    shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    return (
        sharded.join(
            states.select("league_id", shard_ids, "weights"), ["league_id", "shard"]
        )
        .groupBy("league_id", "shard")
        .applyInPandas(aggregate_shard, "league_id bigint, terms array<double>")
        .join(states, "league_id")
        .groupBy("league_id")
        .applyInPandas(update_state, _SOLVER_STATE_SCHEMA)
    )
