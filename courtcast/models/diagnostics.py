"""Baseline model diagnostics: feature ablation and the effect of look-ahead leakage."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.models.classifiers import fit_logistic, score
from courtcast.models.concurrency import side_by_side
from courtcast.models.dataset import FEATURES, LABEL, count_trainable_rows, split_rows
from courtcast.models.logistic import fit_logistic_models, win_probability
from courtcast.operators.metrics import forecast_metrics
from courtcast.sources.tables import empty_table

_METRICS_SCHEMA = "train_rows bigint, test_rows bigint, log_loss double, roc_auc double"


def feature_ablation(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return baseline test metrics with each feature dropped in turn; ``none`` is the full model.

    All fifteen models are fitted in a few shared passes and scored in a single pass.
    """
    n_rows = count_trainable_rows(train)
    if n_rows == 0:
        return empty_table(
            train.sparkSession, f"dropped_feature string, {_METRICS_SCHEMA}"
        )
    dropped = [*FEATURES, "none"]
    subsets = [[feature for feature in FEATURES if feature != name] for name in dropped]
    models = fit_logistic_models(train, subsets)

    variants = F.posexplode(F.array(*(model.weight_array() for model in models)))
    prob = win_probability({name: F.col(name) for name in FEATURES}, F.col("weights"))
    scaled = test.withColumns(models[0].scaled_inputs())
    scored = scaled.select("*", variants.alias("variant", "weights")).withColumn(
        "chance", prob
    )
    # Every forecast is shuffled and sorted, so identify variants by index rather than by name.
    return forecast_metrics(scored, "chance", by=["variant"]).select(
        F.lit(dropped)[F.col("variant")].alias("dropped_feature"),
        F.lit(n_rows).cast("bigint").alias("train_rows"),
        F.col("games").alias("test_rows"),
        "log_loss",
        "roc_auc",
    )


def compare_feature_sets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the baseline model's test metrics for each named, materialized dataset."""

    def fit_and_score(name: str, dataset: DataFrame) -> DataFrame:
        train, test = split_rows(dataset)
        return score(fit_logistic(train), test).select(
            F.lit(name).alias("feature_set"),
            F.lit(train.count()).alias("train_rows"),
            LABEL,
            "model_prob",
        )

    spark = next(iter(datasets.values())).sparkSession
    scored = side_by_side(
        spark, [partial(fit_and_score, *item) for item in datasets.items()]
    )
    return _evaluate_variants(reduce(DataFrame.unionByName, scored), "feature_set")


def _evaluate_variants(scored: DataFrame, variant_col: str) -> DataFrame:
    return forecast_metrics(
        scored, "model_prob", by=[variant_col, "train_rows"]
    ).select(
        variant_col,
        F.col("train_rows").cast("bigint"),
        F.col("games").alias("test_rows"),
        "log_loss",
        "roc_auc",
    )
