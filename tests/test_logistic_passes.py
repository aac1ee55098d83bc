"""Check how many passes logistic regression makes over its input."""

import pytest
from pyspark.sql import functions as F

from courtcast.models.dataset import FEATURES, LABEL
from courtcast.models.logistic import fit_logistic_models


def test_fit_scans_input_at_most_twice(spark):
    sc = spark.sparkContext
    rows_read = sc.accumulator(0)
    cached_rdd_ids = set(sc._jsc.getPersistentRDDs())

    @F.udf("int")
    def count_reads(label):
        rows_read.add(1)
        return label

    # Synthetic data: the home team tends to win if the market favours it.
    feature_cols = {
        name: F.sin(F.col("id") * (index + 1)) for index, name in enumerate(FEATURES)
    }
    home_win = (feature_cols["market_prob"] > F.cos(F.col("id") * 0.37)).cast("int")
    df = spark.range(500, numPartitions=3).withColumns(
        {**feature_cols, LABEL: count_reads(home_win)}
    )
    (model,) = fit_logistic_models(df, [FEATURES])
    assert 500 <= rows_read.value <= 2 * 500
    assert set(sc._jsc.getPersistentRDDs()) <= cached_rdd_ids

    scored = model.copy({model.outputCol: "chance"}).transform(df)
    (residual_sum,) = scored.agg(F.sum(F.col("chance") - F.col(LABEL))).first()
    assert residual_sum == pytest.approx(0, abs=1e-9)
