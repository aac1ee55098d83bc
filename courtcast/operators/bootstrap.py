"""Bootstrap confidence interval for a mean, without duplicating the rows for each resample."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.defaults import SEED

_UNIT = 2.0**-24


def bootstrap_mean(
    df: DataFrame,
    column: str,
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return one row with ``count``, ``mean`` and percentile interval bounds ``low`` and ``high``.

    A Poisson bootstrap gives each row a Poisson(1) weight per resample, so ``n`` equal values have
    a combined Poisson(n) weight and only distinct values need draws. Each value seeds its own
    generator and totals use fixed-point integers, so results do not depend on partitioning. Each
    task emits only one row of partial sums per resample.
    """

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the weight and coarse and fine sums of the original sample, then each resample."""
        totals = np.zeros((3, resamples + 1), np.int64)
        for batch in batches:
            values = batch["value"].to_numpy()
            counts = batch["count"].to_pylist()
            coarse, remainder = np.divmod(values, _UNIT)
            terms = np.column_stack(
                [np.ones(len(values)), coarse, np.rint(remainder / _UNIT**2)]
            )
            for value_bits, count, term in zip(
                values.view(np.uint64).tolist(), counts, terms
            ):
                weights = np.random.default_rng([seed, value_bits]).poisson(
                    count, resamples
                )
                totals += np.outer(term.astype(np.int64), np.append(count, weights))
        names = ["resample", "weight", "coarse", "fine"]
        yield pa.record_batch([np.arange(resamples + 1), *totals], names)

    def exact_sum(name: str) -> Column:
        return F.sum(F.col(name).cast("decimal(38, 0)")).cast("double")

    value_counts_df = (
        df.groupBy(F.col(column).cast("double").alias("value")).count().dropna()
    )
    partial_sums_df = value_counts_df.mapInArrow(
        resample_partition, "resample long, weight long, coarse long, fine long"
    )
    total = exact_sum("coarse") * _UNIT + exact_sum("fine") * _UNIT**2
    means_df = partial_sums_df.groupBy("resample").agg(
        F.sum("weight").alias("size"),
        F.try_divide(total, F.sum("weight")).alias("mean"),
    )
    is_observed = F.col("resample") == 0
    tail_prob = (1 - confidence) / 2
    return means_df.agg(
        F.coalesce(F.max(F.when(is_observed, F.col("size"))), F.lit(0)).alias("count"),
        F.max(F.when(is_observed, F.col("mean"))).alias("mean"),
        F.percentile(F.when(~is_observed, F.col("mean")), tail_prob).alias("low"),
        F.percentile(F.when(~is_observed, F.col("mean")), 1 - tail_prob).alias("high"),
    )
