from threading import Barrier

import numpy as np
import pytest
from courtcast.models.passes import passes
from courtcast.models.validation import Folds, score_out_of_fold


def get_last_job_id(spark):
    spark.sparkContext.range(1, numSlices=1).count()
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup())


def test_aggregation_pass_over_twelve_partitions_does_not_shuffle(spark):
    sc = spark.sparkContext
    with passes() as aggregate:
        assert (
            aggregate(sc.range(100, numSlices=12), lambda rows: np.array([sum(rows)]))
            == 4950
        )
    tracker = sc.statusTracker()
    assert len(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds) == 1


def test_validation_folds_share_aggregation_passes(spark):
    barrier, job_ids = Barrier(3), []

    def fit(_train_df):
        with passes() as aggregate:
            if barrier.wait() == 0:
                job_ids.append(get_last_job_id(spark))
            for _ in range(5):
                aggregate(
                    spark.sparkContext.range(4, numSlices=2),
                    lambda rows: np.array([sum(rows)]),
                )

    df = spark.range(4).selectExpr("id AS row_pos", "id AS test_fold")
    score_out_of_fold(Folds(df, [1, 2, 3]), fit)
    assert get_last_job_id(spark) - job_ids[0] <= 7
