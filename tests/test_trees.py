import json

import numpy as np
import pandas as pd
import pytest
from courtcast.models.dataset import FEATURES, LABEL, ROW_KEY, partition_training_data


@pytest.fixture(scope="module")
def games():
    """Generate synthetic games in which ``market_prob`` is the only predictive feature."""
    rng = np.random.default_rng(1)
    games = pd.DataFrame(rng.random((3000, len(FEATURES))), columns=FEATURES)
    wins = (rng.random(len(games)) < games.market_prob).astype(int)
    return games.assign(home_win=wins, **dict.fromkeys(ROW_KEY, games.index))


def test_partition_count_scales_with_row_count(spark):
    df = spark.range(50).selectExpr(
        *(f"id AS {name}" for name in (*ROW_KEY, *FEATURES, LABEL))
    )
    assert [
        partition_training_data(df, n).rdd.getNumPartitions() for n in (50, 2_000_000)
    ] == [4, 16]


def generate_partial_trees(rng, depth):
    """Generate one partially grown tree for each depth below ``depth``, oldest (deepest) first."""
    splits = [(int(rng.integers(5)), int(rng.integers(8, 24))) for _ in range(2**depth)]
    return [
        {
            "levels": [
                splits[2**level : 2 ** (level + 1)] for level in range(n_levels)
            ],
            "features": sorted(rng.permutation(5)[:4].tolist()),
            "deal": int(rng.integers(2**32)) | 1,
        }
        for n_levels in reversed(range(depth))
    ]
