"""Feature definitions and training data preparation."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.defaults import SPLIT_DATE
from courtcast.features.differences import HISTORY_FEATURES
from courtcast.history.games import GAME_KEY
from courtcast.market.historical import filter_priced
from courtcast.sources.scratch import ensure_checkpoint_folder

FEATURES = (*HISTORY_FEATURES, "market_prob")
LABEL = "home_win"

# A game has one row per quote, so the quote id is part of the row key.
ROW_KEY = (*GAME_KEY, "odds_id")
ROW_IDS = (*ROW_KEY, "game_id")

# Tree models sample per partition, so partitioning affects a model just as the seed does. For
# reproducibility across clusters, it depends on this setting and the data, never the core count.
MODEL_PARTITIONS_SETTING = "spark.courtcast.modelPartitions"
_DEFAULT_MODEL_PARTITIONS = 4
# Each tree-training task holds one partition in memory.
_PARTITION_ROWS = 125_000


def require_features(df: DataFrame, features: Sequence[str] = FEATURES) -> None:
    """Raise ``ValueError`` listing any feature columns missing from ``df``."""
    if missing := [name for name in features if name not in df.columns]:
        raise ValueError(f"Model features are missing: {', '.join(missing)}")


def with_split(games: DataFrame, split_date: date = SPLIT_DATE) -> DataFrame:
    """Add ``data_split``: ``train`` before ``split_date``, else ``test``."""
    split = F.when(F.col("game_date") < split_date, "train").otherwise("test")
    return games.withColumn("data_split", split)


def training_set(merged: DataFrame, split_date: date = SPLIT_DATE) -> DataFrame:
    """Return the priced rows of a feature table merged with odds, split by date.

    Features are computed first, so they include unpriced games and do not reset at the split.
    """
    require_features(merged)
    return with_split(filter_priced(merged), split_date)


def split_rows(dataset: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets."""
    is_train = F.col("data_split") == "train"
    return dataset.filter(is_train), dataset.filter(~is_train)


def count_trainable_rows(df: DataFrame) -> int:
    """Return the row count, or 0 if either class is missing and no classifier can be trained."""
    n_rows, n_wins = df.agg(F.count("*"), F.count_if(F.col(LABEL) == 1)).first()
    return n_rows if 0 < n_wins < n_rows else 0


def partition_training_data(train: DataFrame, n_rows: int = 0) -> DataFrame:
    """Checkpoint the features and labels for iterative fits, in partitions of bounded size.

    Rows are partitioned and sorted by key, so seeded sampling is deterministic across runs and
    after executor loss. The configured partition count is a minimum, increased if ``n_rows``
    requires it.
    """
    spark = train.sparkSession
    min_partitions = int(
        spark.conf.get(MODEL_PARTITIONS_SETTING, str(_DEFAULT_MODEL_PARTITIONS))
    )
    n_partitions = max(min_partitions, math.ceil(n_rows / _PARTITION_ROWS))
    partitioned = train.repartition(n_partitions, *ROW_KEY).sortWithinPartitions(
        *ROW_KEY
    )
    ensure_checkpoint_folder(spark)
    return partitioned.select(*FEATURES, LABEL).checkpoint()
