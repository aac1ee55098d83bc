"""Joins that tolerate key skew on the large side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BITMAP_WORDS = 1 << 20


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to an aggregate grouped by the join keys.

    AQE splits a skewed partition only if both sides come directly from a shuffle, and such an
    aggregate would be joined without one. The rebalance hint reintroduces that shuffle. Spark still
    broadcasts the summary if its runtime size is small.
    """
    return rows.join(summary.hint("rebalance"), list(on), how)


def sieve(
    rows: DataFrame, others: DataFrame, on: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Prefilter ``rows`` with a single-hash Bloom filter of the join keys in ``others``.

    Returns all matching rows plus all rows of a few false-positive keys; ``left_anti`` returns the
    complement. The filter is a broadcast bitmap of bounded size, so ``rows`` is not shuffled and a
    subsequent exact join only has to shuffle the remaining rows.
    """
    others = others.select(*(F.col(key).cast(rows.schema[key].dataType) for key in on))
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 6), _BITMAP_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    bitmap_df = others.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(F.broadcast(bitmap_df), is_set, how)


def latest_state_before(
    requests: DataFrame, states: DataFrame, key: str, day: str
) -> DataFrame:
    """As-of join each distinct key and day in ``requests`` to its latest state before that day.

    ``states`` has one row per key and day, so a window partition is bounded by the number of days
    regardless of the source row count. Requests with no earlier state are dropped.
    """
    value_cols = [name for name in states.columns if name not in (key, day)]
    packed_states_df = states.select(key, day, F.struct(*value_cols).alias("_state"))
    request_keys_df = requests.select(key, day).dropna().distinct()
    # Requests sort before same-day states, which excludes those states from the frame.
    window = Window.partitionBy(key).orderBy(day, F.col("_state").isNotNull())
    latest = F.last("_state", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        packed_states_df.unionByName(request_keys_df, allowMissingColumns=True)
        .withColumn("_latest", latest)
        .filter(F.col("_state").isNull() & F.col("_latest").isNotNull())
        .select(key, day, "_latest.*")
    )
