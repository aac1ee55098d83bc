"""Deduplicate by key. Partial aggregation before the shuffle prevents skew from hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SortOrder = Sequence[str | Column]


def last_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the last row per key by ``order``, without filling its nulls from other rows."""
    return _deduplicate_by_key(rows, keys, order, F.max_by)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per key by ``order``, without filling its nulls from other rows."""
    return _deduplicate_by_key(rows, keys, order, F.min_by)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in keys))
    deduped_df = rows.groupBy(*keys).agg(
        agg_func(values, F.struct(*order)).alias("_picked")
    )
    return deduped_df.select(*keys, "_picked.*").select(*rows.columns)
