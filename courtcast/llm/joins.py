"""Broadcast small key tables to avoid shuffling document text in joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_VALUES = 4_000_000


def broadcast_if_small(
    keys: DataFrame, bound: DataFrame | None = None, width: int | None = None
) -> DataFrame:
    """Count a materialised numeric table and add a broadcast hint if it is small enough.

    Larger tables fall back to a shuffle join. Spark's automatic broadcast considers only the size
    of this side, not the cost of shuffling the text on the other side.

    Args:
        keys: the table to broadcast.
        bound: a materialised table with at least as many rows, to count instead when ``keys`` is
            not materialised.
        width: maximum number of values per row, for tables with array columns.
    """
    n_values = (keys if bound is None else bound).count() * (width or len(keys.columns))
    return F.broadcast(keys) if n_values <= MAX_BROADCAST_VALUES else keys
