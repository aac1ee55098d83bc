"""Window measures over each key's ordered rows that remain parallel under key skew.

Non-skewed keys use a plain window. Hot keys are split into slices (see ``slices``) that are
processed in parallel, each with only the data it needs from preceding slices:

* fixed-length lookbacks receive copies of the previous slice's last rows;
* running counts are offset afterwards by the totals of the preceding slices.

The results are identical to using one window partition per key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtcast.operators.slices import IS_COPY, SLICE, Slices, find_slices

_DAY = "_day"
_MAX_BROADCAST_ROWS = 200_000
# Running totals of these types have no rounding error and no practical risk of overflow.
_EXACTLY_SUMMED = ("tinyint", "smallint", "int")


@dataclass(frozen=True)
class Lookback:
    """A window expression that reads at most ``depth`` rows before the current one."""

    depth: int
    over: Callable[[WindowSpec], Column]


@dataclass(frozen=True)
class RunningCount:
    """The number of rows up to and including the current one.

    Attributes:
        weight: an integer column holding each row's weight in the count.
        days: count only rows from the current day and the preceding ``days - 1`` days. Requires
            the first sort column to be a date.
    """

    weight: str | None = None
    days: int | None = None


Measure = Lookback | RunningCount


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per key, joined using the same partitioning as the windows.

    Attributes:
        table: the lookup data, including the key columns.
        join: takes the input rows, the lookup table and any join columns besides the keys, and
            returns the rows with the lookup values added.
    """

    table: DataFrame
    join: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

    def added_to(self, df: DataFrame, slices: Slices | None) -> DataFrame:
        """Join the lookup table to ``df``, which must already be assigned to any ``slices``."""
        if slices is None:
            return self.join(df, self.table, [])
        # Align key types, since hot keys are identified by hash and hashes depend on the type.
        cast_keys = {
            key: F.col(key).try_cast(df.schema[key].dataType) for key in slices.keys
        }
        return self.join(df, slices.repeat(self.table.withColumns(cast_keys)), [SLICE])


def previous(column: str) -> Lookback:
    """Lag ``column`` by one row; null for a key's first row."""
    return Lookback(1, lambda window: F.lag(column).over(window))


def days_since_previous(day: str) -> Lookback:
    """Compute the days since the previous row; null for a key's first row."""
    return Lookback(1, lambda window: F.datediff(day, F.lag(day).over(window)))


def trailing_mean(column: str, window_size: int, min_values: int = 1) -> Lookback:
    """Average up to ``window_size`` preceding rows; null with fewer than ``min_values`` values.

    Nulls count toward the window size but not the mean. Spark recomputes a sliding frame for every
    row, so counts and integer sums are computed as differences of running totals instead.
    """

    def mean_over(window: WindowSpec) -> Column:
        def diff_running_totals(aggregate: Column) -> Column:
            end_total, start_total = (
                aggregate.over(window.rowsBetween(Window.unboundedPreceding, frame_end))
                for frame_end in (-1, -window_size - 1)
            )
            return end_total - F.coalesce(start_total, F.lit(0))

        value_count = diff_running_totals(F.count(column))
        total = F.sum(column)
        sliding_sum = total.over(window.rowsBetween(-window_size, -1))
        is_exact = F.typeof(column).isin(*_EXACTLY_SUMMED)
        mean = F.try_divide(
            F.when(is_exact, diff_running_totals(total)).otherwise(sliding_sum),
            value_count,
        )
        return F.when(value_count >= min_values, mean) if min_values > 1 else mean

    return Lookback(window_size, mean_over)


@dataclass(frozen=True)
class Timeline:
    """A DataFrame wrapper for chaining window measures over different orderings.

    Attributes:
        rows: the table with the measures added so far.
        source: the original input. Slice boundaries and subtotals are computed from it, so
            chained orderings do not recompute earlier windows.
        size: the row count; after a split, still that of the full table.
        even_keys: key columns known to have no hot keys, if any.
    """

    rows: DataFrame
    source: DataFrame
    size: int
    even_keys: tuple[str, ...] | None = None

    @classmethod
    def of(cls, df: DataFrame) -> Timeline:
        """Create a timeline from a table that is cheap to rescan, such as a materialized one."""
        return cls(df, df, df.count())

    def measure(
        self,
        keys: Sequence[str],
        order: Sequence[str],
        measures: Mapping[str, Measure],
        lookup: Lookup | None = None,
    ) -> Timeline:
        """Add one column per measure using a single shuffle.

        ``order`` is ascending and must be unique within a key. Key, sort and weight columns must
        exist in the source. ``lookup`` is joined first, so measures can use its columns.
        """
        counts = {
            name: spec
            for name, spec in measures.items()
            if isinstance(spec, RunningCount)
        }
        lookbacks = {
            name: spec for name, spec in measures.items() if name not in counts
        }
        depth = max((spec.depth for spec in lookbacks.values()), default=0)
        is_balanced = tuple(keys) == self.even_keys
        slices = (
            None
            if is_balanced
            else find_slices(self.source, self.size, keys, order, depth)
        )

        df, source_df, partition_cols = (
            self.rows.withColumn(IS_COPY, F.lit(False)),
            self.source,
            keys,
        )
        if slices:
            df, partition_cols = slices.assign(self.rows), [*keys, SLICE]
        if lookup:
            df = lookup.added_to(df, slices)
        if any(spec.days for spec in counts.values()):
            df, source_df = (
                table.withColumn(_DAY, F.unix_date(order[0]))
                for table in (df, source_df)
            )
            order = [_DAY, *order[1:]]

        window = Window.partitionBy(*partition_cols).orderBy(*order)
        columns = {name: spec.over(window) for name, spec in lookbacks.items()}
        rolling_counts = {}
        for name, spec in counts.items():
            non_copy_weight = F.when(~F.col(IS_COPY), _weight(spec))
            columns[name] = _running_total(non_copy_weight, None, partition_cols, order)
            if spec.days:
                columns[f"_weight_{name}"] = non_copy_weight
                rolling_counts[name] = F.col(name) - _expired(
                    F.col(f"_weight_{name}"), spec.days, partition_cols
                )
        # Apply day-range windows separately so they buffer final measures, not intermediate values.
        df = df.withColumns(columns).withColumns(rolling_counts).filter(~F.col(IS_COPY))
        df = df.drop(*(f"_weight_{name}" for name in rolling_counts))
        if slices and counts:
            df = _add_slice_offsets(df, source_df, slices, counts)
        return replace(self, rows=df.drop(SLICE, IS_COPY, _DAY))

    def split(
        self, keys: Sequence[str], order: Sequence[str]
    ) -> tuple[Timeline, Timeline | None]:
        """Split into timelines of non-skewed keys and hot keys (None if there are no hot keys).

        Slices differ between orderings, so a sliced table is reshuffled for each one. Isolating
        the hot keys lets the remaining rows reuse the partitioning from their first shuffle.
        """
        slices = find_slices(self.source, self.size, keys, order)
        if slices is None:
            return replace(self, even_keys=tuple(keys)), None
        balanced, skewed = (
            replace(
                self,
                rows=self.rows.filter(condition),
                source=self.source.filter(condition),
            )
            for condition in (~slices.is_hot, slices.is_hot)
        )
        return replace(balanced, even_keys=tuple(keys)), skewed

    def derive(
        self, columns: Mapping[str, Column], drop: Sequence[str] = ()
    ) -> Timeline:
        """Add columns derived from measures and remove the intermediate columns in ``drop``."""
        return replace(self, rows=self.rows.withColumns(dict(columns)).drop(*drop))


def _weight(count: RunningCount) -> Column:
    return F.col(count.weight) if count.weight else F.lit(1)


def _running_total(
    amount: Column,
    days: int | None,
    partition_cols: Sequence[str],
    order: Sequence[str],
) -> Column:
    """Compute a running total per partition. Expanding frames buffer no rows at any daily volume."""
    total = F.sum(amount)
    window = Window.partitionBy(*partition_cols)
    cumulative = total.over(
        window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    )
    return cumulative - _expired(amount, days, partition_cols) if days else cumulative


def _expired(amount: Column, days: int, partition_cols: Sequence[str]) -> Column:
    """Sum ``amount`` over the partition's rows at least ``days`` days before the current row."""
    day_window = Window.partitionBy(*partition_cols).orderBy(_DAY)
    total = F.sum(amount).over(
        day_window.rangeBetween(Window.unboundedPreceding, -days)
    )
    return F.coalesce(total, F.lit(0))


def _add_slice_offsets(
    df: DataFrame,
    source_df: DataFrame,
    slices: Slices,
    counts: Mapping[str, RunningCount],
) -> DataFrame:
    """Offset each per-slice count by the contribution of the key's preceding slices.

    The offset is the per-key count minus the per-slice count, both computed from subtotals. It is
    non-zero on at most ``days`` days per boundary, and is broadcast only if that bound is small.
    """
    keys = slices.keys
    subtotals_df = (
        slices.assign(source_df.filter(slices.is_hot))
        .filter(~F.col(IS_COPY))
        .groupBy(*keys, SLICE, *([_DAY] if _DAY in source_df.columns else []))
        .agg(*(F.sum(_weight(count)).alias(name) for name, count in counts.items()))
    )
    for name, count in counts.items():
        order_cols = [_DAY, SLICE] if count.days else [SLICE]
        key_total = _running_total(F.col(name), count.days, keys, order_cols)
        slice_total = _running_total(
            F.col(name), count.days, [*keys, SLICE], order_cols
        )
        join_key = F.struct(*keys, *order_cols)
        offsets_df = (
            subtotals_df.groupBy(*keys, *order_cols)
            .agg(F.sum(name).alias(name))
            .select(join_key.alias("_place"), (key_total - slice_total).alias("_share"))
            .filter(F.col("_share") != 0)
        )
        if len(slices.marks) * (count.days or 1) <= _MAX_BROADCAST_ROWS:
            offsets_df = F.broadcast(offsets_df)
        df = (
            df.join(offsets_df, join_key == F.col("_place"), "left")
            .withColumn(name, F.col(name) + F.coalesce("_share", F.lit(0)))
            .drop("_place", "_share")
        )
    return df
