"""A Parquet table with one row per key, maintained by upserts."""

from collections import Counter
from collections.abc import Collection, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtcast.operators.joins import sieve
from courtcast.operators.latest import last_per_key
from courtcast.sources import files
from courtcast.sources.outputs import draft_writer
from courtcast.sources.runs import Run, RunFolder
from courtcast.sources.tables import empty_table

# Bucket count for new tables. It is fixed at creation; later session settings do not change it.
BUCKETS_SETTING = "spark.courtcast.tableBuckets"
_DEFAULT_BUCKETS = 8
_BUCKETS_MARKER_PREFIX = "_buckets-"
_MAX_RUNS = 8
_MAX_BROADCAST_KEYS = 1_000_000
# Up to this many buckets, writing one file per bucket per task is cheaper than a shuffle.
_MAX_FILES_PER_TASK = 16


class KeyedTable:
    """A table that keeps the latest row per key by ``newest_by``, breaking ties by last write.

    An upsert deduplicates the batch by key and appends it as a new run, bucketed by key, without
    reading or modifying existing data. When there are too many runs, the newest are compacted. An
    older run is included only once they total at least half its size, so each row is rewritten a
    logarithmic number of times. Every write is atomic.

    Reads merge the runs and shuffle only changed rows: the largest run is joined to the broadcast
    keys of the others. If those exceed a million rows or its size in bytes, reads instead shuffle
    the key columns to find duplicates across runs, until ``compact`` is called. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
    ):
        self._spark, self._path = spark, path
        self._folder = RunFolder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)
        self._newest_by = list(newest_by)
        # Runs are immutable, so their sizes, bucket listings and row counts can be cached.
        self._bytes = cache(lambda run: files.size(spark, run.path))
        self._buckets = cache(
            lambda run: set(files.names_in(spark, run.path, hidden=False))
        )
        self._rows = cache(lambda runs: self._scan(runs).count())

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows. With ``matching``, filter to its keys and prune other buckets."""
        runs = self._folder.live()
        if matching is None:
            return self._merged(runs)
        keys_df = matching.select(*self._keys).distinct()
        keys_per_bucket = dict(keys_df.groupBy(self._bucket()).count().collect())
        keys_df = (
            F.broadcast(keys_df)
            if sum(keys_per_bucket.values()) <= _MAX_BROADCAST_KEYS
            else keys_df
        )
        df = self._scan(runs, {f"bucket={bucket}" for bucket in keys_per_bucket})
        return self._reduced(df.join(keys_df, self._keys, "left_semi")).drop("_run")

    def upsert(self, rows: DataFrame, delivery: str = "", unique: bool = False) -> None:
        """Insert new keys and update existing ones. ``delivery`` is the batch ID for ``has_delivery``.

        Without ``newest_by``, input rows that share a key must be identical. Set ``unique`` when
        the keys are already unique to skip the deduplication shuffle.
        """
        rows = (
            self._gathered(rows)
            if unique
            else self._reduced(rows.withColumn("_run", F.lit(0)))
        )
        self._publish(rows, delivery)
        runs = self._folder.live()
        if len(runs) > _MAX_RUNS:
            run_sizes = [self._bytes(run) for run in runs]
            merge_start = len(runs) - 2
            while (
                merge_start > 0
                and 2 * sum(run_sizes[merge_start:]) >= run_sizes[merge_start - 1]
            ):
                merge_start -= 1
            self._publish(
                self._merged(runs[merge_start:]), first=runs[merge_start].first
            )

    def has_delivery(self, delivery: str) -> bool:
        """Return whether an upsert with this batch ID has been committed."""
        return any(run.label == delivery for run in self._folder.committed())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, whose keys must be unique."""
        self._publish(self._gathered(rows), first=1)

    def compact(self) -> None:
        """Merge all runs into one, so subsequent reads are plain scans."""
        if len(runs := self._folder.live()) > 1:
            self._publish(self._merged(runs), first=1)

    def _merged(self, runs: Sequence[Run]) -> DataFrame:
        runs = [run for run in runs if self._buckets(run)]
        if len(runs) < 2:
            return self._scan(runs).drop("_run")
        base_run = max(runs, key=self._bytes)
        delta_runs = tuple(run for run in runs if run != base_run)
        deltas_are_smaller = sum(map(self._bytes, delta_runs)) < self._bytes(base_run)
        if deltas_are_smaller and self._rows(delta_runs) <= _MAX_BROADCAST_KEYS:
            return self._overlaid(base_run, delta_runs).drop("_run")
        runs_per_bucket = Counter(
            bucket for run in runs for bucket in self._buckets(run)
        )
        shared_buckets = {
            bucket for bucket, count in runs_per_bucket.items() if count > 1
        }
        non_overlapping_df = self._scan(runs, set(runs_per_bucket) - shared_buckets)
        return non_overlapping_df.unionByName(
            self._reconciled(self._scan(runs, shared_buckets))
        ).drop("_run")

    def _reconciled(self, rows: DataFrame) -> DataFrame:
        """Deduplicate like ``_reduced``, but avoid shuffling most rows whose key is unique."""
        key_counts_df = rows.groupBy(*self._keys).agg(F.count("*").alias("_copies"))
        join_duplicate_keys = partial(
            sieve, rows, key_counts_df.filter("_copies > 1"), self._keys
        )
        return join_duplicate_keys("left_anti").unionByName(
            self._reduced(join_duplicate_keys("left_semi"))
        )

    def _overlaid(self, base_run: Run, delta_runs: Sequence[Run]) -> DataFrame:
        """Merge small runs into a large one with broadcast joins, keeping the latest row per key."""
        base_df = self._scan([base_run])
        delta_df = self._reduced(self._scan(delta_runs))
        key = F.struct(*self._keys)
        version = F.struct(*self._newest_by, "_run")
        keys_match = key == F.col("_key")

        def broadcast_versions(rows: DataFrame) -> DataFrame:
            return F.broadcast(rows.select(key.alias("_key"), version.alias("_order")))

        def drop_superseded(rows: DataFrame, other_df: DataFrame) -> DataFrame:
            return rows.join(
                broadcast_versions(other_df),
                keys_match & (version < F.col("_order")),
                "left_anti",
            )

        current_base_df = drop_superseded(base_df, delta_df)
        if self._newest_by or delta_runs[0].number < base_run.number:
            delta_df = drop_superseded(
                delta_df,
                base_df.join(broadcast_versions(delta_df), keys_match, "left_semi"),
            )
        return current_base_df.unionByName(delta_df)

    def _reduced(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(*self._schema.names, "_run")
        return last_per_key(rows, self._keys, [*self._newest_by, "_run"])

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition by key only if each task would otherwise write many small files."""
        return (
            rows
            if self._n_buckets() <= _MAX_FILES_PER_TASK
            else rows.repartition(*self._keys)
        )

    def _scan(
        self, runs: Sequence[Run], bucket_filter: Collection[str] | None = None
    ) -> DataFrame:
        """Read ``runs``, optionally pruned to ``bucket_filter``, tagging each row with its ``_run``."""
        df = None
        for run in runs:
            buckets = sorted(
                b
                for b in self._buckets(run)
                if bucket_filter is None or b in bucket_filter
            )
            if buckets:
                reader = self._spark.read.schema(self._schema)
                run_df = reader.parquet(*(f"{run.path}/{bucket}" for bucket in buckets))
                run_df = run_df.withColumn("_run", F.lit(run.number))
                df = run_df if df is None else df.union(run_df)
        if df is None:
            return empty_table(self._spark, self._schema).withColumn("_run", F.lit(0))
        return df

    def _n_buckets(self, record: bool = False) -> int:
        """Return the bucket count. If ``record`` is set, write its marker file when missing."""
        markers = [
            n
            for n in files.names_in(self._spark, self._path)
            if n.startswith(_BUCKETS_MARKER_PREFIX)
        ]
        if markers:
            n_buckets = int(markers[0].removeprefix(_BUCKETS_MARKER_PREFIX))
        elif self._folder.committed():
            n_buckets = _DEFAULT_BUCKETS
        else:
            n_buckets = int(
                self._spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_BUCKETS))
            )
        if record and not markers:
            files.touch(
                self._spark, f"{self._path}/{_BUCKETS_MARKER_PREFIX}{n_buckets}"
            )
        return n_buckets

    def _bucket(self, record: bool = False) -> Column:
        # Match Spark's hash partitioning, so each task writes few buckets after a shuffle by key.
        typed_keys = (F.col(key).cast(self._schema[key].dataType) for key in self._keys)
        return F.pmod(F.hash(*typed_keys), self._n_buckets(record)).alias("bucket")

    def _publish(
        self, rows: DataFrame, label: str = "", first: int | None = None
    ) -> None:
        bucketed_df = rows.select(*self._schema.names, self._bucket(record=True))
        writer = (
            draft_writer(bucketed_df)
            .option("compression", "zstd")
            .partitionBy("bucket")
        )
        self._folder.publish(writer.parquet, label, first)
