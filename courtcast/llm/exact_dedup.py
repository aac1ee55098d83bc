"""Exact deduplication using Patricia tries, comparing full texts rather than hashes.

1. Each task pre-aggregates its duplicates into one entry per text.
2. Entries are partitioned by length and content hash. Each partition inserts the full texts into
   a trie, whose terminal nodes store the minimum rank and the members of each group.
3. A trie that exceeds its memory budget spills subtrees to a working table, and the next pass
   repartitions them. The partition count is derived from the data size, so spills are rare.

Very large groups are salted into slices so that their members do not all end up in one task. Each
slice sends only its text and aggregates to the next pass; its member ids are joined back later.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from courtcast.llm.batches import split_batches, shuffle_partitions
from courtcast.llm.joins import broadcast_if_small
from courtcast.llm.radix_trie import RadixTrie
from courtcast.sources.scratch import WorkingTables

KeepPolicy = Literal["smallest", "largest"]

_PARTITION_KEY = ["length", "hash"]
# Only this many of the largest groups are salted. Any other has less than 1/4096 of the rows.
_MAX_SALTED_GROUPS = 4096
_OUTPUT_BYTES = 1 << 21
# ``text`` is null once a terminal is resolved, and ``slices`` lists the slices merged into it.
_TERMINAL_SCHEMA = pa.schema(
    {
        "text": pa.binary(),
        "digest": pa.binary(),
        "rank": pa.int64(),
        "size": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "slices": pa.list_(pa.int64()),
        "is_slice": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PartitionOptions:
    """Partitioning and memory settings, which do not affect the results.

    Attributes:
        trie_bytes: the memory budget for each partition's trie.
        slice_rows: groups with more rows are salted into slices of about this size.
    """

    trie_bytes: int = 128 << 20
    slice_rows: int = 100_000


@dataclass(slots=True)
class _Group:
    """Aggregation state for rows with the same text. The row with the smallest ``rank`` is kept."""

    rank: int | None
    size: int
    ids: list[int | None]
    slices: list[int]
    is_slice: bool

    def absorb(self, other: "_Group") -> None:
        if self.rank is None or (other.rank is not None and other.rank < self.rank):
            self.rank = other.rank
        self.size += other.size
        self.ids += other.ids
        self.slices += other.slices


def group_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    owners: PartitionOptions = PartitionOptions(),
) -> DataFrame:
    """Group rows with byte-identical texts, and ``keep`` the smallest or largest id in each group.

    Returns every row's ``doc_id``, the ``keep_id`` of its group, the ``group_size``, whether it is
    ``kept`` and the SHA-256 ``digest`` of its text.

    Null texts are treated as empty, and texts are never truncated. Repeated rows are counted
    separately, and all rows with the selected id are kept. A null ``doc_id`` is selected only if
    the group has no other id. Other columns are ignored. Empty input produces empty output.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")

    def apply_keep_order(value: Column) -> Column:
        """Map ids to ranks so that the id to keep sorts first. The mapping is its own inverse."""
        return value if keep == "smallest" else F.bitwise_not(value)

    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(
        doc_id.alias("doc_id"),
        apply_keep_order(doc_id).alias("rank"),
        _text_as_binary(docs),
    )
    with WorkingTables(docs.sparkSession) as work:
        entries, n_bytes = _preaggregate_texts(_with_owner(texts), owners, work)
        first_pass = _run_dedup_pass(entries, n_bytes, 0, owners)
        first_pass = work.store(
            first_pass.withColumn("slice", F.monotonically_increasing_id())
        )
        resolved = _resolve_terminals(first_pass, owners, work)

        result_columns = ["rank", "size", "digest"]
        slice_results = resolved.select(
            F.explode("slices").alias("slice"), *result_columns
        )
        salted_groups = (
            first_pass.where("is_slice")
            .select("slice", "ids")
            .join(slice_results, "slice")
        )
        groups = resolved.select("ids", *result_columns).unionByName(
            salted_groups.drop("slice")
        )
        groups = work.keep(work.store(groups))

    keep_id = apply_keep_order(F.col("rank"))
    return groups.withColumn("doc_id", F.explode("ids")).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.col("size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    owners: PartitionOptions = PartitionOptions(),
) -> DataFrame:
    """Return the rows that ``group_exact_duplicates`` keeps, with all their original columns."""
    duplicates = (
        group_exact_duplicates(docs, keep, owners)
        .where("NOT kept")
        .select("doc_id", "digest")
    )
    digest = F.unhex(F.sha2(_text_as_binary(docs), 256))
    is_duplicate = docs["doc_id"].eqNullSafe(duplicates["doc_id"]) & (
        digest == duplicates["digest"]
    )
    return docs.join(broadcast_if_small(duplicates), is_duplicate, "left_anti")


def _text_as_binary(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].cast("string").cast("binary"), F.lit(b"")).alias(
        "text"
    )


def _with_owner(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"length": F.length("text"), "hash": F.xxhash64("text")})


def _preaggregate_texts(
    texts: DataFrame, owners: PartitionOptions, work: WorkingTables
) -> tuple[DataFrame, int]:
    """Return each task's distinct texts with their member ids, and the estimated total trie bytes.

    Large groups are salted by input partition, so a task's duplicates still combine into one entry.
    """
    key_counts = work.store(texts.groupBy(*_PARTITION_KEY).count())
    hot_keys = key_counts.where(F.col("count") > owners.slice_rows)
    hot_keys = hot_keys.orderBy(F.desc("count"), *_PARTITION_KEY).limit(
        _MAX_SALTED_GROUPS
    )
    salt = F.pmod(F.spark_partition_id(), F.ceil(F.col("count") / owners.slice_rows))
    salted = texts.join(F.broadcast(hot_keys), _PARTITION_KEY, "left").withColumn(
        "salt", salt
    )
    combined = salted.select("text", "salt", "rank", "doc_id").mapInArrow(
        _combine_duplicates,
        "text binary, salt long, rank long, size long, ids array<long>",
    )
    slice_columns = {
        "slices": F.array().cast("array<long>"),
        "is_slice": F.col("salt").isNotNull(),
    }
    return combined.withColumns(slice_columns), _estimate_trie_bytes(
        key_counts, F.col("length")
    )


def _resolve_terminals(
    first: DataFrame, owners: PartitionOptions, work: WorkingTables
) -> DataFrame:
    """Merge slices and spilled subtrees in further passes until each text has one terminal."""
    is_slice = F.col("is_slice")
    next_pass_columns = {
        "ids": F.when(is_slice, F.array()).otherwise(F.col("ids")),
        "slices": F.when(is_slice, F.array("slice")).otherwise(F.array()),
        "is_slice": F.lit(False),
    }
    passes = [first.withColumns(next_pass_columns).drop("slice")]
    for pass_number in count(1):
        pending = passes[-1].where("text IS NOT NULL").withColumn("salt", F.lit(0))
        if not (n_bytes := _estimate_trie_bytes(pending, F.length("text"))):
            return reduce(DataFrame.unionByName, passes).where("text IS NULL")
        passes.append(
            work.store(_run_dedup_pass(pending, n_bytes, pass_number, owners))
        )


def _estimate_trie_bytes(rows: DataFrame, length: Column) -> int:
    return rows.agg(F.sum(length.cast("long") + RadixTrie.KEY_OVERHEAD)).first()[0] or 0


def _run_dedup_pass(
    entries: DataFrame, n_bytes: int, pass_number: int, owners: PartitionOptions
) -> DataFrame:
    n_partitions = max(
        math.ceil(2 * n_bytes / owners.trie_bytes), shuffle_partitions(entries)
    )
    partitioned = _with_owner(entries).repartition(
        n_partitions, *_PARTITION_KEY, "salt", F.lit(pass_number)
    )
    deduplicate = partial(_deduplicate_partition, trie_bytes=owners.trie_bytes)
    return partitioned.select("text", *_Group.__slots__).mapInArrow(
        deduplicate, from_arrow_schema(_TERMINAL_SCHEMA)
    )


def _combine_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        grouped = pa.table(chunk).group_by(["text", "salt"], use_threads=False)
        combined = grouped.aggregate(
            [("rank", "min"), ([], "count_all"), ("doc_id", "list")]
        )
        yield from combined.rename_columns(
            ["text", "salt", "rank", "size", "ids"]
        ).to_batches()


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's trie terminals. Spilled entries and slices retain their text."""

    def iter_terminals() -> Iterator[tuple[bytes | None, bytes | None, _Group]]:
        trie: RadixTrie[_Group] = RadixTrie(trie_bytes)
        for chunk in split_batches(batches):
            for text, *group_fields in zip(
                *(column.to_pylist() for column in chunk.columns)
            ):
                node = trie.insert(text)
                group = _Group(*group_fields)
                if node is None:
                    yield text, None, group
                elif node.value is None:
                    node.value = group
                    yield from ((key, None, value) for key, value in trie.spill())
                else:
                    node.value.absorb(group)
        for text, group in trie.items():
            digest = None if group.is_slice else hashlib.sha256(text).digest()
            yield None if digest else text, digest, group

    rows, n_bytes = [], 0
    for text, digest, group in iter_terminals():
        rows.append(
            (
                text,
                digest,
                group.rank,
                group.size,
                group.ids,
                group.slices,
                group.is_slice,
            )
        )
        n_bytes += len(text or b"") + 8 * len(group.ids) + 128
        if n_bytes >= _OUTPUT_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema=_TERMINAL_SCHEMA)
            rows, n_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_TERMINAL_SCHEMA)
