"""Exact Jaccard self-join on word shingles, returning similar pairs or connected components.

1. Deduplicate documents with identical shingle sets.
2. Apply length and prefix filters: similar sets have similar sizes and share one of their rarest
   shingles (Chaudhuri, Ganti and Kaushik, 2006). Bucket the sets by prefix shingle and size band.
   A positional filter excludes sets with too few shingles after the bucket's shingle (Xiao, Wang,
   Lin and Yu, 2008), and the rest of the bucket is split into tiles.
3. Within each tile, use bitmaps to bound the overlap of the pairs that pass the length filter.
4. Verify the candidates whose upper bound meets the threshold by intersecting their sorted shingle
   arrays. The arrays of bucket members are materialised once, so no pass rereads the texts.

For connected components, steps 3 and 4 are repeated. Each set is first compared only with its best
candidate outside its component, as in Boruvka's algorithm, which connects a large cluster of
near-duplicates with linear work. A final pass checks the pairs that are still in different
components, so no edge between components is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm import shingles
from courtcast.llm.batches import (
    split_batches,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    find_run_bounds,
    select_texts,
    to_lists,
)
from courtcast.llm.components import LINK_SCHEMA, connected_components
from courtcast.llm.counting import count_cells
from courtcast.llm.joins import broadcast_if_small
from courtcast.llm.tiles import (
    TILE_KEY,
    belongs_to_tile,
    replicate_to_all_tiles,
    replicate_to_tiles,
    map_tiles,
    n_groups,
)
from courtcast.sources.scratch import WorkingTables

_SIGNATURE_SCHEMA = (
    "doc_id long, fingerprint binary, size long, band long, is_own_band boolean, bitmap binary, "
    "buckets array<long>"
)
_ENTRY_COLUMNS = (
    "bucket",
    "n_sets",
    "is_hub",
    "set_id",
    "node",
    "label",
    "size",
    "band",
    "bitmap",
)
_BITMAP_WORDS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class JaccardJoinOptions:
    """Match criteria and tuning options for the join. The tuning options do not affect results.

    Attributes:
        group_size: number of sets on each side of a tile.
        rarity_cells: size of the hashed shingle frequency table broadcast to every task.
            A larger table has fewer collisions for rare shingles, which keeps buckets small.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    group_size: int = 64
    rarity_cells: int = 1 << 22

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "Shingles need a word or more, and the threshold must be in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def is_reached(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose Jaccard similarity meets the threshold."""
        ratio = self.ratio
        return ratio.denominator * overlaps >= ratio.numerator * (size_sums - overlaps)


@dataclass(frozen=True)
class SimilarPairs:
    """Complete join result, with identical sets grouped into classes instead of listed as pairs.

    Attributes:
        members: each row's ``doc_id``, ``n_shingles`` and ``class_id``. The class id is the
            smallest id with the same shingle set, or null if the row cannot match anything.
        pairs: the matching classes, as ``left_id``, ``right_id`` and ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_groups(
    docs: DataFrame, join: JaccardJoinOptions = JaccardJoinOptions()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id).

    Shingles are compared by 64-bit hash. Null texts and texts without words have empty sets and
    never match. Rows with a null ``doc_id`` never match either, and get a null ``component_id``.
    Rows that share a ``doc_id`` count as one document, which matches if any of its texts does.
    """
    with WorkingTables(docs.sparkSession) as work:
        search = _SimilaritySearch(docs, join, work)
        best_edges = search.likely_links(
            search.entries.withColumn("label", F.col("node"))
        )
        duplicates = search.members.filter("doc_id != node").select("doc_id", "node")
        components = connected_components(best_edges.union(duplicates), work)
        while True:
            mixed_entries, buckets = _find_mixed_buckets(
                search.entries, components, join, work
            )
            if buckets.filter("is_split").isEmpty():
                break
            if (
                best_edges := search.likely_links(mixed_entries.filter("is_split"))
            ).isEmpty():
                break
            previous, components = components, connected_components(
                components.union(best_edges), work
            )
            work.release(previous, buckets, best_edges)

        new_edges = work.store(
            search.links(_assign_remaining_tiles(mixed_entries, join))
        )
        if not new_edges.isEmpty():
            components = connected_components(
                components.union(new_edges.select("node", "parent")), work
            )

        labels = broadcast_if_small(components.withColumnRenamed("node", "doc_id"))
        labelled = search.rows.join(labels, "doc_id", "left")
        component_id = F.coalesce("parent", "doc_id").alias("component_id")
        return work.keep(
            work.store(labelled.select("doc_id", "n_shingles", component_id))
        )


def find_similar_pairs(
    docs: DataFrame, join: JaccardJoinOptions = JaccardJoinOptions()
) -> SimilarPairs:
    """Find all matching pairs of distinct sets, handling edge cases as in ``find_similar_groups``.

    Near-duplicates of one text all match each other, so the output can be far larger than that of
    ``find_similar_groups``.
    """
    with WorkingTables(docs.sparkSession) as work:
        search = _SimilaritySearch(docs, join, work)
        entries = search.entries.withColumn("label", F.col("node"))
        group_count = n_groups(F.col("n_sets"), join.group_size)
        pairs = search.links(
            replicate_to_all_tiles(entries, F.xxhash64("set_id"), group_count)
        ).select(
            F.least("node", "parent").alias("left_id"),
            F.greatest("node", "parent").alias("right_id"),
            "similarity",
        )
        members = search.members.select(
            "doc_id", "n_shingles", F.col("node").alias("class_id")
        )
        return SimilarPairs(*(work.keep(work.store(df)) for df in (members, pairs)))


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoinOptions = JaccardJoinOptions()
) -> DataFrame:
    """Drop rows whose connected component has a smaller ``doc_id``, preserving all columns."""
    duplicates = (
        find_similar_groups(docs, join)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


class _SimilaritySearch:
    """Materialises the distinct shingle sets and their buckets, and finds matches within tiles."""

    def __init__(self, docs: DataFrame, join: JaccardJoinOptions, work: WorkingTables):
        texts = select_texts(docs)
        self._join = join
        self._work = work
        signature_fn = partial(
            _compute_signatures,
            join=join,
            rarity=_broadcast_shingle_frequencies(texts, join),
        )
        signatures = work.store(texts.mapInArrow(signature_fn, _SIGNATURE_SCHEMA))
        own_band_rows = signatures.filter("is_own_band").withColumnRenamed(
            "size", "n_shingles"
        )
        self.rows = work.store(
            own_band_rows.select("doc_id", "fingerprint", "n_shingles")
        )
        self._sets = work.store(_deduplicate_sets(signatures))
        work.release(signatures)
        classes = self._sets.filter("is_own_band").select("fingerprint", "node")
        self.members = self.rows.join(classes, "fingerprint", "left").withColumn(
            "node", F.when(F.col("doc_id").isNotNull(), F.col("node"))
        )
        self.entries = _build_bucket_entries(self._sets, join, work)
        self._arrays = _build_shingle_arrays(texts, self.entries, join, work)

    def likely_links(self, entries: DataFrame) -> DataFrame:
        """Match each entry against its best candidate with a different label, using linear work."""
        edges = self.links(
            _assign_neighbouring_tiles(entries, self._join), best_only=True
        )
        # Materialise here: two Python UDFs in one stage would double the workers on each executor.
        return self._work.store(edges.select("node", "parent"))

    def links(self, tiles: DataFrame, best_only: bool = False) -> DataFrame:
        """Return ``node``, ``parent`` and ``similarity`` for the matching pairs in the given tiles.

        With ``best_only``, each set is compared only with its top-scoring candidate among smaller
        sets and bucket hubs, and with the other member of each of its two-set buckets.
        """
        candidate_fn = partial(
            _generate_candidate_pairs, join=self._join, best_only=best_only
        )
        schema = f"{LINK_SCHEMA}, promise double, n_sets long"
        pairs = map_tiles(
            tiles, candidate_fn, schema, ["band", *TILE_KEY], ["size", "set_id"]
        )
        if best_only:
            best = F.max_by("parent", F.struct("promise", "parent")).alias("parent")
            pairs = pairs.groupBy(
                "node", F.when(F.col("n_sets") == 2, F.col("parent"))
            ).agg(best)
        else:
            pairs = pairs.dropDuplicates(["node", "parent"])
        pairs = self._work.store(pairs.select("node", "parent"))
        return _verified(pairs, self._arrays, self._join)


def _broadcast_shingle_frequencies(
    texts: DataFrame, join: JaccardJoinOptions
) -> Broadcast:
    """Broadcast the log-scaled document frequency of each hash cell.

    Collisions do not affect results, since the join is exact for any consistent shingle order.
    """

    def hash_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in split_batches(batches):
            sets = list(shingles.shingle_sets(chunk["text"], join.shingle_words))
            yield (np.concatenate(sets) % join.rarity_cells).view(np.int64)

    counts = count_cells(texts.select("text"), hash_to_cells, join.rarity_cells)
    return texts.sparkSession.sparkContext.broadcast(
        (1024 * np.log1p(counts)).astype(np.uint16)
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], join: JaccardJoinOptions, rarity: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield one signature row per document and size band that can contain it or a smaller match.

    ``buckets`` is sorted by ascending shingle frequency, using the same order for all documents.
    """
    ratio = join.ratio
    for chunk in split_batches(batches):
        signatures = []
        for row, hashes in enumerate(
            shingles.shingle_sets(chunk["text"], join.shingle_words)
        ):
            fingerprint = xxhash.xxh3_128_digest(hashes)
            min_overlap = math.ceil(ratio * len(hashes))
            cells = (hashes % join.rarity_cells).view(np.int64)
            frequency_order = np.argsort(rarity.value[cells], kind="stable")
            prefix = hashes[frequency_order[: len(hashes) - min_overlap + 1]].view(
                np.int64
            )
            own_band = shingles.size_band(len(hashes))
            for band in range(shingles.size_band(min_overlap), own_band + 1):
                bitmap = shingles.build_bitmap(hashes, band)
                signatures.append(
                    (
                        row,
                        fingerprint,
                        len(hashes),
                        band,
                        band == own_band,
                        bitmap,
                        prefix ^ band,
                    )
                )
        rows, fingerprints, sizes, bands, is_own_band, bitmaps, buckets = zip(
            *signatures
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(np.array(rows)),
                "fingerprint": pa.array(fingerprints),
                "size": pa.array(sizes),
                "band": pa.array(bands),
                "is_own_band": pa.array(is_own_band),
                "bitmap": pa.array(bitmaps),
                "buckets": to_lists(
                    np.concatenate(buckets), lengths_to_offsets(list(map(len, buckets)))
                ),
            }
        )


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct set and band, with the set's smallest ``doc_id`` as ``node``."""
    valid_signatures = signatures.filter(
        (F.col("size") > 0) & F.col("doc_id").isNotNull()
    )
    sets = valid_signatures.groupBy("fingerprint", "band", "is_own_band", "size").agg(
        F.min("doc_id").alias("node"),
        F.first("bitmap").alias("bitmap"),
        F.first("buckets").alias("buckets"),
    )
    return sets.withColumn("set_id", F.monotonically_increasing_id())


def _build_bucket_entries(
    sets: DataFrame, join: JaccardJoinOptions, work: WorkingTables
) -> DataFrame:
    """Return the bucket members that pass the positional filter, where at least two remain.

    A pair only needs comparing in the bucket of its rarest common shingle, and its overlap is
    limited to that shingle and those after it. This gives each set a maximum match size per bucket,
    ``reach``. The smaller set of a pair must be in its own band with ``reach >= size``, and both
    sets need a ``reach`` of at least the size of the smallest such member. Buckets with identical
    members are deduplicated, keeping the one with the rarest shingle.

    In a bucket with several tile groups, ``is_hub`` flags the member with the largest ``reach``.
    Among near-duplicates this is the least edited document, and for many it is their only match.
    """
    numerator, denominator = join.ratio.as_integer_ratio()
    exploded_buckets = F.posexplode("buckets").alias("position", "bucket")
    postings = sets.select("set_id", "size", "is_own_band", exploded_buckets)
    max_match_size = F.expr(
        f"(size - position) * {numerator + denominator} div {numerator} - size"
    )
    can_be_smaller = F.col("is_own_band") & (max_match_size >= F.col("size"))
    buckets = postings.groupBy("bucket").agg(
        F.count("*").alias("n_sets"),
        F.min("set_id").alias("first_set"),
        F.bit_xor(F.xxhash64("set_id")).alias("digest"),
        F.min("position").alias("position"),
        F.min(F.when(can_be_smaller, F.col("size"))).alias("smallest"),
    )
    shared_buckets = work.store(
        buckets.filter("n_sets > 1 AND smallest IS NOT NULL")
        .groupBy("n_sets", "first_set", "digest")
        .agg(
            F.min_by("bucket", "position").alias("bucket"),
            F.min("smallest").alias("smallest"),
        )
        .select("bucket", "smallest")
    )
    eligible = postings.join(broadcast_if_small(shared_buckets), "bucket").filter(
        max_match_size >= F.col("smallest")
    )
    members = work.store(
        eligible.select("bucket", "set_id", max_match_size.alias("reach"))
    )

    hub = F.max_by("set_id", "reach").alias("hub")
    counts = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n_sets"), hub)
        .filter("n_sets > 1")
    )
    is_hub = (F.col("set_id") == F.col("hub")) & (F.col("n_sets") > join.group_size)
    with_counts = members.join(
        broadcast_if_small(counts, bound=shared_buckets), "bucket"
    )
    entries = work.store(
        with_counts.select("bucket", "set_id", "n_sets", is_hub.alias("is_hub"))
    )
    work.release(shared_buckets, members)
    set_metadata = sets.select("set_id", "node", "size", "band", "bitmap")
    return work.store(set_metadata.join(broadcast_if_small(entries), "set_id"))


def _assign_neighbouring_tiles(
    entries: DataFrame, join: JaccardJoinOptions
) -> DataFrame:
    """Assign entries to a linear number of tiles.

    A bucket's tile groups form a binary tree, and each is paired only with itself and its
    neighbours. The hub is replicated to every group's diagonal tile.
    """
    group_count = n_groups(F.col("n_sets"), join.group_size)
    group_id, is_hub = F.col("group"), F.col("is_hub")
    hashed_group = F.array(F.pmod(F.xxhash64("set_id", "bucket"), group_count))
    neighbours = F.array(
        F.floor((group_id - 1) / 2), group_id, 2 * group_id + 1, 2 * group_id + 2
    )
    neighbours = F.filter(neighbours, lambda group: group.between(0, group_count - 1))
    return replicate_to_tiles(
        entries.select(*_ENTRY_COLUMNS),
        group=F.explode(
            F.when(is_hub, F.sequence(F.lit(0), group_count - 1)).otherwise(
                hashed_group
            )
        ),
        partners=F.when(is_hub, F.array(group_id)).otherwise(neighbours),
    )


def _find_mixed_buckets(
    entries: DataFrame,
    components: DataFrame,
    join: JaccardJoinOptions,
    work: WorkingTables,
) -> tuple[DataFrame, DataFrame]:
    """Find buckets spanning several components and return their labelled entries and the buckets.

    Both results include the size (``n_main``) and label (``main_label``) of the bucket's largest
    component. ``is_split`` flags buckets whose other components, excluding singletons, account for
    more pairs than fit in one tile.
    """
    labelled = entries.filter("n_sets > 2").join(
        broadcast_if_small(components), "node", "left"
    )
    labelled = labelled.withColumn("label", F.coalesce("parent", "node")).drop("parent")
    largest = F.max(F.struct("count", "label"))
    n_other = (
        F.sum(F.when(F.col("count") > 1, F.col("count")).otherwise(0))
        - largest["count"]
    )
    buckets = (
        labelled.groupBy("bucket", "n_sets", "label")
        .count()
        .groupBy("bucket", "n_sets")
        .agg(
            largest["count"].alias("n_main"),
            largest["label"].alias("main_label"),
            (n_other > join.group_size**2 / F.col("n_sets")).alias("is_split"),
        )
    )
    buckets = work.store(buckets.filter("n_main < n_sets").drop("n_sets"))
    return labelled.join(broadcast_if_small(buckets), "bucket"), buckets


def _assign_remaining_tiles(
    mixed_entries: DataFrame, join: JaccardJoinOptions
) -> DataFrame:
    """Assign tiles covering all pairs except those within each bucket's largest component.

    Two-set buckets need no tiles, because the best-candidate pass already checked their only pair.
    """
    n_other_groups = n_groups(F.col("n_sets") - F.col("n_main"), join.group_size)
    n_main_groups = n_groups(F.col("n_main"), join.group_size)
    is_main = F.col("label") == F.col("main_label")
    entry_hash = F.xxhash64("set_id", "bucket")
    return replicate_to_tiles(
        mixed_entries,
        group=F.when(
            is_main, n_other_groups + F.pmod(entry_hash, n_main_groups)
        ).otherwise(F.pmod(entry_hash, n_other_groups)),
        partners=F.sequence(
            F.lit(0), n_other_groups - 1 + F.when(is_main, 0).otherwise(n_main_groups)
        ),
    ).select(*_ENTRY_COLUMNS, "group", "low", "high")


def _generate_candidate_pairs(
    tiles: pa.RecordBatch, bounds: np.ndarray, join: JaccardJoinOptions, best_only: bool
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield pairs with different labels that pass the bitmap filter.

    Rows must be sorted by ascending size within each tile.
    """
    nodes, labels, sizes = (
        tiles[name].to_numpy() for name in ("node", "label", "size")
    )
    is_hub = tiles["is_hub"].to_numpy(zero_copy_only=False)
    words, word_offsets = from_binary(tiles["bitmap"], "<u8")
    ratio = join.ratio
    tile_base = np.repeat(bounds[:-1] << 32, np.diff(bounds))
    min_match_size = -(-sizes * ratio.numerator // ratio.denominator)
    first_candidate = np.searchsorted(tile_base + sizes, tile_base + min_match_size)
    n_candidates = np.arange(len(tiles)) - first_candidate

    widths = np.diff(word_offsets)
    batch_ids = np.cumsum(n_candidates * widths) // _BITMAP_WORDS_PER_BATCH
    for start, end in pairwise(
        np.union1d(find_run_bounds(widths), find_run_bounds(batch_ids))
    ):
        left = np.repeat(np.arange(start, end), n_candidates[start:end])
        right = concat_ranges(first_candidate[start:end], n_candidates[start:end])
        is_eligible = (labels[left] != labels[right]) & belongs_to_tile(
            tiles, left, right
        )
        left = left[is_eligible]
        right = right[is_eligible]

        bitmaps = np.lib.stride_tricks.sliding_window_view(words, widths[start])
        size_sums = sizes[left] + sizes[right]
        max_overlaps = shingles.overlap_upper_bound(
            size_sums, bitmaps[word_offsets[left]], bitmaps[word_offsets[right]]
        )
        selected = np.flatnonzero(join.is_reached(max_overlaps, size_sums))
        scores = max_overlaps / size_sums
        if best_only:
            left, right = np.where(is_hub[left], [right, left], [left, right])
            selected = selected[np.lexsort((-scores[selected], left[selected]))]
            selected = selected[find_run_bounds(left[selected])[:-1]]
        left, right = left[selected], right[selected]
        yield nodes[left], nodes[right], scores[selected], tiles["n_sets"].to_numpy()[
            left
        ]


def _build_shingle_arrays(
    texts: DataFrame, entries: DataFrame, join: JaccardJoinOptions, work: WorkingTables
) -> DataFrame:
    """Return the ``doc_id`` and sorted, non-empty shingle ``set`` of each document in a bucket."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            sets = list(shingles.shingle_sets(chunk["text"], join.shingle_words))
            packed = pa.array([hashes.tobytes() for hashes in sets])
            arrays = pa.record_batch({"doc_id": chunk["doc_id"], "set": packed})
            yield arrays.filter([len(hashes) > 0 for hashes in sets])

    member_ids = work.store(entries.select(F.col("node").alias("doc_id")).distinct())
    member_texts = texts.join(broadcast_if_small(member_ids), "doc_id", "left_semi")
    return work.store(
        member_texts.mapInArrow(compute_shingles, "doc_id long, set binary")
    )


def _verified(
    pairs: DataFrame, arrays: DataFrame, join: JaccardJoinOptions
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their exact ``similarity``."""
    if pairs.isEmpty():
        return pairs.withColumn("similarity", F.lit(1.0))

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (left, left_offsets), (right, right_offsets) = (
                from_binary(batch[s], "<u8") for s in "ab"
            )
            set_pairs = zip(
                np.split(left, left_offsets[1:-1]), np.split(right, right_offsets[1:-1])
            )
            overlaps = np.array(
                [shingles.intersection_size(*pair) for pair in set_pairs]
            )
            size_sums = np.diff(left_offsets) + np.diff(right_offsets)
            similarity = pa.array(overlaps / (size_sums - overlaps))
            scored = batch.select(["node", "parent"]).append_column(
                "similarity", similarity
            )
            yield scored.filter(join.is_reached(overlaps, size_sums))

    # Group by pair rather than by either id, so a document with many candidates is not a hot key.
    endpoints = broadcast_if_small(
        pairs.withColumn("doc_id", F.explode(F.array("node", "parent")))
    )
    set_aggs = (
        F.collect_set(F.expr(f"IF(doc_id = {col}, `set`, NULL)"))
        for col in pairs.columns
    )
    grouped = arrays.join(endpoints, "doc_id").groupBy(*pairs.columns).agg(*set_aggs)
    with_sets = grouped.toDF(*pairs.columns, "a", "b")
    for side in "ab":
        with_sets = with_sets.withColumn(side, F.explode(side))
    return with_sets.mapInArrow(verify_pairs, f"{LINK_SCHEMA}, similarity double")
