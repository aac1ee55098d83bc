"""Near-duplicate embedding detection using binary codes and double-precision verification.

1. Identical vectors are deduplicated so that each distinct vector is encoded once.
2. Each of several hash tables buckets the vectors by a sample of their code bits.
3. Only the codes are shuffled to a bucket's tiles. A pair remains a candidate if the upper
   confidence bound of its estimated cosine similarity meets the threshold.
4. Full vectors are fetched only for candidate pairs, to compute their exact similarity. Each tile
   emits link counts and a spanning forest instead of individual pairs.

Near duplicates cause bucket skew in every table. Vectors guaranteed to match are grouped into a
cluster (the ``family`` column). Pairs within a cluster are counted without being compared, so the
cost is linear in the cluster size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.batches import from_binary, to_binary, to_lists
from courtcast.llm.binary_codes import MIN_CODE_BITS, RotationCoder
from courtcast.llm.components import connected_components, local_components
from courtcast.llm.tiles import (
    TILE_KEY,
    belongs_to_tile,
    replicate_to_tiles,
    map_tiles,
    n_groups,
)
from courtcast.llm.vector_families import find_tight_clusters
from courtcast.sources.scratch import WorkingTables

_TABLE_KEY = ["dimension", "table"]
_BUCKET_KEY = [*_TABLE_KEY, "bucket"]
_CANDIDATE_COLUMNS = [*_TABLE_KEY, *TILE_KEY, "group", "class_id", "family"]
_CODE_COLUMNS = ["codes", "factors"]


@dataclass(frozen=True)
class CosineSearchOptions:
    """Similarity threshold and recall settings for the near-duplicate search.

    Attributes:
        miss_rate: the probability that a pair exactly at the threshold shares no bucket. The table
            count grows with the input to maintain this rate; it is much lower for closer pairs.
        confidence: the number of standard deviations between an estimate and its upper bound.
        bucket_size: the target number of vectors in an average bucket and on each side of a tile.
    """

    threshold: float = 0.95
    miss_rate: float = 1e-4
    confidence: float = 5.0
    bucket_size: int = 128
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "The threshold must be in (0, 1] and the miss rate in (0, 1)"
            )


def find_near_duplicate_vectors(
    vectors: DataFrame, options: CosineSearchOptions = CosineSearchOptions()
) -> DataFrame:
    """Link ``vec_id`` and ``embedding`` rows whose cosine similarity meets the threshold.

    Returns each row's ``vec_id``, ``n_links`` (its number of matching rows), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether the row has that id).

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match. Nor do
    vectors of different dimensions. A row with a null ``vec_id`` has no links or component and is
    kept. Rows that share a ``vec_id`` are counted separately but belong to the same component.
    """
    embedding = F.col("embedding")
    fingerprint = F.array(
        F.xxhash64(embedding), F.xxhash64(F.size(embedding), embedding)
    )
    is_valid = F.col("vec_id").isNotNull() & _is_valid_embedding(embedding)
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        embedding.alias("embedding"),
        F.when(is_valid, fingerprint).alias("fingerprint"),
    )
    with WorkingTables(vectors.sparkSession) as work:
        distinct = work.store(_deduplicate_vectors(rows))
        index = _CodeIndex(options, distinct.count())
        classes = work.store(index.with_codes(distinct))
        work.release(distinct)
        links = work.store(_find_links_by_tile(classes, index, work))

        neighbor_counts = links.groupBy("class_id").agg(
            F.sum("n_partners").alias("n_partners")
        )
        n_links = F.col("copies") - 1 + F.coalesce("n_partners", F.lit(0))
        link_counts = classes.join(neighbor_counts, "class_id", "left").withColumn(
            "n_links", n_links
        )
        link_counts = rows.join(
            link_counts.select("fingerprint", "node", "n_links"), "fingerprint", "left"
        )
        link_counts = work.store(link_counts.select("vec_id", "node", "n_links"))

        duplicate_edges = (
            link_counts.filter("vec_id != node")
            .select("vec_id", "node")
            .toDF("node", "parent")
        )
        components = connected_components(
            duplicate_edges.unionByName(links.select("node", "parent")), work
        )
        result = link_counts.join(
            components.withColumnRenamed("node", "vec_id"), "vec_id", "left"
        ).select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("parent", "vec_id").alias("component_id"),
            F.col("parent").isNull().alias("kept"),
        )
        return work.keep(work.store(result))


def required_table_count(key_bits: int, options: CosineSearchOptions) -> int:
    """Return the number of tables needed to meet the miss rate when all sample the same code bits."""
    n_bits = 2 * MIN_CODE_BITS
    flip_prob = math.acos(options.threshold) / math.pi
    n_flipped = np.arange(n_bits + 1)
    probabilities = [
        math.comb(n_bits, k) * flip_prob**k * (1 - flip_prob) ** (n_bits - k)
        for k in n_flipped
    ]
    table_miss_prob = 1 - (1 - n_flipped / n_bits) ** key_bits
    return next(
        n
        for n in count(1)
        if np.dot(probabilities, table_miss_prob**n) <= options.miss_rate
    )


class _CodeIndex:
    """Locality-sensitive hash tables sized for the input, with per-tile filtering and verification."""

    def __init__(self, options: CosineSearchOptions, n_vectors: int):
        self.search = options
        key_bits = (n_vectors // options.bucket_size).bit_length()
        shape = (required_table_count(key_bits, options), key_bits)
        self._picks = np.random.default_rng(options.seed).integers(
            2 * MIN_CODE_BITS, size=shape
        )
        self._coders: dict[int, RotationCoder] = {}

    def with_codes(self, distinct: DataFrame) -> DataFrame:
        """Add each vector's codes, correction factors and bucket in every table."""
        input_schema = ", ".join(f"{name} {dtype}" for name, dtype in distinct.dtypes)
        return distinct.mapInArrow(
            self._encode,
            f"{input_schema}, codes binary, factors binary, buckets array<long>",
        )

    def suspects(self, tiles: pa.RecordBatch, bounds: np.ndarray) -> Iterator[tuple]:
        """Yield the rows of each tile that belong to a candidate pair needing verification."""
        for start, end in pairwise(bounds):
            rows = start + np.union1d(
                *self._open_pairs(tiles.slice(start, end - start))
            )
            yield tuple(tiles[name].to_numpy()[rows] for name in _CANDIDATE_COLUMNS)

    def links(self, tiles: pa.RecordBatch, bounds: np.ndarray) -> Iterator[tuple]:
        """Yield each matched row's neighbor count, including duplicates, and its root in the tile."""
        for start, end in pairwise(bounds):
            tile = tiles.slice(start, end - start)
            left, right = self._open_pairs(tile)
            vectors = _scale_embeddings(tile["embedding"])
            products = vectors @ vectors.T
            norms = np.sqrt(np.diagonal(products))
            is_match = (
                products[left, right] / (norms[left] * norms[right])
                >= self.search.threshold
            )
            left, right = left[is_match], right[is_match]

            ids, nodes, n_copies = (
                tile[name].to_numpy() for name in ("class_id", "node", "copies")
            )
            n_neighbors = np.zeros(len(tile), np.int64)
            np.add.at(
                n_neighbors, np.append(left, right), n_copies[np.append(right, left)]
            )
            rows, roots = local_components(left, right)
            yield ids[rows], n_neighbors[rows], nodes[rows], nodes[roots]

    def _encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension in pc.unique(batch["dimension"]).to_pylist():
                subset = batch.filter(pc.equal(batch["dimension"], dimension))
                vectors = _scale_embeddings(subset["embedding"])
                unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                bits, factors = self._coder(dimension).encode(unit_vectors)
                for name, pack, values in (
                    ("codes", to_binary, np.packbits(bits, axis=2)),
                    ("factors", to_binary, factors.astype("<f4")),
                    ("buckets", to_lists, self._buckets(bits)),
                ):
                    offsets = np.arange(len(subset) + 1) * values[0].size
                    subset = subset.append_column(name, pack(values.ravel(), offsets))
                yield subset

    def _open_pairs(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return pairs the codes cannot rule out, skipping any that collide in an earlier table."""
        coder = self._coder(tile["dimension"][0].as_py())
        bits = np.unpackbits(from_binary(tile["codes"])[0]).reshape(len(tile), 2, -1)
        factors = from_binary(tile["factors"], "<f4")[0].reshape(-1, 2)
        threshold = self.search.threshold
        deviations = coder.deviation(
            factors[:, 0, None], factors[None, :, 1], threshold
        )
        upper_bounds = (
            coder.estimate(bits, factors) + self.search.confidence * deviations
        )
        left, right = np.nonzero(upper_bounds >= threshold)
        cluster_ids = tile["family"].to_numpy()
        is_candidate = (left < right) & (cluster_ids[left] != cluster_ids[right])
        is_candidate &= belongs_to_tile(tile, left, right)
        left = left[is_candidate]
        right = right[is_candidate]
        if len(left):
            for buckets in self._buckets(bits, n_tables=tile["table"][0].as_py()).T:
                is_candidate = buckets[left] != buckets[right]
                left = left[is_candidate]
                right = right[is_candidate]
        return left, right

    def _buckets(self, bits: np.ndarray, n_tables: int | None = None) -> np.ndarray:
        bit_indices = self._picks[:n_tables]
        return bits[:, bit_indices % 2, bit_indices // 2] @ (
            1 << np.arange(bit_indices.shape[1])
        )

    def _coder(self, dimension: int) -> RotationCoder:
        if dimension not in self._coders:
            self._coders[dimension] = RotationCoder(dimension, self.search.seed)
        return self._coders[dimension]


def _is_valid_embedding(embedding: Column) -> Column:
    # NaN sorts above infinity in Spark, so one comparison rules out both.
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(embedding, lambda value: value != 0)


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    distinct = (
        rows.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    return distinct.withColumns(
        {
            "class_id": F.monotonically_increasing_id(),
            "dimension": F.size("embedding").cast("long"),
        }
    )


def _find_links_by_tile(
    classes: DataFrame, index: _CodeIndex, work: WorkingTables
) -> DataFrame:
    """Return rows of ``class_id``, a partial ``n_partners`` count and a ``node``-``parent`` edge."""
    size = index.search.bucket_size
    hot_buckets = (
        _explode_buckets(classes)
        .groupBy(*_BUCKET_KEY)
        .count()
        .filter(F.col("count") > 2 * size)
    )
    hot_buckets = work.store(hot_buckets)
    hot_entries = _explode_buckets(classes).join(hot_buckets, _BUCKET_KEY)
    if hot_buckets.isEmpty():
        clusters = classes.select("class_id", F.col("class_id").alias("family")).limit(
            0
        )
    else:
        members = hot_entries.select("class_id", F.struct(*_BUCKET_KEY).alias("crowd"))
        clusters = find_tight_clusters(classes, members, index.search.threshold, work)

    cluster_sizes = (
        hot_entries.join(clusters, "class_id")
        .groupBy(*_BUCKET_KEY, "family")
        .agg(F.count("*").alias("n"))
    )
    largest_clusters = cluster_sizes.groupBy(*_BUCKET_KEY).agg(
        F.max(F.struct("n", "family")).alias("main")
    )
    hot_buckets = work.store(
        hot_buckets.join(
            largest_clusters.filter(F.col("main.n") > size), _BUCKET_KEY, "left"
        )
    )
    cluster_id = F.coalesce("family", -1 - F.col("class_id"))
    entries = _explode_buckets(
        classes.join(clusters, "class_id", "left").withColumn("family", cluster_id)
    )
    tiled = _assign_tiles(entries.join(hot_buckets, _BUCKET_KEY, "left"), size).select(
        *_CANDIDATE_COLUMNS, *_CODE_COLUMNS
    )

    tile_options = {"keys": [*_TABLE_KEY, *TILE_KEY], "order": ["class_id"]}
    schema = ", ".join(f"`{name}` long" for name in _CANDIDATE_COLUMNS)
    candidates = map_tiles(tiled, index.suspects, schema, **tile_options)
    vectors = classes.select("class_id", "node", "copies", "embedding", *_CODE_COLUMNS)
    schema = "class_id long, n_partners long, node long, parent long"
    verified_links = map_tiles(
        candidates.join(vectors, "class_id"), index.links, schema, **tile_options
    )
    return verified_links.unionByName(
        _link_within_families(classes.join(clusters, "class_id"), work)
    )


def _explode_buckets(classes: DataFrame) -> DataFrame:
    """Return one row per distinct vector and hash table, with the vector's bucket in that table."""
    entries = classes.select("*", F.posexplode("buckets").alias("table", "bucket"))
    return entries.withColumn("table", F.col("table").cast("long"))


def _assign_tiles(entries: DataFrame, size: int) -> DataFrame:
    """Assign rows to tiles covering all pairs in a bucket except those within its ``main`` cluster."""
    main_size = F.coalesce("main.n", F.lit(0))
    n_other_groups = F.coalesce(n_groups(F.col("count") - main_size, size), F.lit(1))
    n_main_groups = n_groups(main_size, size)
    id_hash = F.xxhash64("class_id")
    is_main = F.col("family") == F.col("main.family")
    return replicate_to_tiles(
        entries.filter(n_other_groups > 0),
        group=F.when(
            is_main, n_other_groups + F.pmod(id_hash, n_main_groups)
        ).otherwise(F.pmod(id_hash, n_other_groups)),
        partners=F.sequence(
            F.lit(0), n_other_groups - 1 + F.when(is_main, 0).otherwise(n_main_groups)
        ),
    )


def _link_within_families(members: DataFrame, work: WorkingTables) -> DataFrame:
    aggregations = F.sum("copies").alias("all_copies"), F.min("node").alias("parent")
    clusters = work.store(members.groupBy("family").agg(*aggregations))
    n_neighbors = (F.col("all_copies") - F.col("copies")).alias("n_partners")
    return members.join(clusters, "family").select(
        "class_id", n_neighbors, "node", "parent"
    )


def _scale_embeddings(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to doubles, scaled losslessly so that squaring cannot overflow."""
    values = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = values.reshape(len(embeddings), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
