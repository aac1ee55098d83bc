import math

import numpy as np

from courtcast.llm import embedding_dedup, queries
from courtcast.llm.binary_codes import RotationCoder
from courtcast.llm.embedding_dedup import (
    CosineSearchOptions,
    find_near_duplicate_vectors,
    required_table_count,
)
from courtcast.llm.tiles import map_tiles
from tests.llm import made_up

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vector):
    values = np.array(vector or [0], float)
    if not np.isfinite(values).all() or not values.any():
        return None
    values /= np.abs(values).max()
    return values / np.linalg.norm(values)


def brute_force_embedding_dedup(rows):
    ids = [vec_id for vec_id, _ in rows]
    normalized = {
        i: l2_normalize(vector)
        for i, (vec_id, vector) in enumerate(rows)
        if vec_id is not None
    }
    normalized = {i: vector for i, vector in normalized.items() if vector is not None}
    neighbors = {
        a: [
            b
            for b, y in normalized.items()
            if a != b and len(x) == len(y) and x @ y >= 0.95
        ]
        for a, x in normalized.items()
    }
    labels = made_up.brute_force_components(
        ids, [(ids[a], ids[b]) for a in normalized for b in neighbors[a]]
    )
    return made_up.sort_rows(
        (vec_id, len(neighbors.get(i, [])), labels[vec_id], vec_id == labels[vec_id])
        for i, vec_id in enumerate(ids)
    )


def test_cosine_estimates_are_unbiased_and_within_error_bound():
    pair = np.zeros((2, 12))
    pair[0, 0], pair[1, :2] = 1, (0.95, math.sqrt(1 - 0.95**2))
    errors, bounds = [], []
    for seed in range(300):
        coder = RotationCoder(12, seed)
        bits, factors = coder.encode(pair)
        errors.append(coder.estimate(bits, factors)[0, 1] - 0.95)
        bounds.append(coder.deviation(factors[0, 0], factors[1, 1], 0.95))
    assert abs(np.mean(errors)) < 4 * np.std(errors) / math.sqrt(len(errors))
    assert np.std(errors) < np.mean(bounds) < 0.05
    assert (np.abs(errors) < 5 * np.array(bounds)).all()


def test_hash_table_count_grows_with_key_bits():
    counts = [
        required_table_count(key_bits, CosineSearchOptions())
        for key_bits in (0, 8, 16, 24)
    ]
    assert counts == sorted(set(counts)) and counts[0] == 1 and counts[-1] < 250


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 24))
    # This noise level gives intra-cluster cosine similarities both above and below the threshold.
    clustered = centroids[rng.integers(30, size=250)] + 0.23 * rng.normal(
        size=(250, 24)
    )
    dense_cluster = centroids[0] + 0.05 * rng.normal(size=(120, 24))
    vectors = [
        *clustered.tolist(),
        *dense_cluster.tolist(),
        *[clustered[0].tolist()] * 40,
    ]
    vectors += [(clustered[1] * scale).tolist() for scale in (1e300, 1e-300, -1)]
    vectors += [
        None,
        [],
        [0.0] * 24,
        [0.0] * 24,
        [1.0, 2.0],
        [2.0, 4.1],
        [1.0, 2.0, 0.0],
    ]
    vectors += [
        [invalid, *vectors[0][1:]] for invalid in (None, math.nan, math.nan, math.inf)
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += [rows[2], (rows[3][0], vectors[4]), (None, vectors[5])]

    df = made_up.table(spark, rows, VECTORS_SCHEMA)
    actual = find_near_duplicate_vectors(df, CosineSearchOptions(bucket_size=16))
    assert made_up.sort_rows(actual.collect()) == brute_force_embedding_dedup(rows)


def test_dense_cluster_scales_linearly_with_exact_counts(spark, monkeypatch):
    tiled_row_counts = []

    def map_tiles_spy(tiled_df, *args, **kwargs):
        tiled_row_counts.append(tiled_df.count())
        return map_tiles(tiled_df, *args, **kwargs)

    monkeypatch.setattr(embedding_dedup, "map_tiles", map_tiles_spy)
    rng = np.random.default_rng(1)
    centroid = rng.normal(size=32)
    unrelated = rng.normal(size=(60, 32))
    borderline = centroid + 0.27 * rng.normal(size=(8, 32))
    for cluster_size in (300, 600):
        vectors = np.vstack(
            [
                centroid + 0.08 * rng.normal(size=(cluster_size, 32)),
                borderline,
                unrelated,
            ]
        )
        rows = list(enumerate([*vectors.tolist(), *vectors[:5].tolist()]))
        df = made_up.table(spark, rows, VECTORS_SCHEMA)
        actual = find_near_duplicate_vectors(df, CosineSearchOptions(bucket_size=22))
        assert made_up.sort_rows(actual.collect()) == brute_force_embedding_dedup(rows)
    assert tiled_row_counts[2] < 2.2 * tiled_row_counts[0]


def test_query_finds_all_pairs_just_above_threshold_and_none_below(spark, tmp_path):
    planes = np.linalg.qr(np.random.default_rng(2).normal(size=(10_000, 64, 2))).Q
    cosines = np.where(np.arange(10_000) % 2, 0.9495, 0.9505)[:, None]
    neighbors = cosines * planes[..., 0] + np.sqrt(1 - cosines**2) * planes[..., 1]
    rows = enumerate(np.vstack([planes[..., 0], neighbors]).tolist())
    folder = made_up.write_table(tmp_path, "embeddings", rows, VECTORS_SCHEMA)
    expected = [(n, 0, n) if n % 2 else (n, 1, n % 10_000) for n in range(20_000)]
    assert (
        sorted(queries.embedding_groups(spark, folder).drop("kept").collect())
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(made_up.table(spark, [], VECTORS_SCHEMA)).collect()
        == []
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = made_up.read_rows(sample_dir, "embeddings", "vec_id", "embedding")
    actual = queries.embedding_groups(spark, sample_dir).collect()
    assert made_up.sort_rows(actual) == brute_force_embedding_dedup(rows)
