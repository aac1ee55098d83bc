import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtcast.llm import jaccard, joins, queries, shingles
from courtcast.llm.jaccard import (
    JaccardJoinOptions,
    find_similar_groups,
    find_similar_pairs,
)
from courtcast.llm.tiles import map_tiles
from tests import support
from tests.llm import made_up


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard_clusters(rows, join):
    doc_shingles = [
        (doc_id, shingle_set(text, join.shingle_words)) for doc_id, text in rows
    ]
    candidates = [
        (doc_id, ngrams)
        for doc_id, ngrams in doc_shingles
        if ngrams and doc_id is not None
    ]
    numerator, denominator = join.ratio.as_integer_ratio()
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(candidates, 2)
        if denominator * min(len(left), len(right))
        >= numerator * max(len(left), len(right))
        and (denominator + numerator) * len(left & right)
        >= numerator * (len(left) + len(right))
    ]
    component_ids = made_up.brute_force_components(
        [doc_id for doc_id, _ in rows], edges
    )
    return made_up.sort_rows(
        (doc_id, len(ngrams), component_ids[doc_id]) for doc_id, ngrams in doc_shingles
    )


def generate_text_variants(seed, n_words, count):
    """Generate texts by slightly editing earlier ones, so many pairs are near the threshold."""
    rng = random.Random(seed)
    variants = [made_up.words(seed, n_words)]
    while len(variants) < count:
        words = list(rng.choice(variants))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = made_up.words(
                rng.random(), rng.randrange(3)
            )
        variants.append(words)
    return [" ".join(words) for words in variants]


@settings(deadline=None)
@given(st.lists(st.text("abAÉé \n\x0b\xa0"), min_size=2, max_size=2), st.integers(1, 5))
def test_shingle_sets_are_exact_and_bitmaps_bound_overlap(texts, width):
    left, right = shingles.shingle_sets(pa.array(texts), width)
    expected_sets = [shingle_set(text, width) for text in texts]
    assert [len(left), len(right)] == list(map(len, expected_sets))
    overlap = len(expected_sets[0] & expected_sets[1])
    assert not len(right) or shingles.intersection_size(left, right) == overlap
    bitmaps = (
        np.frombuffer(shingles.build_bitmap(ngrams, 5), "<u8")[None]
        for ngrams in (left, right)
    )
    assert shingles.overlap_upper_bound(len(left) + len(right), *bitmaps)[0] >= overlap


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8)])
def test_groups_match_brute_force(spark, width, threshold):
    options = JaccardJoinOptions(width, threshold, group_size=4, rarity_cells=1 << 10)
    sizes = [(2, 10), (12, 30), (66, 120), (130, 90), (400, 30)]
    texts = [
        text
        for seed, size in enumerate(sizes)
        for text in generate_text_variants(100 + seed, *size)
    ]
    texts += [
        made_up.generate_text(50, 40) + " " + made_up.generate_text(seed, 30)
        for seed in range(60, 100)
    ]
    # Add one pair exactly at the threshold and another one shingle below it.
    words_at_threshold = round(100 * threshold) + width - 1
    texts += [
        made_up.generate_text(51, 99 + width),
        made_up.generate_text(51, words_at_threshold).upper().replace("É", "é"),
    ]
    texts += [
        made_up.generate_text(52, 99 + width),
        made_up.generate_text(52, words_at_threshold - 1),
    ]
    rows = list(zip(random.Random(0).sample(range(999), len(texts)), texts))
    rows += [
        *made_up.make_edge_case_documents(),
        (1006, made_up.generate_text(4, 70)),
        (1007, made_up.generate_text(5, 60)),
    ]

    actual = find_similar_groups(
        made_up.create_documents_df(spark, rows), options
    ).collect()
    assert made_up.sort_rows(actual) == brute_force_jaccard_clusters(rows, options)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = [
        *enumerate(generate_text_variants(7, 66, 90)),
        (98, None),
        (None, made_up.generate_text(7, 66)),
    ]
    options = JaccardJoinOptions(group_size=4, rarity_cells=1 << 10)
    actual = find_similar_pairs(made_up.create_documents_df(spark, rows), options)

    canonical_ids = {}
    members = [(98, 0, None), (None, 62, None)]
    for doc_id, text in rows[:-2]:
        ngrams = frozenset(shingle_set(text, 5))
        members.append((doc_id, len(ngrams), canonical_ids.setdefault(ngrams, doc_id)))
    pairs = [
        (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
    ]
    assert made_up.sort_rows(actual.members.collect()) == made_up.sort_rows(members)
    assert sorted(map(tuple, actual.pairs.collect())) == [
        pair for pair in pairs if pair[2] >= 0.8
    ]


def generate_edited_copies(count):
    """Generate a text and copies with up to five words replaced; the most edited have no match."""
    rng = random.Random(3)
    original = made_up.words(9, 150)
    variants = [original]
    while len(variants) < count:
        words = original[: len(original) - rng.choice([0, 0, 0, 1, 2])]
        for pos in rng.sample(range(len(words)), rng.randint(1, 5)):
            words[pos] = f"edit{len(variants)}"
        variants.append(words)
    return list(enumerate(" ".join(words) for words in variants))


def test_edited_copies_are_grouped_exactly_without_comparing_all_pairs(
    spark, monkeypatch
):
    tiled_row_counts = []

    def map_tiles_spy(tiled_df, *args):
        tiled_row_counts.append(tiled_df.count())
        return map_tiles(tiled_df, *args)

    monkeypatch.setattr(jaccard, "map_tiles", map_tiles_spy)
    rows = generate_edited_copies(500)
    options = JaccardJoinOptions(group_size=16, rarity_cells=1 << 18)
    actual = find_similar_groups(
        made_up.create_documents_df(spark, rows), options
    ).collect()
    assert made_up.sort_rows(actual) == brute_force_jaccard_clusters(rows, options)
    assert len({row.component_id for row in actual}) > 100
    linear_pass_rows, *_, exhaustive_pass_rows = tiled_row_counts
    assert exhaustive_pass_rows < linear_pass_rows


def test_text_versions_merge_without_verifying_all_pairs(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard._verified

    def verify_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    def make_copy(doc_id):
        """Build a copy of one of four versions. All copies match, most closely within a version."""
        words = made_up.words(11, 200)
        words[20 + 40 * (doc_id % 4)] = "edition"
        return " ".join([*words, f"copy{doc_id}"])

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    rows = [(doc_id, make_copy(doc_id)) for doc_id in range(400)]
    options = JaccardJoinOptions(group_size=16, rarity_cells=1 << 18)
    actual = find_similar_groups(
        made_up.create_documents_df(spark, rows), options
    ).collect()
    assert [row.component_id for row in actual] == [0] * len(rows)
    assert sum(candidate_counts) < 4 * len(rows)


def test_input_is_scanned_only_three_times_with_broadcast_disabled(spark, monkeypatch):
    rows = generate_edited_copies(300)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", -1)
    docs = made_up.create_documents_df(spark, rows)
    options = JaccardJoinOptions(group_size=16, rarity_cells=1 << 18)
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = find_similar_groups(
            docs.mapInArrow(count_rows_read, docs.schema), options
        ).collect()
    assert made_up.sort_rows(actual) == brute_force_jaccard_clusters(rows, options)
    assert rows_read.value == 3 * len(rows)


def test_empty_input_returns_no_groups(spark):
    options = JaccardJoinOptions(rarity_cells=1 << 10)
    assert (
        find_similar_groups(made_up.create_documents_df(spark, []), options).collect()
        == []
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = made_up.read_rows(sample_dir, "documents", "doc_id", "text")
    actual = queries.jaccard_groups(spark, sample_dir).collect()
    assert made_up.sort_rows(actual) == brute_force_jaccard_clusters(
        rows, JaccardJoinOptions(3, 0.9)
    )
