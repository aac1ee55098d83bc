import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtcast.llm import queries, statements
from courtcast.llm.collocations import (
    CollocationRules,
    mine_collocations,
    rank_collocations,
)
from courtcast.llm.fm_index import BidirectionalIndex
from courtcast.llm.phrase_counts import ShardingOptions, count_phrases
from tests.llm import made_up
from tests.support import assert_same_rows

SMALL_SHARDS = ShardingOptions(shard_bytes=3000, bucket_bytes=20_000)


def sliding_windows(symbols, length):
    return [tuple(symbols[i : i + length]) for i in range(len(symbols) - length + 1)]


def brute_force_ngram_counts(rows, max_words):
    counts = Counter()
    for _, text, lang, *_ in ((*row, None) for row in rows):
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            counts[lang, ()] += len(words)
            counts.update(
                (lang, ngram)
                for n in range(max_words)
                for ngram in sliding_windows(words, n + 1)
            )
    return +counts


def brute_force_collocations(rows, rules):
    counts = brute_force_ngram_counts(rows, rules.max_words)
    for lang in {lang for lang, _ in counts}:
        freq = {
            words: count
            for (ngram_lang, words), count in counts.items()
            if ngram_lang == lang
        }
        candidates = [
            words for words in freq if len(words) > 1 and freq[words] >= rules.min_count
        ]
        fragments = {
            subphrase
            for words in candidates
            for length in range(2, len(words))
            for subphrase in sliding_windows(words, length)
            if 100 * freq[words] >= rules.fragment_percent * freq[subphrase]
        }
        scored = []
        for words in set(candidates) - fragments:
            splits = [
                (k, freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
            ]
            score, _, *split_counts = min(
                (10**6 * freq[words] ** 2 // (x * y), k, x, y) for k, x, y in splits
            )
            scored.append(
                (" ".join(words), freq[words], *split_counts, freq[()], score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored[: rules.top], start=1)
        )


def make_collocation_corpus():
    """Build a multilingual corpus with a small shared vocabulary, fixed phrases and all separators."""
    rng = random.Random(0)
    words = ["a", "A", "é", "É", "\uffff", "😀", "x\xa0y", "\0"]
    words += ["new york city", "ad hoc", "ha ha ha"]
    separators = [" "] * 30 + ["\t", "  ", *".,;:!?\n\v\f\r", " . "]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(n))
        ).strip()
        for n in [*range(1, 90), 4000]
    ]
    rows = [
        (n, text, rng.choice(["en", "de", "", "und", None]))
        for n, text in enumerate(texts)
    ]
    rows += [(200 + n, "p \uffff. p 😀. q r", "tied") for n in range(5)]
    return rows + made_up.make_edge_case_documents()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=60),
    st.lists(st.booleans(), min_size=1, max_size=5),
)
def test_bidirectional_extension_counts_all_ngrams(ids, extend_left_flags):
    # Large IDs force the sort keys to span more than one machine word.
    ids = [symbol**12 for symbol in ids]
    index = BidirectionalIndex(np.array(ids, np.int32), len(extend_left_flags))
    phrases = index.root()
    for length, extend_left in enumerate(extend_left_flags, start=1):
        phrases = (
            index.extend_left(phrases) if extend_left else index.extend_right(phrases)
        )
        expected = Counter(
            ngram for ngram in sliding_windows(ids, length) if 0 not in ngram
        )
        actual = zip(map(tuple, phrases.words.tolist()), phrases.counts.tolist())
        assert sorted(actual) == sorted(expected.items())


@pytest.mark.parametrize("sharding", [ShardingOptions(), SMALL_SHARDS])
def test_counts_are_summed_across_shards(spark, sharding):
    actual = count_phrases(
        made_up.create_documents_df(spark, make_collocation_corpus()), 3, 1, sharding
    ).toArrow()
    counts = brute_force_ngram_counts(make_collocation_corpus(), 3).items()
    expected = [
        (lang, " ".join(words), len(words), count) for (lang, words), count in counts
    ]
    assert sorted(zip(*actual.to_pydict().values())) == sorted(expected)


@pytest.mark.parametrize(
    "rules",
    [CollocationRules(min_count=3), CollocationRules(5, 2, fragment_percent=80, top=7)],
)
def test_ranks_splits_and_fragment_filtering_match_brute_force(spark, rules):
    actual = mine_collocations(
        made_up.create_documents_df(spark, make_collocation_corpus()),
        rules,
        SMALL_SHARDS,
    ).collect()
    assert (
        sorted(map(tuple, actual))
        == sorted(brute_force_collocations(make_collocation_corpus(), rules))
        != []
    )


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    count = 3 * 10**14 - 1
    left = 3 * 10**14
    right = 6 * 10**14
    rows = [
        ("en", "", 0, 10**15),
        ("en", "x", 1, left),
        ("en", "y", 1, right),
        ("en", "x y", 2, count),
    ]
    counts_df = spark.createDataFrame(
        rows, "lang string, phrase string, n_words int, count long"
    )
    (actual,) = rank_collocations(counts_df).collect()
    assert actual == ("en", 1, "x y", count, left, right, 10**15, 499_999)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " .\n")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert mine_collocations(made_up.create_documents_df(spark, rows)).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = made_up.run_sql(sample_dir, statements.TOP_COLLOCATIONS)
    assert expected.num_rows > 0
    assert_same_rows(queries.top_collocations(spark, sample_dir), expected)
