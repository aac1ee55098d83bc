import hashlib
import random
from collections import Counter, defaultdict
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtcast.llm import queries
from courtcast.llm.deep_shallow import sort_suffixes
from courtcast.llm.repeats import remove_repeats, shared_passages
from tests.llm import made_up


def brute_force_repeat_removal(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [hash(t[pos : pos + width]) for pos in range(len(t) - width + 1)] for t in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        removal_mask = np.zeros(len(text), bool)
        for pos, window in enumerate(doc_windows):
            if counts[window] > 1:
                removal_mask[pos : pos + width] = True
        spans = np.flatnonzero(
            np.diff(removal_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, len(text), spans.tolist(), np.frombuffer(text, np.uint8)[
            ~removal_mask
        ].tobytes()


def brute_force_shared_passages(rows, width):
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    ngrams = [
        [hash(t[pos : pos + width]) for pos in range(len(t) - width + 1)] for t in texts
    ]
    docs_by_ngram = defaultdict(set)
    for (doc_id, _), words, doc_ngrams in zip(rows, map(hash, texts), ngrams):
        for ngram in doc_ngrams:
            docs_by_ngram[ngram].add((doc_id, words))
    for (doc_id, _), words, doc_ngrams in zip(rows, texts, ngrams):
        shared_mask = np.zeros(len(words), bool)
        for pos, ngram in enumerate(doc_ngrams):
            if len(docs_by_ngram[ngram]) > 1:
                shared_mask[pos : pos + width] = True
        boundaries = np.flatnonzero(np.diff(shared_mask, prepend=False, append=False))
        yield doc_id, boundaries.reshape(-1, 2).tolist()


def assert_passages_match(spark, rows, width, **options):
    actual = shared_passages(
        made_up.create_documents_df(spark, rows), width, **options
    ).collect()
    actual = [(row.doc_id, [list(span) for span in row.passages]) for row in actual]
    assert made_up.sort_rows(actual) == made_up.sort_rows(
        brute_force_shared_passages(rows, width)
    )
    return dict(actual)


def assert_matches_brute_force(spark, rows, width, **options):
    actual = remove_repeats(
        made_up.create_documents_df(spark, rows), width, **options
    ).collect()
    actual = [
        (*row[:2], [list(span) for span in row.spans], bytes(row.kept))
        for row in actual
    ]
    assert made_up.sort_rows(actual) == made_up.sort_rows(
        brute_force_repeat_removal(rows, width)
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a" * 20, b"ab", b"\0", b"\xff"])),
    st.sampled_from([0, 8, 32]),
)
def test_sort_suffixes_returns_sort_order_and_lcp_array(parts, shallow_depth):
    text = b"".join(parts)
    suffixes = [text[start : start + 90] for start in range(len(text))]
    order, lcp_lengths = sort_suffixes(suffixes, shallow_depth)
    assert sorted(order) == list(range(len(text)))
    assert [suffixes[index] for index in order] == sorted(suffixes)
    assert lcp_lengths == [
        len(commonprefix(pair)) for pair in pairwise(sorted(suffixes))
    ]


@pytest.mark.parametrize("width, max_group", [(13, 512), (40, 2)])
def test_remove_repeats_matches_brute_force_on_random_texts(spark, width, max_group):
    rng = random.Random(width)
    blocks = [
        "".join(rng.choices("abé", k=rng.randint(1, width // 2))) for _ in range(5)
    ]
    rows = [(n, "".join(rng.choices(blocks, k=rng.randrange(60)))) for n in range(80)]
    assert_matches_brute_force(spark, rows, width, max_group=max_group)


def test_remove_repeats_handles_shared_passages_periodic_texts_and_edge_cases(spark):
    rng = random.Random(0)
    passage = made_up.generate_text(9, 200).replace("é", "e")
    texts = [
        made_up.generate_text(seed, 40)
        + passage[rng.randrange(300) :][: rng.randrange(380, 700)]
        + "#"
        for seed in range(100, 160)
    ]
    at_threshold, too_short = (
        made_up.generate_text(s, 99).replace("é", "e")[:n]
        for s, n in ((7, 400), (8, 399))
    )
    texts += [
        f"A{at_threshold}B",
        f"C{at_threshold}D",
        f"A{too_short}B",
        f"C{too_short}D",
        too_short,
        too_short,
    ]
    texts += ["x" * 400, "y" * 401, "z" * 70_000, "start " + "tick tock " * 90 + "end"]
    texts += [
        made_up.generate_text(10, 28) * 4,
        made_up.generate_text(1, 30_000, 10**6)[30_000:36_000],
    ]
    rows = [*enumerate(texts), *made_up.make_edge_case_documents()]
    assert_matches_brute_force(spark, rows, 400, max_group=4)


@pytest.mark.parametrize("width, max_group", [(9, 512), (20, 2)])
def test_shared_passages_counts_only_cross_document_repeats(spark, width, max_group):
    rng = random.Random(width)
    blocks = [
        " ".join(rng.choices("abé", k=rng.randint(1, width // 2))) for _ in range(9)
    ]
    fragments = [
        f"{block} " * n_repeats for block in blocks for n_repeats in (1, 1, 1, 2, 9)
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(12)))) for n in range(30)
    ]
    assert_passages_match(spark, rows, width, max_group=max_group)


def test_shared_passages_handles_short_words_periodic_texts_and_edge_cases(spark):
    at_threshold, too_short, unshared = (
        made_up.generate_text(seed, n, 90) for seed, n in ((1, 51), (2, 50), (3, 70))
    )
    texts = [
        f"x {at_threshold} y",
        "z " + at_threshold.replace(" ", " \n"),
        f"x {too_short} y",
        f"z {too_short}",
    ]
    texts += [
        f"{unshared} and {unshared}",
        "ha " * 20_000,
        "oh " + "ha " * 51,
        "ho " * 900,
    ]
    texts += ["a b c " * 90, "x " + "b c a " * 17, at_threshold.upper()]
    rows = [*enumerate(texts), *made_up.make_edge_case_documents(), (None, texts[0])]
    actual = assert_passages_match(spark, rows, 51)
    assert [bool(actual[n]) for n in range(len(texts))] == [
        1,
        1,
        0,
        0,
        0,
        1,
        1,
        0,
        1,
        1,
        0,
    ]


def test_empty_input_returns_no_rows(spark):
    for transform in (remove_repeats, shared_passages):
        assert transform(made_up.create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = made_up.read_rows(sample_dir, "documents", "doc_id", "text")
    shared_word_counts = [
        sum(end - start for start, end in spans)
        for _, spans in brute_force_shared_passages(rows, 51)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            n,
            n > 0,
        )
        for (doc_id, size, spans, retained_bytes), n in zip(
            brute_force_repeat_removal(rows, 400), shared_word_counts
        )
    ]
    actual = queries.remove_repeated_substrings(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
