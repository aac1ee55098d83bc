import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from courtcast.llm import queries
from courtcast.llm.quality import jensen_shannon_distance, evaluate_quality
from tests.llm import made_up

STOPWORDS = {"en": "the of and to in".split(), "de": "der die und zu das".split()}


def compute_reference_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return *counts, len(lines) - len(set(lines)), len(repeated_positions), base_failed


def generate_text_in_language(lang, seed, n_words=300):
    rng = random.Random(-seed)
    words = made_up.words(seed, n_words)
    stopwords = STOPWORDS.get(lang) or [lang + vowel for vowel in "aeiou"]
    return " ".join(
        rng.choice(stopwords) if rng.random() < 0.35 else word for word in words
    )


def apply_reference_rules(rows):
    """Return the expected (kept, character_distance, word_distance) for each row.

    Assumes correct language labels and texts of only cased letters, spaces, digits and dollar signs.
    """
    frequent_words_by_lang = defaultdict(Counter)
    for _, text, lang in rows:
        counts = Counter(word.strip("$") for word in text.lower().split())
        frequent_words_by_lang[lang].update(
            w for w, n in counts.items() if n > 1 and 100 * n >= counts.total()
        )

    def build_histograms(text, lang):
        top_words = sorted(
            frequent_words_by_lang[lang],
            key=lambda word: (-frequent_words_by_lang[lang][word], word),
        )[:24]
        words = [word.strip("$") for word in text.lower().split()]
        rank_counts = Counter(
            top_words.index(word) if word in top_words else 24 for word in words
        )
        char_predicates = str.islower, str.isupper, str.isdigit, str.isspace, "$".__eq__
        return [sum(map(predicate, text)) for predicate in char_predicates] + [0] * 3, [
            rank_counts[n] for n in range(25)
        ]

    def compute_js_distance(counts, weights):
        pairs = [(a / sum(counts), b / sum(weights)) for a, b in zip(counts, weights)]
        kl_sum = sum(
            p * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p
        )
        return math.sqrt(kl_sum / 2)

    def evaluate_document(doc_index, reference_indices):
        is_close, distances = True, []
        for feature, threshold in enumerate((0.17, 0.3)):
            distributions = {
                n: np.divide(profiles[n][feature], sum(profiles[n][feature]))
                for n in reference_indices
            }
            lang_weights = sum(
                distribution
                for n, distribution in distributions.items()
                if rows[n][2] == rows[doc_index][2]
            )
            counts = profiles[doc_index][feature]
            distances.append(
                compute_js_distance(
                    counts,
                    lang_weights + 3 * sum(distributions.values()) / len(distributions),
                )
            )
            sampling_bias = (len(counts) - 1) / (8 * math.log(2) * sum(counts))
            is_close &= distances[-1] ** 2 <= threshold**2 + 2 * sampling_bias
        return is_close, *distances

    profiles = [build_histograms(text, lang) for _, text, lang in rows]
    eligible_indices = [
        n for n, row in enumerate(rows) if not compute_reference_counts(row[1])[-1]
    ]
    inlier_indices = [
        n for n in eligible_indices if evaluate_document(n, eligible_indices)[0]
    ]
    results = [evaluate_document(n, inlier_indices) for n in range(len(rows))]
    return [
        (is_close and n in eligible_indices, *distances)
        for n, (is_close, *distances) in enumerate(results)
    ]


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[3, 0], [0, 2], [1, 1]]), np.array([5, 0])
    )
    assert distances == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_rejects_low_quality_and_keeps_clean_text_regardless_of_language_label(spark):
    langs = list(STOPWORDS)
    clean_rows = [
        (n, generate_text_in_language(langs[n % 2], n, 55 + 5 * n), langs[n % 2])
        for n in range(80)
    ]
    clean_rows += [
        (80, generate_text_in_language("de", 80), "en"),
        (81, generate_text_in_language("de", 81), None),
    ]
    # Deliberately low-quality texts: all caps, symbols, no stopwords, numbers, and too few words.
    clean_text = generate_text_in_language("en", 90)
    low_quality_texts = [
        clean_text.upper(),
        clean_text.replace(" ", "$$ "),
        made_up.generate_text(91, 300),
    ]
    low_quality_texts += [
        " ".join(map(str, range(1000, 1300))),
        generate_text_in_language("en", 92, 49),
    ]
    rows = clean_rows + [
        (90 + n, text, "en") for n, text in enumerate(low_quality_texts)
    ]

    actual = {
        row.doc_id: row
        for row in evaluate_quality(made_up.create_documents_df(spark, rows)).collect()
    }
    assert {doc_id for doc_id, row in actual.items() if row.kept} == set(range(82))
    assert [actual[doc_id].base_failed for doc_id in range(90, 95)] == [False] * 4 + [
        True
    ]
    assert actual[80].language == actual[81].language == "de"


def test_distances_and_kept_flags_match_python_reference(spark):
    langs = ["en"] * 20 + ["de"] * 8 + ["zu"] * 2
    rows = [
        (n, generate_text_in_language(lang, n, 40 + 15 * n), lang)
        for n, lang in enumerate(langs)
    ]
    # Deliberately corrupt these texts with increasing amounts of noise.
    rows += [
        (
            30 + n,
            generate_text_in_language("en", 50 + n).replace(" ", "$ ", 50 * n),
            "en",
        )
        for n in range(6)
    ]
    rows += [
        (36, generate_text_in_language("de", 60).upper(), "de"),
        (37, generate_text_in_language("de", 61) + " 1984", "de"),
    ]
    actual = sorted(
        evaluate_quality(made_up.create_documents_df(spark, rows)).collect()
    )
    assert [row.language for row in actual] == [row[2] for row in rows]
    assert {row.kept for row in actual[30:36]} == {True, False}
    results = [(row.kept, row.character_distance, row.word_distance) for row in actual]
    np.testing.assert_allclose(results, apply_reference_rules(rows), atol=1e-4)


def test_keeps_rare_languages_but_rejects_low_quality_singletons(spark):
    langs = ["en"] * 300 + [
        f"x{made_up.number_to_word(n)}" for n in range(200) for _ in range(1 + n % 10)
    ]
    rows = [
        (n, generate_text_in_language(lang, n, 200), lang)
        for n, lang in enumerate(langs)
    ]
    caseless_mapping = {
        letter: 0x5D0 + letter % 27 for letter in map(ord, "abdeéiklmnoprstuh")
    }
    rows += [
        (-1, generate_text_in_language("he", 1, 2000).translate(caseless_mapping), "he")
    ]
    # Deliberately low-quality texts, each the only document in its language.
    rows += [
        (-2, generate_text_in_language("qa", 2).upper(), "qa"),
        (-3, "$$ ".join(made_up.words(3, 300)), "qb"),
    ]
    actual = evaluate_quality(made_up.create_documents_df(spark, rows)).collect()
    assert {row.doc_id for row in actual if not row.kept} == {-2, -3}


@pytest.mark.parametrize("n_german", [1, 9])
def test_keeps_sample_documents_in_underrepresented_language(
    spark, sample_dir, n_german
):
    quality_labels = dict(made_up.read_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = made_up.read_rows(sample_dir, "documents", "doc_id", "text", "lang")
    clean_rows = [
        row
        for row in rows
        if quality_labels.get(row[0]) and not compute_reference_counts(row[1])[-1]
    ]
    german_rows = [row for row in clean_rows if row[2] == "de"][:n_german]
    docs = made_up.create_documents_df(
        spark, german_rows + [row for row in rows if row[2] != "de"]
    )
    actual = {
        row.doc_id: (row.kept, row.language) for row in evaluate_quality(docs).collect()
    }
    assert [actual[row[0]] for row in german_rows] == [(True, "de")] * n_german


def test_tiebreak_prefers_declared_language_then_first_language(spark):
    rows = [
        (n, generate_text_in_language("en", n // 2), ["gb", "us"][n % 2])
        for n in range(20)
    ]
    actual = evaluate_quality(
        made_up.create_documents_df(spark, [*rows, (20, "the of and")])
    ).collect()
    assert [row.language for row in sorted(actual)] == ["gb", "us"] * 10 + ["gb"]


def test_handles_edge_cases_mixed_with_clean_documents(spark):
    edge_case_texts = [
        "a\n\n \n \na\nb\r\nb\nb\r",
        "a a a a",
        "x y z . x y z",
        "a\xa0b\x1cc\x0bd <#|>",
    ]
    clean_rows = [
        (100 + n, generate_text_in_language("en", n, 20_000 if n == 0 else 200), "en")
        for n in range(30)
    ]
    rows = [
        *enumerate(edge_case_texts),
        *made_up.make_edge_case_documents(),
        *clean_rows,
        clean_rows[1],
    ]
    actual = evaluate_quality(made_up.create_documents_df(spark, rows)).collect()
    expected = [(row[0], *compute_reference_counts(row[1])) for row in rows]
    assert made_up.sort_rows(row[:7] for row in actual) == made_up.sort_rows(expected)
    assert (
        sum(row.kept for row in actual if row.language == "en") == len(clean_rows) + 1
    )
    for row in actual:
        assert not (row.kept and row.base_failed)
        assert {value is None for value in row[-3:]} == {row.n_words == 0}


def test_distances_are_null_when_all_texts_fail_base_rules(spark):
    actual = evaluate_quality(
        made_up.create_documents_df(spark, [(1, "so so short", "en"), (2, None)])
    ).collect()
    assert [row[-4:] for row in actual] == [(False, None, None, None)] * 2


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(made_up.create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_counts_and_held_out_labels(spark, sample_dir):
    actual = {
        row.doc_id: row for row in queries.quality_results(spark, sample_dir).collect()
    }
    for doc_id, text in made_up.read_rows(sample_dir, "documents", "doc_id", "text"):
        assert actual[doc_id][1:7] == compute_reference_counts(text)
    labels = made_up.read_rows(sample_dir, "labels", "doc_id", "quality")
    for label in (0, 1):
        predictions = [
            actual[i].kept
            for i, q in labels
            if q == label and not actual[i].base_failed
        ]
        assert np.mean(np.array(predictions) == label) > 0.95
