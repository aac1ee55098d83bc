import math
import random
import string
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from courtcast.llm import queries
from courtcast.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingOptions,
)
from courtcast.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from courtcast.llm.words import mix_hashes
from tests.llm import made_up
from tests.support import log_loss

LABELS_SCHEMA = "doc_id long, toxic int"


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    machine = FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(3, 6)))
    values = {0: 0.5, 2: 1.5, 5: -1.0}
    rows = SparseRows(
        np.array([0, 0, 3, 3]), np.array([*values]), np.array([*values.values()])
    )
    log_odds = 0.3 + sum(machine.weights[i] * x for i, x in values.items())
    for i, j in combinations(values, 2):
        log_odds += (
            machine.factors[:, i] @ machine.factors[:, j] * values[i] * values[j]
        )
    expected = 1 / (1 + np.exp(-np.array([0.3, log_odds, 0.3])))
    assert machine.probabilities(rows) == pytest.approx(expected)


def test_log_loss_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(9, 5)) * (rng.random((9, 5)) < 0.5)
    labels = rng.integers(2, size=9)
    parameters = rng.normal(scale=0.5, size=16)
    offsets = np.append(0, np.cumsum(np.count_nonzero(dense, axis=1)))
    rows = SparseRows(offsets, np.nonzero(dense)[1], dense[dense != 0])

    def build_model(values):
        return FactorizationMachine(values[0], values[1:6], values[6:].reshape(2, 5))

    def loss(values):
        return log_loss(labels, build_model(values).probabilities(rows))

    expected = [
        (loss(parameters + h) - loss(parameters - h)) / 2e-6 for h in 1e-6 * np.eye(16)
    ]
    actual = np.concatenate(build_model(parameters).gradients(rows, labels), axis=None)
    assert actual == pytest.approx(expected, abs=1e-7)


def test_scores_use_sublinear_word_and_stem_frequencies(spark):
    def extract_reference_features(text):
        words = [word.decode() for word in (text or "").encode().split()]
        counts = Counter()
        for word in filter(
            None, (word.lower().strip(string.punctuation) for word in words)
        ):
            stems = [
                xxhash.xxh3_64_intdigest(word[:n].encode())
                for n in (4, 6)
                if len(word) >= n
            ]
            hashes = mix_hashes(np.array(stems, np.uint64)).tolist()
            counts.update(
                h >> 43 for h in (xxhash.xxh3_64_intdigest(word.encode()), *hashes)
            )
        return {
            bucket: math.sqrt(n / (1 + len(words) / 100))
            for bucket, n in counts.items()
        }

    texts = [
        None,
        "...",
        "Élan, élans! (ÉLAN) it's",
        "a\tb\nlonger longest",
        made_up.generate_text(1, 300),
    ]
    features = [extract_reference_features(text) for text in texts]
    buckets = sorted(set().union(*features))[::2]
    rng = np.random.default_rng(2)
    scales, weights, *factors = rng.normal(scale=0.3, size=(4, len(buckets)))
    machine = FactorizationMachine(-0.5, weights, np.stack(factors))
    values = scales * [
        [doc_features.get(bucket, 0) for bucket in buckets] for doc_features in features
    ]
    pair_weights = np.triu(machine.factors.T @ machine.factors, 1)
    log_odds = -0.5 + values @ weights + ((values @ pair_weights) * values).sum(axis=1)

    model = ToxicityModel(np.array(buckets), scales, machine)
    actual = sorted(
        score_toxicity(
            made_up.create_documents_df(spark, enumerate(texts)), model
        ).collect()
    )
    assert [row.score for row in actual] == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_learns_interaction_between_rare_individually_uninformative_terms(spark):
    # Synthetic words. Texts containing either word of the pair are toxic at the 20% base rate,
    # and over a thousand other terms are more frequent.
    suffixes = [
        "snurly elves",
        *["snurly", "elves"] * 4,
        *["grobby " * 3] * 9,
        *[""] * 32,
    ]
    rows = [
        (n, f"{made_up.generate_text(n, 200, 1000)} {suffixes[n % 50]}")
        for n in range(2500)
    ]
    labels = [(n, int(n % 50 == 0 or "grobby" in text)) for n, text in rows]
    docs = made_up.create_documents_df(spark, rows)
    model = fit_toxicity(docs, made_up.table(spark, labels[:2000], LABELS_SCHEMA))
    predictions_df = score_toxicity(docs.filter("doc_id >= 2000"), model).select(
        "doc_id", "predicted"
    )
    assert sorted(predictions_df.collect()) == labels[2000:]


def test_learns_interactions_that_are_not_linearly_separable(spark):
    # Synthetic insults and groups. Each insult is toxic for one group only, so no single word is predictive.
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(900):
        insult, group = rng.randrange(2), rng.randrange(2)
        words = [["grobby", "snurly"][insult], ["elves", "trolls"][group]]
        rows.append((doc_id, " ".join(words + made_up.words(doc_id, 20, 150))))
        labels.append((doc_id, int(insult == group)))
    docs = made_up.create_documents_df(spark, rows)
    model = fit_toxicity(docs, made_up.table(spark, labels[:700], LABELS_SCHEMA))

    def held_out_accuracy():
        predicted = {
            row.doc_id: row.predicted for row in score_toxicity(docs, model).collect()
        }
        return np.mean([predicted[doc_id] == toxic for doc_id, toxic in labels[700:]])

    assert held_out_accuracy() > 0.97
    model.machine.factors[:] = 0
    assert held_out_accuracy() < 0.8


def test_handles_edge_case_documents_and_labels(spark):
    rows = [
        (n, made_up.generate_text(10 + n, 40) + " Grobby!" * (3 * (n % 4 == 0)))
        for n in range(120)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(100)]
    labels += [(0, 0), (1, 0), (2, None), (None, 1), (777, 1), (1000, 0), (-5, 0)]
    docs = made_up.create_documents_df(spark, rows + made_up.make_edge_case_documents())
    model = fit_toxicity(
        docs,
        made_up.table(spark, labels, LABELS_SCHEMA),
        max_examples=90,
        training=TrainingOptions(steps=300),
    )
    non_toxic_df = drop_toxic(docs, model)
    expected = [row for row in rows if row[0] % 4] + made_up.make_edge_case_documents()
    assert non_toxic_df.columns == docs.columns
    assert made_up.sort_rows(
        non_toxic_df.select("doc_id", "text").collect()
    ) == made_up.sort_rows(expected)
    assert score_toxicity(made_up.create_documents_df(spark, []), model).collect() == []


def test_predicts_non_toxic_without_training_examples(spark):
    docs = made_up.create_documents_df(spark, made_up.make_edge_case_documents())
    scores = score_toxicity(
        docs, fit_toxicity(docs, made_up.table(spark, [], LABELS_SCHEMA))
    ).collect()
    assert [row.score for row in scores] == pytest.approx(
        [1 / 3] * len(made_up.make_edge_case_documents())
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    assert len(rows_by_id) == len(made_up.read_rows(sample_dir, "documents", "doc_id"))
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = made_up.read_rows(sample_dir, "labels", "doc_id", "toxic")
    assert (
        np.mean(
            [
                rows_by_id[i].predicted == toxic
                for i, toxic in labels
                if rows_by_id[i].held_out
            ]
        )
        > 0.95
    )
    toxic_doc_predictions = [
        rows_by_id[i].predicted
        for i, toxic in labels
        if toxic and rows_by_id[i].held_out
    ]
    assert np.mean(toxic_doc_predictions) >= 2 / 3
