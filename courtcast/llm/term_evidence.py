"""Supervised term weighting, scoring each term alone and paired with its most correlated term.

Gradient descent cannot find a predictive pair among the billions that rare terms form, because
neither factor gets a gradient while the other is noise. Co-occurrence counts can. They only set a
term's input scale and the initialisation of its factor; every term remains a feature.
"""

from dataclasses import dataclass

import numpy as np

from courtcast.llm.factorization import SparseRows

_MIN_SCALE = 0.2
_PRIOR_EXAMPLES = 4
_MIN_LOG_LIKELIHOOD_RATIO = 3
# Minimum support for each term of a candidate pair, as a count and a fraction of the positives.
_MIN_PAIR_EXAMPLES, _MIN_PAIR_SHARE = 5, 0.01
_TERM_BATCH_SIZE = 512


@dataclass(frozen=True)
class TermWeights:
    """Per-term ``scales``, and the terms more predictive in a pair than alone (``in_pairs``)."""

    scales: np.ndarray
    in_pairs: np.ndarray


def compute_term_weights(
    rows: SparseRows, labels: np.ndarray, n_terms: int, pair_examples: int
) -> TermWeights:
    """Weight terms by a conservative estimate of their log-count ratio between the classes.

    The scaling follows Wang and Manning, "Baselines and Bigrams" (2012). Candidate pairs come from
    the first ``pair_examples`` rows of each class and are then counted over all rows.
    """
    counts = np.zeros((2, n_terms))
    for batch, row_idx in rows.portions():
        flat_indices = (
            np.repeat(labels[row_idx], np.diff(batch.offsets)) * n_terms + batch.columns
        )
        counts += np.bincount(flat_indices, minlength=2 * n_terms).reshape(2, -1)
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    expected = counts.sum(axis=0) * base_rate
    is_significant = counts[1] - expected > _MIN_LOG_LIKELIHOOD_RATIO * np.sqrt(
        expected * (1 - base_rate)
    )
    scales = np.where(
        is_significant & (counts[1] > 1), _log_ratios(counts, base_rate), 0
    )

    pairs = _find_candidate_pairs(rows, labels, n_terms, pair_examples)
    pair_counts = _count_pairs(rows, labels, pairs, n_terms)
    best_term_rates = (counts[1, pairs] / counts.sum(axis=0)[pairs]).max(
        axis=0, initial=base_rate
    )
    is_significant = _log_likelihood_ratios(pair_counts, best_term_rates) > 2 * np.log(
        1 + pairs.shape[1]
    )
    for terms in pairs[:, is_significant]:
        np.maximum.at(
            scales, terms, _log_ratios(pair_counts[:, is_significant], base_rate)
        )
    return TermWeights(
        np.maximum(scales, _MIN_SCALE), np.unique(pairs[:, is_significant])
    )


def _log_ratios(counts: np.ndarray, base_rate: float) -> np.ndarray:
    negatives, positives = counts / [[1 - base_rate], [base_rate]] + _PRIOR_EXAMPLES
    return np.log(positives / negatives)


def _log_likelihood_ratios(counts: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Return log-likelihood ratios against ``rates``, or 0 where the positive rate is no higher."""
    expected = counts.sum(axis=0) * np.stack([1 - rates, rates])
    ratios = np.maximum(counts, 1e-9) / np.maximum(expected, 1e-9)
    return np.where(counts[1] > expected[1], (counts * np.log(ratios)).sum(axis=0), 0)


def _find_candidate_pairs(
    rows: SparseRows, labels: np.ndarray, n_terms: int, n_examples: int
) -> np.ndarray:
    """Pair each frequent term with the term maximising correlation in positives minus negatives.

    The difference cancels class-independent correlations, such as between a word and its stem.
    """
    negatives, positives = (
        rows.take(np.flatnonzero(labels == y)[:n_examples]) for y in (0, 1)
    )
    min_support = max(_MIN_PAIR_EXAMPLES, _MIN_PAIR_SHARE * len(positives))
    terms = np.flatnonzero(
        np.bincount(positives.columns, minlength=n_terms) >= min_support
    )
    if len(terms) < 2 or not len(negatives):
        return np.zeros((2, 0), np.int64)

    def standardise(examples: SparseRows) -> np.ndarray:
        values = _term_presence_matrix(examples, terms, n_terms).astype(np.float32)
        values -= values.mean(axis=1, keepdims=True)
        values /= np.sqrt(np.einsum("ij,ij->i", values, values) + _PRIOR_EXAMPLES)[
            :, None
        ]
        return values

    pos_matrix = standardise(positives)
    neg_matrix = standardise(negatives)
    partners = []
    for start in range(0, len(terms), _TERM_BATCH_SIZE):
        block = slice(start, start + _TERM_BATCH_SIZE)
        corr_diff = pos_matrix[block] @ pos_matrix.T - neg_matrix[block] @ neg_matrix.T
        np.fill_diagonal(corr_diff[:, block], -np.inf)
        partners.append(corr_diff.argmax(axis=1))
    return np.stack([terms, terms[np.concatenate(partners)]])


def _count_pairs(
    rows: SparseRows, labels: np.ndarray, pairs: np.ndarray, n_terms: int
) -> np.ndarray:
    counts = np.zeros(pairs.shape)
    partners = np.searchsorted(*pairs)
    for batch, row_idx in rows.portions():
        present = _term_presence_matrix(batch, pairs[0], n_terms)
        both_present = present & present[partners]
        counts += [
            np.count_nonzero(both_present & (labels[row_idx] == y), axis=1)
            for y in (0, 1)
        ]
    return counts


def _term_presence_matrix(
    rows: SparseRows, terms: np.ndarray, n_terms: int
) -> np.ndarray:
    """Return a boolean term-by-row matrix marking which rows contain each of ``terms``."""
    term_index = np.full(n_terms, len(terms))
    term_index[terms] = np.arange(len(terms))
    present = np.zeros((len(terms) + 1, len(rows)), bool)
    present[
        term_index[rows.columns], np.repeat(np.arange(len(rows)), np.diff(rows.offsets))
    ] = True
    return present[:-1]
