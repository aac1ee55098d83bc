"""A second-order factorization machine for binary labels (Rendle, 2010)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from courtcast.llm.batches import lengths_to_offsets, concat_ranges

_ROWS_PER_BATCH = 1024
_STEPS_BETWEEN_PRUNING = 25
_SEEDED_FACTOR = 0.3


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format.

    Row ``i`` has ``values[j]`` in ``columns[j]`` for ``offsets[i] <= j < offsets[i + 1]``.
    """

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def portions(self) -> Iterator[tuple["SparseRows", np.ndarray]]:
        """Yield all rows in batches, along with their row indices."""
        for start in range(0, len(self), _ROWS_PER_BATCH):
            row_indices = np.arange(start, min(start + _ROWS_PER_BATCH, len(self)))
            yield self.take(row_indices), row_indices

    def renumbered(self, column_map: np.ndarray) -> "SparseRows":
        """Return the rows with column indices remapped, dropping columns that map to -1."""
        columns = column_map.take(self.columns)
        valid_indices = np.flatnonzero(columns >= 0)
        return SparseRows(
            np.searchsorted(valid_indices, self.offsets),
            columns[valid_indices],
            self.values[valid_indices],
        )

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices, in that order."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entries = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.columns[entries], self.values[entries]
        )

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum by row along the last axis, which holds one value per stored entry."""
        is_nonempty = np.diff(self.offsets) > 0
        sums = np.zeros((*entries.shape[:-1], len(is_nonempty)))
        sums[..., is_nonempty] = np.add.reduceat(
            entries, self.offsets[:-1][is_nonempty], axis=-1
        )
        return sums


@dataclass(frozen=True)
class TrainingOptions:
    """Hyperparameters for training a factorization machine.

    Attributes:
        rank: the dimension of each feature's factor vector.
        sparsity: the L1 penalty, which keeps the weights of uninformative features at zero.
        factor_sparsity: the group lasso penalty on the norm of each factor vector.
    """

    rank: int = 4
    steps: int = 1200
    batch_rows: int = 128
    learning_rate: float = 1.0
    factor_rate: float = 0.1
    sparsity: float = 1e-4
    factor_sparsity: float = 1e-3
    seed: int = 0


@dataclass
class FactorizationMachine:
    """Models the log odds as ``bias + sum(w[i] x[i]) + sum(<v[i], v[j]> x[i] x[j] for i < j)``.

    The factors ``v`` give every pair of features an interaction weight, at linear cost.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return self._forward(rows, rows)[0]

    def gradients(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        factor_rows: SparseRows | None = None,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors.

        If only some features have factors, ``factor_rows`` holds their entries, indexed by factor.
        """
        factor_rows = rows if factor_rows is None else factor_rows
        probabilities, terms, term_sums = self._forward(rows, factor_rows)
        errors = (probabilities - labels) / len(labels)
        entry_grads = np.repeat(errors, np.diff(rows.offsets)) * rows.values
        weight_grads = np.bincount(rows.columns, entry_grads, len(self.weights))

        lengths = np.diff(factor_rows.offsets)
        other_term_sums = np.repeat(term_sums, lengths, axis=1) - terms
        entry_grads = np.repeat(errors, lengths) * factor_rows.values * other_term_sums
        factor_grads = [
            np.bincount(factor_rows.columns, grad, self.factors.shape[1])
            for grad in entry_grads
        ]
        return errors.sum(), weight_grads, np.stack(factor_grads)

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        training: TrainingOptions,
        seed_features: np.ndarray,
    ) -> "FactorizationMachine":
        """Minimise the penalised log loss by proximal AdaGrad on mini-batches.

        Factors are initialised randomly, with a shared offset that aligns the ``seed_features``.
        Factors that the penalty shrinks to zero are pruned periodically to speed up later steps.
        """
        rng = np.random.default_rng(training.seed)
        n_positive = labels.sum()
        model = cls(
            bias=np.log((n_positive + 0.5) / (len(labels) - n_positive + 1)),
            weights=np.zeros(n_features),
            factors=rng.normal(scale=0.1, size=(training.rank, n_features)),
        )
        model.factors[:, seed_features] += _SEEDED_FACTOR
        factor_indices = np.arange(n_features)
        grad_sq_sums = [1e-6, np.full(n_features, 1e-6), np.full(n_features, 1e-6)]
        for step in range(training.steps if n_features else 0):
            batch_indices = rng.integers(len(labels), size=training.batch_rows)
            batch = rows.take(batch_indices)
            gradients = model.gradients(
                batch, labels[batch_indices], batch.renumbered(factor_indices)
            )
            model._descend(gradients, grad_sq_sums, training)
            if (step + 1) % _STEPS_BETWEEN_PRUNING == 0:
                is_active = model.factors.any(axis=0)
                factor_indices[factor_indices >= 0] = np.where(
                    is_active, np.cumsum(is_active) - 1, -1
                )
                model.factors, grad_sq_sums[2] = (
                    model.factors[:, is_active],
                    grad_sq_sums[2][is_active],
                )
        model.factors = np.pad(model.factors, [(0, 0), (0, 1)])[:, factor_indices]
        return model

    def _descend(
        self, gradients: tuple, grad_sq_sums: list, training: TrainingOptions
    ) -> None:
        bias_grad, weight_grads, factor_grads = gradients
        grad_sq_sums[0] += bias_grad**2
        grad_sq_sums[1] += weight_grads**2
        grad_sq_sums[2] += (factor_grads**2).mean(axis=0)

        self.bias -= training.learning_rate * bias_grad / np.sqrt(grad_sq_sums[0])
        rates = training.learning_rate / np.sqrt(grad_sq_sums[1])
        self.weights -= rates * weight_grads
        rates *= training.sparsity
        self.weights -= np.clip(self.weights, -rates, rates)
        rates = training.factor_rate / np.sqrt(grad_sq_sums[2])
        updated_factors = self.factors - rates * factor_grads
        norms = np.maximum(np.linalg.norm(updated_factors, axis=0), 1e-12)
        self.factors = updated_factors * np.maximum(
            1 - rates * training.factor_sparsity / norms, 0
        )

    def _forward(
        self, rows: SparseRows, factor_rows: SparseRows
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(factor_rows.columns, axis=1) * factor_rows.values
        term_sums = factor_rows.row_sums(terms)
        interactions = (
            (term_sums**2).sum(axis=0) - factor_rows.row_sums((terms**2).sum(axis=0))
        ) / 2
        log_odds = (
            self.bias
            + rows.row_sums(self.weights.take(rows.columns) * rows.values)
            + interactions
        )
        return (1 + np.tanh(log_odds / 2)) / 2, terms, term_sums
