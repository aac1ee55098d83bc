"""NumPy routines for fitting logistic regression with Newton's method.

Tasks compute partial sums of the loss and its derivatives, Spark aggregates them, and each model
updates its weights. The objective is the summed log loss plus an L2 penalty of half the squared
weights. The intercept is the last weight and is not penalised.
"""

import sys

import numpy as np
from pyspark import cloudpickle

MAX_STEPS = 200
_CONVERGENCE_TOLERANCE = 1e-7
_LOSS_TOLERANCE = 1e-10


def with_intercept(features: np.ndarray) -> np.ndarray:
    """Append an intercept column of ones to the feature matrix."""
    return np.column_stack([features, np.ones(len(features))])


def loss_terms(
    inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return a batch's log loss, gradient and Hessian, flattened for summing across batches."""
    log_odds = inputs @ weights
    softplus = np.logaddexp(0, log_odds)
    probs = np.exp(log_odds - softplus)
    gradient = inputs.T @ (probs - labels)
    hessian = (inputs.T * (probs * (1 - probs))) @ inputs
    return np.concatenate(
        [[softplus.sum() - labels @ log_odds], gradient, hessian.ravel()]
    )


def init_solver_state(weights: np.ndarray) -> dict:
    """Return the initial solver state, with ``weights`` as the first candidate."""
    return {"weights": weights, "accepted": weights, "loss": np.inf, "settled": False}


def newton_step(state: dict, terms: np.ndarray) -> dict:
    """Return the next solver state, given the summed ``loss_terms`` at the candidate weights.

    If the loss increased, backtrack by halving the step; otherwise accept it and take a new one.
    """
    weights = np.asarray(state["weights"])
    n_weights = len(weights)
    l2_strength = np.append(np.ones(n_weights - 1), 0.0)
    loss = terms[0] + l2_strength @ weights**2 / 2
    if loss > state["loss"] * (1 + _LOSS_TOLERANCE):
        return {**state, "weights": (weights + state["accepted"]) / 2}
    gradient = terms[1 : n_weights + 1] + l2_strength * weights
    hessian = terms[n_weights + 1 :].reshape(n_weights, n_weights) + np.diag(
        l2_strength
    )
    step = np.linalg.solve(hessian, gradient)
    converged = bool(np.abs(step).max() < _CONVERGENCE_TOLERANCE)
    return {
        "weights": weights - step,
        "accepted": weights,
        "loss": loss,
        "settled": converged,
    }


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
