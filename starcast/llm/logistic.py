"""Logistic regression on sparse binary features and soft labels, fitted with Newton's method."""

from collections.abc import Callable, Sequence

import numpy as np

from starcast.llm.label_model import sigmoid
from starcast.llm.words import run_ids

_NEWTON_STEPS = 50
_SOLVER_STEPS = 100
_TOLERANCE = 1e-9


def fit_logistic(
    examples: Sequence[Sequence[int]],
    positives: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    penalty: np.ndarray,
) -> np.ndarray:
    """Return the MAP estimate of the weights under a Gaussian prior with mean ``prior`` and precision ``penalty``.

    Each example is a list of feature indices and represents ``counts`` rows whose labels sum to ``positives``.
    """
    row_indices = run_ids(np.array([len(example) for example in examples], int))
    feature_indices = np.array(
        [feature for example in examples for feature in example], int
    )

    def sum_by_row(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, weights[feature_indices], len(examples))

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(feature_indices, values[row_indices], len(prior))

    def loss(weights: np.ndarray) -> float:
        log_odds = sum_by_row(weights)
        return (
            counts @ np.logaddexp(0, log_odds)
            - positives @ log_odds
            + penalty @ (weights - prior) ** 2 / 2
        )

    def newton_step(weights: np.ndarray) -> np.ndarray:
        probs = sigmoid(sum_by_row(weights))
        gradient = sum_by_feature(counts * probs - positives) + penalty * (
            weights - prior
        )
        curvature = counts * probs * (1 - probs)
        return _solve_conjugate_gradient(
            lambda v: sum_by_feature(curvature * sum_by_row(v)) + penalty * v, gradient
        )

    weights = prior
    for _ in range(_NEWTON_STEPS):
        step = newton_step(weights)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if step @ step < _TOLERANCE:
            break
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) == rhs`` with the conjugate gradient method."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(_SOLVER_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq < _TOLERANCE**2:
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual / residual_norm_sq) * direction
    return solution
