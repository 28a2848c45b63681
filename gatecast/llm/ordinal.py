"""Cumulative-link ordinal regression: ``P(grade > k) = sigmoid(score - threshold[k])``, one score for all grades."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

LBFGS_HISTORY_SIZE = 10
SUFFICIENT_DECREASE = 1e-4
TOLERANCE = 1e-7


class SparseRows(NamedTuple):
    """A sparse matrix with ``n_slots`` columns, stored as per-row entry counts, column indices and values."""

    sizes: np.ndarray
    slots: np.ndarray
    values: np.ndarray
    n_slots: int


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -x))


def fit_cumulative_link(
    rows: SparseRows, labels: np.ndarray, penalty: float, max_iter: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and ascending thresholds that maximize the L2-penalized likelihood.

    ``labels`` encodes the rows' grades as consecutive integers from 0. Every row must have at least one entry.
    """
    n_thresholds = labels.max()
    row_starts = np.cumsum(rows.sizes) - rows.sizes

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Parameterize the steps between thresholds in log space to keep the thresholds ordered.
        first_threshold = parameters[rows.n_slots]
        log_steps = parameters[rows.n_slots + 1 :]
        return parameters[: rows.n_slots], np.cumsum(
            [first_threshold, *np.exp(log_steps)]
        )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(parameters)
        scores = np.add.reduceat(weights.take(rows.slots) * rows.values, row_starts)
        edges = np.array([-np.inf, *thresholds, np.inf])
        lower = edges[labels] - scores
        upper = edges[labels + 1] - scores
        # sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * (1 - exp(lower - upper))
        gap_factor = -np.expm1(lower - upper)
        losses = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        d_lower = sigmoid(lower) + (1 / gap_factor - 1)
        d_upper = -sigmoid(-upper) - (1 / gap_factor - 1)

        d_weights = np.bincount(
            rows.slots,
            rows.values * np.repeat(-d_lower - d_upper, rows.sizes),
            rows.n_slots,
        )
        d_thresholds = (
            np.bincount(labels, d_lower)[1:] + np.bincount(labels, d_upper)[:-1]
        )
        d_steps = np.cumsum(d_thresholds[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        gradient = np.append(
            d_weights / len(labels) + penalty * weights, d_steps / len(labels)
        )
        return losses.mean() + penalty / 2 * weights @ weights, gradient

    return unpack(
        _minimize(loss_and_gradient, np.zeros(rows.n_slots + n_thresholds), max_iter)
    )


def _minimize(objective: Callable, x: np.ndarray, max_iter: int) -> np.ndarray:
    """Run L-BFGS with backtracking line search. MLlib has no ordinal model and does not expose its optimizer."""
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(x)
    for _ in range(max_iter):
        if np.abs(gradient).max() < TOLERANCE:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step

        while (
            not (trial := objective(x + direction))[0]
            <= loss + SUFFICIENT_DECREASE * gradient @ direction
        ):
            direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        x, (loss, gradient) = x + direction, trial
    return x
