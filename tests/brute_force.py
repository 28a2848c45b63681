"""In-memory reference implementations of the models, written for clarity rather than speed."""

import numpy as np
import pytest


def elastic_net_objective(x, y, intercept, weights, reg_param, l1_ratio) -> float:
    """Compute the elastic-net objective."""
    scaled_weights = x.std(axis=0) * weights
    penalty = (
        l1_ratio * np.abs(scaled_weights).sum()
        + (1 - l1_ratio) / (2 * y.std()) * (scaled_weights**2).sum()
    )
    return np.mean((y - intercept - x @ weights) ** 2) / 2 + reg_param * penalty


def fit_elastic_net(x, y, reg_param, l1_ratio=0.0) -> tuple[float, np.ndarray]:
    """Fit an elastic net: solve ridge by augmented least squares, then take proximal gradient steps for L1."""
    non_constant = np.ptp(x, axis=0) > 0
    stddevs = x.std(axis=0)[non_constant]
    z = (x - x.mean(axis=0))[:, non_constant] / stddevs / np.sqrt(len(y))
    target = (y - y.mean()) / np.sqrt(len(y))
    l2 = reg_param * (1 - l1_ratio) / (y.std() or 1)
    augmented = np.vstack([z, np.sqrt(l2) * np.eye(z.shape[1])])
    scaled_weights = np.linalg.lstsq(
        augmented, np.append(target, np.zeros(z.shape[1]))
    )[0]
    if l1_ratio and non_constant.any():
        hessian = augmented.T @ augmented
        linear_term = z.T @ target
        step_size = 1 / np.linalg.eigvalsh(hessian)[-1]
        for _ in range(5000):
            updated = scaled_weights - step_size * (
                hessian @ scaled_weights - linear_term
            )
            scaled_weights = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * reg_param * l1_ratio, 0
            )
    weights = np.zeros(x.shape[1])
    weights[non_constant] = scaled_weights / stddevs
    return y.mean() - x.mean(axis=0) @ weights, weights


def fit_predict_elastic_net(x, y, train, test, reg_param, l1_ratio=0.0) -> np.ndarray:
    """Fit an elastic net on the ``train`` rows and return predictions for the ``test`` rows."""
    intercept, weights = fit_elastic_net(x[train], y[train], reg_param, l1_ratio)
    return intercept + x[test] @ weights


def rmse(y, predictions) -> float:
    """Compute the root mean squared error."""
    return float(np.sqrt(np.mean((np.asarray(y) - predictions) ** 2)))


def r2(y, predictions) -> float | None:
    """Compute the coefficient of determination, or return None if ``y`` is constant."""
    return float(1 - rmse(y, predictions) ** 2 / np.var(y)) if np.ptp(y) else None


def select_bonferroni_slots(x, y, alpha=0.05) -> np.ndarray:
    """Return the indices of features whose F-test p-value is below ``alpha`` divided by the feature count."""
    # Under the null hypothesis, the arcsine of the correlation has a density proportional to cos^(n - 3).
    angles = np.linspace(0, np.pi / 2, 400_001)
    tail_mass = np.cumsum(np.cos(angles[::-1]) ** (len(y) - 3))[::-1]
    stddevs = np.where(np.ptp(x, axis=0), x.std(axis=0), np.inf)
    correlations = np.abs((y - y.mean()) @ x) / (len(y) * stddevs * y.std())
    return np.flatnonzero(
        np.interp(np.arcsin(correlations), angles, tail_mass / tail_mass[0])
        < alpha / x.shape[1]
    )


def compute_node_masks(tree, x) -> dict[int, np.ndarray]:
    """Return a boolean mask of the rows that reach each node, keyed by node ID."""
    masks = {1: np.ones(len(x), dtype=bool)}
    for node_id, node in sorted(tree.items()):
        if node.slot is not None:
            is_left = x[:, node.slot] <= node.threshold
            masks[2 * node_id], masks[2 * node_id + 1] = (
                masks[node_id] & is_left,
                masks[node_id] & ~is_left,
            )
    return masks


def predict_tree(tree, x) -> np.ndarray:
    """Return the leaf prediction for each row."""
    return sum(
        mask * tree[i].prediction
        for i, mask in compute_node_masks(tree, x).items()
        if tree[i].slot is None
    )


def gain(y, is_left) -> float:
    """Compute the reduction in the sum of squared errors from a split."""
    if is_left.all() or not is_left.any():
        return 0.0
    return (
        len(y) * y.var()
        - is_left.sum() * y[is_left].var()
        - (~is_left).sum() * y[~is_left].var()
    )


def assert_greedy_tree(tree, x, y, candidates, max_depth=5) -> None:
    """Assert that each node has the correct row count and mean, and uses the best ``(slot, threshold)`` split."""
    masks = compute_node_masks(tree, x)
    assert set(masks) == set(tree) and max(tree) < 2 ** (max_depth + 1)
    for node_id, mask in masks.items():
        node = tree[node_id]
        assert node.n_rows == mask.sum() > 0 and node.prediction == pytest.approx(
            y[mask].mean()
        )
        if node_id < 2**max_depth:
            best_gain = max(
                (
                    gain(y[mask], x[mask, slot] <= threshold)
                    for slot, threshold in candidates
                ),
                default=0,
            )
            actual_gain = (
                0
                if node.slot is None
                else gain(y[mask], x[mask, node.slot] <= node.threshold)
            )
            assert actual_gain == pytest.approx(best_gain, abs=1e-7)
