"""Penalized least squares from ``Moments``, for many models at once.

A fit is a generator that yields a vector and is sent its product with the moments. All fits advance
together, so an iteration is one pass over the sums for all settings, folds and groups.
"""

from collections import defaultdict, deque
from collections.abc import Callable, Collection, Generator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from gatecast.models.moments import SUM_BYTES, Moments, Multiplier
from gatecast.models.training import LinearParams
from gatecast.plans.limits import GROUP_FIT_BYTES

# Ridge is solved once its gradient has shrunk to this share of the first one.
SOLVED = 1e-10

REMEMBERED_STEPS = 10
MAX_TRIAL_STEPS = 20


class LeastSquaresProblem(NamedTuple):
    """A model that learns from some ``parts`` and is judged on the ``held_out`` ones."""

    settings: LinearParams
    parts: Collection[int]
    held_out: Collection[int] = ()


class LeastSquaresSolution(NamedTuple):
    """A fitted model, and the sum of its squared errors on the held-out parts."""

    intercept: float
    weights: np.ndarray
    squared_error: float = 0.0


def solve(
    moments: Moments, problems: Sequence[LeastSquaresProblem]
) -> list[LeastSquaresSolution]:
    """The solution of each problem."""
    squares = moments.squares()
    fits = [
        _fit(problem.settings, sum(squares[part] for part in problem.parts))
        for problem in problems
    ]
    vectors = np.array([next(fit) for fit in fits])
    running = list(range(len(fits)))
    with moments.multiplier() as multiply:
        while running:
            products = _compute_products(
                multiply, vectors[running], [problems[no].parts for no in running]
            )
            for no, product in zip(list(running), products, strict=True):
                try:
                    vectors[no] = fits[no].send(product)
                except StopIteration as finished:
                    vectors[no] = finished.value
                    running.remove(no)
        products = _compute_products(
            multiply, vectors, [problem.held_out for problem in problems]
        )
    errors = (vectors * products).sum(axis=1).clip(min=0)
    return [
        LeastSquaresSolution(float(own[-1]), own[:-2], float(error))
        for own, error in zip(vectors, errors, strict=True)
    ]


def solve_each_part(
    moments: Moments, settings: LinearParams
) -> dict[int, LeastSquaresSolution]:
    """A model for each part, from that part alone.

    Parts share nothing, so each is solved in a task of its own, over just the slots that it lists,
    and no iteration passes through the driver. Those too large for a task are left to ``solve``.
    """
    table, width = moments.table, moments.width

    def solve_in_task(sums: pa.Table) -> pa.Table:
        low, high, total = (sums[name].to_numpy() for name in ("low", "high", "total"))
        is_listed = np.arange(width + 2) >= width
        is_listed[low] = is_listed[high] = True
        slots = np.flatnonzero(is_listed)
        numbers = is_listed.cumsum() - 1
        low = numbers[low]
        high = numbers[high]
        size = len(slots)
        fit = _fit(settings, np.bincount(low, total * (low == high), size))
        product = None
        total = np.where(low == high, total / 2, total)
        while True:
            try:
                vector = fit.send(product)
            except StopIteration as finished:
                return pa.table(
                    {
                        "part": pa.repeat(sums["part"][0], size),
                        "slot": slots,
                        "weight": finished.value,
                    }
                )
            product = np.bincount(low, total * vector.take(high), size)
            product += np.bincount(high, total * vector.take(low), size)

    sizes = dict(table.groupBy("part").count().collect())
    limit = GROUP_FIT_BYTES.of(table.sparkSession)
    large = [part for part, n_sums in sizes.items() if n_sums * SUM_BYTES > limit]
    is_large = col("part").isin(large)
    solutions = {}
    dealt = table.where(~is_large).repartition(len(sizes), "part").groupBy("part")
    solved = dealt.applyInArrow(solve_in_task, "part long, slot long, weight double")
    for part, own in solved.toArrow().to_pandas().groupby("part"):
        found = np.bincount(own.slot, own.weight)
        solutions[part] = LeastSquaresSolution(float(found[-1]), found[:-2])
    if large:
        together = solve(
            Moments(table.where(is_large), width),
            [LeastSquaresProblem(settings, [part]) for part in large],
        )
        solutions.update(zip(large, together, strict=True))
    return solutions


def _compute_products(
    multiply: Multiplier, vectors: np.ndarray, parts: Sequence[Collection[int]]
) -> np.ndarray:
    users = defaultdict(list)
    for no, own in enumerate(parts):
        for part in own:
            users[part].append(no)
    return multiply(vectors, users)


def _fit(settings: LinearParams, squares: np.ndarray) -> Generator:
    """Returns the weights, -1 and the intercept: the vector whose product with a row is that row's error."""
    sums = yield np.append(np.zeros(len(squares) - 1), 1)
    n_rows, width = sums[-1], len(squares) - 2
    means = sums[:-1] / n_rows
    mean_squares = squares[:-1] / n_rows
    variances = mean_squares - means**2
    scales = np.where(variances > 1e-13 * mean_squares, variances, np.inf) ** -0.5
    if not scales[-1]:
        return np.append(np.zeros(width), [-1, means[-1]])
    l1, l2 = (
        settings.reg_param
        * scales[-1]
        * np.array([settings.elastic_net_param, 1 - settings.elastic_net_param])
    )

    def loss(weights: np.ndarray, label_weight: float = -1) -> Generator:
        """Returns the objective without its L1 share, and its gradient, with slots and label standardized."""
        both = np.append(weights, label_weight)
        product = yield np.append(both * scales, -_dot(both * scales, means))
        slopes = (product[:-1] - means * product[-1]) * scales / n_rows
        return (_dot(both, slopes) + l2 * _dot(weights, weights)) / 2, slopes[
            :-1
        ] + l2 * weights

    found = yield from (
        _solve_elastic_net(loss, width, l1, settings)
        if l1
        else _solve_ridge(loss, width)
    )
    weights = found * scales[:-1] / scales[-1]
    return np.append(weights, [-1, means[-1] - _dot(weights, means[:-1])])


def _solve_ridge(loss: Callable, width: int) -> Generator:
    """Returns the minimizer, by conjugate gradients."""
    weights = np.zeros(width)
    _, gradient = yield from loss(weights)
    direction = -gradient
    left = _dot(gradient, gradient)
    enough = SOLVED**2 * left
    while left > enough:
        _, bent = yield from loss(direction, label_weight=0)
        if (curvature := _dot(direction, bent)) <= 0:
            break
        weights = weights + left / curvature * direction
        gradient = gradient + left / curvature * bent
        before, left = left, _dot(gradient, gradient)
        direction = left / before * direction - gradient
    return weights


def _solve_elastic_net(
    loss: Callable, width: int, l1: float, settings: LinearParams
) -> Generator:
    """Returns the weights after ``max_iter`` OWL-QN steps. Their lengths are chosen as in MLlib, for the same model."""

    def penalized(
        weights: np.ndarray, value: float, gradient: np.ndarray
    ) -> tuple[float, np.ndarray]:
        pull = np.where(weights == 0, -gradient.clip(-l1, l1), l1 * np.sign(weights))
        return value + l1 * np.abs(weights).sum(), gradient + pull

    weights, history = np.zeros(width), deque(maxlen=REMEMBERED_STEPS)
    value, gradient = yield from loss(weights)
    for _ in range(settings.max_iter):
        objective, slopes = penalized(weights, value, gradient)
        if _dot(slopes, slopes) ** 0.5 <= max(settings.tol * objective, 1e-8):
            break
        direction = _compute_descent_direction(slopes, history)
        direction[direction * slopes >= 0] = 0
        signs = np.sign(np.where(weights == 0, -slopes, weights))
        slope = _dot(slopes, direction)
        length, shrink = (
            (1, 0.5) if history else (0.05 / _dot(gradient, gradient) ** 0.5, 0.1)
        )
        for trial in range(MAX_TRIAL_STEPS):
            moved = weights + length * direction
            moved[np.sign(moved) != signs] = 0
            new_value, new_gradient = yield from loss(moved)
            reached, new_slopes = penalized(moved, new_value, new_gradient)
            too_high = (
                value if history and not trial else reached
            ) > objective + 1e-4 * length * slope
            new_slope = _dot(new_slopes, direction)
            if not too_high and abs(new_slope) <= -0.9 * slope:
                break
            length *= shrink if too_high or new_slope > 0 else 2.1
        history.append((moved - weights, new_gradient - gradient))
        weights, value, gradient = moved, new_value, new_gradient
        if _dot(*history[-1]) <= 0:
            break
    return weights


def _compute_descent_direction(
    slopes: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """The way down, corrected for how the gradient changed over the last steps."""
    direction, shares = -slopes, []
    for step, change in reversed(history):
        shares.append(_dot(step, direction) / _dot(step, change))
        direction -= shares[-1] * change
    if history:
        step, change = history[-1]
        direction *= _dot(step, change) / _dot(change, change)
    for step, change in history:
        direction += (
            shares.pop() - _dot(change, direction) / _dot(step, change)
        ) * step
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Unlike ``a @ b``, this wakes no BLAS threads, which would compete with the tasks for their cores."""
    return (a * b).sum()
