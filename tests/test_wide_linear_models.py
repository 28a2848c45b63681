"""Tests comparing linear models fitted from aggregated moments with MLlib and NumPy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import LinearRegression

from gatecast.models import least_squares, linear_training, moments
from gatecast.models.linear_training import fit_per_group
from gatecast.models.moments import LABEL_SLOT, Moments
from gatecast.models.training import ModelCandidate, LinearParams, TrainingSet
from gatecast.operators.selection import Selection
from gatecast.plans import limits
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    make_selection,
    make_vectors,
    get_weights,
)

RNG = np.random.default_rng(8)
N = 600
ONE_HOT = np.eye(12)[RNG.integers(12, size=N)]
# Two numeric features, a one-hot block, a collinear partial sum of that block, a constant and an all-zero feature.
X = np.column_stack(
    [
        RNG.normal(size=N),
        RNG.normal(1e7, 9, N),
        ONE_HOT,
        ONE_HOT[:, :4].sum(axis=1),
        np.full(N, 0.3),
        np.zeros(N),
    ]
)
Y = (X - X[0])[:, :4] @ [6, 0.2, 3, -2] + RNG.normal(size=N)
FOLDS = np.arange(N) % 3


@pytest.fixture(scope="module")
def training(spark):
    vectors = make_vectors(spark, X, label=Y, fold=FOLDS, i=np.arange(N))
    return TrainingSet(vectors, "label", Selection.of_all(vectors))


def test_groups_are_fitted_together_and_single_row_group_predicts_its_label(
    training, set_limit, monkeypatch
):
    set_limit(limits.DENSE_SLOTS, 0)
    monkeypatch.setattr(
        LinearRegression, "fit", lambda *_: pytest.fail("a group was fitted on its own")
    )
    grouped = training.with_rows(
        training.vectors.rows.selectExpr("*", "IF(i = 0, 9, nullif(i % 2, 0)) AS g")
    )
    models = fit_per_group(grouped, ModelCandidate("none", LinearParams(0.1)), "g")
    groups = np.append(9, np.arange(1, N) % 2)
    expected = []
    for mask in (groups == group for group in (9, 0, 1)):
        expected += zip(
            np.flatnonzero(mask).tolist(),
            brute_force.fit_predict_elastic_net(X, Y, mask, mask, 0.1).tolist(),
        )
    assert_same_rows(
        models.predict(grouped.vectors, "p").select("i", "p").collect(), expected
    )


def test_shifted_products_are_summed_without_exploding_pairs(training, monkeypatch):
    monkeypatch.setattr(moments, "stage", lambda df, label: df)
    slots = np.array([0, 2, 3, 15, 16])
    shifts = {
        0: {LABEL_SLOT: 1.0, 15: 0.3, 1: 1e7},
        1: {LABEL_SLOT: -2.0, 2: 1.0, 0: 0.5},
        2: {LABEL_SLOT: 0.0},
    }
    moments_df = Moments.of(training.vectors, "label", "fold", slots, shifts).table
    assert "Generate" not in get_physical_plan(moments_df)
    actual = np.zeros((3, 7, 7))
    for fold, row_idx, col_idx, total in moments_df.collect():
        actual[fold, row_idx, col_idx] = total
    for fold, fold_shifts in shifts.items():
        rows = np.column_stack(
            [
                X[:, slots] - [fold_shifts.get(slot, 0) for slot in slots],
                Y - fold_shifts[LABEL_SLOT],
                np.ones(N),
            ]
        )
        np.testing.assert_allclose(
            actual[fold],
            np.triu(rows[FOLDS == fold].T @ rows[FOLDS == fold]),
            atol=1e-9,
        )


@pytest.mark.parametrize("task_bytes, n_large", [(2**20, 0), (1000, 1), (0, 3)])
def test_only_oversized_groups_use_distributed_solver(
    training, set_limit, monkeypatch, task_bytes, n_large
):
    set_limit(limits.GROUP_FIT_BYTES, task_bytes)
    params = LinearParams(0.1)
    slots = np.array([0, *range(2, 15)])
    group_moments = Moments.of(
        training.vectors,
        "label",
        "least(i DIV 3, 2)",
        slots,
        dict.fromkeys(range(3), {LABEL_SLOT: 0.0}),
    )
    distributed_problems = []
    solve = least_squares.solve
    monkeypatch.setattr(
        least_squares,
        "solve",
        lambda stats, problems: distributed_problems.extend(problems)
        or solve(stats, problems),
    )
    solutions = least_squares.solve_each_part(group_moments, params)
    assert len(distributed_problems) == n_large
    for group in range(3):
        mask = np.minimum(np.arange(N) // 3, 2) == group
        x = X[:, slots]
        expected = brute_force.fit_predict_elastic_net(x, Y, mask, mask, 0.1)
        np.testing.assert_allclose(
            x[mask] @ solutions[group].weights + solutions[group].intercept,
            expected,
            atol=1e-7,
        )


def test_small_batches_are_coalesced_into_blocks():
    batches = pa.table({"total": np.arange(23)}).to_batches(3)
    blocks = [
        block["total"].to_pylist() for block in moments.coalesce_batches(batches, 8)
    ]
    assert blocks == [list(range(9)), list(range(9, 18)), list(range(18, 23))]
    assert not list(moments.coalesce_batches([], 8))


@pytest.mark.parametrize("n_cells", [8, 2**40])
def test_sum_by_cell_matches_for_dense_and_hash_aggregation(n_cells):
    cells = np.array([7, 2, 7, 5, 0])
    assert dict(
        zip(*moments.sum_by_cell(cells, np.array([1, -2, 0.5, 0, 3]), n_cells))
    ) == {0: 3, 2: -2, 7: 1.5}
    assert not dict(zip(*moments.sum_by_cell(cells, np.zeros(5), n_cells)))


@pytest.mark.parametrize("is_validated", [False, True])
def test_fit_on_all_folds_needs_only_combined_moments(
    training, set_limit, is_validated
):
    set_limit(limits.DENSE_SLOTS, 0)
    trainer = linear_training.LinearTrainer(training)
    if is_validated:
        trainer.cross_validate([ModelCandidate("none", LinearParams(0.1))])
    [sums_of_squares] = trainer._moments_of("none", by_fold=False).squares().values()
    assert (
        sums_of_squares[2:14].tolist() == ONE_HOT.sum(axis=0).tolist()
        and sums_of_squares[-1] == N
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 100])
def test_ridge_is_refitted_during_cross_validation(
    spark, training, set_limit, monkeypatch, broadcast_bytes
):
    narrow_training = TrainingSet(
        training.vectors, "label", make_selection(spark, {"few": [0, 2, 3]})
    )
    ridge = ModelCandidate("few", LinearParams(0.1))
    [expected] = linear_training.LinearTrainer(narrow_training).fit([ridge])
    set_limit(limits.DENSE_SLOTS, 0)
    set_limit(limits.BROADCAST_BYTES, broadcast_bytes)
    trainer = linear_training.LinearTrainer(narrow_training)
    trainer.cross_validate([ridge])
    monkeypatch.setattr(
        trainer, "_moments_of", lambda *_: pytest.fail("the sums were read again")
    )
    [actual] = trainer.fit([ridge])
    assert [actual.intercept, *get_weights(actual)] == pytest.approx(
        [expected.intercept, *get_weights(expected)]
    )
