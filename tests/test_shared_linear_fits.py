"""An experiment and its MLlib-tree variant share cached fits for linear models only."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from gatecast.flights.experiment import Experiment
from gatecast.flights.schema import LABEL
from gatecast.models import linear_training
from gatecast.models.training import ModelCandidate, LinearParams, TreeParams
from gatecast.operators.selection import Selection
from gatecast.plans import limits
from tests.support import make_vectors, get_weights

N = 90
X = np.random.default_rng(3).normal(size=(N, 3))
RIDGE = ModelCandidate("none", LinearParams(0.1))
LASSO = ModelCandidate("none", LinearParams(0.1, 1.0))
STUMP = ModelCandidate("none", TreeParams(max_depth=1))


def make_linear_vectors(spark, weights):
    return make_vectors(
        spark, X, **{LABEL: X @ weights}, fold=np.arange(N) % 3, side=["train"] * N
    )


def record_calls(monkeypatch, target, name: str) -> list:
    calls, original = [], getattr(target, name)

    def spy(*args):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(target, name, spy)
    return calls


@pytest.fixture
def experiment(spark):
    vectors = make_linear_vectors(spark, [3, -2, 1])
    return Experiment(None, vectors, Selection.of_all(vectors))


@pytest.mark.parametrize("dense_slots, solver", [(3, "_fit"), (2, "solve")])
def test_mllib_variant_reuses_linear_fits(
    experiment, monkeypatch, set_limit, dense_slots, solver
):
    set_limit(limits.DENSE_SLOTS, dense_slots)
    trial, model = experiment.tuner.tune({"ridge": [RIDGE]})["ridge"]
    fit_calls = record_calls(monkeypatch, linear_training, solver)
    mllib_experiment = experiment.with_mllib()
    reused_trial, reused_model = mllib_experiment.tuner.tune({"ridge": [RIDGE]})[
        "ridge"
    ]
    assert not fit_calls and reused_trial == trial
    np.testing.assert_array_equal(get_weights(reused_model), get_weights(model))

    lasso_trial, ridge_trial = mllib_experiment.tuner.search({"both": [LASSO, RIDGE]})[
        "both"
    ]
    assert fit_calls and ridge_trial == trial
    [standalone_trial] = replace(experiment).tuner.search({"lasso": [LASSO]})["lasso"]
    np.testing.assert_allclose(lasso_trial.errors, standalone_trial.errors)


def test_mllib_variant_cross_validates_and_refits_its_own_trees(
    experiment, monkeypatch
):
    fit_calls = record_calls(monkeypatch, DecisionTreeRegressor, "fit")
    mllib_experiment = experiment.with_mllib()
    experiment.tuner.tune({"tree": [STUMP]})
    assert not fit_calls
    mllib_experiment.tuner.tune({"tree": [STUMP]})
    assert len(fit_calls) == 4


def test_copy_with_different_data_does_not_reuse_fits(spark, experiment):
    original = experiment.with_mllib()
    negated = replace(original, vectors=make_linear_vectors(spark, [-3, 2, -1]))
    weights, negated_weights = (
        get_weights(exp.tuner.fit({"ridge": RIDGE})["ridge"])
        for exp in (original, negated)
    )
    np.testing.assert_allclose(negated_weights, -weights)
