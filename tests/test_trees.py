"""Tests comparing decision trees and random forests with exhaustive search and MLlib."""

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor

from gatecast.models.evaluation import predict
from gatecast.models.thresholds import compute_candidate_thresholds
from gatecast.models.training import ModelCandidate, TreeParams
from gatecast.plans import limits
from tests.support import make_vectors

RNG = np.random.default_rng(5)
N = 900
X = np.column_stack(
    [
        RNG.normal(size=N),
        RNG.exponential(size=N) * (RNG.random(N) < 0.5),
        -1.0 * RNG.integers(4, size=N),
        RNG.normal(size=N) * (RNG.random(N) < 0.02),
        np.full(N, 2.0),
        np.zeros(N),
    ]
)
Y = np.rint(
    9 * X[:, 0]
    + 7 * (X[:, 1] > 1)
    + 4 * X[:, 2]
    + 40 * np.sign(X[:, 3])
    + RNG.normal(size=N)
)
FOLDS = np.arange(N) % 3
IDS = RNG.integers(-(2**63), 2**63, size=N)
TREE = ModelCandidate("none", TreeParams())
FOREST = ModelCandidate("none", TreeParams(num_trees=20))


@pytest.fixture(scope="module")
def vectors(spark):
    return make_vectors(spark, X, label=Y, fold=FOLDS, record_id=IDS, i=np.arange(N))


def get_thresholds(vectors) -> dict[int, list[float]]:
    return dict(
        compute_candidate_thresholds(
            vectors.entries(), vectors.rows.count(), 32
        ).collect()
    )


def get_split_candidates(vectors, slots):
    return [
        (slot, threshold)
        for slot, thresholds in get_thresholds(vectors).items()
        if slot in slots
        for threshold in thresholds
    ]


def test_thresholds_use_quantiles_or_distinct_values(vectors, set_limit):
    set_limit(limits.WINDOW_ROWS, 300)
    thresholds = get_thresholds(vectors)
    assert (
        thresholds[0]
        == np.quantile(X[:, 0], np.arange(1, 32) / 32, method="inverted_cdf").tolist()
    )
    assert thresholds[1][0] == 0 and 14 < len(thresholds[1]) < 20
    assert [thresholds.get(slot, []) for slot in range(2, 6)] == [
        np.unique(x)[:-1].tolist() for x in X.T[2:]
    ]


def test_frequent_value_gets_its_own_bin(spark):
    values = np.concatenate([-1 - np.arange(20), np.zeros(2000), 1 + np.arange(20)])
    [thresholds] = get_thresholds(make_vectors(spark, values[:, None])).values()
    assert np.bincount(np.searchsorted(thresholds, values)).tolist() == [20, 2000, 20]
