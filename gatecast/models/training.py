"""Training data, hyperparameters and validation results shared by all trainers."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gatecast.operators.selection import Selection
from gatecast.operators.vectors import Vectors


@dataclass(frozen=True)
class TrainingSet:
    """Feature vectors with a non-null label and a ``fold`` column. Forests also require a ``record_id``."""

    vectors: Vectors
    label: str
    selection: Selection
    n_folds: int = 3

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.vectors.rows.sparkSession

    def with_rows(self, df: DataFrame) -> "TrainingSet":
        """Return a copy backed by ``df``, with the same vector layout, label and feature selection."""
        return replace(self, vectors=self.vectors.with_rows(df))


@dataclass(frozen=True)
class LinearParams:
    """Hyperparameters for elastic-net least squares. With no L1 penalty this is ridge regression (Gaussian GLM).

    The objective matches MLlib's: with ``L = reg_param`` and ``A = elastic_net_param``,
    ``MSE / 2 + L * A * sum(|s * w|) + L * (1 - A) / (2 * t) * sum((s * w)^2)``, where ``w`` is a
    feature's weight, ``s`` its population standard deviation and ``t`` that of the label.
    The stopping criteria ``max_iter`` and ``tol`` apply only with an L1 penalty; ridge is always solved in full.
    """

    reg_param: float
    elastic_net_param: float = 0.0
    max_iter: int = 10
    tol: float = 1e-6

    def parameter_map(self) -> dict[str, float | str]:
        """Return all parameters needed to reproduce a fit, including those that are not configurable."""
        common_params = {
            "reg_param": self.reg_param,
            "max_iter": self.max_iter,
            "tol": self.tol,
            "fit_intercept": "true",
        }
        if not self.elastic_net_param:
            return common_params | {"family": "gaussian", "link": "identity"}
        elastic_net_params = {
            "elastic_net_param": self.elastic_net_param,
            "standardization": "true",
            "loss": "squared_error",
        }
        return common_params | elastic_net_params


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for a regression tree, or for a random forest if ``num_trees > 1``.

    In a forest, each tree has its own bootstrap sample and each node considers a random third of
    the features. Each feature has at most ``max_bins - 1`` candidate thresholds.
    """

    num_trees: int = 1
    max_depth: int = 5
    max_bins: int = 32
    seed: int = 10

    @property
    def is_forest(self) -> bool:
        """Whether there are multiple trees, which enables row and feature sampling."""
        return self.num_trees > 1

    def parameter_map(self) -> dict[str, float | str]:
        """Return all parameters needed to reproduce a fit, including those that are not configurable."""
        tree_params = {
            "max_depth": self.max_depth,
            "max_bins": self.max_bins,
            "seed": self.seed,
        }
        split_params = {
            "impurity": "variance",
            "min_instances_per_node": 1,
            "min_info_gain": 0,
        }
        forest_params = {
            "num_trees": self.num_trees,
            "bootstrap": "true",
            "subsampling_rate": 1,
            "feature_subset": "onethird",
        }
        return tree_params | split_params | (forest_params if self.is_forest else {})


class ModelCandidate(NamedTuple):
    """A model configuration to fit: a feature selector and hyperparameters."""

    selector: str
    settings: LinearParams | TreeParams


class FoldError(NamedTuple):
    """A model's validation error on one held-out fold."""

    n_rows: int
    rmse: float


def require_rows(n_rows: float) -> None:
    """Raise ``ValueError`` if there are no training rows."""
    if not n_rows:
        raise ValueError("cannot fit a model without training rows")


def require_rows_in_every_fold(fold_sizes: Sequence[float]) -> None:
    """Raise ``ValueError`` if any fold is empty, since its validation error would be undefined."""
    empty_folds = [fold for fold, size in enumerate(fold_sizes) if not size]
    if empty_folds:
        raise ValueError(f"cannot cross-validate: folds {empty_folds} have no rows")
