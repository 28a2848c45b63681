"""Fit and cross-validate decision trees and random forests with MLlib's estimators.

These estimators densify every row, so they suit narrow selections. Use them when the exact MLlib
models are required, or as a reference for the sparse trees in ``tree_training``.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.ml import Estimator, regression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame, Row

from gatecast.models.training import (
    ModelCandidate,
    FoldError,
    TrainingSet,
    require_rows_in_every_fold,
)
from gatecast.models.trees import ROOT_ID, Node, TreeModel
from gatecast.plans.concurrency import run_concurrently
from gatecast.plans.staging import new_scratch_path


class MllibTreeTrainer:
    """Fits and cross-validates tree candidates that have at least one selected slot."""

    def __init__(self, training: TrainingSet):
        self._training = training
        self._rows: dict[str, DataFrame] = {}

    def fit(self, candidates: Sequence[ModelCandidate]) -> list[TreeModel]:
        """Fit each candidate on all folds."""
        self._stage_rows(candidates)
        return run_concurrently(
            self._training.spark,
            *(partial(self._fit, candidate) for candidate in candidates),
        )

    def cross_validate(
        self, candidates: Sequence[ModelCandidate]
    ) -> list[list[FoldError]]:
        """Return each candidate's error on every held-out fold after fitting on the other folds."""
        self._stage_rows(candidates)
        counts = dict(self._training.vectors.rows.groupBy("fold").count().collect())
        fold_sizes = [counts.get(fold, 0) for fold in range(self._training.n_folds)]
        require_rows_in_every_fold(fold_sizes)

        def evaluate(candidate: ModelCandidate) -> list[FoldError]:
            return [
                FoldError(size, self._error_on(fold, candidate))
                for fold, size in enumerate(fold_sizes)
            ]

        return run_concurrently(
            self._training.spark,
            *(partial(evaluate, candidate) for candidate in candidates),
        )

    def _stage_rows(self, candidates: Sequence[ModelCandidate]) -> None:
        for selector in {candidate.selector for candidate in candidates} - set(
            self._rows
        ):
            vectors = self._training.selection.cut(self._training.vectors, selector)
            self._rows[selector] = vectors.to_mllib(self._training.label, "fold")

    def _error_on(self, fold: int, candidate: ModelCandidate) -> float:
        df = self._rows[candidate.selector]
        model = self._estimator(candidate).fit(df.where(f"fold != {fold}"))
        evaluator = RegressionEvaluator(
            labelCol=self._training.label, metricName="rmse"
        )
        return evaluator.evaluate(model.transform(df.where(f"fold = {fold}")))

    def _fit(self, candidate: ModelCandidate) -> TreeModel:
        model = self._estimator(candidate).fit(self._rows[candidate.selector])
        slots = self._training.selection.slots[candidate.selector]

        # PySpark exposes tree nodes only through the saved model files.
        path = new_scratch_path(self._training.spark, "trees")
        model.save(path)
        columns = (
            ("treeID", "nodeData")
            if candidate.settings.is_forest
            else ("0", "struct(*)")
        )
        nodes_by_tree = defaultdict(dict)
        for tree_id, node in (
            self._training.spark.read.parquet(f"{path}/data")
            .selectExpr(*columns)
            .collect()
        ):
            nodes_by_tree[tree_id][node.id] = node
        return TreeModel(
            [
                dict(_iter_subtree_nodes(nodes_by_tree[tree_id], slots))
                for tree_id in sorted(nodes_by_tree)
            ]
        )

    def _estimator(self, candidate: ModelCandidate) -> Estimator:
        settings = candidate.settings
        tree_params = {"maxDepth": settings.max_depth, "maxBins": settings.max_bins}
        params = {
            "labelCol": self._training.label,
            "seed": settings.seed,
            **tree_params,
        }
        if settings.is_forest:
            return regression.RandomForestRegressor(
                **params, numTrees=settings.num_trees
            )
        return regression.DecisionTreeRegressor(**params)


def _iter_subtree_nodes(
    mllib_nodes: Mapping[int, Row],
    slots: np.ndarray,
    mllib_id: int = 0,
    node_id: int = ROOT_ID,
) -> Iterator[tuple[int, Node]]:
    row = mllib_nodes[mllib_id]
    n_rows, label_sum, _ = row.impurityStats
    if row.leftChild < 0:
        yield node_id, Node(int(n_rows), label_sum)
        return
    slot, [threshold] = (
        int(slots[row.split.featureIndex]),
        row.split.leftCategoriesOrThreshold,
    )
    yield node_id, Node(int(n_rows), label_sum, slot, threshold, gain=row.gain * n_rows)
    yield from _iter_subtree_nodes(mllib_nodes, slots, row.leftChild, 2 * node_id)
    yield from _iter_subtree_nodes(mllib_nodes, slots, row.rightChild, 2 * node_id + 1)
