"""Fit and cross-validate linear models on feature vectors of any width.

For a narrow selector, the vectors are staged once in MLlib format and the ``LinearRegression``
fits run concurrently. For a wide selector, each MLlib fit would send a dense matrix from every task
or scan all rows in every iteration. The rows are instead aggregated once into ``Moments``, which
produce the same models for all settings, folds and groups.

The label and every dense slot (nonzero in all rows) are first shifted by one of their observed values.
This affects only the intercept. It makes a constant slot exactly zero, so that it gets no weight, and
it avoids catastrophic cancellation when the variance is small relative to the mean.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, partial
from itertools import product
from statistics import median_low
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id, struct

from gatecast.functions.sql import quoted
from gatecast.models.evaluation import regression_metrics
from gatecast.models.least_squares import (
    LeastSquaresProblem,
    LeastSquaresSolution,
    solve,
    solve_each_part,
)
from gatecast.models.linear import GroupModels, LinearModel, build_weight_table
from gatecast.models.moments import LABEL_SLOT, Moments
from gatecast.models.training import (
    ModelCandidate,
    FoldError,
    LinearParams,
    TrainingSet,
    require_rows,
    require_rows_in_every_fold,
)
from gatecast.operators.vectors import Vectors, slot_value_expr
from gatecast.plans.codegen import break_codegen_stage
from gatecast.plans.concurrency import run_concurrently
from gatecast.plans.limits import DENSE_SLOTS
from gatecast.plans.lookup import LookupTable, look_up
from gatecast.plans.staging import stage
from gatecast.sources.tables import create_local_dataframe

# Up to this width MLlib's normal-equation solver needs one pass and solves ridge directly.
NORMAL_SOLVER_SLOTS = 4096
UNTIL_CONVERGED = {"maxIter": 2**31 - 1, "tol": 1e-15}


class PartStats(NamedTuple):
    """The row count of a fold or group, and the shifts to subtract from its label and dense slots."""

    n_rows: int
    shifts: Mapping[int, float]


class LinearTrainer:
    """Fits and cross-validates linear candidates, caching results so that each is computed only once."""

    def __init__(self, training: TrainingSet):
        self._training = training
        self._rows: dict[str, DataFrame] = {}
        self._moments: dict[tuple[str, bool], Moments] = {}
        self._solved: dict[tuple[ModelCandidate, int | None], LeastSquaresSolution] = {}
        self._errors: dict[tuple[ModelCandidate, int], FoldError] = {}

    def fit(self, candidates: Sequence[ModelCandidate]) -> list[LinearModel]:
        """Fit each candidate on all folds."""
        require_rows(len(self._folds))
        self._stage_rows(candidates)
        spark = self._training.spark
        slots_by_selector = self._training.selection.slots
        self._solve_wide([(candidate, None) for candidate in candidates])

        def fit_candidate(candidate: ModelCandidate) -> LinearModel:
            if (candidate, None) not in self._solved:
                self._solved[candidate, None] = _to_solution(
                    self._fit_without(None, *candidate)
                )
            fitted = self._solved[candidate, None]
            slots = slots_by_selector[candidate.selector]
            return LinearModel.of(
                spark, *_unshift_coefficients(fitted, slots, self._shifts), slots
            )

        return run_concurrently(
            spark, *(partial(fit_candidate, candidate) for candidate in candidates)
        )

    def cross_validate(
        self, candidates: Sequence[ModelCandidate]
    ) -> list[list[FoldError]]:
        """Return each candidate's error on every held-out fold after fitting on the other folds.

        Ridge takes hundreds of passes over wide moments, so its refit on all folds shares those passes.
        """
        folds = range(self._training.n_folds)
        require_rows_in_every_fold([fold in self._folds for fold in folds])
        self._stage_rows(candidates)

        def evaluate_fold(
            selector: str, fold: int
        ) -> dict[tuple[ModelCandidate, int], FoldError]:
            candidates_by_name = {
                f"candidate_{i}": c
                for i, c in enumerate(pending)
                if c.selector == selector
            }
            scored_df = self._rows[selector].where(col("fold") == fold)
            for name, candidate in candidates_by_name.items():
                scored_df = (
                    self._fit_without(fold, *candidate)
                    .setPredictionCol(name)
                    .transform(scored_df)
                )
            metrics = regression_metrics(
                scored_df, "label", list(candidates_by_name)
            ).collect()
            return {
                (candidates_by_name[row.model], fold): FoldError(row.n_rows, row.rmse)
                for row in metrics
            }

        pending = [
            c
            for c in candidates
            if any((c, fold) not in self._errors for fold in folds)
        ]
        narrow_selectors = dict.fromkeys(
            c.selector for c in pending if not _is_wide(self._training, c.selector)
        )
        results = run_concurrently(
            self._training.spark,
            *(
                partial(evaluate_fold, s, fold)
                for s in narrow_selectors
                for fold in folds
            ),
        )
        self._errors |= {
            key: error for fold_errors in results for key, error in fold_errors.items()
        }
        wide_candidates = [c for c in pending if _is_wide(self._training, c.selector)]
        self._solve_wide(
            [
                *product(wide_candidates, folds),
                *(
                    (c, None)
                    for c in wide_candidates
                    if not c.settings.elastic_net_param
                ),
            ]
        )
        for candidate, fold in product(wide_candidates, folds):
            n_rows = self._folds[fold].n_rows
            solution = self._solved[candidate, fold]
            self._errors[candidate, fold] = FoldError(
                n_rows, math.sqrt(solution.squared_error / n_rows)
            )
        return [
            [self._errors[candidate, fold] for fold in folds]
            for candidate in candidates
        ]

    def _solve_wide(
        self, requested: Sequence[tuple[ModelCandidate, int | None]]
    ) -> None:
        """Solve each ``(candidate, held-out fold)`` pair that has a wide selector and is not already cached."""

        def solve_selector(selector: str, moments: Moments) -> Iterable[tuple]:
            keys = [(c, fold) for c, fold in pending if c.selector == selector]
            if not by_fold and moments.suit_one_task():
                results = run_concurrently(
                    spark,
                    *(partial(solve_each_part, moments, c.settings) for c, _ in keys),
                )
                return zip(keys, (solutions[0] for solutions in results), strict=True)
            problems = [
                LeastSquaresProblem(c.settings, parts - {fold}, parts & {fold})
                for c, fold in keys
            ]
            return zip(keys, solve(moments, problems), strict=True)

        pending = [key for key in dict.fromkeys(requested) if key not in self._solved]
        by_fold = any(fold is not None for _, fold in pending)
        spark = self._training.spark
        sizes = self._training.selection.sizes
        parts = set(self._folds) if by_fold else {0}
        wide_selectors = dict.fromkeys(
            c.selector for c, _ in pending if _is_wide(self._training, c.selector)
        )
        widest_first = sorted(wide_selectors, key=sizes.get, reverse=True)
        actions = [
            partial(solve_selector, s, self._moments_of(s, by_fold))
            for s in widest_first
        ]
        self._solved.update(
            pair for pairs in run_concurrently(spark, *actions) for pair in pairs
        )

    def _moments_of(self, selector: str, by_fold: bool) -> Moments:
        """Return per-fold moments if ``by_fold`` is set, otherwise the smaller moments pooled across folds.

        Cached moments that cover all of the selector's slots are reused to avoid aggregating the rows again.
        """
        slots = self._training.selection.slots
        for (cached_selector, has_folds), moments in self._moments.items():
            if (has_folds or not by_fold) and np.isin(
                slots[selector], slots[cached_selector]
            ).all():
                subset = moments.cut(
                    slots[cached_selector].searchsorted(slots[selector])
                )
                return subset if has_folds == by_fold else subset.pooled()
        by, parts = ("fold", self._folds) if by_fold else ("0", [0])
        self._moments[selector, by_fold] = _compute_moments(
            self._training, selector, by, dict.fromkeys(parts, self._shifts)
        )
        return self._moments[selector, by_fold]

    def _fit_without(
        self, fold: int | None, selector: str, settings: LinearParams
    ) -> LinearRegressionModel:
        return _fit(
            self._rows[selector].where("true" if fold is None else f"fold != {fold}"),
            settings,
        )

    def _stage_rows(self, candidates: Sequence[ModelCandidate]) -> None:
        selectors = list(
            {c.selector for c in candidates if not _is_wide(self._training, c.selector)}
            - set(self._rows)
        )
        shifts = dict.fromkeys(self._folds, self._shifts)

        def stage_selector(selector: str) -> DataFrame:
            return _shift_vectors(self._training, selector, "fold", shifts).to_mllib(
                "label", "fold"
            )

        staged_dfs = run_concurrently(
            self._training.spark,
            *(partial(stage_selector, selector) for selector in selectors),
        )
        self._rows.update(zip(selectors, staged_dfs, strict=True))

    @cached_property
    def _folds(self) -> dict[int, PartStats]:
        return _compute_part_stats(self._training, "fold")

    @cached_property
    def _shifts(self) -> dict[int, float]:
        """Median shifts shared by all folds. If a slot is constant on all folds but one, the median is that constant."""
        folds = self._folds.values()
        slots = {slot for fold in folds for slot in fold.shifts}
        return {
            slot: median_low(fold.shifts.get(slot, 0.0) for fold in folds)
            for slot in slots
        }


def fit_per_group(
    training: TrainingSet, candidate: ModelCandidate, by: str
) -> GroupModels:
    """Fit one model per distinct value of the column ``by``, including null, using only that group's rows.

    Wide rows are aggregated once for all groups. Narrow rows are staged once, partitioned by group, and
    each fit runs as a separate distributed job. Both paths tolerate heavily skewed groups, but they
    are intended for hundreds of groups rather than millions.
    """
    spark = training.spark
    slots = training.selection.slots[candidate.selector]
    distinct_df = training.vectors.rows.select(by).distinct()
    groups_df = stage(
        distinct_df.withColumn("_group_no", monotonically_increasing_id()), "groups"
    )
    group_lookup = LookupTable.measure(groups_df.select(struct(by), "_group_no"))
    indexed = training.with_rows(
        look_up(
            training.vectors.rows,
            {"_group_no": (f"struct({quoted(by)})", group_lookup)},
        )
    )

    parts = _compute_part_stats(indexed, "_group_no")
    require_rows(len(parts))
    shifts = {group_id: stats.shifts for group_id, stats in parts.items()}
    if _is_wide(training, candidate.selector):
        solutions_by_group = solve_each_part(
            _compute_moments(indexed, candidate.selector, "_group_no", shifts),
            candidate.settings,
        )
        solutions = [solutions_by_group[group_id] for group_id in parts]
    else:
        staged_df = _shift_vectors(
            indexed, candidate.selector, "_group_no", shifts
        ).to_mllib("label", partition_by="_group_no")
        actions = (
            partial(
                _fit, staged_df.where(f"_group_no = {group_id}"), candidate.settings
            )
            for group_id in parts
        )
        solutions = map(_to_solution, run_concurrently(spark, *actions))

    def build_group_weights(group_id: int, solution: LeastSquaresSolution) -> pa.Table:
        weights = build_weight_table(
            *_unshift_coefficients(solution, slots, shifts[group_id]), slots
        )
        return weights.append_column("_group_no", pa.repeat(group_id, len(weights)))

    all_weights = pa.concat_tables(map(build_group_weights, parts, solutions))
    return GroupModels(
        groups_df.join(
            spark.createDataFrame(all_weights.combine_chunks()), "_group_no"
        ).drop("_group_no")
    )


def _compute_part_stats(training: TrainingSet, by: str) -> dict[int, PartStats]:
    """Compute the stats for each part ID in the column ``by``. A part has at most ``max_active`` dense slots."""
    vectors = training.vectors
    label = f"double({quoted(training.label)})"
    if vectors.placed is not None:
        return _compute_part_stats_by_position(vectors, label, by)
    label_stats = (
        vectors.rows.groupBy(by).agg(count("*"), expr(f"min({label})")).collect()
    )
    parts = {
        part_id: PartStats(n_rows, {LABEL_SLOT: min_label})
        for part_id, n_rows, min_label in label_stats
    }
    sizes_df = create_local_dataframe(
        training.spark, (row[:2] for row in label_stats), f"{by} long, n_rows long"
    )
    # Grouping by part first would make the keys of adjacent slots collide in Spark's fast hash map.
    slot_stats_df = (
        vectors.entries(by)
        .groupBy("slot", by)
        .agg(count("*").alias("n_rows"), F.min("value"))
    )
    for part_id, _, slot, min_value in slot_stats_df.join(
        sizes_df, [by, "n_rows"], "semi"
    ).collect():
        parts[part_id].shifts[slot] = min_value
    return parts


def _compute_part_stats_by_position(
    vectors: Vectors, label: str, by: str
) -> dict[int, PartStats]:
    """Compute the part stats in one pass. A slot is dense if it occupies the same position in all of a part's rows."""
    bounds = (
        expr(f"struct(min({slot}), max({slot}), min({value}))")
        for slot, value in vectors.places
    )
    stats_df = (
        break_codegen_stage(vectors.placed)
        .groupBy(by)
        .agg(count("*"), expr(f"min({label})"), *bounds)
    )
    return {
        part_id: PartStats(
            n_rows,
            {LABEL_SLOT: min_label}
            | {low: value for low, high, value in positions if low == high >= 0},
        )
        for part_id, n_rows, min_label, *positions in stats_df.collect()
    }


def _compute_moments(
    training: TrainingSet,
    selector: str,
    by: str,
    shifts: Mapping[int, Mapping[int, float]],
) -> Moments:
    """Compute a selector's moments for each part after subtracting that part's shifts."""
    return Moments.of(
        training.vectors,
        quoted(training.label),
        by,
        training.selection.slots[selector],
        shifts,
    )


def _shift_vectors(
    training: TrainingSet,
    selector: str,
    by: str,
    shifts: Mapping[int, Mapping[int, float]],
) -> Vectors:
    """Return a selector's vectors, with the ``by`` and ``label`` columns, after subtracting each part's shifts."""
    selected = training.selection.slots[selector]
    vectors = training.selection.cut(training.vectors, selector)
    shift_rows = [
        (
            part_id,
            (
                offsets[LABEL_SLOT],
                {
                    int(selected.searchsorted(slot)): offsets[slot]
                    for slot in offsets
                    if slot in selected
                },
            ),
        )
        for part_id, offsets in shifts.items()
    ]
    shifts_df = create_local_dataframe(
        training.spark,
        shift_rows,
        "part long, shifts struct<label: double, slots: map<int, double>>",
    )
    lookup = LookupTable(
        shifts_df, len(shift_rows), payload_bytes=16 * sum(map(len, shifts.values()))
    )
    slots = expr("sort_array(array_union(slots, map_keys(_shifts.slots)))")
    # Fast path: nearly every row already contains all shifted slots, so its values need no search.
    fast_path_expr = "transform(slot_values, (value, i) -> value - coalesce(_shifts.slots[slots[i]], 0D))"
    fallback_expr = f"transform(_slots, slot -> {slot_value_expr('slot')} - coalesce(_shifts.slots[slot], 0D))"
    df = look_up(vectors.rows, {"_shifts": (f"bigint({by})", lookup)}).withColumn(
        "_slots", slots
    )
    df = df.selectExpr(
        by,
        f"{quoted(training.label)} - _shifts.label AS label",
        "_slots AS slots",
        f"IF(size(_slots) = size(slots), {fast_path_expr}, {fallback_expr}) AS slot_values",
    )
    return vectors.with_rows(df)


def _is_wide(training: TrainingSet, selector: str) -> bool:
    return training.selection.sizes[selector] > min(
        DENSE_SLOTS.of(training.spark), NORMAL_SOLVER_SLOTS
    )


def _fit(rows: DataFrame, settings: LinearParams) -> LinearRegressionModel:
    stop_params = (
        {"maxIter": settings.max_iter, "tol": settings.tol}
        if settings.elastic_net_param
        else UNTIL_CONVERGED
    )
    estimator = LinearRegression(
        regParam=settings.reg_param,
        elasticNetParam=settings.elastic_net_param,
        **stop_params,
    )
    return estimator.fit(rows)


def _to_solution(fitted: LinearRegressionModel) -> LeastSquaresSolution:
    return LeastSquaresSolution(fitted.intercept, fitted.coefficients.toArray())


def _unshift_coefficients(
    fitted: LeastSquaresSolution, slots: np.ndarray, shifts: Mapping[int, float]
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that apply to the original, unshifted values."""
    weights = fitted.weights[: len(slots)]
    weighted_shift = sum(
        weights[slots == slot].sum() * shift for slot, shift in sorted(shifts.items())
    )
    return float(fitted.intercept + shifts[LABEL_SLOT] - weighted_shift), weights
