"""Train regression trees on wide, sparse vectors, using one DataFrame aggregation per level.

MLlib's trees expand every row to the full vector width, which grows with the data. This module
aggregates only non-zero values and derives the statistics for zeros from each node's totals.
Binning and bootstrap sampling happen once. For each pair of siblings, only the smaller node's
histogram is computed; the larger one's is obtained by subtracting it from the parent's. Nodes with
the same rows of the same sample share a histogram across selectors and folds. All trees in a call
share these passes, and only each node's best split is collected to the driver.

In column names, ``tally`` is a histogram ID, ``step`` is a bin offset relative to the bin that
contains zero, and ``draws`` holds bootstrap weights.
"""

import math
import random
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from gatecast.functions.sql import array, numeric_array_literal, packed, quoted, struct
from gatecast.models.evaluation import predict, regression_metrics
from gatecast.models.thresholds import (
    compute_candidate_thresholds,
    threshold_at,
    with_bin_offsets,
)
from gatecast.models.training import (
    ModelCandidate,
    FoldError,
    TrainingSet,
    TreeParams,
    require_rows,
    require_rows_in_every_fold,
)
from gatecast.models.trees import ROOT_ID, Node, TreeModel
from gatecast.operators.splitting import RECORD_ID
from gatecast.plans.codegen import break_codegen_stage, with_columns_batched
from gatecast.plans.limits import WINDOW_ROWS
from gatecast.plans.lookup import LookupTable, look_up
from gatecast.plans.staging import stage, temporary_tables
from gatecast.sources.tables import create_local_dataframe

# Relative tolerance for comparing label means. Smaller differences are treated as rounding error.
SAME_MEAN = 1e-12

# Poisson(1) CDF scaled to the 64-bit hash range. A row's bootstrap weight is the first k with hash < bound k.
POISSON_BOUNDS = [
    int(p * 2**64) - 2**63
    for p in accumulate(math.exp(-1) / math.factorial(k) for k in range(10))
]


@dataclass(eq=False)
class GrowingTree:
    """Training state for tree ``member_no`` of a forest, using a selector's slots and all folds but ``held_out``.

    ``last_left`` maps each split node to the highest bin offset that goes to its left child.
    """

    selector: str
    settings: TreeParams
    member_no: int
    held_out: int | None
    nodes: dict[int, Node] = field(default_factory=dict)
    last_left: dict[int, int] = field(default_factory=dict)

    def path_to(self, node_id: int) -> frozenset[tuple[int, int, int]]:
        """Return a node's decision path: the slot, highest left bin offset and branch taken at each ancestor."""
        branches = (
            divmod(node_id >> levels_up, 2)
            for levels_up in range(node_id.bit_length() - 1)
        )
        return frozenset(
            (self.nodes[parent].slot, self.last_left[parent], side)
            for parent, side in branches
        )

    def chance(self, salt: int | str) -> random.Random:
        """Return a random number generator seeded by the configured seed, the tree's index and ``salt``."""
        return random.Random(f"{self.settings.seed}/{self.member_no}/{salt}")

    @property
    def bootstrap_seed(self) -> int | None:
        """The bootstrap sample's seed, or ``None`` for a single tree, which uses every row once."""
        return self.chance("rows").getrandbits(63) if self.settings.is_forest else None

    def slot_sample(self, node_id: int, n_selected: int) -> tuple[int, int]:
        """Return the ``(stride, shift)`` that defines a node's random feature subset.

        Selected slot ``i`` is included if ``(i * stride + shift) % n_selected`` is in the first third
        of the range. A stride coprime to ``n_selected`` permutes the slots, so exactly a third are
        included without having to list them. A single tree maps every slot to 0 and so uses them all.
        """
        if not self.settings.is_forest:
            return 0, 0
        rng = self.chance(node_id)
        while math.gcd(stride := rng.randint(1, n_selected), n_selected) != 1:
            pass
        return stride, rng.randrange(n_selected)


class FrontierNode(NamedTuple):
    """A node that may be split. Its histogram is the signed sum of ``tallies``, given as (histogram ID, sign)."""

    tree: GrowingTree
    node_id: int
    tallies: tuple[tuple[int, int], ...]


class HistogramSpec(NamedTuple):
    """A histogram to compute, for each of the ``folds``, over the sampled rows that reach a node."""

    number: int
    tree: GrowingTree
    node_id: int
    folds: set[int]


class TreeTrainer:
    """Fits and cross-validates trees and forests. Results do not depend on partitioning."""

    def __init__(self, training: TrainingSet):
        self._training = training
        self._models: dict[tuple[ModelCandidate, int | None], list[GrowingTree]] = {}

    def fit(self, candidates: Sequence[ModelCandidate]) -> list[TreeModel]:
        """Fit each candidate on all folds."""
        self._grow_missing(candidates, [None])
        return [
            _build_tree_model(self._models[candidate, None]) for candidate in candidates
        ]

    def cross_validate(
        self, candidates: Sequence[ModelCandidate]
    ) -> list[list[FoldError]]:
        """Return each candidate's error on every held-out fold. The same passes also refit it on all folds."""
        vectors = self._training.vectors
        folds = range(self._training.n_folds)
        fold_sizes = dict(vectors.rows.groupBy("fold").count().collect())
        require_rows_in_every_fold([fold_sizes.get(fold) for fold in folds])
        self._grow_missing(candidates, [*folds, None])

        by_name = {
            f"candidate_{i}": candidate for i, candidate in enumerate(candidates)
        }
        models = [
            {
                name: _build_tree_model(self._models[c, fold])
                for name, c in by_name.items()
            }
            for fold in folds
        ]
        scored = reduce(
            DataFrame.union,
            (predict(vectors.where(f"fold = {fold}"), models[fold]) for fold in folds),
        )
        metrics = regression_metrics(
            scored, self._training.label, list(by_name), by=["fold"]
        ).collect()
        errors = {
            (row.model, row.fold): FoldError(row.n_rows, row.rmse) for row in metrics
        }
        return [[errors[name, fold] for fold in folds] for name in by_name]

    def _grow_missing(
        self, candidates: Sequence[ModelCandidate], folds: Sequence[int | None]
    ) -> None:
        forests = {
            (candidate, fold): [
                GrowingTree(*candidate, i, fold)
                for i in range(candidate.settings.num_trees)
            ]
            for candidate in candidates
            for fold in folds
            if (candidate, fold) not in self._models
        }
        trees = [tree for forest in forests.values() for tree in forest]
        for max_bins in {tree.settings.max_bins for tree in trees}:
            self._grow(
                [tree for tree in trees if tree.settings.max_bins == max_bins], max_bins
            )
        self._models |= forests

    @temporary_tables()
    def _grow(self, trees: Sequence[GrowingTree], max_bins: int) -> None:
        """Grow the trees level by level.

        The first histogram IDs belong to the roots, one per seed. Folds are aggregated separately
        only if some tree holds one out.
        """
        thresholds = self._thresholds(max_bins)
        selector_sizes = self._training.selection.sizes
        seeds = list(dict.fromkeys(tree.bootstrap_seed for tree in trees))
        n_folds = (
            self._training.n_folds
            if any(tree.held_out is not None for tree in trees)
            else 1
        )
        binned = self._binned(thresholds, max_bins, seeds, n_folds)
        _initialize_roots(trees, binned, seeds)
        frontier = [
            FrontierNode(tree, ROOT_ID, ((seeds.index(tree.bootstrap_seed), 1),))
            for tree in trees
            if tree.nodes and tree.settings.max_depth and selector_sizes[tree.selector]
        ]
        index_lookup = LookupTable.measure(thresholds.select("slot", "numbers"))
        histograms = _compute_root_histograms(binned, len(seeds))
        staged = []
        n_histograms = len(seeds)
        while frontier:
            staged.append(
                look_up(
                    stage(histograms, "tallies"), {"numbers": ("slot", index_lookup)}
                )
            )
            splits = self._best_splits(
                reduce(DataFrame.union, staged), frontier, thresholds, max_bins, n_folds
            )
            for split in splits:
                _split(*frontier[split.node][:2], split)
            frontier, specs = _expand_frontier(
                [frontier[split.node] for split in splits], n_histograms, n_folds
            )
            if specs:
                histograms = _compute_level_histograms(
                    binned, specs, seeds, n_folds, max_bins
                )
                n_histograms += len(specs)

    @cached_property
    def _n_rows(self) -> int:
        return self._training.vectors.rows.count()

    @property
    def _has_many_rows(self) -> bool:
        """Whether the data is large enough to justify a shuffle that co-locates similar rows."""
        return self._n_rows > WINDOW_ROWS.of(self._training.spark)

    def _thresholds(self, max_bins: int) -> DataFrame:
        """Return each selected ``slot`` with its ``thresholds`` and its index within each selector (``numbers``)."""
        vectors = self._training.vectors
        index_lookup = self._training.selection.numbers_by_slot()
        entries = (
            vectors.entries_by_value() if self._has_many_rows else vectors.entries()
        )
        if index_lookup.can_broadcast:
            entries = entries.join(broadcast(index_lookup.entries), "slot", "semi")
        thresholds = compute_candidate_thresholds(entries, self._n_rows, max_bins).join(
            index_lookup.entries, "slot"
        )
        return stage(thresholds, "thresholds")

    def _binned(
        self,
        thresholds: DataFrame,
        max_bins: int,
        seeds: Sequence[int | None],
        n_folds: int,
    ) -> DataFrame:
        """Return the rows with a bootstrap weight per seed (``draws``) and a bin offset per slot (``steps``).

        Offset 0 is never aggregated. The arrays are bit-packed for staging because Parquet writes a few
        longs much faster than arrays of many small integers. For large forest inputs, rows are also
        sorted by the value that their one-hot slots share. Each task then sees only a few bins per
        slot, and has far fewer partial aggregates to hold and shuffle.
        """
        vectors = self._training.vectors
        weight_exprs = {f"_drawn_{i}": _draws(seed) for i, seed in enumerate(seeds)}
        slot_words, slots = packed(
            "_slots", (slot for slot, _ in vectors.places), vectors.width
        )
        offset_words, offsets = packed(
            "_steps", (f"get(_steps, {i})" for i in range(vectors.max_active)), max_bins
        )
        weight_words, weights = packed("_draws", weight_exprs, len(POISSON_BOUNDS))
        scalar_cols = {
            "label": f"double({quoted(self._training.label)})",
            "fold": "fold" if n_folds > 1 else "0",
        }
        df = with_bin_offsets(vectors, thresholds, max_bins)
        df = with_columns_batched(
            df, slot_words | offset_words | weight_exprs, per_method=6
        )
        projections = (
            f"{sql} AS {name}" for name, sql in (scalar_cols | weight_words).items()
        )
        df = df.selectExpr(
            *projections,
            *slot_words,
            *offset_words,
            f"{vectors.places[-1][1]} AS last_value",
        )
        if len(seeds) > 1 and self._has_many_rows:
            # Range partitioning reads its input twice, so stage it first to avoid binning it again.
            partitioned = stage(df, "unsorted").repartitionByRange(
                "last_value", *weight_words
            )
            df = partitioned.sortWithinPartitions("last_value")
        staged = stage(df.drop("last_value"), "binned")
        array_cols = {"slots": slots, "steps": offsets, "draws": weights}
        return staged.selectExpr(
            *scalar_cols,
            *(f"{array(exprs)} AS {name}" for name, exprs in array_cols.items()),
        )

    def _best_splits(
        self,
        histograms: DataFrame,
        frontier: Sequence[FrontierNode],
        thresholds: DataFrame,
        max_bins: int,
        n_folds: int,
    ) -> list[Row]:
        """Return the best split for each frontier node that has one with positive gain.

        The fields are ``node, slot, step, cut, gain, n_outer, outer_sum``. A split separates a bin and
        all bins farther from zero (the *outer* side) from the side that contains zero, so the
        cumulative sums run from the outermost bin toward zero.
        """
        selector_sizes = self._training.selection.sizes
        node_rows, terms = [], []
        for node_idx, (tree, node_id, signed_ids) in enumerate(frontier):
            selector_idx = list(selector_sizes).index(tree.selector)
            n_selected = selector_sizes[tree.selector]
            node_rows.append((node_idx, *tree.nodes[node_id][:2], selector_idx))
            node_fields = (
                node_idx,
                selector_idx,
                n_selected,
                *tree.slot_sample(node_id, n_selected),
            )
            terms += [
                (*term, fold, *node_fields)
                for term in signed_ids
                for fold in range(n_folds)
                if fold != tree.held_out
            ]
        nodes = self._fixed_size(
            node_rows, "node int, n_node long, node_sum double, selector_no int"
        )
        schema = "tally int, sign int, fold int, node int, selector_no int, n_kept long, stride long, shift long"
        cells_per_slot = 2 * max_bins
        cells_per_node = 2 * max_bins * max(selector_sizes.values())
        node_histograms = (
            histograms.join(self._fixed_size(terms, schema), ["tally", "fold"])
            .where("(numbers[selector_no] * stride + shift) % n_kept * 3 < n_kept")
            .groupBy(
                expr(
                    f"node * {cells_per_node}L + numbers[selector_no] * {cells_per_slot}L + {max_bins} + step AS cell"
                )
            )
            .agg(
                expr("sum(sign * n_rows) AS n_rows"),
                expr("sum(sign * label_sum) AS label_sum"),
            )
        )
        cells = node_histograms.where("n_rows > 0").selectExpr(
            "*",
            f"int(cell DIV {cells_per_node}) AS node",
            f"cell % {cells_per_node} DIV {cells_per_slot} AS kept_no",
            f"int(cell % {cells_per_slot}) - {max_bins} AS step",
        )

        window = Window.partitionBy("node", "kept_no", expr("step < 0")).orderBy(
            expr("-abs(step)")
        )
        cumulative_sums = {
            "n_outer": F.sum("n_rows").over(window),
            "outer_sum": F.sum("label_sum").over(window),
        }
        best_splits = (
            cells.withColumns(cumulative_sums)
            .join(nodes, "node")
            .selectExpr("*", "outer_sum / n_outer AS outer_mean")
            .selectExpr(
                "*", "try_divide(node_sum - outer_sum, n_node - n_outer) AS inner_mean"
            )
            .where(f"abs(outer_mean - inner_mean) > {SAME_MEAN} * abs(outer_mean)")
            .selectExpr(
                "*",
                "pow(outer_mean - inner_mean, 2) * n_outer * (n_node - n_outer) / n_node AS gain",
            )
            .groupBy("node", "selector_no")
            .agg(expr("max(struct(gain, kept_no, step, n_outer, outer_sum)) AS best"))
            .select("node", "selector_no", "best.*")
        )
        selected_slots = thresholds.selectExpr(
            "slot", "thresholds", "posexplode(numbers) AS (selector_no, kept_no)"
        )
        joined = selected_slots.join(broadcast(best_splits), ["selector_no", "kept_no"])
        threshold = f"{threshold_at('step', 'thresholds')} AS cut"
        return sorted(
            joined.selectExpr(
                "node", "slot", "step", threshold, "gain", "n_outer", "outer_sum"
            ).collect()
        )

    def _fixed_size(self, rows: Sequence[tuple], schema: str) -> DataFrame:
        """Create a broadcast DataFrame of tree or node metadata. The hyperparameters bound its size."""
        return broadcast(create_local_dataframe(self._training.spark, rows, schema))


def _draws(seed: int | None) -> str:
    """Return SQL for a row's bootstrap weight: how many times it appears in this seed's sample."""
    if seed is None:
        return "1"
    cases = (
        f"WHEN xxhash64({seed}L, {RECORD_ID}) < {bound}L THEN {k}"
        for k, bound in enumerate(POISSON_BOUNDS)
    )
    return f"CASE {' '.join(cases)} ELSE {len(POISSON_BOUNDS)} END"


def _aggregate_samples(rows: DataFrame, n_seeds: int, *by: str) -> DataFrame:
    """Return ``tally, by..., n_rows, label_sum`` for each full sample, using one aggregation for all samples."""
    sums = (
        struct({"n": f"sum(draws_{i})", "total": f"sum(draws_{i} * label)"})
        for i in range(n_seeds)
    )
    aggregated = rows.groupBy(*by).agg(expr(f"{array(sums)} AS sums"))
    return aggregated.selectExpr(
        "*", "posexplode_outer(sums) AS (tally, own)"
    ).selectExpr("tally", *by, "bigint(own.n) AS n_rows", "own.total AS label_sum")


def _with_bootstrap_weights(binned: DataFrame, n_seeds: int) -> DataFrame:
    """Extract one weight column per sample, so weights are read once per row rather than once per value."""
    weights = (
        f"coalesce(double(get(draws, {i})), 0D) AS draws_{i}" for i in range(n_seeds)
    )
    return break_codegen_stage(
        binned.selectExpr("label", "int(fold) AS fold", "slots", "steps", *weights)
    )


def _initialize_roots(
    trees: Sequence[GrowingTree], binned: DataFrame, seeds: Sequence[int | None]
) -> None:
    """Create the root of each tree with a non-empty sample. Trees with the same seed share per-fold totals."""
    totals = sorted(
        _aggregate_samples(
            _with_bootstrap_weights(binned, len(seeds)), len(seeds), "fold"
        )
        .where("n_rows > 0")
        .collect()
    )
    for tree in trees:
        seed_idx = seeds.index(tree.bootstrap_seed)
        if fold_totals := [
            row for row in totals if row.tally == seed_idx and row.fold != tree.held_out
        ]:
            tree.nodes[ROOT_ID] = Node(
                sum(row.n_rows for row in fold_totals),
                sum(row.label_sum for row in fold_totals),
            )


def _compute_root_histograms(binned: DataFrame, n_seeds: int) -> DataFrame:
    """Return ``tally, fold, slot, step, n_rows, label_sum`` for each full sample."""
    entries = _with_bootstrap_weights(binned, n_seeds).selectExpr(
        "*", "posexplode(slots) AS (i, slot)"
    )
    nonzero_entries = entries.withColumn("step", expr("get(steps, i)")).where(
        "step != 0"
    )
    return _aggregate_samples(nonzero_entries, n_seeds, "fold", "slot", "step")


def _compute_level_histograms(
    binned: DataFrame,
    specs: Sequence[HistogramSpec],
    seeds: Sequence[int | None],
    n_folds: int,
    max_bins: int,
) -> DataFrame:
    """Return ``tally, fold, slot, step, n_rows, label_sum`` for the histograms of one tree level."""
    routed = _walk(binned, specs, seeds, n_folds)
    # A filter on `part` would be pushed down below the tree traversal and would re-evaluate it many times.
    entries = routed.selectExpr(
        "*", "posexplode(IF(part >= 0, slots, NULL)) AS (i, slot)"
    ).where("get(steps, i) != 0")
    # Use bitwise operations and doubles because Spark's integer overflow checks would cost more than the sums.
    offset_shift = ((max(spec.number for spec in specs) + 1) * n_folds).bit_length()
    sign_bit = 2 ** max_bins.bit_length()
    slot_shift = offset_shift + max_bins.bit_length() + 1
    offset_bits = (
        f"shiftleft(bigint(get(steps, i) & {2 * sign_bit - 1}), {offset_shift})"
    )
    cell_key = expr(
        f"coalesce(shiftleft(bigint(slot), {slot_shift}) | {offset_bits} | bigint(part), 0L) AS cell"
    )
    sums = entries.groupBy(cell_key).agg(
        expr("sum(double(draws)) AS n_rows"), expr("sum(draws * label) AS label_sum")
    )
    return sums.selectExpr(
        f"int(cell % {2**offset_shift} DIV {n_folds}) AS tally",
        f"int(cell % {2**offset_shift} % {n_folds}) AS fold",
        f"int(shiftright(cell, {slot_shift})) AS slot",
        f"int((shiftright(cell, {offset_shift}) + {sign_bit}) % {2 * sign_bit}) - {sign_bit} AS step",
        "bigint(n_rows) AS n_rows",
        "label_sum",
    )


def _walk(
    binned: DataFrame,
    specs: Sequence[HistogramSpec],
    seeds: Sequence[int | None],
    n_folds: int,
) -> DataFrame:
    """Route each row through every tree whose histograms it may contribute to, emitting one row per tree.

    ``draws`` is the row's bootstrap weight, and ``part`` encodes the histogram ID and fold it reaches.
    Nodes are stored in array literals that cover only the paths to the histograms of the row's fold.
    Traversal stops for a row that leaves those paths.
    """

    def lookup_expr(values: Iterable[int], index: str = "place") -> str:
        return f"get({numeric_array_literal(values, 'INT')}, {index})"

    depth = specs[0].node_id.bit_length() - 1
    targets = {
        (s.tree, fold, s.node_id): s.number * n_folds + fold
        for s in specs
        for fold in sorted(s.folds)
    }
    ancestors = dict.fromkeys(
        (tree, fold, i >> levels_up)
        for levels_up in range(depth, 0, -1)
        for tree, fold, i in targets
    )
    indices = {key: idx for idx, key in enumerate(ancestors)} | targets
    roots = (
        [indices[tree, f, i] for tree, f, i in ancestors if (f, i) == (fold, ROOT_ID)]
        for fold in range(n_folds)
    )
    roots_by_fold = array(
        numeric_array_literal(fold_roots or [-1], "INT") for fold_roots in roots
    )
    seed_idx = lookup_expr(
        seeds.index(tree.bootstrap_seed) for tree, _, i in ancestors if i == ROOT_ID
    )

    # Break codegen after the scan, or array elements would be decoded again on every lookup.
    df = break_codegen_stage(
        binned.selectExpr("*", "concat(array(0), steps) AS steps_by_position")
    )
    df = df.selectExpr("*", f"explode_outer({roots_by_fold}[fold]) AS place")
    df = df.withColumn("draws", expr(f"coalesce(get(draws, {seed_idx}), 0)")).where(
        "draws > 0"
    )
    slot = lookup_expr(tree.nodes[i].slot for tree, _, i in ancestors)
    max_left_offset = lookup_expr(tree.last_left[i] for tree, _, i in ancestors)
    goes_right = f"int(get(steps_by_position, int(array_position(slots, {slot}))) > {max_left_offset})"
    children = (
        indices.get((tree, fold, 2 * i + side), -1)
        for tree, fold, i in ancestors
        for side in (0, 1)
    )
    child = expr(lookup_expr(children, f"shiftleft(place, 1) | {goes_right}"))
    for _ in range(depth):
        df = df.withColumn("place", child)
    return df.withColumnRenamed("place", "part")


def _expand_frontier(
    parents: Sequence[FrontierNode], first_histogram_id: int, n_folds: int
) -> tuple[list[FrontierNode], list[HistogramSpec]]:
    """Return the child nodes that can still be split, and specs for the new histograms they need."""
    children, specs = [], {}
    for tree, node_id, parent_terms in parents:
        if 2 * node_id >= 2**tree.settings.max_depth:
            continue
        smaller_child = 2 * node_id + (
            tree.nodes[2 * node_id + 1].n_rows < tree.nodes[2 * node_id].n_rows
        )
        new_spec = HistogramSpec(
            first_histogram_id + len(specs), tree, smaller_child, set()
        )
        spec = specs.setdefault(
            (tree.bootstrap_seed, tree.path_to(smaller_child)), new_spec
        )
        spec.folds.update(set(range(n_folds)) - {tree.held_out})
        children.append(FrontierNode(tree, smaller_child, ((spec.number, 1),)))
        children.append(
            FrontierNode(tree, smaller_child ^ 1, (*parent_terms, (spec.number, -1)))
        )
    return children, list(specs.values())


def _split(tree: GrowingTree, node_id: int, split: Row) -> None:
    parent = tree.nodes[node_id]
    outer = Node(split.n_outer, split.outer_sum)
    inner = Node(parent.n_rows - outer.n_rows, parent.label_sum - outer.label_sum)
    left, right = (outer, inner) if split.cut < 0 else (inner, outer)
    tree.nodes[node_id] = parent._replace(
        slot=split.slot, threshold=split.cut, gain=split.gain
    )
    tree.nodes[2 * node_id], tree.nodes[2 * node_id + 1] = left, right
    tree.last_left[node_id] = split.step - (split.step > 0)


def _build_tree_model(forest: Sequence[GrowingTree]) -> TreeModel:
    """Build a model, skipping trees with no root. A bootstrap sample can be empty on very small datasets."""
    fitted_trees = [tree.nodes for tree in forest if tree.nodes]
    require_rows(len(fitted_trees))
    return TreeModel(fitted_trees)
