"""Test the optimizations that reduce the per-row cost of tree training and prediction."""

import re

import numpy as np
import pytest

from gatecast.flights.experiment import Experiment
from gatecast.flights.schema import FLIGHT_KEY, LABEL, COLUMN_ROLES
from gatecast.functions.sql import packed
from gatecast.models import linear_training, tree_training
from gatecast.models.evaluation import predict
from gatecast.models.linear import LinearModel
from gatecast.models.thresholds import compute_candidate_thresholds, with_bin_offsets
from gatecast.models.training import ModelCandidate, TrainingSet, TreeParams
from gatecast.models.trees import Node, TreeModel
from gatecast.operators.encoding import CategoryIndex, assemble
from gatecast.operators.selection import Selection
from gatecast.operators.vectors import Vectors
from gatecast.plans import limits, ranking
from gatecast.plans.staging import stage
from tests import brute_force
from tests.support import get_physical_plan, make_selection, make_vectors

X = np.random.default_rng(9).normal(size=(300, 11))


def test_aggregates_only_smaller_child_once_for_identical_trees(spark, monkeypatch):
    aggregated_counts = []

    def counting_stage(df, label):
        staged_df = stage(df, label)
        if label == "tallies":
            aggregated_counts.append(staged_df.selectExpr("sum(n_rows)").first()[0])
        return staged_df

    monkeypatch.setattr(tree_training, "stage", counting_stage)
    x = np.repeat([0.0, 1, 2, 30], [10, 40, 45, 5])
    selection = make_selection(spark, {"one": [0], "other": [0]})
    trainer = tree_training.TreeTrainer(
        TrainingSet(make_vectors(spark, x[:, None], label=x), "label", selection)
    )
    model_a, model_b = trainer.fit(
        [ModelCandidate(name, TreeParams(max_depth=2)) for name in selection.sizes]
    )
    assert aggregated_counts == [90, 5] and model_a == model_b
    assert [node.n_rows for _, node in sorted(model_a.trees[0].items())] == [
        100,
        95,
        5,
        50,
        45,
    ]


def test_scoring_codegen_stays_within_jit_method_size_limit(spark, capsys):
    models = {
        f"p{i}": LinearModel.of(spark, float(i), np.ones(11), np.arange(11))
        for i in range(4)
    }
    vectors = make_vectors(spark, X)
    scored_df = predict(
        vectors.with_rows(stage(vectors.rows, "vectors")), models
    ).select(*models)
    np.testing.assert_allclose(
        sorted(scored_df.collect()), np.sort(X.sum(axis=1))[:, None] + np.arange(4)
    )
    scored_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


@pytest.mark.parametrize("n_trees, is_interpreted", [(3, False), (40, True)])
def test_only_very_large_forests_are_interpreted(spark, n_trees, is_interpreted):
    x = np.hstack([X, X[::-1] * (X > 0)])
    tree = {
        i: Node(1, i, i % 22, i % 5 / 9 - 0.2) if i < 32 else Node(1, -i)
        for i in range(1, 64)
    }
    vectors = make_vectors(spark, x, i=np.arange(len(x)))
    scored_df = predict(
        vectors.with_rows(stage(vectors.rows, "vectors")),
        {"p": TreeModel([tree] * n_trees)},
    )
    assert ("aggregate(" in get_physical_plan(scored_df)) == is_interpreted
    np.testing.assert_allclose(
        scored_df.toPandas().sort_values("i").p, brute_force.predict_tree(tree, x)
    )


def test_rows_traverse_only_trees_that_aggregate_their_fold(spark):
    tree = tree_training.GrowingTree("none", TreeParams(), member_no=0, held_out=2)
    tree.nodes, tree.last_left = {1: Node(9, 0, slot=4), 3: Node(5, 0, slot=7)}, {
        1: 2,
        3: -1,
    }
    rows = [
        (0, [4, 7], [3, -1]),
        (1, [4, 7], [5, -2]),
        (2, [4, 7], [3, -1]),
        (0, [4], [3]),
        (1, [7], [-1]),
    ]
    schema = "i int, fold int, slots array<int>, steps array<int>, draws array<int>"
    binned_df = spark.createDataFrame(
        [(i, *row, [1]) for i, row in enumerate(rows)], schema
    )
    routed_df = tree_training._walk(
        binned_df, [tree_training.HistogramSpec(5, tree, 6, {0, 1})], [None], 3
    )
    assert {row.i: row.part for row in routed_df.collect()} == {
        0: 15,
        1: 16,
        3: -1,
        4: None,
    }


@pytest.mark.parametrize("max_bins", [2, 5, 32])
def test_values_are_binned_without_sorting_their_thresholds(
    spark, either_plan, max_bins
):
    x = X[:, :5].round(1)
    bin_edges = [
        np.unique(x[:, 0])[: max_bins - 1].tolist(),
        [],
        [0.0],
        np.linspace(-1, 1, max_bins - 1).tolist(),
    ]
    thresholds_df = spark.createDataFrame(
        list(enumerate(bin_edges)), "slot int, thresholds array<double>"
    )
    binned_df = with_bin_offsets(make_vectors(spark, x), thresholds_df, max_bins)
    assert not any(
        "sort_array" in line and "slot_values" in line
        for line in get_physical_plan(binned_df).splitlines()
    )
    for slots, values, bin_offsets in binned_df.select(
        "slots", "slot_values", "_steps"
    ).collect():
        slot_edges = [[*bin_edges, []][slot] for slot in slots]
        expected = [
            np.searchsorted(edges, value) - np.searchsorted(edges, 0)
            for edges, value in zip(slot_edges, values)
        ]
        assert bin_offsets == expected + [0] * (5 - len(slots))


def test_root_aggregation_does_not_explode_bootstrap_samples(spark, monkeypatch):
    schema = (
        "label double, fold int, slots array<int>, steps array<int>, draws array<int>"
    )
    binned_df = spark.createDataFrame(
        [(2.0, 0, [], [], [3, 0]), (5.0, 1, [1], [1], [1, 2])], schema
    )
    trees = [
        tree_training.GrowingTree("a", TreeParams(num_trees=2), i, held_out)
        for held_out in (None, 1)
        for i in (0, 1)
    ]
    plans = []
    original_collect = type(binned_df).collect
    monkeypatch.setattr(
        type(binned_df),
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or original_collect(df),
    )
    tree_training._initialize_roots(
        trees, binned_df, [tree.bootstrap_seed for tree in trees[:2]]
    )
    assert [tree.nodes for tree in trees] == [
        {1: Node(4, 11)},
        {1: Node(2, 10)},
        {1: Node(3, 6)},
        {},
    ]
    assert plans and not any("explode(draws" in plan for plan in plans)


@pytest.mark.parametrize("max_bins", [2, 31, 32])
def test_level_histograms_avoid_per_value_checked_arithmetic(spark, capsys, max_bins):
    tree = tree_training.GrowingTree(
        "none", TreeParams(), 0, None, {1: Node(9, 0, slot=0)}, {1: 0}
    )
    slots = [0, 2**31 - 1]
    bin_offsets = [1 - max_bins, max_bins - 1]
    schema = (
        "label double, fold int, slots array<int>, steps array<int>, draws array<int>"
    )
    binned_df = spark.createDataFrame([(1.5, 2, slots, bin_offsets, [3])] * 2, schema)
    histograms_df = tree_training._compute_level_histograms(
        binned_df,
        [tree_training.HistogramSpec(84, tree, 2, {0, 1, 2})],
        [None],
        3,
        max_bins,
    )
    per_value_plan = (
        get_physical_plan(histograms_df)
        .partition("partial_sum")[0]
        .partition("\n\n")[2]
    )
    assert "array_position" in per_value_plan and not re.search(
        r" [-+*] ", per_value_plan
    )
    assert sorted(map(tuple, histograms_df.collect())) == [
        (84, 2, slot, offset, 6, 9) for slot, offset in zip(slots, bin_offsets)
    ]


def test_thresholds_avoid_a_join_per_vector_position(spark, either_plan, monkeypatch):
    monkeypatch.setattr(
        Vectors,
        "look_up",
        lambda *_: pytest.fail("the rows were joined once per place"),
    )
    vectors = make_vectors(spark, [[1, 5, 0], [2, 6, -1], [3, 7, 0]])
    trainer = tree_training.TreeTrainer(
        TrainingSet(vectors, "label", make_selection(spark, {"a": [0], "b": [0, 2]}))
    )
    assert sorted(map(tuple, trainer._thresholds(32).collect())) == [
        (0, [1, 2], [0, 0]),
        (2, [-1], [None, 1]),
    ]


def test_experiments_differing_only_in_norm_share_a_staged_table(spark):
    numeric_exprs = (
        f"int(1 + id % {3 + i}) AS {name}"
        for i, name in enumerate([LABEL, *COLUMN_ROLES.numeric])
    )
    categorical_exprs = (
        f"string(id % 2) AS {name}"
        for name in dict.fromkeys([*COLUMN_ROLES.categorical, *FLIGHT_KEY])
    )
    prepared_df = spark.range(60).selectExpr(
        "id AS record_id", *numeric_exprs, *categorical_exprs
    )
    experiments = Experiment.for_each_norm(prepared_df, ["fwe"], [1, None])
    scaled_df, raw_df = (
        experiment.vectors.rows.orderBy("record_id") for experiment in experiments
    )
    assert sorted(scaled_df.inputFiles()) == sorted(raw_df.inputFiles())
    for scaled_row, raw_row in zip(scaled_df.collect(), raw_df.collect(), strict=True):
        assert raw_row.slot_values[0] == raw_row[COLUMN_ROLES.numeric[0]]
        assert scaled_row.slot_values == pytest.approx(
            np.divide(raw_row.slot_values, sum(raw_row.slot_values))
        )


def test_vector_entries_avoid_per_value_structs(spark):
    vectors = make_vectors(spark, [[0, 2, -3], [0, 0, 0], [4, 0, 0]], i=[0, 1, 2])
    entries_df = vectors.with_rows(stage(vectors.rows, "vectors")).entries(
        "i + 1 AS row_no"
    )
    assert sorted(map(tuple, entries_df.collect())) == [
        (1, 1, 2),
        (1, 2, -3),
        (3, 0, 4),
    ]
    assert "arrays_zip" not in get_physical_plan(entries_df)


@pytest.fixture(scope="module")
def assembled(spark):
    feature_exprs = (
        "id % 7 - 3 AS a",
        "id % 11 AS b",
        "int(nullif(id % 5, 2)) AS c",
        "int(id % 3) AS d",
    )
    df = spark.range(300).selectExpr(
        "id AS record_id",
        "0 AS fold",
        "id % 7 * (id % 5) + id % 3 AS label",
        *feature_exprs,
    )
    return assemble(
        stage(df, "inputs"), ["a", "b"], {"c": range(2, 6), "d": range(6, 9)}, norm=1
    ).where("label != 1")


@pytest.mark.parametrize("largest", [0, 10, 32, 2**31 - 1])
def test_packed_integers_round_trip(spark, largest):
    values = [largest, -1, 0, -largest] * 5
    pack_exprs, unpack_exprs = packed("word", map(str, values), largest)
    packed_df = spark.range(1).selectExpr(
        *(f"{sql} AS {name}" for name, sql in pack_exprs.items())
    )
    assert list(packed_df.selectExpr(*unpack_exprs).first()) == values


def test_assembled_vectors_train_same_forest_without_staging_arrays(
    assembled, either_plan, monkeypatch
):
    staged_dfs = {}
    monkeypatch.setattr(
        tree_training,
        "stage",
        lambda df, label: staged_dfs.update({label: df}) or stage(df, label),
    )
    forest = ModelCandidate("none", TreeParams(num_trees=3, max_depth=2))
    selection = Selection.of_all(assembled)
    actual, expected = (
        tree_training.TreeTrainer(TrainingSet(vectors, "label", selection)).fit(
            [forest]
        )
        for vectors in (assembled, assembled.with_rows(assembled.rows))
    )
    assert (
        actual == expected and "array" not in staged_dfs["binned"].schema.simpleString()
    )


def test_large_forest_input_is_sorted_by_bin_offset_within_files(spark, set_limit):
    set_limit(limits.WINDOW_ROWS, 100)
    vectors = make_vectors(spark, X[:, :1], label=X[:, 1], record_id=np.arange(len(X)))
    trainer = tree_training.TreeTrainer(
        TrainingSet(vectors, "label", Selection.of_all(vectors))
    )
    binned_df = trainer._binned(trainer._thresholds(8), 8, [1, 2], 1)
    rows_by_file = (
        binned_df.selectExpr("input_file_name() AS file", "steps[0] AS step")
        .toPandas()
        .groupby("file")
    )
    assert (
        rows_by_file.size().sum() == len(X)
        and rows_by_file.step.is_monotonic_increasing.all()
    )


def test_assembled_vector_entries_avoid_array_remove(assembled):
    expected = sorted(assembled.with_rows(assembled.rows).entries().collect())
    for entries_df in (assembled.entries(), assembled.entries_by_value()):
        assert sorted(
            entries_df.collect()
        ) == expected and "array_remove" not in get_physical_plan(entries_df)


def test_tree_prediction_on_assembled_vectors_avoids_array_search(assembled):
    tree = {
        i: Node(1, i, i % 10, i % 5 / 20 - 0.02) if i < 32 else Node(1, -i)
        for i in range(1, 64)
    }
    models = {"p": TreeModel([tree])}
    actual_df, expected_df = (
        predict(vectors, models)
        for vectors in (assembled, assembled.with_rows(assembled.rows))
    )
    assert (
        "array_position" not in get_physical_plan(actual_df)
        and actual_df.columns == expected_df.columns
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_ranking_range_partitions_only_oversized_slots(spark, set_limit, monkeypatch):
    entries_df = make_vectors(
        spark, np.column_stack([X[:, 0], X[:, 1].round(1)])
    ).entries()
    expected = sorted(compute_candidate_thresholds(entries_df, len(X), 8).collect())
    staged_dfs = []
    set_limit(limits.WINDOW_ROWS, 100)
    monkeypatch.setattr(
        ranking, "stage", lambda df, label: staged_dfs.append(df) or stage(df, label)
    )
    assert (
        sorted(compute_candidate_thresholds(entries_df, len(X), 8).collect())
        == expected
    )
    assert {row.slot for row in staged_dfs[0].collect()} == {0}


def test_categories_are_restored_from_staged_indices(spark, either_plan):
    df = spark.createDataFrame(
        [(0, "b", None), (1, "", None), (2, "b", None)],
        "i int, code string, gap string",
    )
    index = CategoryIndex.fit(df, ["code", "gap"])
    staged_df = index.stage(index.transform(df).drop("code", "gap"))
    assert len(spark.read.parquet(*staged_df.inputFiles()).columns) == 2
    assert (
        sorted(index.restore(staged_df).select(*df.columns).collect()) == df.collect()
    )


def test_dense_slots_are_detected_without_exploding_assembled_vectors(
    assembled, monkeypatch
):
    training_set = TrainingSet(assembled, "label", Selection.of_all(assembled))
    expected = linear_training._compute_part_stats(
        training_set.with_rows(assembled.rows), "d"
    )
    monkeypatch.setattr(
        Vectors, "entries", lambda *_: pytest.fail("each value became a row")
    )
    assert (
        linear_training._compute_part_stats(training_set, "d") == expected
        and 7 in expected[1].shifts
    )
