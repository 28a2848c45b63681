"""Test encoding, feature selection and splitting against hand-computed values and MLlib."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline, feature

from gatecast.operators.encoding import assemble, find_unseen_categories
from gatecast.operators.features import Featurizer, ColumnRoles
from gatecast.operators.selection import SELECTORS, Selection, f_scores
from gatecast.operators.splitting import Splitter, with_record_id
from gatecast.sources.tables import create_local_dataframe
from tests.support import (
    assert_same_rows,
    to_dense_matrix,
    collect_sorted_rows,
    make_vectors,
)

SCHEMA = "y int, x int, code string, single string, empty string"
ROLES = ColumnRoles("y", ("x",), ("code", "single", "empty"))


@pytest.fixture(scope="module")
def table(spark):
    codes = ["9", "9", "10", "10", "", "z", None]
    return create_local_dataframe(
        spark, [(i, i - 3, code, "s", None) for i, code in enumerate(codes)], SCHEMA
    )


def test_slots_are_ordered_by_frequency_then_code_point(table, either_plan):
    encoder = Featurizer.fit(table, ROLES).encoder
    assert encoder.width == 4
    assert collect_sorted_rows(encoder.slots()) == [
        (0, "x", None),
        (1, "code", "10"),
        (2, "code", "9"),
        (3, "code", ""),
    ]


def test_last_and_unseen_categories_encode_as_zeros(spark, table, either_plan):
    rows = [
        (1, -3, "9", "s", None),
        (2, 0, "z", "s", None),
        (3, 0, "new", "t", "u"),
        (None, None, None, None, None),
    ]
    featurizer = Featurizer.fit(table, ROLES)
    vectors = featurizer.transform(
        create_local_dataframe(spark, rows, SCHEMA), unfilled=["y"]
    )
    actual_df = vectors.rows.select(
        "y", "slots", "slot_values", featurizer.encoder.index.count_unseen()
    )
    expected = [
        (1, [0, 2], [-0.75, 0.25], 0),
        (2, [], [], 0),
        (3, [], [], 3),
        (None, [1], [1.0], 0),
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_featurizer_save_load_round_trip(spark, table, tmp_path):
    fitted = Featurizer.fit(table, ROLES, drop_last=False, norm=2)
    fitted.save(str(tmp_path))
    loaded = Featurizer.load(spark, str(tmp_path))
    assert loaded.encoder.width == 6
    assert collect_sorted_rows(loaded.transform(table).rows) == collect_sorted_rows(
        fitted.transform(table).rows
    )
    assert [
        math.hypot(*row.slot_values) for row in loaded.transform(table).rows.collect()
    ] == pytest.approx([1] * 7)


def test_unseen_categories_are_detected_per_column(spark, table):
    new_df = create_local_dataframe(
        spark,
        [(0, 0, "s", "s", None), (0, 0, "s", None, ""), (0, 0, "z", "s", None)],
        SCHEMA,
    )
    assert collect_sorted_rows(
        find_unseen_categories(new_df, table, ROLES.categorical)
    ) == [("code", "s", 2), ("empty", "", 1)]


def test_assemble_rejects_null_numeric_values(spark):
    with pytest.raises(SparkRuntimeException, match="fill the gaps in x"):
        assemble(create_local_dataframe(spark, [[None]], "x int"), ["x"]).rows.collect()


def test_vectors_match_mllib_pipeline(spark):
    input_df = spark.range(200).selectExpr(
        "id", "id % 7 - 3 AS x", "string(id * id % 23) AS a", "string(id % 3) AS b"
    )
    stages = [
        feature.StringIndexer(inputCols=["a", "b"], outputCols=["ai", "bi"]),
        feature.OneHotEncoder(inputCols=["ai", "bi"], outputCols=["av", "bv"]),
        feature.VectorAssembler(inputCols=["x", "av", "bv"], outputCol="assembled"),
        feature.Normalizer(inputCol="assembled", outputCol="features", p=1.0),
    ]
    expected_df = Pipeline(stages=stages).fit(input_df).transform(input_df)
    actual_df = (
        Featurizer.fit(input_df, ColumnRoles("id", ("x",), ("a", "b")))
        .transform(input_df)
        .to_mllib("id")
    )
    matrices = (
        [row.features.toArray() for row in df.orderBy("id").collect()]
        for df in (actual_df, expected_df)
    )
    np.testing.assert_allclose(*matrices)


def test_f_scores_for_noisy_constant_and_perfectly_correlated_features(spark):
    y = np.array([1.0, -2, 0, 7, 3, 3])
    noisy = np.array([0, 0, 2, 5, 0, -1.5])
    vectors = make_vectors(
        spark, np.column_stack([noisy, np.full(6, 0.1), np.zeros(6), 0.3 * y + 1]), y=y
    )
    scores = {row.slot: row for row in f_scores(vectors, "y").collect()}
    r2 = np.corrcoef(noisy, y)[0, 1] ** 2
    assert set(scores) == {0, 3}
    assert scores[0].f_value == pytest.approx(r2 / (1 - r2) * 4)
    assert scores[3][1:] == (math.inf, 0)


@pytest.mark.parametrize(
    "y", [[1.0, 2.0], [0.1, 0.1, 0.1]], ids=["two rows", "constant label"]
)
def test_selection_is_empty_when_f_test_is_undefined(spark, y):
    vectors = make_vectors(spark, np.eye(len(y)), y=y)
    selection = Selection.fit(vectors, "y")
    assert selection.sizes == dict.fromkeys(SELECTORS, 0)
    assert collect_sorted_rows(selection.transform(vectors).drop("y", "selector")) == [
        (0, [], [])
    ] * 3 * len(y)


def test_fpr_fdr_and_fwe_at_threshold_boundaries(spark, either_plan):
    p_values = [0.05, 0.019, 0.005, 0.3, 0.019, 0.049, 0.004]
    scores_df = create_local_dataframe(
        spark, enumerate(p_values), "slot int, p_value double"
    ).selectExpr("*", "1D AS f_value")
    selection = Selection.from_scores(scores_df, width=10)
    expected = {"fpr": [1, 2, 4, 5, 6], "fdr": [1, 2, 4, 6], "fwe": [6]}
    assert selection.sizes == {name: len(slots) for name, slots in expected.items()}
    expected_rows = [
        (name, slot, i)
        for name, slots in expected.items()
        for i, slot in enumerate(slots)
    ]
    assert_same_rows(selection.kept.drop("f_value").collect(), expected_rows)


@pytest.mark.parametrize("selector", SELECTORS)
def test_selection_matches_mllib(spark, selector):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(400, 40)) * (rng.random((400, 40)) < 0.1)
    y = matrix @ np.linspace(0, 1.5, 40) + rng.normal(size=400)
    vectors = make_vectors(spark, matrix, label=y, i=np.arange(400))
    mllib_selector = feature.UnivariateFeatureSelector(
        selectionMode=selector
    ).setSelectionThreshold(0.05)
    mllib_selector = mllib_selector.setFeatureType("continuous").setLabelType(
        "continuous"
    )
    expected_slots = sorted(
        mllib_selector.fit(vectors.to_mllib("label")).selectedFeatures
    )
    selection = Selection.fit(vectors, "label")
    selected_pdf = selection.cut(vectors, selector).rows.orderBy("i").toPandas()
    assert (
        0 < len(expected_slots) < 40
        and selection.slots[selector].tolist() == expected_slots
    )
    np.testing.assert_array_equal(
        to_dense_matrix(
            selected_pdf.slots, selected_pdf.slot_values, len(expected_slots)
        ),
        matrix[:, expected_slots],
    )


def test_keyed_split_matches_md5_buckets(spark):
    rows = [(f"é{i}", None if i % 3 else "x") for i in range(50)]
    expected = []
    for a, b in rows:
        bucket = (
            int(hashlib.md5(f"10|{a}|{b or ''}".encode()).hexdigest()[:8], 16) % 10_000
        )
        expected.append(
            (
                a,
                b,
                bucket,
                *(("train", bucket % 3) if bucket < 7000 else ("test", None)),
            )
        )
    assert_same_rows(
        Splitter()
        .by_key(create_local_dataframe(spark, rows, "a string, b string"), ["a", "b"])
        .collect(),
        expected,
    )


def test_random_split_assigns_duplicates_independently_and_ignores_partitioning(spark):
    n = 20_000
    df = with_record_id(spark.range(n)).selectExpr("record_id", "id % 2 AS coarse")
    split_df = Splitter().at_random(df)
    train_counts = [
        row["count"]
        for row in split_df.where("side = 'train'").groupBy("coarse").count().collect()
    ]
    assert train_counts == pytest.approx(
        [0.35 * n] * 2, abs=4 * math.sqrt(0.21 * n / 2)
    )
    assert split_df.exceptAll(Splitter().at_random(df.repartition(7))).isEmpty()
    assert not split_df.exceptAll(Splitter(seed=11).at_random(df)).isEmpty()
