"""Tests that the ordinal model recovers known parameters and grades held-out documents."""

import random

import numpy as np
import pytest

from gatecast.llm import queries
from gatecast.llm.ordinal import SparseRows, fit_cumulative_link
from gatecast.llm.quality import QualityModel
from gatecast.sources.tables import create_local_dataframe, read_table
from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from tests.support import get_physical_plan


def make_graded_text(rng, grade):
    """Generate synthetic text for a grade from 1 to 4. Lower grades contain more noise words."""
    words = (
        "the river runs past old mills and quiet fields toward a distant sea".split()
    )
    return " ".join(
        "$$$BUY!!" if rng.random() > grade / 4 else rng.choice(words)
        for _ in range(200)
    )


def test_fit_recovers_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20_000, 3))
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-2.0, 0.5, 1.0])
    ranks = thresholds.searchsorted(x @ weights + rng.logistic(size=len(x)))
    rows = SparseRows(np.full(len(x), 3), np.tile(np.arange(3), len(x)), x.ravel(), 3)
    fitted_params = fit_cumulative_link(rows, ranks, penalty=1e-8, max_iter=100)
    assert np.concatenate(fitted_params) == pytest.approx(
        np.append(weights, thresholds), abs=0.06
    )


def test_four_grade_model_predicts_grades_and_monotonic_tail_probabilities(spark):
    rng = random.Random(0)
    rows = [(i, make_graded_text(rng, 1 + i % 4), 1 + i % 4) for i in range(400)]
    docs = create_local_dataframe(spark, rows, "doc_id long, text string, label int")
    model = QualityModel.fit(docs.where("doc_id < 300"))
    scores_at_3, scores_at_4 = (
        sorted(model.assess(docs.where("doc_id >= 300"), min_grade).collect())
        for min_grade in (3, 4)
    )

    assert (np.diff(model.thresholds) > 0).all()
    assert (
        np.mean([abs(row.expected_grade - rows[row.doc_id][2]) for row in scores_at_3])
        < 0.1
    )
    assert [row.keep for row in scores_at_3] == [
        grade >= 3 for _, _, grade in rows[300:]
    ]
    assert all(
        a.tail_probability >= b.tail_probability
        for a, b in zip(scores_at_3, scores_at_4, strict=True)
    )


def test_handles_edge_case_rows_and_empty_input(spark, small_data, odd_docs):
    model = queries.fit_quality_model(spark, small_data)
    rows = model.assess(odd_docs, 1).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= row.tail_probability <= 1 for row in rows)
    assert {row[1:] for row in rows if row.doc_id in (1, 2, 3)} == {(0, 0, False)}
    selected_df = model.select(odd_docs, 1)
    assert (selected_df.columns, selected_df.count()) == (
        odd_docs.columns,
        sum(row.keep for row in rows),
    )
    assert model.assess(odd_docs.limit(0), 1).collect() == []


@pytest.mark.parametrize(
    ("label", "verdict"),
    [("NULL", (None, 1, True)), ("0", (0, 0, False)), ("1", (1, 1, True))],
)
def test_fit_handles_fewer_than_two_grades(odd_docs, label, verdict):
    model = QualityModel.fit(odd_docs.selectExpr("text", f"int({label}) AS label"))
    assert model.assess(odd_docs.where("doc_id = 4"), 1).first()[1:] == verdict


def test_quality_job_is_accurate_on_held_out_documents(spark, medium_data):
    result_df = queries.quality_grades(spark, medium_data)
    assert "Exchange" not in get_physical_plan(result_df)
    rows = (
        result_df.where("held_out")
        .join(read_table(spark, medium_data, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.keep for row in rows if row.quality == 1]) > 0.97
    assert np.mean([row.keep for row in rows if row.quality == 0]) < 0.1
