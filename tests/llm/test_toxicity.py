"""Tests that the grammar weights clauses by pattern and the model is fit on training labels only.

The abusive sentences in this module are synthetic test data.
"""

import random

import numpy as np
import pytest

from gatecast.llm import batches, queries
from gatecast.llm.clause_grammar import (
    GRAMMAR,
    NEGATED_WEIGHT,
    REPORTED_WEIGHT,
    SYMBOLS,
    TARGETED_WEIGHT,
    THREAT_WEIGHT,
    ClauseAnalyzer,
)
from gatecast.llm.labelled import is_held_out
from gatecast.llm.toxicity import ToxicityModel
from gatecast.sources.tables import create_local_dataframe, read_table
from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def reader():
    return ClauseAnalyzer({"blorg": 0.5, "zorp*": 0.25})


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What a lovely day.", 0),
        ("What an idiot.", 1),
        ("You are an IDIOT", TARGETED_WEIGHT),
        ("An idiot is what you are.", TARGETED_WEIGHT),
        ("Thank you. The idiot left.", 1),
        ("That isn’t stupid.", NEGATED_WEIGHT),
        ("You are not an idiot.", TARGETED_WEIGHT * NEGATED_WEIGHT),
        ("No, you idiot!", TARGETED_WEIGHT),
        ("The witness said, you are scum.", TARGETED_WEIGHT * REPORTED_WEIGHT),
        ('The word "moron" is stupid.', REPORTED_WEIGHT + 1),
        ("I will kill you.", THREAT_WEIGHT),
        ("I will never hurt you.", THREAT_WEIGHT * NEGATED_WEIGHT),
        ("The caller shouted: I will kill you", THREAT_WEIGHT * REPORTED_WEIGHT),
        ("This command will kill the process.", 0),
        ("Frost can kill them.", 0),
        ("A blorg and two zorplings, but blorgs are fine.", 0.75),
    ],
)
def test_clause_weight_depends_on_pattern(reader, text, weight):
    assert reader.read(text.encode()).weight == pytest.approx(weight)


def test_composed_transition_table_matches_sequential_transducers():
    composed = GRAMMAR[0]
    for transducer in GRAMMAR[1:]:
        composed = composed.then(transducer)
    transitions = composed.to_table()
    composed_state = 0
    states = [transducer.start for transducer in GRAMMAR]
    for symbol in random.Random(0).choices(SYMBOLS, k=5000):
        composed_state, *actual = transitions[composed_state][symbol]
        expected_weight = 1
        for i, transducer in enumerate(GRAMMAR):
            states[i], symbol, weight = transducer.step(states[i], symbol)
            expected_weight *= weight
        assert actual == [symbol, pytest.approx(expected_weight)]


def test_clauses_are_not_split_at_block_boundaries(reader, monkeypatch):
    text = b"All is well. You really are a complete idiot. We will not ever hurt you"
    baseline = reader.read(text)
    monkeypatch.setattr(batches, "BLOCK_BYTES", 5)
    assert reader.read(text) == baseline
    assert (baseline.n_clauses, baseline.worst_clause) == (
        2,
        "you really are a complete idiot",
    )


def test_learns_insults_and_inflections_in_unknown_language(spark):
    rng = random.Random(0)

    def make_text(is_toxic):
        words = [f"w{rng.randrange(300)}" for _ in range(40)] + is_toxic * [
            f"grumb{rng.choice('aeio')}"
        ] * 2
        return " ".join(rng.sample(words, len(words)))

    examples = [(make_text(i % 8 == 0), int(i % 8 == 0)) for i in range(400)]
    model = ToxicityModel.fit(
        create_local_dataframe(spark, examples, "text string, label int")
    )
    docs = create_local_dataframe(
        spark,
        [(1, "w1 grumbux w2 grumbux"), (2, make_text(False))],
        "doc_id long, text string",
    )
    assert_same_rows(
        model.assess(docs).select("doc_id", "predicted").collect(), [(1, 1), (2, 0)]
    )


@pytest.mark.parametrize("label", ["NULL", "0"])
def test_handles_edge_case_rows_without_positive_labels(odd_docs, label):
    model = ToxicityModel.fit(odd_docs.selectExpr("text", f"int({label}) AS label"))
    rows = model.assess(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= row.score < 0.01 and row.predicted == 0 for row in rows)
    assert_same_rows(model.select(odd_docs).collect(), odd_docs.collect())
    assert (
        model.select(odd_docs.selectExpr("'You stupid idiot!' AS text")).collect() == []
    )
    assert model.assess(odd_docs.limit(0)).collect() == []


def test_toxicity_job_is_accurate_without_label_leakage(spark, medium_data, tmp_path):
    result_df = queries.toxicity_scores(spark, medium_data)
    labels_df = read_table(spark, medium_data, "labels")
    assert "Exchange" not in get_physical_plan(result_df)
    rows = result_df.where("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.toxic for row in rows]) > 0.95
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.6

    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")
    flipped_labels_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(is_held_out().cast("int"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)).collect(), result_df.collect()
    )
