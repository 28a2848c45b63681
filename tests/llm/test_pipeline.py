"""Tests that the corpus pipeline filters, deduplicates and packs documents."""

import pickle
import subprocess
import sys
from statistics import fmean

import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql.functions import expr

import corpus_pipeline
from gatecast.llm import queries
from gatecast.plans.staging import stage
from gatecast.sources.tables import read_table
from tests.llm.test_simhash import reference_fingerprint, reference_connected_components

FILTERS = corpus_pipeline.STAGES[:-1]

# Simulates a worker deserializing tasks without gatecast installed. Broadcast variables are stubbed out.
ISOLATED_WORKER_SCRIPT = """
import pickle, sys, pyspark.core.broadcast
sys.modules["gatecast"], pyspark.core.broadcast._from_id = None, str
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
"""


def test_each_filter_removes_rows_and_remaining_documents_are_packed(
    spark, medium_data, tmp_path
):
    source_df = read_table(spark, medium_data, "documents")
    data_dir = str(tmp_path)
    # Guarantee near-duplicates by adding synthetic copies that differ only by a trailing space.
    near_duplicates_df = source_df.where("doc_id < 20").withColumns(
        {"doc_id": source_df.doc_id + 10**6, "text": expr("text || ' '")}
    )
    source_df.union(near_duplicates_df).write.parquet(f"{data_dir}/documents.parquet")
    (tmp_path / "labels.parquet").symlink_to(f"{medium_data}/labels.parquet")

    docs = read_table(spark, data_dir, "documents")
    rows_by_stage = [set(docs.collect())]
    for name, function in FILTERS:
        docs = stage(function(spark, docs, data_dir), name)
        rows_by_stage.append(set(docs.collect()))
    raw, high_quality, non_toxic, exact_deduped, near_deduped = rows_by_stage
    assert raw > high_quality > non_toxic > exact_deduped > near_deduped

    labels = {
        row.doc_id: row for row in read_table(spark, data_dir, "labels").collect()
    }
    assert (
        fmean(
            labels[row.doc_id].quality
            for row in raw - high_quality
            if row.doc_id in labels
        )
        <= 0.05
    )
    assert (
        fmean(
            labels[row.doc_id].toxic
            for row in high_quality - non_toxic
            if row.doc_id in labels
        )
        >= 0.9
    )
    assert exact_deduped == set({row.text: row for row in sorted(non_toxic)}.values())
    sorted_rows = sorted(exact_deduped)
    assert near_deduped == {
        sorted_rows[i]
        for i in reference_connected_components(
            [reference_fingerprint(row.text) for row in sorted_rows], 2
        )
    }
    assert {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()} == {
        row.doc_id for row in near_deduped
    }


@pytest.mark.parametrize(("name", "function"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, small_data, odd_docs, name, function
):
    result_df = stage(function(spark, odd_docs, small_data), name)
    if (name, function) in FILTERS:
        assert result_df.dtypes == odd_docs.dtypes
    assert (
        function(spark, stage(odd_docs.limit(0), "empty"), small_data).collect() == []
    )


def test_tasks_deserialize_without_library_installed(spark, small_data, monkeypatch):
    payloads = []
    original_dumps = CloudPickleSerializer.dumps
    monkeypatch.setattr(
        CloudPickleSerializer,
        "dumps",
        lambda self, task: payloads.append(original_dumps(self, task)) or payloads[-1],
    )
    for job in (corpus_pipeline.run, queries.bpe_round_trip, queries.nearest_vectors):
        job(spark, small_data)
    assert payloads
    subprocess.run(
        [sys.executable, "-c", ISOLATED_WORKER_SCRIPT],
        input=pickle.dumps(payloads),
        check=True,
    )
