"""Tests for exact text deduplication with the extendible hash index."""

import hashlib
from collections import Counter

import duckdb
import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    input_file_name,
    shiftleft,
    spark_partition_id,
    xxhash64,
)

from gatecast.llm import queries, queries_sql
from gatecast.llm.exact_dedup import DedupIndex
from gatecast.llm.hash_directory import Directory
from gatecast.plans.limits import BROADCAST_BYTES
from gatecast.sources.tables import create_local_dataframe
from tests.support import assert_matches_sql, assert_same_rows

SCHEMA = "doc_id long, text string"


def test_directory_doubling_splits_only_overflowing_buckets():
    directory = Directory.grow(np.array([1, 1, 1, 1, 2, 2, 4, 4]), capacity=4)
    assert directory.local_depths.tolist() == [1, 1, 1, 1, 2, 2, 3, 3]
    assert directory.buckets.tolist() == [0, 0, 0, 0, 1, 1, 2, 3]
    assert Directory.grow(np.array([1, 1, 1, 1]), capacity=4).depth == 0


def test_handles_hash_collisions_and_hot_keys(spark, either_plan, tiny_batches):
    docs = [(i, "hot" if i % 3 == 0 else f"text {i % 70}") for i in range(300)]
    # Hash 71 texts to 16 keys so that nearly every key needs a collision chain.
    index = DedupIndex.build(
        create_local_dataframe(spark, docs, SCHEMA),
        bucket_bytes=1000,
        hash_key=lambda text: shiftleft(xxhash64(text), 60),
    )

    def expected_row(doc_id, text):
        group_ids = [other_id for other_id, other_text in docs if other_text == text]
        return (
            doc_id,
            max(group_ids),
            len(group_ids),
            doc_id == max(group_ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert_same_rows(index.groups().collect(), (expected_row(*doc) for doc in docs))
    pages_df = spark.read.parquet(f"{index.path}/pages")
    assert pages_df.agg(F.max("chain_no")).first()[0] > 0
    assert (
        max(
            row["count"]
            for row in pages_df.groupBy(input_file_name()).count().collect()
        )
        < 100
    )


def test_heavily_duplicated_row_is_distributed_across_pages(spark):
    index = DedupIndex.build(
        spark.range(0, 800, 1, 8).selectExpr("7L AS doc_id", "'hot' AS text"),
        bucket_bytes=1000,
    )
    assert (
        spark.read.parquet(f"{index.path}/pages")
        .groupBy("page")
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 100
    )
    counts_df = index.groups().groupBy("keep_id", "group_size", "kept").count()
    assert_same_rows(counts_df.collect(), [(7, 800, True, 1), (7, 800, False, 799)])


def test_keeps_one_row_per_text_for_edge_case_rows(odd_docs):
    index = DedupIndex.build(odd_docs)
    duplicate_rows = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (5, 5, 2, True),
        (5, 5, 2, False),
        (-9, 4, 2, False),
        (4, 4, 2, True),
    ]
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 6, None, 7, 8)]
    assert_same_rows(
        index.groups().drop("text_sha256").collect(), duplicate_rows + unique_rows
    )
    expected_df = odd_docs.where("doc_id IS NULL OR doc_id NOT IN (1, -9)").distinct()
    assert index.kept_documents().columns == odd_docs.columns
    assert_same_rows(index.kept_documents().collect(), expected_df.collect())


def test_handles_empty_input(odd_docs):
    assert DedupIndex.build(odd_docs.limit(0)).groups().collect() == []


def test_persisted_index_finds_duplicates_in_new_batch(spark, tmp_path):
    path = str(tmp_path / "index")
    DedupIndex.build(
        create_local_dataframe(spark, [(1, "a"), (2, "a"), (3, "")], SCHEMA), path
    )
    result_df = DedupIndex(spark, path).find(
        create_local_dataframe(spark, [(7, "a"), (8, "A"), (9, None)], SCHEMA)
    )
    assert_same_rows(
        result_df.collect(), [(7, True, 2), (8, False, None), (9, True, 3)]
    )


def test_exact_duplicates_job_matches_reference_sql(spark, medium_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_data}/documents.parquet").create_view("documents")
    assert_matches_sql(
        queries.exact_duplicates(spark, medium_data),
        connection,
        queries_sql.EXACT_DUPLICATES,
    )


def test_skewed_batch_is_distributed_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set(BROADCAST_BYTES.setting, -1)
    index = DedupIndex.build(
        session.range(20).selectExpr("id AS doc_id", "'text ' || id AS text")
    )
    batch_df = session.range(4000).selectExpr(
        "id AS doc_id", "'text ' || IF(id < 40, id, 7) AS text"
    )
    actual = index.find(batch_df).withColumn("task", spark_partition_id()).collect()

    expected_ids = [i if i < 20 else None if i < 40 else 7 for i in range(4000)]
    assert sorted(row[:3] for row in actual) == [
        (i, match_id is not None, match_id) for i, match_id in enumerate(expected_ids)
    ]
    assert max(Counter(row.task for row in actual).values()) < 1500
