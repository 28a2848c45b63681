"""Tests that pivot search matches a brute-force search."""

import math

import duckdb
import numpy as np

from gatecast.llm import annuli, queries, queries_sql
from gatecast.llm.pivot_search import PivotIndex, quantize
from gatecast.sources.tables import create_local_dataframe
from tests.support import assert_matches_sql, assert_same_rows

SCHEMA = "id long, vector array<long>"


def reference_search(rows, query_rows, k):
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in rows
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scored[:k], 1)
        )


def test_search_handles_ties_duplicates_and_mixed_norms_across_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-9, 10, (3000, 3)) * rng.integers(1, 4, (3000, 1))
    vectors[::3] = [20, 20, 20]
    rows = list(enumerate(vectors.tolist()))
    df = create_local_dataframe(spark, rows, SCHEMA)
    result_df = PivotIndex.build(df, n_pivots=4).search(
        df.where("id % 50 = 0"), k=5, block_size=40
    )
    assert_same_rows(result_df.collect(), reference_search(rows, rows[::50], 5))


def test_bounds_prune_search_without_changing_results():
    angles = np.linspace(0, math.pi, 20_000)
    vectors = (1e6 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(np.int64)
    ids = np.arange(len(vectors))
    query_ids = np.array([10_000])
    radii = annuli.pairwise_distances(vectors, vectors[:1])[:, 0]
    top_k = annuli.TopKAccumulator(
        query_ids, vectors[query_ids], np.array([[annuli.NO_SCORE, annuli.NO_ID]]), k=4
    )
    annuli.search_annuli(top_k, np.array([0]), radii[query_ids], ids, vectors, radii)

    rows = list(enumerate(vectors.tolist()))
    assert top_k.to_batch()["id"].to_pylist() == [
        i for _, _, i, _ in reference_search(rows, [rows[10_000]], 4)
    ]
    assert top_k.n_compared <= 3 * annuli.ANNULUS_ROWS


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [
        (0, [2**30 + 1, 1]),
        (1, [2**30 + 1, 0]),
        (2, [2**30 + 1, 1, 5]),
        (3, []),
        (4, [-1]),
        (4, [-1]),
    ]
    df = create_local_dataframe(spark, [*valid_rows, (5, None), (None, [1, 1])], SCHEMA)
    index = PivotIndex.build(df)
    assert_same_rows(
        index.search(df, k=10).collect(),
        reference_search(valid_rows, valid_rows[:-1], 10),
    )
    assert index.search(df.limit(0), k=10).collect() == []
    assert PivotIndex.build(df.limit(0)).search(df, k=10).collect() == []


def test_quantize_floors_values_and_rejects_non_finite_vectors(spark):
    rows = [[[0.5, -0.0001]], [[1.0, None]], [[math.nan]], [[-math.inf]], [None], [[]]]
    result_df = create_local_dataframe(spark, rows, "embedding array<float>").select(
        quantize("embedding", 1024)
    )
    assert [row[0] for row in result_df.collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
        [],
    ]


def test_nearest_vectors_job_matches_reference_sql(spark, medium_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_data}/embeddings.parquet").create_view(
        "embeddings"
    )
    assert_matches_sql(
        queries.nearest_vectors(spark, medium_data),
        connection,
        queries_sql.NEAREST_VECTORS,
    )
