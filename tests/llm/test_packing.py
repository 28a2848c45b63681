"""Tests that packing assigns each token once, respects capacity and selects sequence lengths by cost."""

import random
from collections import Counter, defaultdict

import numpy as np

from gatecast.llm import queries
from gatecast.llm.packing import (
    SEQUENCE_BITS,
    pack_best_fit,
    pack_sequences,
    estimate_training_costs,
)
from gatecast.sources.tables import create_local_dataframe
from tests.support import assert_same_rows

SCHEMA = "doc_id long, n_tokens long"


def get_best_fit_placements(sizes, costs):
    return [
        tuple(row)
        for row in np.column_stack(pack_best_fit(np.array(sizes), costs)).tolist()
    ]


def assert_valid_packing(rows, doc_lengths, allowed_capacities):
    """Validate the packing and return the fraction of total sequence capacity used."""
    pieces_by_sequence = defaultdict(list)
    packed_tokens = Counter()
    for row in sorted(rows, key=lambda row: row.piece_no):
        assert row.token_start == packed_tokens[row.doc_id]
        packed_tokens[row.doc_id] += row.n_tokens
        pieces_by_sequence[row.sequence_id].append(row)
    assert packed_tokens == doc_lengths
    for pieces in pieces_by_sequence.values():
        used_capacity = 0
        for piece in sorted(pieces, key=lambda row: row.offset):
            assert piece.offset == used_capacity
            used_capacity += piece.n_tokens
        assert {piece.capacity for piece in pieces} == {
            min(n for n in allowed_capacities if n >= used_capacity)
        }
    return packed_tokens.total() / sum(
        pieces[0].capacity for pieces in pieces_by_sequence.values()
    )


def test_best_fit_minimizes_remaining_capacity():
    assert get_best_fit_placements([7, 4, 4, 2], {10: 10}) == [
        (0, 10, 0),
        (1, 10, 0),
        (1, 10, 4),
        (1, 10, 8),
    ]


def test_new_sequence_length_is_selected_by_cost():
    assert get_best_fit_placements([5, 5], {5: 6, 10: 11}) == [(0, 10, 0), (0, 10, 5)]
    assert get_best_fit_placements([5, 5], {5: 5, 10: 11}) == [(0, 5, 0), (1, 5, 0)]


def test_underfilled_sequence_is_downsized():
    assert get_best_fit_placements([4, 4, 4], {4: 5, 8: 9, 10: 10}) == [
        (0, 8, 0),
        (0, 8, 4),
        (1, 4, 0),
    ]


def test_sharded_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    doc_lengths = {
        i: 100 if i % 3 == 0 else 1 + int(rng.lognormvariate(6, 1.2))
        for i in range(3000)
    }
    df = create_local_dataframe(spark, doc_lengths.items(), SCHEMA)
    costs = estimate_training_costs(queries.SEQUENCE_LENGTHS)
    rows = pack_sequences(df, costs, shard_pieces=1000).collect()
    assert assert_valid_packing(rows, doc_lengths, costs) > 0.99
    assert_same_rows(
        pack_sequences(df.repartition(7), costs, shard_pieces=1000).collect(), rows
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    df = create_local_dataframe(
        spark, [(1, None), (2, 0), (None, 3), (4, 4), (4, 4), (5, 17), (6, 8)], SCHEMA
    )
    df = df.selectExpr("*", "1 AS size", "2 AS piece_no", "3 AS shard")
    actual = (
        pack_sequences(df, {4: 5, 8: 8})
        .select("doc_id", "piece_no", "n_tokens", "capacity")
        .collect()
    )
    unassigned_rows = [(1, 0, 0, None), (2, 0, 0, None)]
    full_sequence_rows = [
        (5, 0, 8, 8),
        (5, 1, 8, 8),
        (6, 0, 8, 8),
        (4, 0, 4, 8),
        (4, 0, 4, 8),
    ]
    assert_same_rows(
        actual, [*unassigned_rows, *full_sequence_rows, (None, 0, 3, 4), (5, 2, 1, 4)]
    )
    assert pack_sequences(df.limit(0), {8: 8}).collect() == []
    assert pack_sequences(df.where("doc_id < 3"), {1: 1}).count() == 2


def test_packing_job_assigns_all_tokens(spark, small_data):
    doc_lengths = dict(
        queries.token_counts(spark, small_data).select("doc_id", "n_tokens").collect()
    )
    rows = queries.packed_sequences(spark, small_data).collect()
    assert assert_valid_packing(rows, doc_lengths, queries.SEQUENCE_LENGTHS) > 0.95


def test_heavily_duplicated_row_is_distributed_across_shards(spark):
    duplicates_df = spark.range(1050).selectExpr("7L AS doc_id", "5 AS n_tokens")
    pieces = pack_sequences(
        duplicates_df, estimate_training_costs([10]), shard_pieces=100
    ).collect()
    assert (
        len(pieces)
        == len({(piece.sequence_id, piece.offset) for piece in pieces})
        == 1050
    )
    shard_ids = [piece.sequence_id >> SEQUENCE_BITS for piece in pieces]
    assert max(map(shard_ids.count, set(shard_ids))) == 100
