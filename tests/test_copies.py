"""Deduplication of large inputs gives the same results and keeps task sizes bounded."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gatecast.operators.cleaning import RecordCleaner, deduplicate, mark_new_rows
from gatecast.plans import copies, limits
from gatecast.plans.copies import gather_copies
from gatecast.plans.staging import stage
from gatecast.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, get_physical_plan

ROWS = (
    [(str(i), i % 7) for i in range(400)]
    + [(None, None), ("", None), (None, None), ("5", 5)]
    + [("hub", 1)] * 900
)


@pytest.fixture
def large(spark, set_limit):
    set_limit(limits.GROUPED_BYTES, 200)
    return stage(
        create_local_dataframe(spark, ROWS, "name string, number int").coalesce(1),
        "copies",
    )


def test_partitions_scale_with_input_size_without_skew(large):
    partition_sizes = (
        gather_copies(large, large.columns)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(size for _, size in partition_sizes.collect()) < 60


def test_counts_duplicates_in_one_shuffle(large):
    duplicates_df = RecordCleaner({}).repeats(large)
    assert get_physical_plan(duplicates_df).count("hashpartitioning") == 1
    assert_same_rows(
        duplicates_df.collect(),
        [(*row, n) for row, n in Counter(ROWS).items() if n > 1],
    )


def test_mark_new_rows_bounds_partition_size(large):
    marked_df = mark_new_rows(large, known=large.where("number IS NULL OR number = 1"))
    assert (
        get_physical_plan(marked_df).count("hashpartitioning") == 1
        and marked_df.rdd.getNumPartitions() > 8
    )
    assert_same_rows(
        marked_df.collect(), [(*row, row[1] not in (None, 1)) for row in set(ROWS)]
    )


def test_deduplicate_bounds_partition_size(large):
    distinct_df = deduplicate(large)
    assert (
        get_physical_plan(distinct_df).count("hashpartitioning") == 1
        and distinct_df.rdd.getNumPartitions() > 8
    )
    assert_same_rows(distinct_df.collect(), set(ROWS))


def test_deduplicate_shuffles_only_candidate_duplicates(large, monkeypatch):
    shuffled_dfs = []
    monkeypatch.setattr(
        copies,
        "gather_copies",
        lambda df, by: shuffled_dfs.append(df) or gather_copies(df, by),
    )
    assert_same_rows(deduplicate(large).collect(), set(ROWS))
    assert set(shuffled_dfs[0].collect()) == {
        row for row, n in Counter(ROWS).items() if n > 1
    }


def test_deduplicate_keeps_distinct_rows_on_hash_collision(
    large, either_plan, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda *_: expr("coalesce(bigint(number), 0L)"))
    assert_same_rows(deduplicate(large).collect(), set(ROWS))


def test_deduplicate_respects_collation(large):
    names_df = large.selectExpr(
        "collate(IF(name = '7', 'HUB', name), 'UTF8_LCASE') AS name"
    )
    assert deduplicate(names_df).count() == len({name for name, _ in ROWS}) - 1


def test_deduplicate_scans_nondeterministic_input_once(large):
    assert "Union" not in get_physical_plan(deduplicate(large.where("rand() < 0.5")))
