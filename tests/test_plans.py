"""Test staging, lookup joins and running totals with both small-table and large-table plans."""

import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from gatecast.plans import limits, lookup
from gatecast.plans.concurrency import run_concurrently
from gatecast.plans.lookup import LookupTable, look_up
from gatecast.plans.ranking import running_total
from gatecast.plans.staging import (
    SHARED_FOLDER_SETTING,
    path_exists,
    new_scratch_path,
    stage,
    temporary_tables,
    write_once,
)
from gatecast.sources.tables import create_local_dataframe
from gatecast.streaming.jobs import create_append_job
from tests.support import assert_same_rows, get_physical_plan


def make_stub_session(spark, shared_folder, master=None):
    """Return a stub SparkSession with the given shared folder and optional master."""
    context = (
        SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        if master
        else spark.sparkContext
    )
    return SimpleNamespace(
        conf={SHARED_FOLDER_SETTING: shared_folder}, sparkContext=context
    )


def test_scratch_paths_are_unique_and_under_shared_folder(spark, tmp_path):
    first_path, second_path = (
        new_scratch_path(make_stub_session(spark, str(tmp_path)), "t") for _ in range(2)
    )
    assert first_path != second_path and f"{tmp_path}/gatecast-" in first_path


def test_shared_folder_is_required_on_a_cluster(spark):
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        new_scratch_path(make_stub_session(spark, None, master="yarn"), "t")


def test_staged_table_is_not_recomputed(spark):
    staged_df = stage(spark.range(50).selectExpr("id", "uuid() AS once"), "t")
    assert "uuid" not in get_physical_plan(staged_df) and staged_df.count() == 50
    assert stage(staged_df.where("false"), "t").collect() == []


def test_temporary_tables_deletes_only_tables_staged_in_scope(spark):
    outer_df = stage(spark.range(3), "t")
    with temporary_tables():
        temp_dfs = run_concurrently(spark, *[lambda: stage(outer_df, "t")] * 2)
        files = [path for df in temp_dfs for path in df.inputFiles()]
        assert all(path_exists(spark, path) for path in files)
    assert files and not any(path_exists(spark, path) for path in files)
    assert outer_df.count() == 3


def test_write_once_retries_after_failure_and_skips_after_success(spark, tmp_path):
    def write_then_fail(path: str) -> None:
        spark.range(1).write.parquet(path)
        raise RuntimeError("lost")

    target = str(tmp_path / "model")
    with pytest.raises(RuntimeError):
        write_once(spark, target, write_then_fail)
    write_once(spark, target, spark.range(5).write.parquet)
    assert spark.read.parquet(write_once(spark, target, write_then_fail)).count() == 5


def test_lookups_do_not_drop_or_duplicate_rows(spark, either_plan, monkeypatch):
    monkeypatch.setattr(lookup, "BUSY_KEYS", 3)
    keys = ["hot"] * 100 + [None] * 50 + ["unknown"] * 40 + ["", "a", "b", "b", "other"]
    rows = [(i, key, keys[-i]) for i, key in enumerate(keys)]
    values = {"hot": 1, "": 2, "a": 3, "b": 4, "unused": 5}
    table = LookupTable(
        create_local_dataframe(spark, values.items(), "k string, v int"),
        len(values),
        100,
    )
    joined_df = look_up(
        create_local_dataframe(spark, rows, "i int, x string, y string"),
        {"vx": ("x", table), "vy": ("y", table)},
    )
    assert joined_df.columns == ["i", "x", "y", "vx", "vy"]
    assert_same_rows(
        joined_df.collect(),
        [(i, x, y, values.get(x), values.get(y)) for i, x, y in rows],
    )


def test_large_lookup_avoids_broadcast_and_hot_key_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set(limits.BROADCAST_BYTES.setting, 100)
    table = LookupTable(session.range(10).selectExpr("id", "id * 2"), 10, 160)
    joined_df = look_up(
        session.range(4000).selectExpr("id", "0L AS k"), {"v": ("k", table)}
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1500


def test_lookup_matches_int_and_long_join_keys(spark, either_plan):
    table = LookupTable.measure(spark.range(5).selectExpr("int(id)", "id * 2"))
    keys = [0, 1, 1, 4, 7, 2**40, None]
    joined_df = look_up(
        create_local_dataframe(spark, enumerate(keys), "i int, k long"),
        {"v": ("k", table)},
    )
    assert_same_rows(
        joined_df.collect(),
        [(i, k, 2 * k if k in range(5) else None) for i, k in enumerate(keys)],
    )


def test_streaming_lookup_avoids_skew_from_unmatched_hot_key(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set(limits.BROADCAST_BYTES.setting, 20_000)
    table = LookupTable.measure(session.range(1000).selectExpr("string(id)", "id * 2"))
    messages_df = session.range(4000).selectExpr(
        "id", "IF(id < 1000, string(id), 'new placeholder') AS k"
    )
    messages_df.write.parquet(f"{tmp_path}/in")
    stream_df = look_up(
        session.readStream.schema(messages_df.schema).parquet(f"{tmp_path}/in"),
        {"v": ("k", table)},
    )
    output_rows = (
        create_append_job(
            stream_df.withColumn("task", spark_partition_id()), f"{tmp_path}/job"
        )
        .catch_up()
        .collect()
    )

    assert not table.can_broadcast and stream_df.columns == ["id", "k", "v"]
    assert_same_rows(
        [(row.id, row.v) for row in output_rows],
        [(i, 2 * i if i < 1000 else None) for i in range(4000)],
    )
    assert max(Counter(row.task for row in output_rows).values()) < 1500


def test_running_totals_match_python_reference(spark, either_plan):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), i, rng.randrange(5))
        for i in range(60)
    ]
    totals = Counter()
    running_totals = Counter()
    expected = []
    for group, _, weight in rows:
        totals[group] += weight
    for group, i, weight in reversed(rows):
        running_totals[group] += weight
        expected.append((group, i, weight, running_totals[group], totals[group]))
    df = create_local_dataframe(spark, rows, "g string, i int, w int")
    actual_df = running_total(
        df, by=["g"], order=[desc("i")], weight="w", max_rows=len(rows)
    )
    assert_same_rows(actual_df.collect(), expected)


def test_run_concurrently_preserves_order_and_propagates_properties_and_errors(spark):
    spark.sparkContext.setLocalProperty("team", "ops")
    assert run_concurrently(
        spark, lambda: spark.sparkContext.getLocalProperty("team"), spark.range(3).count
    ) == ["ops", 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
