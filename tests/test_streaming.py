"""Tests that streaming results match batch results despite split input, duplicates and restarts."""

import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from gatecast.operators.encoding import CategoryIndex
from gatecast.plans import limits
from gatecast.queries import service, service_sql
from gatecast.sources.tables import stream_table
from gatecast.streaming.jobs import STATE_DEFAULTS, create_append_job
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb

OLD_TIMESTAMP = 10**9


def delete_last_commit(job_dir) -> None:
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    commits_dir = job_dir / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def run_in_pieces(spark, small_data, tmp_path):
    """Run a job on two overlapping, out-of-order batches, with a simulated crash and restart between them.

    The flights table is deleted after the first run, so the second run must use the persisted state.
    """

    def run(job, table_name: str):
        table = pq.read_table(f"{small_data}/{table_name}.parquet")
        source_dir = tmp_path / f"{table_name}.parquet"
        one_third = len(table) // 3
        source_dir.mkdir()
        shutil.copy(f"{small_data}/flights.parquet", tmp_path)
        pq.write_table(table[one_third:], source_dir / "first.parquet")
        job(spark, str(tmp_path), folder=str(tmp_path / "job"))
        delete_last_commit(tmp_path / "job")
        (tmp_path / "flights.parquet").unlink()
        pq.write_table(table[: 2 * one_third], source_dir / "second.parquet")
        os.utime(source_dir / "second.parquet", (OLD_TIMESTAMP, OLD_TIMESTAMP))
        return job(spark, str(tmp_path), folder=str(tmp_path / "job"))

    return run


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            service.stream_numeric_profile,
            "takeoffs",
            service_sql.STREAM_NUMERIC_PROFILE,
        ),
        (
            service.stream_category_counts,
            "later_flights",
            service_sql.STREAM_CATEGORY_COUNTS,
        ),
        (service.stream_outlier_alerts, "takeoffs", service_sql.STREAM_OUTLIER_ALERTS),
    ],
    ids=["numeric profile", "category counts", "outlier alerts"],
)
def test_resumed_stream_matches_sql(spark, small_data, run_in_pieces, job, table, sql):
    assert_matches_sql(run_in_pieces(job, table), connect_duckdb(small_data), sql)
    assert all(spark.conf.get(conf_key, None) is None for conf_key in STATE_DEFAULTS)


def test_resumed_predictions_match_batch(spark, small_data, run_in_pieces, set_limit):
    expected = service.score_takeoffs(spark, small_data).collect()
    set_limit(limits.BROADCAST_BYTES, 5000)
    assert_same_rows(
        run_in_pieces(service.stream_score_takeoffs, "takeoffs").collect(), expected
    )


def test_resumed_accuracy_matches_uninterrupted_run(spark, small_data, run_in_pieces):
    expected = service.stream_daily_accuracy(spark, small_data).collect()
    assert_same_rows(
        run_in_pieces(service.stream_daily_accuracy, "later_flights").collect(),
        expected,
    )


def test_stream_distributes_hot_key_lookups_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set(limits.BROADCAST_BYTES.setting, -1)
    messages_df = session.range(4000).selectExpr(
        "id", "IF(id % 2 = 0, 'hot', string(id % 500)) AS tail_num"
    )
    messages_df.write.parquet(f"{tmp_path}/messages.parquet")
    index = CategoryIndex.fit(messages_df, ["tail_num"])
    indexed_df = index.transform(stream_table(session, str(tmp_path), "messages"))
    actual_df = create_append_job(
        indexed_df.selectExpr("*", "spark_partition_id() AS task"),
        str(tmp_path / "job"),
    ).catch_up()
    assert_same_rows(
        actual_df.drop("task").collect(), index.transform(messages_df).collect()
    )
    assert max(Counter(row.task for row in actual_df.collect()).values()) < 1500
