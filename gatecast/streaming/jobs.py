"""Streaming jobs that incrementally update a Parquet table.

Each job stores its table and checkpoint in one folder. When restarted with that folder, it resumes
from the checkpoint without losing or duplicating rows. No job overwrites or deletes a table.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from gatecast.plans.staging import list_folder, write_once
from gatecast.sources.distinct_table import DistinctTable
from gatecast.sources.tables import read_or_empty

STATE_STORE = "spark.sql.streaming.stateStore"

# Duplicates can arrive arbitrarily late, so deduplication state cannot be evicted by a watermark.
# RocksDB keeps it on disk, and changelog checkpointing uploads only each batch's changes.
STATE_DEFAULTS = {
    f"{STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a ``read`` callable that returns its current result."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the query in the background, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        with _apply_default_settings(self.spark, STATE_DEFAULTS):
            return self.writer.trigger(
                **(trigger_options or {"processingTime": "0 seconds"})
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the result."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def create_append_job(df: DataFrame, folder: str) -> StreamJob:
    """Create a job that appends each row exactly once, using the commit log of Spark's file sink."""
    spark = df.sparkSession
    table_path = f"{folder}/table"
    writer = (
        _create_checkpointed_writer(df, folder)
        .format("parquet")
        .option("path", table_path)
    )
    return StreamJob(spark, writer, lambda: read_or_empty(spark, table_path, df.schema))


def create_dedup_job(df: DataFrame, partition_expr: str, folder: str) -> StreamJob:
    """Create a job that stores distinct rows. It deduplicates against the table, so it needs no streaming state."""
    spark = df.sparkSession
    table = DistinctTable(f"{folder}/table", df.schema, partition_expr)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        try:
            table.merge(batch_df.persist())
        finally:
            batch_df.unpersist()

    return StreamJob(
        spark,
        _create_checkpointed_writer(df, folder).foreachBatch(merge_batch),
        lambda: table.read(spark),
    )


def create_upsert_job(
    agg_df: DataFrame, keys: Sequence[str], folder: str, batches_per_log: int = 32
) -> StreamJob:
    """Create a job that upserts the results of a streaming aggregation by key.

    Each batch appends its updated rows to a changelog, tagged with the batch ID, and reads return
    the latest row per key. A replayed batch appends identical rows, so retries are idempotent.
    Every ``batches_per_log`` batches, the current rows are compacted into a new log. Only the
    latest log is read, so read cost does not grow with history, and older logs may be deleted.
    """
    spark = agg_df.sparkSession
    logs_dir = f"{folder}/logs"
    value_columns = [column for column in agg_df.columns if column not in keys]

    def get_latest_log_id() -> int:
        return max(
            map(int, filter(str.isdigit, list_folder(spark, logs_dir))), default=0
        )

    def append_to_log(df: DataFrame, batch_id: int, log_path: str) -> None:
        df.withColumn("batch_no", expr(f"{batch_id}L")).write.mode("append").parquet(
            log_path
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= get_latest_log_id() + batches_per_log:
            write_once(
                spark,
                f"{logs_dir}/{batch_id}",
                partial(append_to_log, read_snapshot(), batch_id - 1),
            )
        append_to_log(batch_df, batch_id, f"{logs_dir}/{get_latest_log_id()}")

    def read_snapshot() -> DataFrame:
        schema = StructType([*agg_df.schema, StructField("batch_no", LongType())])
        latest_values = max_by(struct(*value_columns), "batch_no").alias("newest")
        latest_df = (
            read_or_empty(spark, f"{logs_dir}/{get_latest_log_id()}", schema)
            .groupBy(*keys)
            .agg(latest_values)
        )
        return latest_df.select(*keys, "newest.*")

    writer = (
        _create_checkpointed_writer(agg_df, folder)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return StreamJob(spark, writer, read_snapshot)


def _create_checkpointed_writer(df: DataFrame, folder: str) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", f"{folder}/progress")


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
