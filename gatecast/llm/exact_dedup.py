"""Exact deduplication using an extendible hash index on shared storage.

The directory partitions the hash keys into buckets of bounded size. Each task processes a range of
buckets and resolves hash collisions by chaining: texts that share a key are compared byte by byte,
so a collision never merges two different texts. Splitting a bucket cannot separate rows with the
same key, so a hot key is salted across overflow pages handled by separate tasks, and only one copy
of each text per page is compared again.

An index is a folder of three Parquet tables:

- ``directory``: the slot-to-bucket mapping;
- ``pages``: one row per document, sorted by key; the first row of each chain entry stores the document;
- ``overflow``: for each chain entry of a hot key, the result merged across all its pages.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc_nulls_last,
    expr,
    isnotnull,
    length,
    sha2,
    struct,
    xxhash64,
)

from gatecast.llm.batches import find_group_bounds, encode_utf8, rebatch_by_key
from gatecast.llm.hash_directory import Directory
from gatecast.plans.lookup import LookupTable, look_up
from gatecast.plans.staging import new_scratch_path, stage

# Per-row overhead added to the text size, so that empty texts also count towards a bucket's capacity.
ROW_BYTES = 64

BUCKETS_PER_OWNER = 4
MIN_BUCKET_BYTES = 2**16

ENTRY_ADDRESS_EXPR = "struct(key, page, chain_no)"


@dataclass(frozen=True)
class DedupIndex:
    """A deduplication index at ``path``. Create it with ``build`` and reopen it later with the same arguments.

    Texts are compared by their bytes, and a null text equals an empty one. Exactly one row is kept
    per distinct text, even among fully duplicate rows: the one with the largest id, nulls last.
    """

    spark: SparkSession
    path: str
    id_column: str = "doc_id"
    text_column: str = "text"
    hash_key: Callable[[Column], Column] = xxhash64

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        bucket_bytes: int = 2**26,
        **options,
    ) -> "DedupIndex":
        """Index all documents with one shuffle, writing to the new folder ``path`` (a temporary one by default)."""
        index = cls(
            docs.sparkSession,
            path or new_scratch_path(docs.sparkSession, "dedup-index"),
            **options,
        )
        index._write_pages(docs, bucket_bytes)
        index._write_overflow()
        return index

    def groups(self) -> DataFrame:
        """Return ``id_column, keep_id, group_size, kept, text_sha256`` for every row, including dropped duplicates."""
        result_columns = ("keep_id", "group_size", "kept", "text_sha256")
        return self._resolved().select(col("id").alias(self.id_column), *result_columns)

    def kept_documents(self) -> DataFrame:
        """Return one row per distinct text, with all of its original columns."""
        return self._resolved().where("kept").select("doc.*")

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``id_column, known, keep_id`` for ``docs``: whether each text is indexed, and under which id.

        Returns one row per input row, including duplicates. Copies of a frequent text are distributed across tasks.
        """
        directory = Directory.from_table(
            self.spark.read.parquet(f"{self.path}/directory")
        )
        probes = docs.select(
            col(self.id_column).alias("id"),
            encode_utf8(self.text_column).alias("bytes"),
        )
        probes = directory.with_bucket(
            probes.withColumn("key", self.hash_key(col("bytes")))
        )
        join_key = struct("bucket", "key", self._stored_bytes())
        index_lookup = LookupTable.measure(
            self._resolved().where("kept").select(join_key, struct("keep_id"))
        )
        joined = look_up(probes, {"held": ("struct(bucket, key, bytes)", index_lookup)})
        return joined.select(
            col("id").alias(self.id_column),
            isnotnull("held").alias("known"),
            "held.keep_id",
        )

    def _write_pages(self, docs: DataFrame, bucket_bytes: int) -> None:
        text = encode_utf8(self.text_column)
        key = self.hash_key(text).alias("key")
        key_loads = stage(
            docs.groupBy(key).agg(F.sum(length(text) + ROW_BYTES).alias("load")),
            "key-loads",
        )
        total_bytes = key_loads.agg(F.sum("load")).first()[0] or 0

        # Use smaller buckets for small inputs to maintain parallelism.
        n_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        capacity = min(
            bucket_bytes,
            max(MIN_BUCKET_BYTES, total_bytes // (BUCKETS_PER_OWNER * n_tasks)),
        )
        n_partitions = max(1, math.ceil(total_bytes / (BUCKETS_PER_OWNER * capacity)))

        is_hot_key = col("load") > capacity
        directory = Directory.fit(key_loads.where(~is_hot_key), total_bytes, capacity)
        directory.to_table(self.spark).write.parquet(f"{self.path}/directory")
        hot_keys = LookupTable.measure(
            key_loads.where(is_hot_key).select("key", ceil(col("load") / capacity))
        )

        rows = docs.select(
            key, col(self.id_column).alias("id"), struct("*").alias("doc")
        )
        rows = look_up(directory.with_bucket(rows), {"n_pages": ("key", hot_keys)})
        # Salt with the input partition id to spread duplicate ids. Unlike row position, it is stable across retries.
        page = expr(
            "coalesce(1 + pmod(hash(id) + bigint(spark_partition_id()), n_pages), 0) AS page"
        )
        partition_id = expr(
            f"int((bucket * {n_partitions} DIV {directory.buckets[-1] + 1} + page) % {n_partitions})"
        )
        partitioned = (
            rows.select("bucket", "key", page, "id", "doc")
            .repartitionById(n_partitions, partition_id)
            .sortWithinPartitions("key", "page", desc_nulls_last("id"))
            .withColumn("text_sha256", sha2(self._stored_bytes(), 256))
        )
        result_exprs = (
            "0 AS chain_no",
            "id AS keep_id",
            "0L AS group_size",
            "true AS kept",
        )
        schema = partitioned.selectExpr("*", *result_exprs).schema.toNullable()
        text_column = self.text_column

        def deduplicate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                assign_chain_entries(batch, text_column)
                for batch in rebatch_by_key(batches, ["key", "page"])
            )

        partitioned.mapInArrow(deduplicate_partition, schema).write.parquet(
            f"{self.path}/pages"
        )

    def _write_overflow(self) -> None:
        """Merge each hot key's chain entries across its pages. Each group has at most one row per page."""
        entries = self.spark.read.parquet(f"{self.path}/pages").where(
            "page > 0 AND kept"
        )
        merged = entries.groupBy("key", self._stored_bytes()).agg(
            expr("max(struct(keep_id, page)) AS winner"),
            expr("sum(group_size) AS group_size"),
            expr(f"collect_list({ENTRY_ADDRESS_EXPR}) AS addresses"),
        )
        result_expr = "struct(winner.keep_id, winner.page, group_size) AS overall"
        merged.selectExpr("explode(addresses) AS address", result_expr).write.parquet(
            f"{self.path}/overflow"
        )

    def _resolved(self) -> DataFrame:
        pages, overflow = (
            self.spark.read.parquet(f"{self.path}/{name}")
            for name in ("pages", "overflow")
        )
        return look_up(
            pages, {"overall": (ENTRY_ADDRESS_EXPR, LookupTable.measure(overflow))}
        ).withColumns(
            {
                "keep_id": expr("coalesce(overall.keep_id, keep_id)"),
                "group_size": expr("coalesce(overall.group_size, group_size)"),
                "kept": expr("kept AND coalesce(overall.page = page, true)"),
            }
        )

    def _stored_bytes(self) -> Column:
        return encode_utf8(col("doc")[self.text_column]).alias("bytes")


def assign_chain_entries(batch: pa.RecordBatch, text_column: str) -> pa.RecordBatch:
    """Assign each row to an entry in the collision chain of its key and page. Each entry's first row is kept."""
    texts = batch["doc"].field(text_column).cast(pa.large_binary())
    keep_indices = np.arange(len(batch))
    chain_no = np.zeros(len(batch), np.int32)
    starts, ends = find_group_bounds(batch["key"].to_numpy(), batch["page"].to_numpy())
    has_multiple_rows = ends - starts > 1
    for start, end in zip(
        starts[has_multiple_rows], ends[has_multiple_rows], strict=True
    ):
        chain, first_rows = [], []
        for row in range(start, end):
            text = texts[row].as_py() or b""
            if text not in chain:
                chain.append(text)
                first_rows.append(row)
            chain_no[row] = chain.index(text)
            keep_indices[row] = first_rows[chain_no[row]]

    is_kept = keep_indices == np.arange(len(batch))
    result_columns = {
        "doc": batch["doc"].take(pa.array(keep_indices, mask=~is_kept)),
        "chain_no": chain_no,
        "keep_id": batch["id"].take(keep_indices),
        "group_size": np.bincount(keep_indices)[keep_indices],
        "kept": is_kept,
    }
    return pa.record_batch(
        dict(zip(batch.column_names, batch.columns, strict=True)) | result_columns
    )
