"""Co-locate duplicate rows in partitions whose size does not grow with the input.

A standard partial aggregation holds all distinct rows of a task in a hash table before the shuffle.
If nearly every row is distinct, this takes many times the file size without reducing the shuffle.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampType,
)

from gatecast.functions.sql import quoted
from gatecast.plans.chunks import coalesce_batches
from gatecast.plans.limits import GROUPED_BYTES
from gatecast.plans.lookup import mark_missing_hashes

COPIES = "_copies"
MAX_TASKS = 20_000
HASHES_PER_CHUNK = 1_000_000
UNKNOWN_SIZE = 2**63 - 1
ARROW_KEY_TYPES = (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampType,
)


def merge_duplicates(
    df: DataFrame, by: Sequence[str], merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate on the ``by`` columns using ``merge``, which must leave unique rows unchanged.

    For large Parquet tables, which are cheap to rescan, only the key hashes are shuffled at first.
    A row whose hash occurs once is unique and skips the merge. The remaining rows are co-located
    and compared on the full key, so hash collisions cannot drop rows.
    """
    if not (
        _is_large_and_flat(df)
        and _uses_binary_collation(df)
        and _is_scan_only(df._jdf.queryExecution().optimizedPlan())
    ):
        return merge(gather_copies(df, by))
    hashed = df.withColumn("_key_hash", xxhash64(*map(quoted, by)))
    flagged = mark_missing_hashes(
        hashed,
        _find_duplicate_hashes(hashed.select("_key_hash"), _estimate_task_count(df)),
    )
    unique, candidates = (
        flagged.where(cond).select(*map(quoted, df.columns))
        for cond in ("_missing", "NOT _missing")
    )
    return unique.unionByName(merge(gather_copies(candidates, by)))


def gather_copies(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Prepare rows for grouping on ``by``, adding ``_copies``, the number of input rows each one represents.

    Small inputs are not repartitioned. Large inputs are repartitioned according to their size, so the
    grouping needs no second shuffle. Duplicates are pre-aggregated within each batch to limit skew.
    """

    def count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [str(i) for i in range(batch.num_columns)]
            groups = pa.table(batch.columns, keys).group_by(keys, use_threads=False)
            yield from groups.aggregate([([], "count_all")]).rename_columns(
                output_columns
            ).to_batches()

    with_counts = df.withColumn(COPIES, expr("1L"))
    output_columns = with_counts.columns
    if not _is_large_and_flat(df):
        return with_counts
    return df.mapInArrow(count_duplicates, with_counts.schema).repartition(
        _estimate_task_count(df), *map(quoted, by)
    )


def _find_duplicate_hashes(hashes: DataFrame, n_ranges: int) -> DataFrame:
    """Return each duplicated ``_key_hash``. Hashes are shuffled as sorted runs, one per chunk and range."""
    boundaries = np.array(
        [i * 2**64 // n_ranges - 2**63 for i in range(1, n_ranges)], np.int64
    )

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, HASHES_PER_CHUNK):
            distinct, counts = np.unique(
                chunk["_key_hash"].to_numpy(), return_counts=True
            )
            capped_hashes = distinct.repeat(counts.clip(max=2))
            runs = np.split(capped_hashes, capped_hashes.searchsorted(boundaries))
            yield pa.record_batch(
                {
                    "range_no": np.arange(n_ranges),
                    "run": [run.tobytes() for run in runs],
                }
            )

    def find_duplicates(runs: pa.Table) -> pa.Table:
        distinct, counts = np.unique(
            np.frombuffer(b"".join(runs["run"].to_pylist()), np.int64),
            return_counts=True,
        )
        return pa.table({"_key_hash": distinct[counts > 1]})

    runs_by_range = hashes.mapInArrow(
        build_sorted_runs, "range_no long, run binary"
    ).groupBy("range_no")
    return runs_by_range.applyInArrow(find_duplicates, "_key_hash long")


def _estimate_task_count(df: DataFrame) -> int:
    return min(
        math.ceil(_estimate_input_bytes(df) / GROUPED_BYTES.of(df.sparkSession)),
        MAX_TASKS,
    )


def _is_large_and_flat(df: DataFrame) -> bool:
    is_flat = all(isinstance(field.dataType, ARROW_KEY_TYPES) for field in df.schema)
    return (
        is_flat
        and _estimate_task_count(df) > df.sparkSession.sparkContext.defaultParallelism
    )


def _uses_binary_collation(df: DataFrame) -> bool:
    """Return whether all string columns use binary collation. Otherwise equal strings may hash differently."""
    return all(
        field.dataType == StringType()
        for field in df.schema
        if isinstance(field.dataType, StringType)
    )


def _is_scan_only(plan) -> bool:
    """Return whether the plan has only Parquet scans and deterministic projections, filters and unions."""
    if plan.nodeName() == "LogicalRelation":
        return plan.relation().toString() == "parquet"
    children = plan.children()
    is_supported = (
        plan.nodeName() in ("Project", "Filter", "Union") and plan.deterministic()
    )
    return is_supported and all(
        _is_scan_only(children.apply(i)) for i in range(children.size())
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the tables ``df`` reads from plan statistics, ignoring unknown sizes."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < UNKNOWN_SIZE)
