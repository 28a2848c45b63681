"""Remove invalid rows, duplicates and excluded columns before modeling, and report the removed row counts."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from gatecast.functions.sql import array, quoted, struct, text
from gatecast.plans.copies import COPIES, gather_copies, merge_duplicates


def not_flagged(column: str) -> str:
    """Return a SQL predicate that keeps rows whose flag is 0. Nulls and all other values are rejected."""
    return f"{quoted(column)} = 0"


def positive(column: str) -> str:
    """Return a SQL predicate that keeps rows whose value is greater than 0. Nulls are rejected."""
    return f"{quoted(column)} > 0"


def deduplicate(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Remove duplicate rows. Passing a ``key`` that identifies rows makes this cheaper.

    For both batch and streaming input, heavily duplicated rows are collapsed before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    if not key and not df.isStreaming:
        return merge_duplicates(
            df, df.columns, lambda duplicates: duplicates.drop(COPIES).dropDuplicates()
        )
    pre_deduplicated = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return pre_deduplicated.dropDuplicates(key and list(key))


def get_new_rows(df: DataFrame, known: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``known``, using null-safe equality."""
    return mark_new_rows(df, known).where("is_new").drop("is_new")


def mark_new_rows(df: DataFrame, known: DataFrame) -> DataFrame:
    """Return the distinct union of both DataFrames, with ``is_new`` set for rows that are not in ``known``.

    Each row is shuffled at most once, and duplicates on both sides are collapsed before the shuffle.
    """
    marked = df.selectExpr("*", "true AS is_new").unionByName(
        known.selectExpr("*", "false AS is_new")
    )
    is_new = expr("bool_and(is_new) AS is_new")
    return merge_duplicates(
        marked,
        df.columns,
        lambda duplicates: duplicates.groupBy(*df.columns).agg(is_new),
    )


@dataclass(frozen=True)
class RecordCleaner:
    """Filters rows by named SQL ``rules``, drops columns and removes duplicates.

    Duplicates are detected on the remaining columns, using null-safe equality and exact string comparison.
    """

    rules: Mapping[str, str]
    drop: Sequence[str] = ()

    @property
    def condition(self) -> str:
        """The SQL predicate that matches rows passing every rule."""
        return self._conditions_by_stage()[-1]

    def admit(self, df: DataFrame) -> DataFrame:
        """Filter to valid rows and drop the excluded columns, without deduplicating or shuffling."""
        return df.where(self.condition).drop(*self.drop)

    def clean(self, df: DataFrame) -> DataFrame:
        """Return the deduplicated valid rows. ``df`` may be a streaming DataFrame."""
        return deduplicate(self.admit(df))

    def repeats(self, df: DataFrame) -> DataFrame:
        """Return the valid rows that occur more than once, with their counts in ``n_copies``."""
        valid_df = self.admit(df)
        grouped = gather_copies(valid_df, valid_df.columns).groupBy(*valid_df.columns)
        return grouped.agg(expr(f"coalesce(sum({COPIES}), 0) AS n_copies")).where(
            "n_copies > 1"
        )

    def funnel(self, df: DataFrame) -> DataFrame:
        """Return ``stage_no, stage, n_rows, n_removed`` for the raw input, each rule and deduplication."""
        stages = ["raw", *self.rules, "deduplicated"]
        conditions = self._conditions_by_stage()
        pass_counts = df.selectExpr(
            *(f"count_if({sql}) AS n{i}" for i, sql in enumerate(conditions))
        )
        distinct_count = self.clean(df).selectExpr(f"count(*) AS n{len(conditions)}")
        stage_structs = array(
            struct(
                {
                    "stage_no": str(i + 1),
                    "stage": text(stage),
                    "n_rows": f"max(n{i})",
                    "n_removed": f"max(n{max(i - 1, 0)}) - max(n{i})",
                }
            )
            for i, stage in enumerate(stages)
        )
        counts = pass_counts.unionByName(distinct_count, allowMissingColumns=True)
        return counts.selectExpr(f"{stage_structs} AS stages").select(inline("stages"))

    def _conditions_by_stage(self) -> list[str]:
        return list(
            accumulate(self.rules.values(), "{} AND ({})".format, initial="true")
        )
