"""Running totals and ranks within groups that may be too large for one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, struct

from gatecast.plans.limits import WINDOW_ROWS
from gatecast.plans.staging import stage


def running_total(
    df: DataFrame,
    *,
    by: Sequence[str],
    order: Sequence[Column | str],
    max_rows: int,
    weight: str = "1",
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``weight`` through the current row, and the group's ``total``.

    With the default weight, ``running`` is the 1-based row number. ``max_rows`` is a known upper
    bound on the row count of ``df``, or the ``WINDOW_ROWS`` limit if no group exceeds it. Above that
    limit, ``df`` is range-partitioned; each range is summed separately and then offset by the
    group's total over the preceding ranges.
    """
    n_ranges = math.ceil(max_rows / WINDOW_ROWS.of(df.sparkSession))
    if n_ranges <= 1:
        return _with_window_sums(df, by, order, weight)

    # Range boundaries are randomly sampled, so materialize the partition IDs before using them twice.
    partitioned = df.repartitionByRange(n_ranges, *by, *order)
    staged = stage(partitioned.withColumn("_range", spark_partition_id()), "ranges")
    key = struct(*by, "_range").alias("_piece")
    sums = staged.groupBy(*by, "_range").agg(expr(f"sum({weight}) AS _sum"))
    offsets = _with_window_sums(sums, by, ["_range"], "_sum").select(
        key, expr("running - _sum AS _shift"), "total"
    )
    return (
        _with_window_sums(staged.select("*", key), ["_piece"], order, weight)
        .drop("total")
        .join(offsets, "_piece")
        .select(*df.columns, expr("running + _shift AS running"), "total")
    )


def _with_window_sums(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], weight: str
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight_sum = F.sum(expr(weight))
    return df.withColumns(
        {
            "running": weight_sum.over(running_window),
            "total": weight_sum.over(full_window),
        }
    )
