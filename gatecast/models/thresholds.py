"""Compute each feature slot's candidate split thresholds from all of its values, without sampling."""

import sys
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from gatecast.functions.sql import array, struct
from gatecast.operators.vectors import Vectors
from gatecast.plans.codegen import break_codegen_stage
from gatecast.plans.limits import WINDOW_ROWS
from gatecast.plans.lookup import LookupTable, look_up
from gatecast.plans.ranking import running_total
from gatecast.plans.staging import stage

SEARCHES_PER_METHOD = 4


def compute_candidate_thresholds(
    entries: DataFrame, n_rows: int, max_bins: int
) -> DataFrame:
    """Return ``slot, thresholds``, with at most ``max_bins - 1`` ascending thresholds per slot.

    ``entries`` holds the non-zero ``slot, value`` pairs of ``n_rows`` vectors. A slot with at most
    ``max_bins`` distinct values, including zero, gets a threshold at each value except the largest.
    Other slots use their exact quantiles. A value that spans several quantiles, such as zero in a
    sparse slot, also gets a threshold just below it.
    """
    nonzero_counts = stage(entries.groupBy("slot", "value").count(), "values")
    stats = nonzero_counts.groupBy("slot").agg(
        expr(f"{n_rows} - sum(count) AS n_zeros"), count("*").alias("n_listed")
    )
    stats = stage(
        stats.selectExpr("slot", "n_zeros", "n_listed + int(n_zeros > 0) AS n_values"),
        "slots",
    )
    rows_per_task = WINDOW_ROWS.of(entries.sparkSession)
    is_large = f"n_values > {max(rows_per_task, max_bins)}"
    n_slots, n_large_slot_values = stats.selectExpr(
        "count(*)", f"sum(n_values) FILTER (WHERE {is_large})"
    ).first()

    counts = nonzero_counts.union(
        stats.where("n_zeros > 0").selectExpr("slot", "0D", "n_zeros")
    )
    counts = look_up(
        counts,
        {
            "n_values": (
                "slot",
                LookupTable(stats.drop("n_zeros"), n_slots, 12 * n_slots),
            )
        },
    )
    sorted_values = "sort_array(collect_list(value))"
    all_but_last = expr(f"slice({sorted_values}, 1, int(count(*)) - 1) AS thresholds")
    low_cardinality = (
        counts.where(f"n_values <= {max_bins}").groupBy("slot").agg(all_but_last)
    )

    high_cardinality = counts.where(f"n_values > {max_bins}")
    rank = partial(running_total, by=["slot"], order=["value"], weight="count")
    ranked = rank(high_cardinality.where(f"NOT {is_large}"), max_rows=rows_per_task)
    if n_large_slot_values:
        ranked = ranked.unionByName(
            rank(high_cardinality.where(is_large), max_rows=n_large_slot_values)
        )
    n_quantiles = f"running * {max_bins} DIV {n_rows} - (running - count) * {max_bins} DIV {n_rows}"
    just_below = f"value - greatest(abs(value) * {sys.float_info.epsilon}D, {sys.float_info.min}D)"
    boundaries = f"IF({n_quantiles} > 1 AND running > count, {just_below}, NULL), IF(running < {n_rows}, value, NULL)"
    quantiles = ranked.where(f"{n_quantiles} > 0").selectExpr(
        "slot", f"explode(array({boundaries})) AS value"
    )
    return low_cardinality.union(quantiles.groupBy("slot").agg(expr(sorted_values)))


def with_bin_offsets(
    vectors: Vectors, thresholds: DataFrame, max_bins: int
) -> DataFrame:
    """Add the per-position slot and value columns, and ``_steps``, the array of each value's bin offset.

    Offsets are found by binary search and are 0 for slots without thresholds. Thresholds that are
    small enough to broadcast are searched in place rather than copied into the rows.
    """
    bin_info = struct(
        {"thresholds": "thresholds", "n_negative": count_below("0D", "thresholds")}
    )
    table = LookupTable.measure(thresholds.selectExpr("slot", bin_info))
    lookup_cols = [f"_found_{i}" for i in range(vectors.max_active)]
    if not table.can_broadcast:
        joined, lookup_cols = vectors.look_up(table)
        vectors = vectors.with_rows(joined)
    df, (slots, values) = break_codegen_stage(vectors.by_place()), zip(
        *vectors.places, strict=True
    )
    for batch in batched(enumerate(lookup_cols), SEARCHES_PER_METHOD):
        if table.can_broadcast:
            df = look_up(df, {col: (slots[i], table) for i, col in batch})
        other_cols = f"* EXCEPT ({', '.join(f'_below_{i}' for i, _ in batch)})"
        df = df.selectExpr("*", *(f"0 AS _below_{i}" for i, _ in batch))
        for stride in (2**bit for bit in reversed(range((max_bins - 1).bit_length()))):
            is_below = {
                i: f"get({col}.thresholds, _below_{i} | {stride - 1}) < {values[i]}"
                for i, col in batch
            }
            updates = (
                f"_below_{i} | IF({sql}, {stride}, 0) AS _below_{i}"
                for i, sql in is_below.items()
            )
            df = df.selectExpr(other_cols, *updates)
        offsets = {
            col: expr(f"coalesce(_below_{i} - {col}.n_negative, 0)") for i, col in batch
        }
        df = break_codegen_stage(df.withColumns(offsets).selectExpr(other_cols))
    return df.withColumn("_steps", expr(array(lookup_cols))).drop(*lookup_cols)


def count_below(value: str, thresholds: str) -> str:
    """Return SQL that counts the thresholds below a value.

    Subtracting the count for zero gives the value's *bin offset*, called ``step`` in column names.
    """
    return f"(int(array_position(sort_array(array_append({thresholds}, {value})), {value})) - 1)"


def threshold_at(bin_offset: str, thresholds: str) -> str:
    """Return SQL for the threshold that bounds a bin on the side nearest zero. The offset must be non-zero."""
    return f"{thresholds}[{count_below('0D', thresholds)} + {bin_offset} - int({bin_offset} > 0)]"
