"""Data profiling. Each profile scans its input once, regardless of the number of columns."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, expr, inline, row_number

from gatecast.functions.sql import array, quoted, struct, text
from gatecast.functions.statistics import pearson
from gatecast.sources.tables import materialize_in_memory

# HyperLogLog sketches use 2^14 buckets, which gives a standard error below 1%.
SKETCH_BITS = 14


def summarize(
    df: DataFrame, row_exprs: Iterable[Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate once and return, per group, one row for each mapping of column name to SQL expression."""
    summary = df.groupBy(*by).agg(expr(f"{array(map(struct, row_exprs))} AS _rows"))
    return summary.select(*by, inline("_rows"))


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the counts, mean, sample standard deviation, min and max of each numeric column."""
    return summarize(df, map(_describe_exprs, columns), by)


def correlations(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Return ``column_a, column_b, n_pairs, r, r_null_as_zero`` for each pair of numeric columns.

    ``r`` is the Pearson correlation over complete pairs. ``r_null_as_zero`` treats nulls as 0, as
    ``df.stat.corr`` does; the difference between the two shows the resulting bias.
    """
    return summarize(df, starmap(_correlation_exprs, pairs))


def describe_and_correlate(
    df: DataFrame, columns: Sequence[str], pairs: Iterable[tuple[str, str]]
) -> tuple[DataFrame, DataFrame]:
    """Eagerly compute ``describe`` and ``correlations`` in a single pass."""
    exprs = {
        "described": map(_describe_exprs, columns),
        "correlated": starmap(_correlation_exprs, pairs),
    }
    stats = materialize_in_memory(
        df.selectExpr(
            *(f"{array(map(struct, rows))} AS {name}" for name, rows in exprs.items())
        )
    )
    return stats.select(inline("described")), stats.select(inline("correlated"))


def _describe_exprs(column: str) -> dict[str, str]:
    value = quoted(column)
    return {
        "column_name": text(column),
        "n_values": f"count({value})",
        "n_missing": f"count(*) - count({value})",
        "mean": f"avg({value})",
        "stddev": f"stddev_samp({value})",
        "min_value": f"min({value})",
        "max_value": f"max({value})",
    }


def _correlation_exprs(column_a: str, column_b: str) -> dict[str, str]:
    a, b = quoted(column_a), quoted(column_b)
    return {
        "column_a": text(column_a),
        "column_b": text(column_b),
        "n_pairs": f"count({a}, {b})",
        "r": pearson(a, b),
        "r_null_as_zero": pearson(f"coalesce({a}, 0)", f"coalesce({b}, 0)"),
    }


def missing_counts(df: DataFrame) -> DataFrame:
    """Return ``column_name, n_rows, n_missing`` for every column. Null and NaN count as missing."""

    def build_exprs(column: str, data_type: str) -> dict[str, str]:
        is_missing = f"{quoted(column)} IS NULL"
        if data_type in ("float", "double"):
            is_missing += f" OR isnan({quoted(column)})"
        return {
            "column_name": text(column),
            "n_rows": "count(*)",
            "n_missing": f"count_if({is_missing})",
        }

    return summarize(df, (build_exprs(*column) for column in df.dtypes))


def approx_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, n_categories``, estimating distinct non-null counts with HyperLogLog."""

    def build_exprs(column: str) -> dict[str, str]:
        # Hash the values first because the sketch ignores empty strings.
        hashed = f"IF({quoted(column)} IS NULL, NULL, xxhash64({quoted(column)}))"
        return {
            "column_name": text(column),
            "n_categories": f"hll_sketch_estimate(hll_sketch_agg({hashed}, {SKETCH_BITS}))",
        }

    return summarize(df, map(build_exprs, columns))


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format: the ``keep`` columns, ``column_name`` and ``category``."""
    return df.unpivot(list(keep), list(columns), "column_name", "category")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value frequencies as ``column_name, category, n_rows``, counting null as its own group."""
    groups = unpivot_categories(df, columns).groupBy("column_name", "category")
    return groups.agg(expr("count(*) AS n_rows"))


def top_values(counts: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` categories per column of a ``value_counts`` table.

    The result has columns ``column_name, ranked_by, rank_no, category, n_rows``. Non-null categories
    are ranked twice: by descending ``count``, with ties going to the smallest category, and by
    descending ``value``. Each task keeps only its local top ``k`` before the shuffle, as long as
    ``k`` is within ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rankings = counts.where("category IS NOT NULL").selectExpr(
        "*", "explode(array('count', 'value')) AS ranked_by"
    )
    by_value = expr("IF(ranked_by = 'value', category, NULL)").desc()
    window = Window.partitionBy("column_name", "ranked_by").orderBy(
        by_value, desc("n_rows"), "category"
    )
    ranked = rankings.withColumn("rank_no", row_number().over(window)).where(
        col("rank_no") <= k
    )
    return ranked.select("column_name", "ranked_by", "rank_no", "category", "n_rows")


def mark_modes(counts: DataFrame) -> DataFrame:
    """Add an ``is_mode`` flag to a ``value_counts`` table."""
    modes = top_values(counts).where("ranked_by = 'count'")
    mode_per_column = broadcast(modes.selectExpr("column_name", "category AS mode"))
    return counts.join(mode_per_column, "column_name", "left").select(
        *counts.columns, expr("coalesce(category = mode, false) AS is_mode")
    )


def preview(
    df: DataFrame, order: Sequence[Column | str], n_rows: int = 10
) -> DataFrame:
    """Return the first ``n_rows`` in the given order with a 1-based ``row_no``, avoiding a full sort."""
    top_rows = df.orderBy(*order).limit(n_rows)
    return top_rows.select(
        row_number().over(Window.orderBy(*order)).alias("row_no"), "*"
    )
