"""DuckDB SQL equivalents of the profiling jobs."""

from itertools import combinations

from gatecast.queries.preparation_sql import (
    CATEGORICAL_COLUMNS,
    IMPUTE_FLIGHTS,
    MERGE_LATER_FLIGHTS,
    NUMERIC_COLUMNS,
    PREPARE_FLIGHTS,
    fill_value_sql,
    unpivot_sql,
)

PREDICTORS = ("crs_elapsed_time", "dep_delay", "distance", "taxi_out")


def described(source_sql: str, columns=(*PREDICTORS, "arr_delay"), by: str = "") -> str:
    """Build SQL that computes summary statistics per column and group."""
    return f"""
        SELECT * EXCLUDE (x), count(x) AS n_values, count(*) - count(x) AS n_missing, avg(x) AS mean,
            stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value
        FROM ({unpivot_sql(source_sql, columns, "x", by)}) GROUP BY ALL"""


def correlated(column_pairs) -> str:
    """Build SQL that correlates pairs of prepared flight columns, with nulls excluded and with nulls as zero."""
    union_sql = " UNION ALL ".join(
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, regr_count({a}, {b})::BIGINT AS n_pairs,
            nullif(corr({a}, {b}), 'nan') AS r,
            nullif(corr(coalesce({a}, 0), coalesce({b}, 0)), 'nan') AS r_null_as_zero
        FROM prepared"""
        for a, b in column_pairs
    )
    return f"WITH prepared AS MATERIALIZED ({PREPARE_FLIGHTS}) {union_sql}"


def category_counts_sql(source_sql: str) -> str:
    """Build SQL that counts the rows for each value of the categorical columns."""
    return f"SELECT *, count(*) AS n_rows FROM ({unpivot_sql(source_sql, CATEGORICAL_COLUMNS, 'category')}) GROUP BY ALL"


def iqr_fences_sql(by: str = "") -> str:
    """Build SQL that returns each post-imputation value ``x`` with quartiles and IQR fences per column and group."""
    return f"""
        SELECT *, q1 - 1.5::DOUBLE * (q3 - q1) AS low_fence, q3 + 1.5::DOUBLE * (q3 - q1) AS high_fence
        FROM (
            SELECT *, quantile_disc(x, 0.25) OVER peers AS q1, quantile_disc(x, 0.75) OVER peers AS q3
            FROM ({unpivot_sql(IMPUTE_FLIGHTS, NUMERIC_COLUMNS, "x", by)})
            WINDOW peers AS (PARTITION BY {by and by + ","} column_name))"""


def null_counts_sql(stage: str, source_sql: str) -> str:
    """Build SQL that counts the nulls in each column."""
    return f"""
        SELECT '{stage}' AS stage, column_name, n_rows, n_rows - n AS n_missing
        FROM (
            UNPIVOT (SELECT count(COLUMNS(*)), count(*) AS n_rows FROM ({source_sql}))
            ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n)"""


DESCRIBE_NUMERIC = f"SELECT * EXCLUDE (n_missing) FROM ({described(PREPARE_FLIGHTS)})"

MONTHLY_PROFILE = f"""
SELECT flight_year, flight_month, * EXCLUDE (flight_year, flight_month)
FROM ({described(MERGE_LATER_FLIGHTS, by="flight_year, flight_month")})
"""

TARGET_CORRELATIONS = f"""
SELECT column_a AS column_name, n_pairs, r, r_null_as_zero
FROM ({correlated((column, "arr_delay") for column in PREDICTORS)})
"""

PREDICTOR_CORRELATIONS = correlated(combinations(PREDICTORS, 2))

CATEGORY_COUNTS = category_counts_sql(PREPARE_FLIGHTS)

TOP_CATEGORIES = f"""
WITH counts AS (FROM ({CATEGORY_COUNTS}) WHERE category NOTNULL)
SELECT column_name, 'count' AS ranked_by, category, n_rows FROM counts
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category) = 1
UNION ALL
SELECT column_name, 'value', category, n_rows FROM counts
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY category DESC) = 1
"""

TOP_VALUES = f"""
WITH counts AS (FROM ({CATEGORY_COUNTS}) WHERE category NOTNULL), ranked AS (
    SELECT *, 'count' AS ranked_by, rank() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category) AS place
    FROM counts
    UNION ALL
    SELECT *, 'value', rank() OVER (PARTITION BY column_name ORDER BY category DESC) FROM counts
)
SELECT column_name, ranked_by, place::INTEGER AS rank_no, category, n_rows FROM ranked WHERE place <= 10
"""

DELAY_BY_CATEGORY = f"""
SELECT column_name, category, count(*) AS n_rows, count(arr_delay) AS n_labelled,
    avg(arr_delay) AS mean_delay, stddev_samp(arr_delay) AS stddev_delay
FROM ({unpivot_sql(PREPARE_FLIGHTS, CATEGORICAL_COLUMNS, "category", "arr_delay")}) GROUP BY ALL
"""

DELAY_QUANTILES_BY_CARRIER = f"""
SELECT unique_carrier, column_name, count(*) AS n_rows,
    quantile_disc(x, 0.5) AS p50, quantile_disc(x, 0.9) AS p90, quantile_disc(x, 0.99) AS p99
FROM ({unpivot_sql(PREPARE_FLIGHTS, NUMERIC_COLUMNS[:2], "x", "unique_carrier")}) WHERE x NOTNULL GROUP BY ALL
"""

MISSING_COUNTS = f"""
{null_counts_sql("raw", "FROM flights")}
UNION ALL {null_counts_sql("prepared", PREPARE_FLIGHTS)}
UNION ALL {null_counts_sql("imputed", IMPUTE_FLIGHTS)}
"""

PREVIEW_WORST_DELAYS = f"""
SELECT row_number() OVER (
    ORDER BY arr_delay DESC NULLS LAST, day_of_week, dep_time, unique_carrier, flight_num, tail_num,
        crs_elapsed_time, dep_delay, origin, dest, distance, taxi_out, flight_date)::INT AS row_no, *
FROM ({PREPARE_FLIGHTS}) QUALIFY row_no <= 10
"""

IQR_FENCES = f"SELECT DISTINCT * EXCLUDE (x) FROM ({iqr_fences_sql()})"

OUTLIER_VALUES = f"""
SELECT column_name, x AS outlier_value FROM ({iqr_fences_sql()}) WHERE x NOT BETWEEN low_fence AND high_fence
"""

OUTLIER_COUNTS = f"""
SELECT column_name, count(*) FILTER (x < low_fence) AS n_low,
    count(*) FILTER (x > high_fence) AS n_high, n_low + n_high AS n_outliers
FROM ({iqr_fences_sql()}) GROUP BY column_name
"""

OUTLIERS_BY_ORIGIN = f"""
SELECT origin, column_name, count(*) AS n_rows, q1, q3, low_fence, high_fence,
    count(*) FILTER (x NOT BETWEEN low_fence AND high_fence) AS n_outliers
FROM ({iqr_fences_sql("origin")}) GROUP BY ALL
"""

FILL_VALUES = " UNION ALL BY NAME ".join(
    f"""SELECT '{column}' AS column_name, 'fill' AS measure,
        {fill_value_sql(column)} AS {"number_value" if column in NUMERIC_COLUMNS else "text_value"}"""
    for column in NUMERIC_COLUMNS + CATEGORICAL_COLUMNS
)

EXPLORATION_REPORT = f"""
WITH prepared AS MATERIALIZED ({PREPARE_FLIGHTS})
FROM ({DESCRIBE_NUMERIC})
UNPIVOT INCLUDE NULLS (number_value FOR measure IN (n_values, mean, stddev, min_value, max_value))
UNION ALL SELECT column_name, 'corr_arr_delay', r FROM ({TARGET_CORRELATIONS})
UNION ALL SELECT column_a, 'corr_' || column_b, r FROM ({PREDICTOR_CORRELATIONS})
UNION ALL FROM ({IQR_FENCES}) UNPIVOT (number_value FOR measure IN (q1, q3, low_fence, high_fence))
UNION ALL SELECT column_name, 'n_outliers', n_outliers FROM ({OUTLIER_COUNTS})
UNION ALL BY NAME {FILL_VALUES}
"""
