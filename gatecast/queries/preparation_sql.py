"""DuckDB reference queries for the cleaning, preparation and imputation jobs."""

CLEAN_COLUMNS = """flight_year, flight_month, day_of_month, day_of_week, dep_time, crs_dep_time,
    crs_arr_time, unique_carrier, flight_num, tail_num, crs_elapsed_time, arr_delay, dep_delay,
    origin, dest, distance, taxi_out"""
NUMERIC_COLUMNS = ("arr_delay", "dep_delay", "taxi_out", "distance")
CATEGORICAL_COLUMNS = (
    "day_of_week",
    "dep_time",
    "unique_carrier",
    "flight_num",
    "tail_num",
    "origin",
    "dest",
    "flight_date",
)

VALID_FLIGHT_FILTER = "cancelled = 0 AND crs_elapsed_time > 0"
FLIGHT_DATE = "concat_ws('/', flight_year, flight_month, day_of_month)"
WEEKDAY_NAME = """CASE day_of_week
    WHEN '1' THEN 'Monday' WHEN '2' THEN 'Tuesday' WHEN '3' THEN 'Wednesday' WHEN '4' THEN 'Thursday'
    WHEN '5' THEN 'Friday' WHEN '6' THEN 'Saturday' WHEN '7' THEN 'Sunday' END"""


def parse_hhmm_sql(column: str) -> str:
    """Return SQL that parses an HHMM time as an integer from 0 to 2359, yielding null if it is invalid."""
    hhmm = f"try_cast({column} AS INT)"
    is_valid = f"regexp_full_match({column}, '[0-9]{{1,4}}') AND {hhmm} <= 2400 AND {hhmm} % 100 < 60"
    return f"CASE WHEN {is_valid} THEN {hhmm} % 2400 END"


def day_part(column: str) -> str:
    """Return SQL that maps a raw HHMM time to its time-of-day bucket."""
    return f"""CASE
        WHEN {parse_hhmm_sql(column)} BETWEEN 601 AND 1200 THEN 'Morning'
        WHEN {parse_hhmm_sql(column)} BETWEEN 1201 AND 1700 THEN 'Afternoon'
        WHEN {parse_hhmm_sql(column)} BETWEEN 1701 AND 2000 THEN 'Evening'
        ELSE 'Night' END"""


def clean_records_sql(source: str) -> str:
    """Return SQL that selects the valid, deduplicated flights from a table or subquery."""
    return f"SELECT DISTINCT {CLEAN_COLUMNS} FROM {source} WHERE {VALID_FLIGHT_FILTER}"


def prepared(source: str) -> str:
    """Return SQL that cleans a table or subquery and derives its categorical features."""
    return f"""
        SELECT {WEEKDAY_NAME} AS day_of_week, {day_part("dep_time")} AS dep_time, unique_carrier,
            flight_num, tail_num, crs_elapsed_time, arr_delay, dep_delay, origin, dest, distance,
            taxi_out, {FLIGHT_DATE} AS flight_date
        FROM ({clean_records_sql(source)})"""


def fill_value_sql(column: str, order: str = "count(*) DESC, 1") -> str:
    """Return a scalar subquery that computes a column's fill value from the ``prepared`` table."""
    if column in NUMERIC_COLUMNS:
        return f"(SELECT trunc(avg({column}))::INT FROM prepared)"
    return f"(SELECT {column} FROM prepared WHERE {column} NOTNULL GROUP BY 1 ORDER BY {order} LIMIT 1)"


def filled(
    query: str,
    fit_query: str,
    columns=NUMERIC_COLUMNS + CATEGORICAL_COLUMNS,
    **fill_options: str,
) -> str:
    """Return SQL that imputes nulls in the prepared rows of ``query`` with values computed from ``fit_query``."""
    fill_exprs = ", ".join(
        f"coalesce({c}, {fill_value_sql(c, **fill_options)}) AS {c}" for c in columns
    )
    return f"""
        WITH prepared AS MATERIALIZED ({fit_query})
        SELECT * EXCLUDE (crs_elapsed_time) REPLACE ({fill_exprs}) FROM ({query})"""


def unpivot_sql(query: str, columns, value_column: str, id_columns: str = "") -> str:
    """Return SQL that unpivots ``columns`` into ``column_name`` and ``value_column``, retaining ``id_columns``."""
    return f"""
        SELECT unnest({list(columns)}) AS column_name, unnest([{", ".join(columns)}]) AS {value_column}, {id_columns}
        FROM ({query})"""


CLEAN_FLIGHTS = clean_records_sql("flights")
MERGE_LATER_FLIGHTS = clean_records_sql("(FROM flights UNION ALL FROM later_flights)")
PREPARE_FLIGHTS = prepared("flights")
PREPARE_LATER_FLIGHTS = prepared("later_flights")
IMPUTE_FLIGHTS = filled("FROM prepared", PREPARE_FLIGHTS)
IMPUTE_LATER_FLIGHTS = filled(
    PREPARE_LATER_FLIGHTS, PREPARE_FLIGHTS, NUMERIC_COLUMNS[1:] + CATEGORICAL_COLUMNS
)

CLEANING_FUNNEL = f"""
SELECT *, coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS n_removed
FROM (
    SELECT 1 AS stage_no, 'raw' AS stage, count(*) AS n_rows FROM flights
    UNION ALL SELECT 2, 'not_cancelled', count(*) FROM flights WHERE cancelled = 0
    UNION ALL SELECT 3, 'positive_schedule', count(*) FROM flights WHERE {VALID_FLIGHT_FILTER}
    UNION ALL SELECT 4, 'deduplicated', count(*) FROM ({CLEAN_FLIGHTS}))
"""

REPEATED_FLIGHTS = f"""
SELECT {CLEAN_COLUMNS}, count(*) AS n_copies
FROM flights WHERE {VALID_FLIGHT_FILTER} GROUP BY ALL HAVING n_copies > 1
"""

CALENDAR_FEATURES = f"""
SELECT flight_year, flight_month, day_of_month, day_of_week,
    {WEEKDAY_NAME} AS weekday_name, {FLIGHT_DATE} AS flight_date, count(*) AS n_rows
FROM ({CLEAN_FLIGHTS}) GROUP BY ALL
"""

CLOCK_TIMES = f"""
SELECT column_name, raw_clock,
    printf('%02d:%02d', {parse_hhmm_sql("raw_clock")} // 100, {parse_hhmm_sql("raw_clock")} % 100) AS clock,
    {day_part("raw_clock")} AS day_part, count(*) AS n_rows
FROM ({unpivot_sql(CLEAN_FLIGHTS, ("dep_time", "crs_dep_time", "crs_arr_time"), "raw_clock")})
GROUP BY ALL
"""

DAY_PART_AGREEMENT = f"""
SELECT {day_part("dep_time")} AS dep_part, {day_part("crs_dep_time")} AS crs_dep_part,
    {day_part("crs_arr_time")} AS crs_arr_part, count(*) AS n_rows
FROM ({CLEAN_FLIGHTS}) GROUP BY ALL
"""
