"""DuckDB reference queries for the feature encoding, feature selection and train/test split jobs."""

from gatecast.queries.preparation_sql import (
    CATEGORICAL_COLUMNS,
    IMPUTE_FLIGHTS,
    IMPUTE_LATER_FLIGHTS,
    PREPARE_LATER_FLIGHTS,
)
from gatecast.queries.profiles_sql import category_counts_sql

CATEGORY_INDEX = f"""
SELECT column_name, category,
    (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category) - 1)::INT AS category_no,
    n_rows
FROM ({category_counts_sql(IMPUTE_FLIGHTS)}) WHERE category NOTNULL
"""

FEATURE_SLOTS = f"""
SELECT 0 AS slot, 'dep_delay' AS column_name, NULL::VARCHAR AS category
UNION ALL VALUES (1, 'taxi_out', NULL), (2, 'distance', NULL)
UNION ALL
SELECT 2 + row_number() OVER (ORDER BY list_position({list(CATEGORICAL_COLUMNS)}, column_name), category_no)::INT,
    column_name, category
FROM (FROM ({CATEGORY_INDEX}) QUALIFY category_no < max(category_no) OVER (PARTITION BY column_name))
"""


def category_lookup_sql(value_column: str, table: str, column: str) -> str:
    """Return a correlated subquery that looks up ``value_column`` for the current row's category in ``column``."""
    return f"(SELECT {value_column} FROM {table} WHERE column_name = '{column}' AND category = {column})"


def assembled(query: str) -> str:
    """Return SQL that adds sparse feature vectors to the imputed rows of ``query``."""
    one_hot = ", ".join(
        f"{{s: {category_lookup_sql('slot', 'layout', c)}, v: 1}}"
        for c in CATEGORICAL_COLUMNS
    )
    return f"""
        WITH layout AS MATERIALIZED ({FEATURE_SLOTS}),
        terms AS (
            SELECT *, [{{s: 0, v: dep_delay}}, {{s: 1, v: taxi_out}}, {{s: 2, v: distance}}, {one_hot}] AS t
            FROM ({query}))
        SELECT * EXCLUDE (t), (SELECT count(*)::INT FROM layout) AS width,
            [e.s FOR e IN t IF e.s NOTNULL AND e.v != 0] AS slots,
            [e.v::DOUBLE FOR e IN t IF e.s NOTNULL AND e.v != 0] AS slot_values
        FROM terms"""


def l1_normalize_sql(query: str) -> str:
    """Return SQL that scales the vectors of ``query`` to unit L1 norm."""
    return f"""
        SELECT * EXCLUDE (norm) REPLACE ([v / norm FOR v IN slot_values] AS slot_values)
        FROM (SELECT *, list_sum([abs(v) FOR v IN slot_values]) AS norm FROM ({query}))"""


def split_by_flight_sql(query: str) -> str:
    """Return SQL that assigns each row a hash bucket, train/test split and fold based on its flight key."""
    split_key = "concat('10|', flight_date, '|', unique_carrier, '|', flight_num, '|', origin, '|', dest)"
    return f"""
        SELECT *, (('0x' || left(md5({split_key}), 8))::BIGINT % 10000)::INT AS bucket,
            IF(bucket < 7000, 'train', 'test') AS side, IF(bucket < 7000, bucket % 3, NULL) AS fold
        FROM ({query})"""


INDEX_FLIGHTS = f"""
WITH numbered AS MATERIALIZED ({CATEGORY_INDEX})
SELECT *, {", ".join(f"{category_lookup_sql('category_no', 'numbered', c)} AS {c}_index" for c in CATEGORICAL_COLUMNS)}
FROM ({IMPUTE_FLIGHTS})
"""

ASSEMBLE_FEATURES = assembled(IMPUTE_FLIGHTS)
ENCODE_FEATURES = l1_normalize_sql(ASSEMBLE_FEATURES)
ENCODE_LATER_FLIGHTS = l1_normalize_sql(assembled(IMPUTE_LATER_FLIGHTS))
KEYED_SPLIT = split_by_flight_sql(IMPUTE_FLIGHTS)

UNSEEN_CATEGORIES = f"""
FROM ({category_counts_sql(PREPARE_LATER_FLIGHTS)}) ANTI JOIN ({CATEGORY_INDEX}) USING (column_name, category)
WHERE category NOTNULL
"""

# The p-value is twice the tail of Student's t density beyond sqrt(F), integrated with Simpson's rule.
FEATURE_F_SCORES = f"""
WITH vectors AS MATERIALIZED ({ENCODE_FEATURES}),
label AS (SELECT count(*) AS n, avg(arr_delay) AS mean, var_pop(arr_delay) AS variance FROM vectors),
tested AS (
    SELECT slot, n - 2 AS dof,
        pow(sum(x * (arr_delay - mean)), 2) / (sum(x * x) - pow(sum(x), 2) / n) / (n * variance) AS r2,
        r2 / (1 - r2) * dof AS f_value
    FROM (SELECT arr_delay, unnest(slots) AS slot, unnest(slot_values) AS x FROM vectors), label
    GROUP BY slot, n, variance HAVING count(*) < n OR min(x) < max(x)),
scores AS (
    SELECT slot, f_value,
        2 * exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(dof * pi()) / 300 * list_sum([
            IF(i = 0, 1, 2 + 2 * (i % 2)) * cosh(i / 100)
                * pow(1 + pow(sqrt(f_value) + sinh(i / 100), 2) / dof, -(dof + 1) / 2)
            FOR i IN range(1200)
        ]) AS p_value
    FROM tested)
FROM ({FEATURE_SLOTS}) LEFT JOIN scores USING (slot)
"""

SELECTED_SLOTS = f"""
WITH ranked AS MATERIALIZED (
    SELECT *, count(*) OVER () AS m, row_number() OVER (ORDER BY p_value) AS i FROM ({FEATURE_F_SCORES}))
SELECT selector, slot, column_name, category,
    (row_number() OVER (PARTITION BY selector ORDER BY slot) - 1)::INT AS kept_no, f_value
FROM (
    SELECT 'fpr' AS selector, * FROM ranked WHERE p_value < 0.05
    UNION ALL SELECT 'fwe', * FROM ranked WHERE p_value < 0.05 / m
    UNION ALL SELECT 'fdr', * FROM ranked
    WHERE i <= (SELECT max(i) FROM ranked WHERE p_value <= 0.05 * i / m))
"""

SELECT_FPR = (
    f"SELECT * EXCLUDE (selector) FROM ({SELECTED_SLOTS}) WHERE selector = 'fpr'"
)
SELECT_FDR = (
    f"SELECT * EXCLUDE (selector) FROM ({SELECTED_SLOTS}) WHERE selector = 'fdr'"
)
SELECT_FWE = (
    f"SELECT * EXCLUDE (selector) FROM ({SELECTED_SLOTS}) WHERE selector = 'fwe'"
)

SLOTS_BY_SELECTOR = f"""
SELECT selector, coalesce(list(slot ORDER BY slot) FILTER (slot NOTNULL), []) AS kept
FROM (VALUES ('fpr'), ('fdr'), ('fwe')) selectors(selector) LEFT JOIN ({SELECTED_SLOTS}) USING (selector)
GROUP BY selector
"""

FEATURE_COUNTS = f"""
SELECT 'none' AS selector, count(*)::INT AS n_features FROM ({FEATURE_SLOTS})
UNION ALL SELECT selector, len(kept)::INT FROM ({SLOTS_BY_SELECTOR})
"""

SELECTED_VECTORS = f"""
SELECT selector, vectors.* EXCLUDE (width, slots, slot_values), len(kept)::INT AS width,
    [list_position(kept, s) - 1 FOR s IN slots IF list_contains(kept, s)] AS kept_nos,
    [v FOR v, i IN slot_values IF list_contains(kept, slots[i])] AS slot_values
FROM ({ENCODE_FEATURES}) vectors, ({SLOTS_BY_SELECTOR})
"""
