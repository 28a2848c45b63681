"""DuckDB SQL for the final results of the streaming jobs that do not use a model."""

from gatecast.queries.preparation_sql import (
    NUMERIC_COLUMNS,
    PREPARE_LATER_FLIGHTS,
    unpivot_sql,
)
from gatecast.queries.profiles_sql import (
    IQR_FENCES,
    PREDICTORS,
    category_counts_sql,
    described,
)

DATED_MESSAGES = """
SELECT DISTINCT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_date
FROM takeoffs WHERE sent_at NOTNULL
"""

STREAM_NUMERIC_PROFILE = f"""
SELECT sent_date, * EXCLUDE (sent_date) FROM ({described(DATED_MESSAGES, PREDICTORS, "sent_date")})
"""

STREAM_CATEGORY_COUNTS = f"""
SELECT *, category NOTNULL AND 1 = row_number() OVER (
    PARTITION BY column_name ORDER BY category ISNULL, n_rows DESC, category) AS is_mode
FROM ({category_counts_sql(PREPARE_LATER_FLIGHTS)})
"""

STREAM_OUTLIER_ALERTS = f"""
SELECT DISTINCT message_id, column_name, outlier_value,
    IF(outlier_value < low_fence, 'low', 'high') AS direction
FROM ({unpivot_sql("FROM takeoffs", NUMERIC_COLUMNS[1:], "outlier_value", "message_id")})
JOIN ({IQR_FENCES}) USING (column_name)
WHERE outlier_value NOT BETWEEN low_fence AND high_fence
"""
