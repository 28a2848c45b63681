"""DuckDB SQL equivalent of the baseline metrics job, the only study that does not fit a model."""

from gatecast.queries.features_sql import KEYED_SPLIT

BASELINE_METRICS = f"""
SELECT baseline, count(*) AS n_rows, sqrt(avg(pow(arr_delay - forecast, 2))) AS rmse,
    1 - sum(pow(arr_delay - forecast, 2)) / nullif(n_rows * var_pop(arr_delay), 0) AS r2
FROM (
    SELECT arr_delay, unnest(['dep_delay', 'on_time']) AS baseline, unnest([dep_delay, 0]) AS forecast
    FROM ({KEYED_SPLIT}) WHERE side = 'test')
GROUP BY baseline
"""
