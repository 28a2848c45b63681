"""Schema and column roles for on-time flight records."""

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from gatecast.operators.features import ColumnRoles

_TEXT, _INT = StringType(), IntegerType()

# The 29 fields of the on-time files, in file order. Date parts, times and flight numbers are
# strings because they are categorical values, not measurements.
RECORD_SCHEMA = StructType(
    [
        StructField("flight_year", _TEXT),
        StructField("flight_month", _TEXT),
        StructField("day_of_month", _TEXT),
        StructField("day_of_week", _TEXT),
        StructField("dep_time", _TEXT),
        StructField("crs_dep_time", _TEXT),
        StructField("arr_time", _TEXT),
        StructField("crs_arr_time", _TEXT),
        StructField("unique_carrier", _TEXT),
        StructField("flight_num", _TEXT),
        StructField("tail_num", _TEXT),
        StructField("actual_elapsed_time", _INT),
        StructField("crs_elapsed_time", _INT),
        StructField("air_time", _INT),
        StructField("arr_delay", _INT),
        StructField("dep_delay", _INT),
        StructField("origin", _TEXT),
        StructField("dest", _TEXT),
        StructField("distance", _INT),
        StructField("taxi_in", _INT),
        StructField("taxi_out", _INT),
        StructField("cancelled", _INT),
        StructField("cancellation_code", _TEXT),
        StructField("diverted", _INT),
        StructField("carrier_delay", _INT),
        StructField("weather_delay", _INT),
        StructField("nas_delay", _INT),
        StructField("security_delay", _INT),
        StructField("late_aircraft_delay", _INT),
    ]
)

# Fields unavailable at take-off. All models must exclude them to prevent target leakage.
UNKNOWN_AT_TAKEOFF = (
    "arr_time",
    "actual_elapsed_time",
    "air_time",
    "taxi_in",
    "diverted",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)

DATE_PARTS = ("flight_year", "flight_month", "day_of_month")
TIME_COLUMNS = ("dep_time", "crs_dep_time", "crs_arr_time")

# The columns of the prepared table.
PREPARED_COLUMNS = (
    "day_of_week",
    "dep_time",
    "unique_carrier",
    "flight_num",
    "tail_num",
    "crs_elapsed_time",
    "arr_delay",
    "dep_delay",
    "origin",
    "dest",
    "distance",
    "taxi_out",
    "flight_date",
)
PREPARED_NUMERIC_COLUMNS = (
    "crs_elapsed_time",
    "arr_delay",
    "dep_delay",
    "distance",
    "taxi_out",
)

# Scheduled duration is highly correlated with distance, so it is excluded from the models.
MODEL_COLUMNS = tuple(
    column for column in PREPARED_COLUMNS if column != "crs_elapsed_time"
)

LABEL = "arr_delay"
TAKEOFF_NUMERIC_COLUMNS = tuple(
    column for column in PREPARED_NUMERIC_COLUMNS if column != LABEL
)
NUMERIC_FEATURES = ("dep_delay", "taxi_out", "distance")
CATEGORICAL_FEATURES = tuple(
    column for column in PREPARED_COLUMNS if column not in PREPARED_NUMERIC_COLUMNS
)
MODEL_NUMERIC_COLUMNS = (LABEL, *NUMERIC_FEATURES)
COLUMN_ROLES = ColumnRoles(LABEL, NUMERIC_FEATURES, CATEGORICAL_FEATURES)

# Composite key of a scheduled flight. Key-based splitting assigns records with the same key to the same split.
FLIGHT_KEY = ("flight_date", "unique_carrier", "flight_num", "origin", "dest")
