"""Clean raw flight records, derive categorical features and impute missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gatecast.flights.schema import (
    CATEGORICAL_FEATURES,
    DATE_PARTS,
    MODEL_COLUMNS,
    MODEL_NUMERIC_COLUMNS,
    PREPARED_COLUMNS,
    RECORD_SCHEMA,
    UNKNOWN_AT_TAKEOFF,
)
from gatecast.functions.calendar import date_key, weekday_name
from gatecast.functions.clock import clock_time, day_part
from gatecast.operators.cleaning import RecordCleaner, not_flagged, positive
from gatecast.operators.imputation import Imputer
from gatecast.operators.splitting import RECORD_ID, with_record_id
from gatecast.plans.staging import stage
from gatecast.sources.csv_files import read_csv
from gatecast.sources.distinct_table import DistinctTable

# Cancelled flights have no arrival, and duplicate records would be double-counted in every model.
FLIGHT_CLEANER = RecordCleaner(
    rules={
        "not_cancelled": not_flagged("cancelled"),
        "positive_schedule": positive("crs_elapsed_time"),
    },
    drop=(*UNKNOWN_AT_TAKEOFF, "cancelled", "cancellation_code"),
)

# Monthly partition key (yyyymm). Invalid years and months map to 0 to limit the number of partitions.
PERIOD = """IF(
    try_cast(flight_year AS INT) BETWEEN 1900 AND 2099 AND try_cast(flight_month AS INT) BETWEEN 1 AND 12,
    try_cast(flight_year AS INT) * 100 + try_cast(flight_month AS INT),
    0)"""


def read_records(
    spark: SparkSession, paths: str | Sequence[str], null_marker: str = "NA"
) -> DataFrame:
    """Read any mix of plain and compressed on-time CSV files into a 29-column DataFrame."""
    return read_csv(spark, paths, RECORD_SCHEMA, null_marker)


def get_clean_table(path: str) -> DistinctTable:
    """Return the clean flights table at ``path``, partitioned by month."""
    schema = StructType(
        [field for field in RECORD_SCHEMA if field.name not in FLIGHT_CLEANER.drop]
    )
    return DistinctTable(path, schema, PERIOD)


def derive_categories(clean_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive the weekday name and date key, and bucket the departure time by time of day.

    Returns the ``keep`` columns and the prepared table's columns, omitting the label if ``clean_df``
    has none. Rows that become identical are not deduplicated. Supports streaming input.
    """
    derived_df = clean_df.withColumns(
        {
            "day_of_week": weekday_name("day_of_week"),
            "flight_date": date_key(*DATE_PARTS),
            "dep_time": clock_time(col("dep_time")),
        }
    ).withColumn("dep_time", day_part(col("dep_time")))
    return derived_df.select(
        *keep, *(column for column in PREPARED_COLUMNS if column in derived_df.columns)
    )


def prepare(records: DataFrame) -> DataFrame:
    """Clean the records and derive categorical features to build the base table for all analysis."""
    return derive_categories(FLIGHT_CLEANER.clean(records))


def prepare_with_ids(records: DataFrame) -> DataFrame:
    """Build the prepared table with a ``record_id`` column for random splitting and sampling."""
    return derive_categories(
        with_record_id(FLIGHT_CLEANER.clean(records)), keep=[RECORD_ID]
    )


def fit_imputer(prepared_df: DataFrame, strategy: str = "mode") -> Imputer:
    """Fit an imputer on the model columns present in ``prepared_df``, including the label."""
    numeric_cols = [
        column for column in MODEL_NUMERIC_COLUMNS if column in prepared_df.columns
    ]
    categorical_cols = [
        column for column in CATEGORICAL_FEATURES if column in prepared_df.columns
    ]
    return Imputer.fit(prepared_df, numeric_cols, categorical_cols, strategy)


def fill(
    prepared_df: DataFrame,
    columns: Sequence[str] = MODEL_COLUMNS,
    strategy: str = "mode",
) -> DataFrame:
    """Return ``columns`` imputed with their means and modes. Staging makes the result cheap to reread."""
    staged_df = stage(prepared_df.select(*columns), "prepared")
    return fit_imputer(staged_df, strategy).transform(staged_df)
