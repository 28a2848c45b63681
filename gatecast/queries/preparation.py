"""Jobs that clean flight data, derive categorical features and impute missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from gatecast.flights.preparation import (
    FLIGHT_CLEANER,
    get_clean_table,
    fill,
    fit_imputer,
    prepare,
)
from gatecast.flights.schema import (
    CATEGORICAL_FEATURES,
    TIME_COLUMNS,
    DATE_PARTS,
    MODEL_COLUMNS,
    NUMERIC_FEATURES,
)
from gatecast.functions.calendar import date_key, weekday_name
from gatecast.functions.clock import clock_time, day_part
from gatecast.plans.staging import new_scratch_path, stage
from gatecast.sources.tables import read_table


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop columns unknown at take-off, and remove cancelled flights, invalid schedules and duplicates."""
    return FLIGHT_CLEANER.clean(read_table(spark, data_dir, "flights"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights removed by each cleaning rule."""
    return FLIGHT_CLEANER.funnel(read_table(spark, data_dir, "flights"))


def repeated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate records with their occurrence counts."""
    return FLIGHT_CLEANER.repeats(read_table(spark, data_dir, "flights"))


def merge_later_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned ``flights`` to a table, then merge in ``later_flights`` without inserting duplicates."""
    clean_table = get_clean_table(new_scratch_path(spark, "clean"))
    for source_table in ("flights", "later_flights"):
        clean_table.merge(
            FLIGHT_CLEANER.admit(read_table(spark, data_dir, source_table))
        )
    return clean_table.read(spark)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday name, date key and row count for each combination of calendar fields."""
    daily_counts = (
        clean_flights(spark, data_dir).groupBy(*DATE_PARTS, "day_of_week").count()
    )
    return daily_counts.select(
        *DATE_PARTS,
        "day_of_week",
        weekday_name("day_of_week").alias("weekday_name"),
        date_key(*DATE_PARTS).alias("flight_date"),
        col("count").alias("n_rows"),
    )


def clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed time, time-of-day bucket and row count for each value of the three time columns."""
    raw_times = clean_flights(spark, data_dir).unpivot(
        [], list(TIME_COLUMNS), "column_name", "raw_clock"
    )
    return (
        raw_times.groupBy("column_name", "raw_clock")
        .agg(count("*").alias("n_rows"))
        .withColumn("clock", clock_time(col("raw_clock")))
        .withColumn("day_part", day_part(col("clock")))
        .select("column_name", "raw_clock", "clock", "day_part", "n_rows")
    )


def day_part_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the time-of-day buckets of the three time columns to check whether two are redundant."""
    parsed_times = clean_flights(spark, data_dir).select(
        *(clock_time(col(c)).alias(c) for c in TIME_COLUMNS)
    )
    day_parts = [
        day_part(col(column)).alias(column.replace("_time", "_part"))
        for column in TIME_COLUMNS
    ]
    return parsed_times.groupBy(*day_parts).agg(count("*").alias("n_rows"))


def prepare_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the flights and derive the weekday name, date and departure time-of-day bucket."""
    return prepare(read_table(spark, data_dir, "flights"))


def impute_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with the mean for numeric columns and the mode for categorical columns."""
    return fill(prepare_flights(spark, data_dir))


def impute_later_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing predictors in ``later_flights`` with an imputer fitted on ``flights``."""
    predictors = stage(
        prepare_flights(spark, data_dir).select(
            *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
        ),
        "prepared",
    )
    later_flights = prepare(read_table(spark, data_dir, "later_flights"))
    return fit_imputer(predictors).transform(later_flights.select(*MODEL_COLUMNS))
