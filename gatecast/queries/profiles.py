"""Jobs that profile flight data: statistics, correlations, frequencies, missing values and outliers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    count,
    desc_nulls_last,
    expr,
    lit,
    stddev_samp,
)

from gatecast.flights.exploration import LABEL_PAIRS, PREDICTOR_PAIRS, Exploration
from gatecast.flights.preparation import (
    FLIGHT_CLEANER,
    derive_categories,
    fill,
    fit_imputer,
)
from gatecast.flights.schema import (
    CATEGORICAL_FEATURES,
    LABEL,
    MODEL_COLUMNS,
    MODEL_NUMERIC_COLUMNS,
    PREPARED_COLUMNS,
    PREPARED_NUMERIC_COLUMNS,
)
from gatecast.operators import outliers, profiling
from gatecast.plans.staging import stage
from gatecast.queries.preparation import prepare_flights
from gatecast.reporting import to_console
from gatecast.sources.tables import create_local_dataframe, read_table

FILLED_FLIGHTS = "filled_flights"


def exploration_report(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Report statistics, correlations, fill values and outliers of the flights in one table.

    Registers the imputed flights, including outliers, as the temporary view ``filled_flights``. If
    ``folder`` is given, also writes them there as a Parquet table of the same name that outlives the session.
    """
    exploration = Exploration.of(stage(prepare_flights(spark, data_dir), "prepared"))
    exploration.filled.createOrReplaceTempView(FILLED_FLIGHTS)
    path = folder and f"{folder}/{FILLED_FLIGHTS}"
    if path:
        exploration.filled.write.parquet(path)
    to_console(
        "Filled flights",
        create_local_dataframe(
            spark, [(FILLED_FLIGHTS, path)], "view string, path string"
        ),
    )
    to_console("Most extreme outliers", exploration.extreme_outliers)
    return exploration.measures()


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric column before imputation."""
    return profiling.describe(
        prepare_flights(spark, data_dir), PREPARED_NUMERIC_COLUMNS
    ).drop("n_missing")


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the numeric columns by month across ``flights`` and ``later_flights`` to detect drift."""
    flights, later_flights = (
        read_table(spark, data_dir, name) for name in ("flights", "later_flights")
    )
    cleaned = FLIGHT_CLEANER.clean(flights.unionByName(later_flights))
    return profiling.describe(
        cleaned, PREPARED_NUMERIC_COLUMNS, by=["flight_year", "flight_month"]
    )


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each numeric predictor with the arrival delay."""
    correlations = profiling.correlations(prepare_flights(spark, data_dir), LABEL_PAIRS)
    return correlations.withColumnRenamed("column_a", "column_name").drop("column_b")


def predictor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between numeric predictors to detect collinearity."""
    return profiling.correlations(prepare_flights(spark, data_dir), PREDICTOR_PAIRS)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the frequency table of each categorical column."""
    return profiling.value_counts(
        prepare_flights(spark, data_dir), CATEGORICAL_FEATURES
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the mode and maximum value of each categorical column."""
    return top_values(spark, data_dir, k=1).drop("rank_no")


def top_values(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` values of each categorical column, ranked by frequency and by value."""
    return profiling.top_values(category_counts(spark, data_dir), k)


def delay_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of arrival delay for each category."""
    delays = profiling.unpivot_categories(
        prepare_flights(spark, data_dir), CATEGORICAL_FEATURES, keep=[LABEL]
    )
    return delays.groupBy("column_name", "category").agg(
        count("*").alias("n_rows"),
        count(LABEL).alias("n_labelled"),
        avg(LABEL).alias("mean_delay"),
        stddev_samp(LABEL).alias("stddev_delay"),
    )


def delay_quantiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 delays per carrier, since the mean hides tail behavior."""
    delay_columns = [LABEL, "dep_delay"]
    histogram = outliers.Histogram.of(
        prepare_flights(spark, data_dir), delay_columns, by=["unique_carrier"]
    )
    return histogram.quantiles({"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_feature_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the one-hot vector size of each categorical column from approximate distinct counts."""
    # Duplicates do not affect distinct counts, so skip the deduplication shuffle.
    flights = derive_categories(
        FLIGHT_CLEANER.admit(read_table(spark, data_dir, "flights"))
    )
    estimates = profiling.approx_distinct_counts(flights, CATEGORICAL_FEATURES)
    return estimates.withColumn("n_slots", expr("greatest(n_categories - 1, 0)"))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the raw, prepared and imputed flights."""
    prepared = stage(prepare_flights(spark, data_dir), "prepared")
    stages = {
        "raw": read_table(spark, data_dir, "flights"),
        "prepared": prepared,
        "imputed": fit_imputer(prepared).transform(prepared.select(*MODEL_COLUMNS)),
    }
    counts = [
        profiling.missing_counts(df).select(lit(name).alias("stage"), "*")
        for name, df in stages.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def preview_worst_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten prepared flights with the longest arrival delays, in deterministic order."""
    tie_breakers = [
        asc_nulls_last(column) for column in PREPARED_COLUMNS if column != LABEL
    ]
    return profiling.preview(
        prepare_flights(spark, data_dir), [desc_nulls_last(LABEL), *tie_breakers]
    )


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR outlier fences for the imputed numeric columns."""
    histogram = outliers.Histogram.of(
        _impute_numeric_columns(spark, data_dir), MODEL_NUMERIC_COLUMNS
    )
    return histogram.fences().drop("n_rows")


def outlier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value outside its column's IQR fences."""
    imputed = _impute_numeric_columns(spark, data_dir)
    fences = outliers.Histogram.of(imputed, MODEL_NUMERIC_COLUMNS).fences()
    return outliers.outlier_values(imputed, MODEL_NUMERIC_COLUMNS, fences).drop(
        "direction"
    )


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values below and above the IQR fences of each numeric column."""
    histogram = outliers.Histogram.of(
        _impute_numeric_columns(spark, data_dir), MODEL_NUMERIC_COLUMNS
    )
    return histogram.outlier_counts().select(
        "column_name", "n_low", "n_high", "n_outliers"
    )


def outliers_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers using each origin airport's quartiles, since hubs have different baselines."""
    imputed = _impute_numeric_columns(spark, data_dir, "origin")
    histogram = outliers.Histogram.of(imputed, MODEL_NUMERIC_COLUMNS, by=["origin"])
    return histogram.outlier_counts().drop("n_low", "n_high")


def approx_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate quartiles, the resulting IQR fences, and exact counts of values outside them."""
    counts = outliers.approx_outlier_counts(
        _impute_numeric_columns(spark, data_dir), MODEL_NUMERIC_COLUMNS
    )
    return counts.drop("n_low", "n_high")


def _impute_numeric_columns(
    spark: SparkSession, data_dir: str, *others: str
) -> DataFrame:
    return fill(prepare_flights(spark, data_dir), [*others, *MODEL_NUMERIC_COLUMNS])
