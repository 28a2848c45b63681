"""Batch and streaming jobs for scoring, retraining and monitoring on new flights.

Each stream processes all available input, stops, and returns its stored result. A rerun with the
same ``folder`` resumes from the checkpoint, processing only new files and reusing the model or
IQR fences saved there. Without a folder, it starts over in a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from gatecast.flights import monitoring
from gatecast.flights.forecaster import Forecaster
from gatecast.flights.retraining import refresh
from gatecast.plans.staging import new_scratch_path, write_once
from gatecast.queries.profiles import iqr_fences
from gatecast.reporting import report_folder
from gatecast.sources.tables import read_table, stream_table


def score_takeoffs(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Score every take-off with the saved forecaster, training and saving it first if needed."""
    forecaster = _load_or_train_forecaster(
        spark, data_dir, folder or new_scratch_path(spark, "scoring")
    )
    return forecaster.score_messages(read_table(spark, data_dir, "takeoffs"))


def refresh_model(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Retrain after the later batch, and promote the new model only if it performs better on new flights."""
    folder = folder or new_scratch_path(spark, "refresh")
    report_folder("Saved models", folder)
    return refresh(
        read_table(spark, data_dir, "flights"),
        read_table(spark, data_dir, "later_flights"),
        folder,
    )


def stream_score_takeoffs(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Predict each flight's arrival delay as its take-off message arrives."""
    folder = folder or new_scratch_path(spark, "forecasts")
    takeoffs = stream_table(spark, data_dir, "takeoffs")
    forecaster = _load_or_train_forecaster(spark, data_dir, folder)
    return monitoring.forecast_takeoffs(takeoffs, forecaster, folder).catch_up()


def stream_numeric_profile(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Update daily statistics of the numeric columns as take-off messages arrive."""
    folder = folder or new_scratch_path(spark, "profile")
    takeoffs = stream_table(spark, data_dir, "takeoffs")
    return monitoring.track_numeric_profile(takeoffs, folder).catch_up()


def stream_category_counts(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Update category frequencies and modes as later flight records arrive."""
    folder = folder or new_scratch_path(spark, "frequencies")
    records = stream_table(spark, data_dir, "later_flights")
    return monitoring.track_category_counts(records, folder).catch_up()


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Flag take-offs with a predictor outside the IQR fences computed from historical flights."""
    folder = folder or new_scratch_path(spark, "alerts")
    takeoffs = stream_table(spark, data_dir, "takeoffs")
    fences_path = write_once(
        spark,
        f"{folder}/fences",
        lambda path: iqr_fences(spark, data_dir).write.parquet(path),
    )
    return monitoring.alert_on_outliers(
        takeoffs, spark.read.parquet(fences_path), folder
    ).catch_up()


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Track the forecaster's accuracy per flight date as labelled records arrive."""
    folder = folder or new_scratch_path(spark, "accuracy")
    records = stream_table(spark, data_dir, "later_flights")
    forecaster = _load_or_train_forecaster(spark, data_dir, folder)
    return monitoring.track_accuracy(records, forecaster, folder).catch_up()


def _load_or_train_forecaster(
    spark: SparkSession, data_dir: str, folder: str
) -> Forecaster:
    def train_and_save(path: str) -> None:
        Forecaster.train(read_table(spark, data_dir, "flights")).save(path)

    return Forecaster.load(
        spark, write_once(spark, f"{folder}/forecaster", train_and_save)
    )
