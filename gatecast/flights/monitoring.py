"""Streaming jobs for flight records and take-off messages.

Each job takes a streaming DataFrame and a folder for its output table and checkpoint. Duplicates
are removed no matter how late they arrive, and late data is never dropped.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from gatecast.flights.forecaster import Forecaster
from gatecast.flights.preparation import FLIGHT_CLEANER, PERIOD, prepare
from gatecast.flights.schema import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    TAKEOFF_NUMERIC_COLUMNS,
)
from gatecast.models.evaluation import regression_metrics
from gatecast.operators.cleaning import deduplicate
from gatecast.operators.outliers import outlier_values
from gatecast.operators.profiling import describe, mark_modes, value_counts
from gatecast.streaming.jobs import (
    StreamJob,
    create_append_job,
    create_dedup_job,
    create_upsert_job,
)

# Computed from days since the Unix epoch, so the result is independent of the session time zone.
UTC_DATE_SENT = "date_from_unix_date(int(floor(unix_seconds(sent_at) / 86400)))"


def ingest_records(records: DataFrame, folder: str) -> StreamJob:
    """Create a job that ingests deduplicated records into the clean flights table."""
    return create_dedup_job(FLIGHT_CLEANER.admit(records), PERIOD, folder)


def track_numeric_profile(takeoffs_df: DataFrame, folder: str) -> StreamJob:
    """Create a job that upserts summary statistics for the numeric columns by UTC send date."""
    dated_df = takeoffs_df.selectExpr(
        "message_id", f"{UTC_DATE_SENT} AS sent_date", *TAKEOFF_NUMERIC_COLUMNS
    )
    deduped_df = deduplicate(dated_df.dropna(subset="sent_date"), key=["message_id"])
    profile_df = describe(deduped_df, TAKEOFF_NUMERIC_COLUMNS, by=["sent_date"])
    return create_upsert_job(profile_df, ["sent_date", "column_name"], folder)


def track_category_counts(records: DataFrame, folder: str) -> StreamJob:
    """Create a job that upserts category counts. Each column's current mode is flagged on read."""
    counts_df = value_counts(prepare(records), CATEGORICAL_FEATURES)
    job = create_upsert_job(counts_df, ["column_name", "category"], folder)
    return replace(job, read=lambda: mark_modes(job.read()))


def alert_on_outliers(
    takeoffs_df: DataFrame, bounds_df: DataFrame, folder: str
) -> StreamJob:
    """Create a job that appends one alert per message and out-of-bounds feature. Only alerts are kept in state."""
    alerts_df = outlier_values(
        takeoffs_df, NUMERIC_FEATURES, bounds_df, keep=["message_id"]
    )
    return create_append_job(
        deduplicate(alerts_df, key=["message_id", "column_name"]), folder
    )


def forecast_takeoffs(
    takeoffs_df: DataFrame, forecaster: Forecaster, folder: str
) -> StreamJob:
    """Create a job that appends one prediction per message."""
    return create_append_job(forecaster.score_messages(takeoffs_df), folder)


def track_accuracy(
    records: DataFrame, forecaster: Forecaster, folder: str
) -> StreamJob:
    """Create a job that upserts the forecaster's error metrics by flight date, using labelled flights only."""
    scored_df = forecaster.score(FLIGHT_CLEANER.clean(records.dropna(subset=LABEL)))
    metrics_df = regression_metrics(
        scored_df, LABEL, ["prediction"], by=["flight_date"]
    )
    return create_upsert_job(
        metrics_df.select("flight_date", "n_rows", "rmse", "r2"),
        ["flight_date"],
        folder,
    )
