"""Champion/challenger retraining of the production model on new data, and backtesting of periodic retraining."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from gatecast.flights.experiment import split_by_flight
from gatecast.flights.forecaster import Forecaster
from gatecast.flights.preparation import FLIGHT_CLEANER, derive_categories
from gatecast.flights.schema import LABEL, MODEL_COLUMNS
from gatecast.operators.cleaning import mark_new_rows
from gatecast.operators.splitting import IS_TEST
from gatecast.plans.concurrency import run_concurrently
from gatecast.plans.staging import stage, temporary_tables, write_once
from gatecast.sources.tables import create_local_dataframe

HAS_VALID_MONTH = (
    r"flight_year RLIKE r'\A[0-9]{4}\z' AND flight_month RLIKE r'\A(0?[1-9]|1[0-2])\z'"
)
QUARTERS_SINCE_YEAR_ZERO = (
    "4 * try_cast(flight_year AS INT) + (try_cast(flight_month AS INT) - 1) DIV 3"
)


@temporary_tables()
def refresh(records: DataFrame, delivery: DataFrame, folder: str) -> DataFrame:
    """Train a candidate model and promote it only if its holdout RMSE is lower than the current model's.

    The holdout set is a sample of the new flights in ``delivery``, and the candidate is trained on
    all other flights. Both models are saved to subfolders of ``folder`` and reloaded for evaluation.
    Models already saved are not retrained, so a failed run can resume. Use ``in_service`` to load
    the selected model.

    Returns ``model, n_features, n_train, n_test, rmse, r2, in_service`` for both models.
    """
    spark = records.sparkSession
    merged_df = mark_new_rows(
        FLIGHT_CLEANER.admit(delivery), known=FLIGHT_CLEANER.admit(records)
    )
    split_df = split_by_flight(derive_categories(merged_df, keep=["is_new"]))
    staged_df = stage(
        split_df.selectExpr(
            *MODEL_COLUMNS, f"is_new AND {LABEL} IS NOT NULL AND {IS_TEST} AS held_out"
        ),
        "merged",
    )
    trainers = {
        "current": lambda: Forecaster.train(records),
        "candidate": lambda: Forecaster.fit(staged_df.where("NOT held_out")),
    }

    def train_and_evaluate(name: str) -> Row:
        model_path = write_once(
            spark, f"{folder}/{name}", lambda path: trainers[name]().save(path)
        )
        return (
            Forecaster.load(spark, model_path)
            .accuracy(staged_df.where("held_out"))
            .drop("mean_error")
            .first()
        )

    metrics_by_model = dict(
        zip(
            trainers,
            run_concurrently(
                spark, *(partial(train_and_evaluate, name) for name in trainers)
            ),
            strict=True,
        )
    )
    best_model_name = _select_best_model(metrics_by_model)
    write_once(
        spark,
        f"{folder}/in_service",
        create_local_dataframe(spark, [[best_model_name]], "value string").write.text,
    )
    return create_local_dataframe(
        spark,
        (
            (name, *metrics, name == best_model_name)
            for name, metrics in metrics_by_model.items()
        ),
        "model string, n_features int, n_train bigint, n_test bigint, rmse double, r2 double, in_service boolean",
    )


def in_service(spark: SparkSession, folder: str) -> Forecaster:
    """Load the production model selected by ``refresh`` from ``folder``."""
    return Forecaster.load(
        spark, f"{folder}/{spark.read.text(f'{folder}/in_service').first().value}"
    )


@temporary_tables()
def backtest_by_quarter(records: DataFrame) -> DataFrame:
    """Run an expanding-window backtest: test on each quarter after the first, training on all earlier ones.

    Records with a missing label or invalid month are excluded. The rest are prepared once and
    clustered by quarter, so each fit reads only the quarters it needs.
    """
    spark = records.sparkSession
    clean_df = FLIGHT_CLEANER.clean(records.dropna(subset=LABEL).where(HAS_VALID_MONTH))
    prepared_df = derive_categories(
        clean_df.withColumn("quarter", expr(QUARTERS_SINCE_YEAR_ZERO)), keep=["quarter"]
    )
    staged_df = stage(
        prepared_df.hint("rebalance", "quarter").sortWithinPartitions("quarter"),
        "quarters",
    )

    @temporary_tables()
    def evaluate_quarter(quarter: int) -> tuple:
        forecaster = Forecaster.fit(staged_df.where(f"quarter < {quarter}"))
        return (
            quarter // 4,
            quarter % 4 + 1,
            *forecaster.accuracy(staged_df.where(f"quarter = {quarter}")).first(),
        )

    quarters = sorted(
        row.quarter for row in staged_df.select("quarter").distinct().collect()
    )
    return create_local_dataframe(
        spark,
        run_concurrently(
            spark, *(partial(evaluate_quarter, quarter) for quarter in quarters[1:])
        ),
        "test_year int, test_quarter int, n_features int, n_train bigint, n_test bigint,"
        " mean_error double, rmse double, r2 double",
    )


def _select_best_model(metrics_by_model: Mapping[str, Row]) -> str:
    current = metrics_by_model["current"]
    candidate = metrics_by_model["candidate"]
    return (
        "candidate" if candidate.n_test and candidate.rmse < current.rmse else "current"
    )
