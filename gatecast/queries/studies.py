"""Jobs that compare models and measure their accuracy."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from gatecast.flights.baseline import evaluate_numeric_baseline
from gatecast.flights.carriers import compare_carrier_models
from gatecast.flights.experiment import Experiment, stage_prepared
from gatecast.flights.forecaster import SERVICE_MODEL
from gatecast.flights.preparation import FLIGHT_CLEANER, derive_categories
from gatecast.flights.retraining import backtest_by_quarter
from gatecast.flights.schema import LABEL
from gatecast.flights.study import MODEL_VARIANTS, STRICTEST_SELECTOR, Study, compare
from gatecast.models.evaluation import error_metric_exprs, predict, regression_metrics
from gatecast.operators.cleaning import get_new_rows
from gatecast.operators.profiling import unpivot_categories, summarize
from gatecast.operators.splitting import IS_TEST
from gatecast.plans.concurrency import run_concurrently
from gatecast.plans.staging import new_scratch_path, temporary_tables
from gatecast.queries.features import keyed_split
from gatecast.queries.models import glm_predictions
from gatecast.queries.preparation import prepare_flights
from gatecast.reporting import report_folder, to_console
from gatecast.sources.tables import read_table

BAND_MINUTES = 15
SEGMENTS = ("day_of_week", "dep_time", "unique_carrier", "origin")
STRICTEST_COMBINATIONS = [
    variant for variant in MODEL_VARIANTS if variant.selector == STRICTEST_SELECTOR
]


@temporary_tables()
def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune ten combinations of regressor and feature selector and compare them on a deterministic split."""
    return compare(Experiment.on_all_rows(_load_prepared_flights(spark, data_dir)))


@temporary_tables()
def leak_free_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ten models without label imputation or test set leakage."""
    return compare(Experiment.without_leaks(_load_prepared_flights(spark, data_dir)))


@temporary_tables()
def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best hyperparameters and the cross-validation error for each of the ten models."""
    return (
        Study.run(Experiment.on_all_rows(_load_prepared_flights(spark, data_dir)))
        .parameters()
        .drop("skipped")
    )


@temporary_tables()
def model_parameter_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all parameters of the ten tuned models so that each fit can be reproduced."""
    study = Study.run(Experiment.on_all_rows(_load_prepared_flights(spark, data_dir)))
    to_console("Chosen parameters", study.parameters())
    return study.parameter_map()


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate two naive baselines: predicting the departure delay and predicting zero delay."""
    test_df = keyed_split(spark, data_dir).where(IS_TEST).withColumn("on_time", lit(0))
    metrics = regression_metrics(test_df, LABEL, ["dep_delay", "on_time"])
    return metrics.selectExpr("model AS baseline", "n_rows", "rmse", "r2")


def numeric_baseline_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well departure delay, taxi time and distance alone predict the arrival delay."""
    return evaluate_numeric_baseline(prepare_flights(spark, data_dir)).selectExpr(
        "'linear' AS algorithm", "*"
    )


def normalization_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy with and without scaling each row to unit L1 norm."""
    l1_exp, unscaled_exp = Experiment.for_each_norm(
        _load_prepared_flights(spark, data_dir), [SERVICE_MODEL.selector], [1, None]
    )

    def evaluate(scaling: str, experiment: Experiment) -> DataFrame:
        scored = predict(
            experiment.test, experiment.tuner.fit({scaling: SERVICE_MODEL})
        )
        n_features = experiment.selection.sizes[SERVICE_MODEL.selector]
        return regression_metrics(scored, LABEL, [scaling]).selectExpr(
            "model AS scaling",
            f"{n_features} AS n_features",
            "n_rows AS n_test",
            "rmse",
            "r2",
        )

    scaled, unscaled = run_concurrently(
        spark, lambda: evaluate("l1", l1_exp), lambda: evaluate("none", unscaled_exp)
    )
    return scaled.unionByName(unscaled)


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tuned GLM's error metrics by weekday, time of day, carrier and origin."""
    scored = unpivot_categories(
        glm_predictions(spark, data_dir), SEGMENTS, keep=[LABEL, "prediction"]
    )
    metrics = regression_metrics(
        scored, LABEL, ["prediction"], by=["column_name", "category"]
    )
    return metrics.drop("model")


def errors_by_predicted_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tuned GLM's error and bias by predicted delay band, to check if long delays are underestimated."""
    band_start = expr(f"floor(prediction) - pmod(floor(prediction), {BAND_MINUTES})")
    scored = glm_predictions(spark, data_dir).withColumn("band_start", band_start)
    agg_exprs = {
        "n_rows": "count(*)",
        "mean_prediction": "avg(prediction)",
        "mean_delay": f"avg({LABEL})",
    }
    return summarize(
        scored, [agg_exprs | error_metric_exprs(LABEL, "prediction")], ["band_start"]
    ).drop("r2")


def carrier_models(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Train and save one model per carrier, and compare each with the global model."""
    folder = folder or new_scratch_path(spark, "carriers")
    report_folder("Saved carrier models", folder)
    return compare_carrier_models(_load_prepared_flights(spark, data_dir), folder)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest quarterly retraining over both flight tables, evaluating each model on the following quarter."""
    flights, later_flights = (
        read_table(spark, data_dir, name) for name in ("flights", "later_flights")
    )
    return backtest_by_quarter(flights.unionByName(later_flights))


@temporary_tables()
def validate_on_later_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the four algorithms on unseen flights from the later batch."""
    flights, later_flights = (
        read_table(spark, data_dir, name) for name in ("flights", "later_flights")
    )
    experiment = Experiment.on_all_rows(stage_prepared(flights), [STRICTEST_SELECTOR])
    study = Study.run(experiment, STRICTEST_COMBINATIONS)
    unseen_df = get_new_rows(
        FLIGHT_CLEANER.admit(later_flights.dropna(subset=LABEL)),
        known=FLIGHT_CLEANER.admit(flights),
    )
    features_df = experiment.featurizer.transform(derive_categories(unseen_df))
    return study.accuracy(features_df).select("algorithm", "n_rows", "rmse", "r2")


@temporary_tables()
def mllib_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of a study using sparse trees with an MLlib-only study, to help choose between them."""
    experiment = Experiment.on_all_rows(
        _load_prepared_flights(spark, data_dir), [STRICTEST_SELECTOR]
    )
    custom_metrics = Study.run(experiment, STRICTEST_COMBINATIONS).accuracy(
        experiment.test
    )
    mllib_metrics = Study.run(experiment.with_mllib(), STRICTEST_COMBINATIONS).accuracy(
        experiment.test
    )
    return custom_metrics.selectExpr(
        "algorithm", "n_rows AS n_test", "rmse", "r2"
    ).join(
        mllib_metrics.selectExpr("algorithm", "rmse AS mllib_rmse", "r2 AS mllib_r2"),
        "algorithm",
    )


def _load_prepared_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_prepared(read_table(spark, data_dir, "flights"))
