"""A simple baseline that the models in the full study should outperform."""

from pyspark.sql import DataFrame

from gatecast.flights.experiment import split_by_flight
from gatecast.flights.schema import LABEL, MODEL_NUMERIC_COLUMNS, NUMERIC_FEATURES
from gatecast.models.evaluation import predict, regression_metrics
from gatecast.models.training import ModelCandidate, LinearParams, TrainingSet
from gatecast.models.tuning import Tuner
from gatecast.operators.encoding import assemble
from gatecast.operators.imputation import Imputer
from gatecast.operators.selection import Selection
from gatecast.operators.splitting import IS_TEST, IS_TRAIN
from gatecast.plans.staging import stage

# Iterations are cheap with only three weights, so run the fit to convergence.
BASELINE_SETTINGS = LinearParams(
    reg_param=0.1, elastic_net_param=0.5, max_iter=100_000, tol=1e-15
)


def evaluate_numeric_baseline(prepared_df: DataFrame) -> DataFrame:
    """Return ``n_train, n_test, rmse, r2`` for a linear model using only the three numeric features.

    No encoding, scaling or feature selection is applied, and test rows are excluded from fitting.
    """
    split_df = split_by_flight(prepared_df.dropna(subset=LABEL))
    numeric_df = stage(
        split_df.select(*MODEL_NUMERIC_COLUMNS, "side", "fold"), "numbers"
    )
    train_df = numeric_df.where(IS_TRAIN)
    vectors = assemble(
        Imputer.fit(train_df, NUMERIC_FEATURES).transform(numeric_df), NUMERIC_FEATURES
    )
    tuner = Tuner(
        TrainingSet(vectors.where(IS_TRAIN), LABEL, Selection.of_all(vectors))
    )
    models = tuner.fit({"prediction": ModelCandidate("none", BASELINE_SETTINGS)})
    metrics_df = regression_metrics(
        predict(vectors.where(IS_TEST), models), LABEL, list(models)
    )
    return metrics_df.selectExpr(
        f"{train_df.count()}L AS n_train", "n_rows AS n_test", "rmse", "r2"
    )
