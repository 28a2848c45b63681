"""Compare per-carrier models with a single model shared by all carriers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gatecast.flights.experiment import Experiment
from gatecast.flights.forecaster import SERVICE_MODEL
from gatecast.flights.schema import LABEL
from gatecast.models.evaluation import error_metric_exprs, predict
from gatecast.models.linear import GroupModels
from gatecast.models.linear_training import fit_per_group
from gatecast.operators.profiling import summarize
from gatecast.operators.splitting import IS_TEST, IS_TRAIN

CARRIER = "unique_carrier"


def compare_carrier_models(prepared_df: DataFrame, folder: str) -> DataFrame:
    """Evaluate the per-carrier and shared models on each carrier's test flights.

    Returns ``unique_carrier, n_train, n_test, rmse, r2, shared_rmse, shared_r2``.
    All models use the same encoding and feature selection. The featurizer is saved to ``folder``,
    which must be new, and the per-carrier intercepts and weights to its ``weights`` table.
    """
    experiment = Experiment.on_all_rows(
        prepared_df, [SERVICE_MODEL.selector], keep=[CARRIER]
    )
    experiment.featurizer.save(folder)
    fit_per_group(experiment.training, SERVICE_MODEL, CARRIER).table.write.parquet(
        f"{folder}/weights"
    )
    carrier_models = GroupModels(
        prepared_df.sparkSession.read.parquet(f"{folder}/weights")
    )

    scored_df = predict(
        experiment.vectors, experiment.tuner.fit({"shared": SERVICE_MODEL})
    )
    scored_df = carrier_models.predict(experiment.vectors.with_rows(scored_df), "own")
    carrier_exprs, shared_exprs = (
        error_metric_exprs("test_label", prediction) for prediction in ("own", "shared")
    )
    agg_exprs = {
        "n_train": f"count_if({IS_TRAIN})",
        "n_test": f"count_if({IS_TEST})",
        **{name: carrier_exprs[name] for name in ("rmse", "r2")},
        **{f"shared_{name}": shared_exprs[name] for name in ("rmse", "r2")},
    }
    return summarize(
        scored_df.withColumn("test_label", expr(f"IF({IS_TEST}, {LABEL}, NULL)")),
        [agg_exprs],
        [CARRIER],
    )
