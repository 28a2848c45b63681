"""Model prediction and regression metrics."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame

from gatecast.functions.sql import quoted, text
from gatecast.functions.statistics import is_non_constant
from gatecast.models.linear import LinearModel, predict_linear
from gatecast.models.trees import TreeModel
from gatecast.operators.profiling import summarize
from gatecast.operators.vectors import Vectors

Model = LinearModel | TreeModel


def predict(vectors: Vectors, models: Mapping[str, Model]) -> DataFrame:
    """Add a prediction column for each named model. Supports streaming input."""
    linear_models = {
        name: model for name, model in models.items() if isinstance(model, LinearModel)
    }
    tree_models = {
        name: model for name, model in models.items() if name not in linear_models
    }
    get_feature_value = None
    if tree_models and vectors.placed is not None:
        vectors, get_feature_value = (
            vectors.with_rows(vectors.placed),
            vectors.placed_value,
        )
    df = predict_linear(vectors, linear_models) if linear_models else vectors.rows
    for name, model in tree_models.items():
        df = model.predict(df, name, get_feature_value)
    return df.drop(*chain(*vectors.places))


def regression_metrics(
    df: DataFrame, label: str, predictions: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``by..., model, n_rows, mean_error, rmse, r2`` for each prediction column in one pass.

    Rows with a null label are excluded. The error is the prediction minus the label. ``r2`` is
    ``1 - SSE / SST`` relative to the group mean; it can be negative, and is null if the label is
    constant. ``df`` may be a streaming DataFrame.
    """
    metrics = (
        {"model": text(name), "n_rows": "count(*)", **error_metric_exprs(label, name)}
        for name in predictions
    )
    return summarize(df.where(f"{quoted(label)} IS NOT NULL"), metrics, by)


def error_metric_exprs(label: str, prediction: str) -> dict[str, str]:
    """Return SQL aggregate expressions for ``mean_error``, ``rmse`` and ``r2`` that ignore null labels."""
    y = f"double({quoted(label)})"
    error = f"({quoted(prediction)} - {y})"
    mse = f"avg({error} * {error})"
    return {
        "mean_error": f"avg({error})",
        "rmse": f"sqrt({mse})",
        "r2": f"CASE WHEN {is_non_constant(y)} THEN 1 - {mse} / var_pop({y}) END",
    }
