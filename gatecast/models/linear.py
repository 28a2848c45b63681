"""Linear models that store their weights in DataFrames and predict through lookup joins."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from gatecast.functions.sql import array, quoted
from gatecast.operators.vectors import Vectors
from gatecast.plans.codegen import break_codegen_stage, with_columns_batched
from gatecast.plans.lookup import LookupTable, look_up

INTERCEPT_SLOT = -1


@dataclass(frozen=True)
class LinearModel:
    """A linear model stored as a ``table`` of ``slot, weight``: ``n_slots`` weights plus the intercept in slot -1."""

    table: DataFrame
    intercept: float
    n_slots: int

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        intercept: float,
        weights: np.ndarray,
        slots: np.ndarray,
    ) -> "LinearModel":
        """Create a model from an intercept and one weight per slot."""
        return cls(
            spark.createDataFrame(build_weight_table(intercept, weights, slots)),
            intercept,
            len(slots),
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "LinearModel":
        """Load a model from a saved weight table, collecting only the intercept and the slot count."""
        intercept_expr = f"max(weight) FILTER (WHERE slot = {INTERCEPT_SLOT})"
        return cls(table, *table.selectExpr(intercept_expr, "count(*) - 1").first())


@dataclass(frozen=True)
class GroupModels:
    """One linear model per group, stored as a ``table`` of the grouping column, ``slot`` and ``weight``."""

    table: DataFrame

    def predict(self, vectors: Vectors, output_col: str) -> DataFrame:
        """Add a prediction column using each row's group model. The prediction is null if the group has no model."""
        group_col = quoted(self.table.columns[0])

        def join_key_expr(slot: str) -> str:
            return f"named_struct('group', {group_col}, 'slot', {slot})"

        weights_df = self.table.where(
            f"weight != 0 OR slot = {INTERCEPT_SLOT}"
        ).selectExpr(join_key_expr("slot"), "weight")
        lookup = LookupTable.measure(weights_df)
        positions = range(vectors.max_active)
        slots = {"_intercept": str(INTERCEPT_SLOT)} | {
            f"_weight_{i}": f"get(slots, {i})" for i in positions
        }
        joined_df = look_up(
            break_codegen_stage(vectors.rows),
            {name: (join_key_expr(slot), lookup) for name, slot in slots.items()},
        )
        return with_columns_batched(
            break_codegen_stage(joined_df),
            {output_col: _weighted_sum(*slots)},
            per_method=1,
        ).drop(*slots)


def build_weight_table(
    intercept: float, weights: np.ndarray, slots: np.ndarray
) -> pa.Table:
    """Build the ``slot, weight`` table for one model, including its intercept."""
    all_slots = np.append(INTERCEPT_SLOT, slots).astype(np.int32)
    return pa.table({"slot": all_slots, "weight": np.append(intercept, weights)})


def predict_linear(vectors: Vectors, models: Mapping[str, LinearModel]) -> DataFrame:
    """Add a prediction column for each named model, fetching all models' weights in a single lookup."""
    model_dfs = (
        model.table.withColumn("model_no", lit(i))
        for i, model in enumerate(models.values())
    )
    pivot_expr = array(
        f"max(weight) FILTER (WHERE model_no = {i})" for i in range(len(models))
    )
    weights_df = (
        reduce(DataFrame.union, model_dfs)
        .where("weight != 0")
        .groupBy("slot")
        .agg(expr(pivot_expr))
    )
    n_entries = min(vectors.width, sum(model.n_slots for model in models.values()))
    joined_df, weight_cols = vectors.look_up(
        LookupTable(weights_df, n_entries, payload_bytes=8 * len(models) * n_entries)
    )
    predictions = {
        name: _weighted_sum(
            f"{model.intercept}D", *(f"{weight_col}[{i}]" for weight_col in weight_cols)
        )
        for i, (name, model) in enumerate(models.items())
    }
    return with_columns_batched(joined_df, predictions, per_method=1).drop(*weight_cols)


def _weighted_sum(intercept: str, *weights: str) -> str:
    terms = (
        f"coalesce({weight} * get(slot_values, {i}), 0D)"
        for i, weight in enumerate(weights)
    )
    return " + ".join([intercept, *terms])
