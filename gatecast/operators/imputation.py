"""Impute missing values with statistics that are fitted on one DataFrame and can be applied to others."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from gatecast.functions.sql import quoted, text
from gatecast.operators.profiling import summarize, top_values, value_counts
from gatecast.plans.concurrency import run_concurrently

# Maps each categorical imputation strategy to the ``top_values`` ranking it uses.
CATEGORY_STRATEGIES = {"mode": "count", "max": "value"}


@dataclass(frozen=True)
class Imputer:
    """Holds the fill value for each column, or None for an all-null categorical column."""

    fills: Mapping[str, float | str | None]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str] = (),
        categorical: Sequence[str] = (),
        strategy: str = "mode",
    ) -> "Imputer":
        """Compute the mean of each numeric column and the mode or maximum of each categorical column."""
        actions = [partial(mean_fills, df, numeric)] if numeric else []
        if categorical:
            counts = value_counts(df, categorical)
            actions.append(partial(category_fills, counts, categorical, strategy))
        return cls(
            reduce(operator.or_, run_concurrently(df.sparkSession, *actions), {})
        )

    def transform(self, df: DataFrame, skip: Sequence[str] = ()) -> DataFrame:
        """Impute the fitted columns present in ``df``, except those in ``skip``."""
        target_columns = set(df.columns) - set(skip)
        fills = {
            c: fill
            for c, fill in self.fills.items()
            if c in target_columns and fill is not None
        }
        return df.fillna(fills) if fills else df


def mean_fills(
    df: DataFrame, columns: Sequence[str], default: float | None = None
) -> dict[str, float]:
    """Return each column's mean, ignoring null and NaN. An all-missing column requires a ``default``."""
    row_exprs = [
        {
            "column_name": text(column),
            "mean": f"avg(nanvl(double({quoted(column)}), NULL))",
        }
        for column in columns
    ]
    return fill_values_from_means(df, dict(summarize(df, row_exprs).collect()), default)


def fill_values_from_means(
    df: DataFrame, means: Mapping[str, float | None], default: float | None = None
) -> dict[str, float]:
    """Convert precomputed means to fill values, truncating toward zero for integer columns of ``df``."""
    fills = {}
    for column, mean in means.items():
        if (fill := default if mean is None else mean) is None:
            raise ValueError(f"column {column} has no value to take a mean of")
        fills[column] = (
            int(fill) if isinstance(df.schema[column].dataType, IntegralType) else fill
        )
    return fills


def category_fills(
    counts: DataFrame, columns: Sequence[str], strategy: str = "mode"
) -> dict[str, str | None]:
    """Return each column's most frequent (``mode``) or largest (``max``) value from its value counts."""
    if strategy not in CATEGORY_STRATEGIES:
        raise ValueError(
            f"strategy must be one of {list(CATEGORY_STRATEGIES)}, not {strategy!r}"
        )
    top_categories = top_values(counts).where(
        f"ranked_by = '{CATEGORY_STRATEGIES[strategy]}'"
    )
    return dict.fromkeys(columns) | dict(
        top_categories.select("column_name", "category").collect()
    )
