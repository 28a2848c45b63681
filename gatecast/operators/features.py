"""Imputation, encoding and normalization as one fitted pipeline that can be saved and loaded."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gatecast.operators.encoding import CategoryIndex, Encoder
from gatecast.operators.imputation import Imputer, category_fills, mean_fills
from gatecast.operators.profiling import value_counts
from gatecast.operators.vectors import Vectors
from gatecast.plans.concurrency import run_concurrently
from gatecast.plans.staging import stage
from gatecast.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class ColumnRoles:
    """The label and feature columns of a table. Features are listed in vector order."""

    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]


@dataclass(frozen=True)
class Featurizer:
    """Converts rows to feature vectors, normalized to unit p-norm (p = ``norm``) unless ``norm`` is None."""

    imputer: Imputer
    encoder: Encoder
    norm: float | None = 1

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        roles: ColumnRoles,
        *,
        drop_last: bool = True,
        norm: float | None = 1,
        no_mean: float | None = None,
    ) -> "Featurizer":
        """Fit the imputer and category index, scanning each column of ``df`` once.

        ``no_mean`` is the fill value for all-missing numeric columns, which otherwise raise an error.
        """
        counts = stage(value_counts(df, roles.categorical), "counts")
        # Mode imputation only adds to the most frequent category, so it does not change the indices.
        means, modes, index = run_concurrently(
            df.sparkSession,
            lambda: mean_fills(df, [roles.label, *roles.numeric], no_mean),
            lambda: category_fills(counts, roles.categorical),
            lambda: CategoryIndex.from_counts(counts, roles.categorical),
        )
        return cls(
            Imputer(means | modes), Encoder(roles.numeric, index, drop_last), norm
        )

    def transform(self, df: DataFrame, unfilled: Sequence[str] = ()) -> Vectors:
        """Impute all columns except ``unfilled`` and add vectors. Supports streaming DataFrames."""
        return self.vectorize(self.index(df, unfilled))

    def index(self, df: DataFrame, unfilled: Sequence[str] = ()) -> DataFrame:
        """Impute missing values and look up category indices (the first step of ``transform``)."""
        return self.encoder.index.transform(self.imputer.transform(df, skip=unfilled))

    @property
    def vector_inputs(self) -> list[str]:
        """The input columns of ``vectorize``, which take much less storage than the vectors."""
        return [*self.encoder.numeric, *self.encoder.index.outputs]

    def vectorize(self, indexed: DataFrame) -> Vectors:
        """Assemble and normalize vectors using only a projection (the second step of ``transform``)."""
        return self.encoder.assemble(indexed, self.norm)

    def save(self, path: str) -> None:
        """Save the fitted state to a new directory."""
        index = self.encoder.index
        settings = {
            "fills": self.imputer.fills,
            "numeric": self.encoder.numeric,
            "n_categories": index.n_categories,
            "n_bytes": index.n_bytes,
            "drop_last": self.encoder.drop_last,
            "norm": self.norm,
        }
        index.table.write.parquet(f"{path}/categories")
        settings_df = create_local_dataframe(
            index.table.sparkSession, [[json.dumps(settings)]], "value string"
        )
        settings_df.write.text(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Featurizer":
        """Load a featurizer written by ``save``."""
        settings = json.loads(spark.read.text(f"{path}/settings").first().value)
        categories = spark.read.parquet(f"{path}/categories")
        index = CategoryIndex(categories, settings["n_categories"], settings["n_bytes"])
        encoder = Encoder(tuple(settings["numeric"]), index, settings["drop_last"])
        return cls(Imputer(settings["fills"]), encoder, settings["norm"])
