"""The production model, trained once and saved to score flights at take-off."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gatecast.flights.experiment import Experiment, stage_prepared
from gatecast.flights.preparation import derive_categories
from gatecast.flights.schema import LABEL, COLUMN_ROLES
from gatecast.flights.study import STRICTEST_SELECTOR
from gatecast.models.evaluation import predict, regression_metrics
from gatecast.models.linear import LinearModel
from gatecast.models.training import ModelCandidate, LinearParams
from gatecast.operators.cleaning import deduplicate
from gatecast.operators.features import Featurizer
from gatecast.operators.splitting import Splitter, with_record_id
from gatecast.operators.vectors import VECTOR_COLUMNS
from gatecast.sources.tables import create_local_dataframe

SERVICE_MODEL = ModelCandidate(STRICTEST_SELECTOR, LinearParams(reg_param=0.01))


@dataclass(frozen=True)
class Forecaster:
    """A fitted featurizer and a ridge model over the selected features, trained on ``n_train`` rows."""

    featurizer: Featurizer
    model: LinearModel
    n_train: int

    @classmethod
    def train(cls, records: DataFrame) -> "Forecaster":
        """Train from raw on-time records, splitting by flight key and fitting the weights on the training set."""
        return cls._of(
            Experiment.on_all_rows(stage_prepared(records), [SERVICE_MODEL.selector])
        )

    @classmethod
    def fit(cls, prepared_df: DataFrame) -> "Forecaster":
        """Fit on all rows of a staged prepared table. All-null numeric columns are imputed with 0."""
        featurizer = Featurizer.fit(prepared_df, COLUMN_ROLES, no_mean=0)
        train_only_split = Splitter(train_share=1).at_random
        train_df = with_record_id(prepared_df)
        selectors = [SERVICE_MODEL.selector]
        return cls._of(
            Experiment.on_all_rows(
                train_df, selectors, split=train_only_split, featurizer=featurizer
            )
        )

    @classmethod
    def _of(cls, experiment: Experiment) -> "Forecaster":
        model = experiment.tuner.fit({"ridge": SERVICE_MODEL})["ridge"]
        return cls(
            experiment.featurizer, model, experiment.training.vectors.rows.count()
        )

    def save(self, folder: str) -> None:
        """Save the forecaster to a new folder. The weights table also identifies the selected features."""
        self.featurizer.save(folder)
        self.model.table.write.parquet(f"{folder}/weights")
        create_local_dataframe(
            self.model.table.sparkSession, [[self.n_train]], "n_train long"
        ).write.parquet(f"{folder}/training")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forecaster":
        """Load a forecaster written by ``save``."""
        weights_df, metadata_df = (
            spark.read.parquet(f"{folder}/{name}") for name in ("weights", "training")
        )
        return cls(
            Featurizer.load(spark, folder),
            LinearModel.from_table(weights_df),
            metadata_df.first().n_train,
        )

    def accuracy(self, prepared_df: DataFrame) -> DataFrame:
        """Return ``n_features, n_train, n_test, mean_error, rmse, r2`` for the labelled rows of ``prepared_df``."""
        scored_df = predict(
            self.featurizer.transform(prepared_df, unfilled=[LABEL]),
            {"prediction": self.model},
        )
        count_exprs = (
            f"{self.model.n_slots} AS n_features",
            f"{self.n_train}L AS n_train",
            "n_rows AS n_test",
        )
        return regression_metrics(scored_df, LABEL, ["prediction"]).selectExpr(
            *count_exprs, "mean_error", "rmse", "r2"
        )

    def score(self, flights_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Prepare and impute the features available at take-off, then predict the arrival delay.

        Adds ``prediction`` (in minutes) and ``n_unseen``, the number of categories in the row not seen
        during training. No rows are dropped and labels are not imputed. Supports streaming input.
        """
        vectors = self.featurizer.transform(
            derive_categories(flights_df, keep), unfilled=[LABEL]
        )
        scored_df = predict(vectors, {"prediction": self.model})
        index = self.featurizer.encoder.index
        return scored_df.withColumn("n_unseen", index.count_unseen()).drop(
            *index.outputs, *VECTOR_COLUMNS
        )

    def score_messages(self, takeoffs_df: DataFrame) -> DataFrame:
        """Return one ``message_id, prediction, n_unseen`` row per take-off message, for batch or streaming input.

        Duplicate messages get the same prediction, so deduplication runs last, when rows are narrow.
        """
        scored_df = self.score(takeoffs_df, keep=["message_id"])
        return deduplicate(
            scored_df.select("message_id", "prediction", "n_unseen"), key=["message_id"]
        )
