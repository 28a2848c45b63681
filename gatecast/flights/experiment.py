"""Experiment setup for flight data: imputation, encoding, train/test split and feature selection."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame

from gatecast.flights.preparation import prepare_with_ids
from gatecast.flights.schema import FLIGHT_KEY, LABEL, COLUMN_ROLES
from gatecast.models.training import TrainingSet
from gatecast.models.tuning import Tuner
from gatecast.operators.features import Featurizer
from gatecast.operators.selection import SELECTORS, Selection
from gatecast.operators.splitting import IS_TEST, IS_TRAIN, RECORD_ID, Splitter
from gatecast.operators.vectors import VECTOR_COLUMNS, Vectors
from gatecast.plans.concurrency import run_concurrently
from gatecast.plans.staging import stage

SPLITTER = Splitter(train_share=0.7, n_folds=3, seed=10)


def split_by_flight(rows: DataFrame) -> DataFrame:
    """Assign train/test splits and folds by flight key, keeping each scheduled flight's records together."""
    return SPLITTER.by_key(rows, FLIGHT_KEY)


def stage_prepared(records: DataFrame) -> DataFrame:
    """Materialize the prepared table with record IDs for reuse across all passes of an experiment."""
    return stage(prepare_with_ids(records), "prepared")


@dataclass(frozen=True)
class Experiment:
    """Staged ``vectors`` with label, split and fold, plus the fitted featurizer and feature selection.

    The factory methods take the output of ``stage_prepared``. ``keep`` lists passthrough columns
    to retain alongside the vectors.
    """

    featurizer: Featurizer
    vectors: Vectors
    selection: Selection
    use_mllib: bool = False

    @classmethod
    def on_all_rows(
        cls,
        prepared_df: DataFrame,
        selectors: Sequence[str] = SELECTORS,
        *,
        keep: Sequence[str] = (),
        split: Callable[[DataFrame], DataFrame] = split_by_flight,
        featurizer: Featurizer | None = None,
    ) -> "Experiment":
        """Fit imputation, encoding and feature selection across both splits, including unlabelled rows.

        This uses every row, but test data leaks into feature selection, so test errors are
        somewhat optimistic. Use ``without_leaks`` to avoid this.
        """
        featurizer = featurizer or Featurizer.fit(prepared_df, COLUMN_ROLES)
        vectors = _vectorize(featurizer, split(featurizer.index(prepared_df)), keep)
        return cls(featurizer, vectors, Selection.fit(vectors, LABEL, selectors))

    @classmethod
    def for_each_norm(
        cls,
        prepared_df: DataFrame,
        selectors: Sequence[str],
        norms: Sequence[float | None],
    ) -> list["Experiment"]:
        """Build one experiment per norm, as in ``on_all_rows``.

        Normalization is applied last, so rows are imputed, indexed and split only once.
        """
        base_featurizer = Featurizer.fit(prepared_df, COLUMN_ROLES)
        indexed_df = _vectorize(
            base_featurizer,
            split_by_flight(base_featurizer.index(prepared_df)),
            keep=(),
        ).rows.drop(*VECTOR_COLUMNS)

        def build_experiment(norm: float | None) -> "Experiment":
            featurizer = replace(base_featurizer, norm=norm)
            vectors = featurizer.vectorize(indexed_df)
            return cls(featurizer, vectors, Selection.fit(vectors, LABEL, selectors))

        return run_concurrently(
            prepared_df.sparkSession,
            *(partial(build_experiment, norm) for norm in norms),
        )

    @classmethod
    def without_leaks(
        cls,
        prepared_df: DataFrame,
        selectors: Sequence[str] = SELECTORS,
        *,
        keep: Sequence[str] = (),
    ) -> "Experiment":
        """Drop unlabelled rows, split, and fit every step on the training set only to prevent leakage."""
        split_df = split_by_flight(prepared_df.dropna(subset=LABEL))
        featurizer = Featurizer.fit(
            split_df.where(IS_TRAIN), COLUMN_ROLES, drop_last=False
        )
        vectors = _vectorize(featurizer, featurizer.index(split_df), keep)
        return cls(
            featurizer,
            vectors,
            Selection.fit(vectors.where(IS_TRAIN), LABEL, selectors),
        )

    def with_mllib(self) -> "Experiment":
        """Return a copy that reuses the linear models but fits trees and forests with MLlib estimators."""
        mllib_experiment = replace(self, use_mllib=True)
        # The tuner is not a dataclass field, so copies with different rows or features don't inherit its cached fits.
        object.__setattr__(mllib_experiment, "tuner", self.tuner.with_mllib())
        return mllib_experiment

    @cached_property
    def tuner(self) -> Tuner:
        """The tuner that fits and validates models on the training set."""
        return Tuner(self.training, self.use_mllib)

    @property
    def training(self) -> TrainingSet:
        """The training set."""
        return TrainingSet(
            self.vectors.where(IS_TRAIN), LABEL, self.selection, SPLITTER.n_folds
        )

    @property
    def test(self) -> Vectors:
        """The held-out test set."""
        return self.vectors.where(IS_TEST)


def _vectorize(
    featurizer: Featurizer, indexed_df: DataFrame, keep: Sequence[str]
) -> Vectors:
    columns = dict.fromkeys(
        [*keep, LABEL, *featurizer.vector_inputs, RECORD_ID, "side", "fold"]
    )
    index = featurizer.encoder.index
    return featurizer.vectorize(
        index.stage(index.cluster(indexed_df.select(*columns), tie_breaker=RECORD_ID))
    )
