"""Feature encoding, feature selection and train/test split jobs for flight data."""

from pyspark.sql import DataFrame, SparkSession

from gatecast.flights.experiment import (
    SPLITTER,
    Experiment,
    split_by_flight,
    stage_prepared,
)
from gatecast.flights.preparation import (
    FLIGHT_CLEANER,
    derive_categories,
    fill,
    prepare,
    prepare_with_ids,
)
from gatecast.flights.schema import (
    CATEGORICAL_FEATURES,
    LABEL,
    MODEL_COLUMNS,
    COLUMN_ROLES,
)
from gatecast.operators import encoding
from gatecast.operators.features import Featurizer
from gatecast.operators.selection import Selection, f_scores
from gatecast.operators.splitting import RECORD_ID
from gatecast.operators.vectors import VECTOR_COLUMNS, Vectors
from gatecast.plans.staging import stage
from gatecast.queries.preparation import impute_flights, prepare_flights
from gatecast.sources.tables import read_table


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each imputed categorical column by descending frequency."""
    imputed = fill(prepare_flights(spark, data_dir), CATEGORICAL_FEATURES)
    return encoding.CategoryIndex.fit(imputed, CATEGORICAL_FEATURES).table


def index_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the indices of the eight categorical features to each imputed flight."""
    flights = _stage_model_input(spark, data_dir)
    return Featurizer.fit(flights, COLUMN_ROLES).index(flights)


def feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each feature vector slot to its numeric column or category."""
    return Featurizer.fit(
        _stage_model_input(spark, data_dir), COLUMN_ROLES
    ).encoder.slots()


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each flight's sparse vector from three numeric and eight one-hot encoded features."""
    _, vectors = _encode_flights(spark, data_dir, norm=None)
    return _with_width(vectors)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each flight's feature vector and scale it to unit L1 norm."""
    _, vectors = _encode_flights(spark, data_dir)
    return _with_width(vectors)


def encode_later_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode ``later_flights`` with a featurizer fitted on ``flights``. Unseen categories encode as all zeros."""
    featurizer = Featurizer.fit(_stage_model_input(spark, data_dir), COLUMN_ROLES)
    later_flights = prepare(read_table(spark, data_dir, "later_flights"))
    return _with_width(featurizer.transform(later_flights, unfilled=[LABEL]))


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List categories in ``later_flights`` that are absent from ``flights``, indicating a need to refit."""
    # Deduplication and imputation are skipped because neither changes the set of categories.
    known_flights = derive_categories(
        FLIGHT_CLEANER.admit(read_table(spark, data_dir, "flights"))
    )
    later_flights = prepare(read_table(spark, data_dir, "later_flights"))
    return encoding.find_unseen_categories(
        later_flights, known_flights, CATEGORICAL_FEATURES
    )


def feature_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feature against arrival delay with a univariate F-test."""
    featurizer, vectors = _encode_flights(spark, data_dir)
    return featurizer.encoder.slots().join(f_scores(vectors, LABEL), "slot", "left")


def select_fpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features at a false positive rate of 0.05."""
    return _selected_slots(spark, data_dir, "fpr")


def select_fdr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features at a false discovery rate of 0.05."""
    return _selected_slots(spark, data_dir, "fdr")


def select_fwe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features at a family-wise error rate of 0.05."""
    return _selected_slots(spark, data_dir, "fwe")


def feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of features before selection and after each selector."""
    _, vectors = _encode_flights(spark, data_dir)
    return Selection.fit(vectors, LABEL).feature_counts(vectors.width)


def selected_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model inputs by slicing each flight's vector to the features chosen by each selector."""
    prepared = stage_prepared(read_table(spark, data_dir, "flights"))
    experiment = Experiment.on_all_rows(prepared, keep=MODEL_COLUMNS)
    selected = experiment.selection.transform(experiment.vectors)
    return selected.select(
        "selector", *MODEL_COLUMNS, "width", "kept_nos", "slot_values"
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign about 30% of the imputed flights to the test set."""
    prepared = prepare_with_ids(read_table(spark, data_dir, "flights"))
    return SPLITTER.at_random(fill(prepared, [*MODEL_COLUMNS, RECORD_ID])).select(
        *MODEL_COLUMNS, "side"
    )


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each imputed flight a deterministic train/test split and fold based on its flight key."""
    return split_by_flight(impute_flights(spark, data_dir))


def _stage_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(prepare_flights(spark, data_dir).select(*MODEL_COLUMNS), "prepared")


def _encode_flights(
    spark: SparkSession, data_dir: str, norm: float | None = 1
) -> tuple[Featurizer, Vectors]:
    flights = _stage_model_input(spark, data_dir)
    featurizer = Featurizer.fit(flights, COLUMN_ROLES, norm=norm)
    return featurizer, featurizer.transform(flights)


def _with_width(vectors: Vectors) -> DataFrame:
    return vectors.rows.selectExpr(
        *MODEL_COLUMNS, f"{vectors.width} AS width", *VECTOR_COLUMNS
    )


def _selected_slots(spark: SparkSession, data_dir: str, selector: str) -> DataFrame:
    featurizer, vectors = _encode_flights(spark, data_dir)
    selected = Selection.fit(vectors, LABEL, [selector]).kept.drop("selector")
    return featurizer.encoder.slots().join(selected, "slot")
