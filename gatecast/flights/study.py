"""Tune ten model variants (regressor and feature selector pairs) and compare them on held-out flights."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from gatecast.flights.experiment import SPLITTER, Experiment, stage_prepared
from gatecast.flights.exploration import Exploration
from gatecast.flights.preparation import read_records
from gatecast.flights.schema import LABEL, MODEL_COLUMNS, PREPARED_COLUMNS, COLUMN_ROLES
from gatecast.models.evaluation import Model, predict, regression_metrics
from gatecast.models.training import ModelCandidate, LinearParams, TreeParams
from gatecast.models.tuning import Trial
from gatecast.operators.features import Featurizer
from gatecast.operators.selection import SELECTORS
from gatecast.operators.splitting import IS_TRAIN
from gatecast.operators.vectors import VECTOR_COLUMNS, Vectors
from gatecast.plans.concurrency import run_concurrently
from gatecast.plans.staging import temporary_tables
from gatecast.reporting import Report, to_console
from gatecast.sources.tables import create_local_dataframe

# Hyperparameter grid for each algorithm. Stronger regularization is listed first, so it wins ties.
PARAM_GRIDS = {
    "linear": [
        LinearParams(reg_param, l1_ratio)
        for reg_param in (0.1, 0.01)
        for l1_ratio in (1.0, 0.8, 0.5)
    ],
    "glm": [LinearParams(reg_param) for reg_param in (0.1, 0.01)],
    "tree": [TreeParams()],
    "forest": [TreeParams(num_trees=20)],
}

STRICTEST_SELECTOR = "fwe"

REGULARIZATION_PARAMS = ("reg_param", "elastic_net_param")

PARAMETER_TYPES = {
    "reg_param": "double",
    "elastic_net_param": "double",
    "max_iter": "int",
    "max_depth": "int",
    "max_bins": "int",
    "num_trees": "int",
}


class ModelVariant(NamedTuple):
    """An algorithm paired with a feature selector."""

    algorithm: str
    selector: str

    @property
    def name(self) -> str:
        """The name of this variant's prediction column."""
        return f"{self.algorithm}_{self.selector}"

    @property
    def grid(self) -> list[ModelCandidate]:
        """The candidates in this variant's hyperparameter grid."""
        return [
            ModelCandidate(self.selector, params)
            for params in PARAM_GRIDS[self.algorithm]
        ]


# The GLM does not produce sparse weights, so it is only paired with the strictest selector.
MODEL_VARIANTS = tuple(
    ModelVariant(algorithm, selector)
    for algorithm in PARAM_GRIDS
    for selector in ([STRICTEST_SELECTOR] if algorithm == "glm" else SELECTORS)
)


def chosen_parameters(
    spark: SparkSession,
    variants: Sequence[ModelVariant],
    best_trials: Mapping[ModelVariant, Trial],
) -> DataFrame:
    """Return each variant's best hyperparameters and ``cv_rmse``, or the reason it was ``skipped``."""

    def build_row(variant: ModelVariant) -> tuple:
        best_trial = best_trials.get(variant)
        params = asdict(
            (best_trial.candidate if best_trial else variant.grid[0]).settings
        )
        if not best_trial:
            params.pop("reg_param", None)
        if not best_trial or variant.algorithm == "glm":
            params.pop("elastic_net_param", None)
        outcome = (
            (best_trial.mean_rmse, None)
            if best_trial
            else (None, "the selector keeps no slot")
        )
        return *variant, *map(params.get, PARAMETER_TYPES), *outcome

    param_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in PARAMETER_TYPES.items()
    )
    schema = f"algorithm string, selector string, {param_ddl}, cv_rmse double, skipped string"
    return create_local_dataframe(spark, map(build_row, variants), schema)


def build_feasible_grids(
    experiment: Experiment, variants: Sequence[ModelVariant] = MODEL_VARIANTS
) -> dict[ModelVariant, list[ModelCandidate]]:
    """Return each variant's hyperparameter grid, skipping variants with no selected features."""
    return {
        variant: variant.grid
        for variant in variants
        if experiment.selection.sizes[variant.selector]
    }


@dataclass(frozen=True)
class Study:
    """The best trial for each feasible variant, and the fitted models keyed by variant name."""

    experiment: Experiment
    combinations: Sequence[ModelVariant]
    winners: Mapping[ModelVariant, Trial]
    models: Mapping[str, Model]

    @classmethod
    def run(
        cls, experiment: Experiment, variants: Sequence[ModelVariant] = MODEL_VARIANTS
    ) -> "Study":
        """Select hyperparameters by lowest mean cross-validation error, then refit on the full training set."""
        tuning_results = experiment.tuner.tune(
            build_feasible_grids(experiment, variants)
        )
        best_trials = {variant: trial for variant, (trial, _) in tuning_results.items()}
        models = {variant.name: model for variant, (_, model) in tuning_results.items()}
        return cls(experiment, variants, best_trials, models)

    def parameters(self) -> DataFrame:
        """Return the main hyperparameters and cross-validation error of each variant's best trial."""
        return chosen_parameters(self._spark, self.combinations, self.winners)

    def parameter_map(self) -> DataFrame:
        """Return all parameters of each best trial as ``algorithm, selector, parameter, number_value, text_value``.

        Skipped variants have no best trial, so their regularization parameters are null.
        """
        rows = []
        for variant in self.combinations:
            best_trial = self.winners.get(variant)
            for name, value in (
                (best_trial.candidate if best_trial else variant.grid[0])
                .settings.parameter_map()
                .items()
            ):
                reported_value = (
                    value if best_trial or name not in REGULARIZATION_PARAMS else None
                )
                rows.append(
                    (
                        *variant,
                        name,
                        *(
                            (None, reported_value)
                            if isinstance(value, str)
                            else (reported_value, None)
                        ),
                    )
                )
        schema = "algorithm string, selector string, parameter string, number_value double, text_value string"
        return create_local_dataframe(self._spark, rows, schema)

    def accuracy(self, vectors: Vectors) -> DataFrame:
        """Evaluate on labelled vectors and return ``algorithm, selector, row_no, n_features, n_rows, rmse, r2``.

        All models are scored in one pass. Skipped variants have null error metrics.
        """
        # Also score the label against itself, so the row count is available even when there are no models.
        metrics_df = regression_metrics(
            predict(vectors, self.models), LABEL, [LABEL, *self.models]
        )
        metrics_by_model = {row.model: row for row in metrics_df.collect()}

        def build_row(row_no: int, variant: ModelVariant) -> tuple:
            metrics = metrics_by_model.get(variant.name)
            scores = (metrics.rmse, metrics.r2) if metrics else (None, None)
            n_features = self.experiment.selection.sizes[variant.selector]
            return *variant, row_no, n_features, metrics_by_model[LABEL].n_rows, *scores

        return create_local_dataframe(
            self._spark,
            (
                build_row(*numbered_variant)
                for numbered_variant in enumerate(self.combinations, start=1)
            ),
            "algorithm string, selector string, row_no int, n_features int,"
            " n_rows bigint, rmse double, r2 double",
        )

    def sample_predictions(self, n_rows: int = 10) -> DataFrame:
        """Return the label and each model's prediction for up to ``n_rows`` test flights."""
        test_set = self.experiment.test
        return predict(
            test_set.with_rows(test_set.rows.limit(n_rows)), self.models
        ).select(LABEL, *self.models)

    @property
    def _spark(self) -> SparkSession:
        return self.experiment.vectors.rows.sparkSession


def compare(experiment: Experiment, report: Report = to_console) -> DataFrame:
    """Tune, refit and evaluate all ten variants, reporting feature counts, hyperparameters and predictions.

    Returns ``algorithm, selector, row_no, n_features, n_train, n_test, rmse, r2``.
    """
    report(
        "Features before and after selection",
        experiment.selection.feature_counts(experiment.vectors.width),
    )
    study = Study.run(experiment)
    report("Chosen parameters", study.parameters())
    report("All settings of the chosen models", study.parameter_map())
    vectors_df = experiment.vectors.rows
    metrics_df, n_train, _ = run_concurrently(
        vectors_df.sparkSession,
        lambda: study.accuracy(experiment.test),
        vectors_df.where(IS_TRAIN).count,
        lambda: report(
            "Test predictions beside their labels", study.sample_predictions()
        ),
    )
    return metrics_df.selectExpr(
        "* EXCEPT (n_rows, rmse, r2)",
        f"{n_train}L AS n_train",
        "n_rows AS n_test",
        "rmse",
        "r2",
    )


def preview_stages(
    records: DataFrame, prepared_df: DataFrame, featurizer: Featurizer, n_rows: int = 10
) -> DataFrame:
    """Return sample rows and row counts for the raw, prepared, imputed and encoded stages to reveal parsing errors.

    The result has ``stage, row_no, n_rows`` and the columns of all four stages, null where a stage lacks one.
    """
    n_records, n_prepared, raw_sample_df, prepared_sample_df = run_concurrently(
        records.sparkSession,
        records.count,
        prepared_df.count,
        lambda: create_local_dataframe(
            records.sparkSession, records.take(n_rows), records.schema
        ),
        lambda: create_local_dataframe(
            records.sparkSession, prepared_df.take(n_rows), prepared_df.schema
        ),
    )
    model_input_df = prepared_sample_df.select(*MODEL_COLUMNS)
    width_expr = f"{featurizer.encoder.width} AS width"
    stages = {
        "raw": (n_records, raw_sample_df),
        "prepared": (n_prepared, prepared_sample_df.select(*PREPARED_COLUMNS)),
        "imputed": (n_prepared, featurizer.imputer.transform(model_input_df)),
        "encoded": (
            n_prepared,
            featurizer.transform(model_input_df).rows.selectExpr(
                *MODEL_COLUMNS, width_expr, *VECTOR_COLUMNS
            ),
        ),
    }
    stage_dfs = (
        df.selectExpr(f"'{name}' AS stage", f"{count}L AS n_rows", "*")
        for name, (count, df) in stages.items()
    )
    preview_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), stage_dfs
    )
    row_no = row_number().over(Window.partitionBy("stage").orderBy(*MODEL_COLUMNS))
    return preview_df.select("stage", row_no.alias("row_no"), *preview_df.columns[1:])


@temporary_tables()
def study_files(
    spark: SparkSession,
    paths: Sequence[str],
    report: Report = to_console,
    use_mllib: bool = False,
) -> DataFrame:
    """Run the full study: read plain or compressed CSV files, explore the data and compare ten models."""
    records = read_records(spark, paths)
    prepared_df = stage_prepared(records)
    featurizer = Featurizer.fit(prepared_df, COLUMN_ROLES)

    def explore_data() -> None:
        report("Rows at each stage", preview_stages(records, prepared_df, featurizer))
        for title, table in (
            Exploration.of(prepared_df, featurizer.imputer).tables().items()
        ):
            report(title, table)

    def build_experiment() -> Experiment:
        return Experiment.on_all_rows(
            prepared_df, split=SPLITTER.at_random, featurizer=featurizer
        )

    _, experiment = run_concurrently(spark, explore_data, build_experiment)
    return compare(experiment.with_mllib() if use_mllib else experiment, report)
