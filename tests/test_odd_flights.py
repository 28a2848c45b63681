"""Test jobs end to end on small flight tables with edge cases. All records are synthetic."""

import itertools

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from gatecast.flights.experiment import Experiment, stage_prepared
from gatecast.flights.forecaster import SERVICE_MODEL
from gatecast.flights.retraining import backtest_by_quarter, refresh
from gatecast.flights.schema import RECORD_SCHEMA, UNKNOWN_AT_TAKEOFF
from gatecast.plans import limits
from gatecast.queries import (
    features,
    features_sql,
    preparation,
    profiles,
    profiles_sql,
    studies,
)
from gatecast.queries.preparation_sql import FLIGHT_DATE, IMPUTE_FLIGHTS
from gatecast.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    get_weights,
)

VALID_FLIGHT = {
    "cancelled": 0,
    "crs_elapsed_time": 60,
    "dep_delay": 5,
    "taxi_out": 10,
    "distance": 300,
}


def write_flights(data_dir, records) -> str:
    table = pa.Table.from_pylist(
        [VALID_FLIGHT | record for record in records], to_arrow_schema(RECORD_SCHEMA)
    )
    pq.write_table(table, data_dir / "flights.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    """Flights with null tail numbers and dates, a hot key, near-identical codes, extreme values and duplicates."""
    codes = itertools.cycle(
        ["HUB", "HUB", "HUB", "hub", "HUB ", "", "NA", None, "é", "é", "it's", "a\\b"]
    )
    records = [
        {
            "origin": code,
            "flight_num": str(i % 41),
            "dep_delay": i % 29 - 9,
            "arr_delay": i % 29 + i % 7 or None,
        }
        for i, code in zip(range(240), codes, strict=False)
    ]
    extremes = [
        {"distance": 2**31 - 1, "taxi_out": -(2**31)},
        {"dep_delay": 0, "taxi_out": 0, "distance": None},
    ]
    duplicates = records[:1] * 120
    null_records = [dict.fromkeys(VALID_FLIGHT)]
    return write_flights(
        tmp_path_factory.mktemp("awkward"),
        records + extremes + duplicates + null_records,
    )


@pytest.fixture(scope="module")
def uninformative(tmp_path_factory):
    """Flights that each appear once early and once late, so no feature correlates with the delay."""
    records = [
        {"flight_num": str(i), "arr_delay": delay}
        for i in range(40)
        for delay in (-2, 8)
    ]
    return write_flights(tmp_path_factory.mktemp("uninformative"), records)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (profiles.exploration_report, profiles_sql.EXPLORATION_REPORT),
        (profiles.missing_counts, profiles_sql.MISSING_COUNTS),
        (profiles.outliers_by_origin, profiles_sql.OUTLIERS_BY_ORIGIN),
        (features.index_flights, features_sql.INDEX_FLIGHTS),
        (features.feature_f_scores, features_sql.FEATURE_F_SCORES),
        (features.keyed_split, features_sql.KEYED_SPLIT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_match_sql_on_edge_cases(spark, awkward, job, sql):
    assert_matches_sql(job(spark, awkward), connect_duckdb(awkward), sql)


def test_large_input_plans_select_same_vectors(spark, awkward, set_limit):
    set_limit(limits.BROADCAST_BYTES, -1)
    set_limit(limits.WINDOW_ROWS, 16)
    set_limit(limits.UNSORTED_CATEGORIES, 3)
    assert_matches_sql(
        features.selected_vectors(spark, awkward),
        connect_duckdb(awkward),
        features_sql.SELECTED_VECTORS,
    )


def test_only_lookups_too_large_to_broadcast_use_shuffle_join(
    spark, tmp_path, set_limit
):
    records = [
        {
            "tail_num": str(i % 150),
            "origin": str(i % 3),
            "arr_delay": i % 150,
            "taxi_out": i,
        }
        for i in range(900)
    ]
    data_dir = write_flights(tmp_path, records)
    set_limit(limits.BROADCAST_BYTES, 2000)
    selected_df = features.selected_vectors(spark, data_dir)
    assert get_physical_plan(selected_df).count("SortMergeJoin LeftOuter") == 1
    assert_matches_sql(
        selected_df, connect_duckdb(data_dir), features_sql.SELECTED_VECTORS
    )


def test_exploration_report_writes_imputed_flights_and_prints_outliers(
    spark, awkward, tmp_path, capsys
):
    profiles.exploration_report(spark, awkward, folder=str(tmp_path))
    for output_df in (
        spark.table("filled_flights"),
        spark.read.parquet(f"{tmp_path}/filled_flights"),
    ):
        assert_matches_sql(output_df, connect_duckdb(awkward), IMPUTE_FLIGHTS)
    printed_rows = [line.split() for line in capsys.readouterr().err.splitlines()]
    assert ["distance", "1", str(2**31 - 1), "1"] in printed_rows and [
        "taxi_out",
        "1",
        str(-(2**31)),
        "1",
    ] in printed_rows


def test_backtest_skips_invalid_months_and_imputes_all_null_column_with_zero(
    spark, tmp_path
):
    monthly_delays = [("2007", "03", 4), ("2007", "3", 8), ("2008", "12", 9)]
    monthly_delays += [("2008", "13", 1), ("08", "1", 1), ("2009", "1", None)]
    records = [
        {"flight_year": y, "flight_month": m, "arr_delay": delay, "taxi_out": None}
        for y, m, delay in monthly_delays
    ]
    actual_df = backtest_by_quarter(
        read_table(spark, write_flights(tmp_path, records), "flights")
    )
    assert_same_rows(actual_df.collect(), [(2008, 4, 0, 2, 1, -3.0, 3.0, None)])


def test_refresh_keeps_current_model_without_new_flights(
    spark, uninformative, tmp_path
):
    flights_df = read_table(spark, uninformative, "flights")
    actual_df = refresh(flights_df, flights_df, str(tmp_path)).select(
        "model", "n_test", "rmse", "in_service"
    )
    assert_same_rows(
        actual_df.collect(), [("current", 0, None, True), ("candidate", 0, None, False)]
    )


def test_models_are_skipped_with_reason_when_no_features_are_selected(
    spark, uninformative, capsys
):
    rows = studies.compare_models(spark, uninformative).collect()
    assert [
        (row.n_features, row.n_train + row.n_test, row.rmse, row.r2) for row in rows
    ] == [(0, 80, None, None)] * 10
    assert capsys.readouterr().err.count("the selector keeps no slot") == 10


def test_leak_free_model_ignores_test_labels_and_post_takeoff_columns(
    spark, awkward, tmp_path
):
    split_sql = features_sql.split_by_flight_sql(
        f"SELECT *, {FLIGHT_DATE} AS flight_date FROM flights"
    )
    leakage_exprs = ", ".join(
        f"cast_to_type(arr_delay, {column}) AS {column}"
        for column in UNKNOWN_AT_TAKEOFF
    )
    perturbed_sql = f"SELECT * REPLACE ({leakage_exprs}, IF(side = 'test', -9, 1) * arr_delay AS arr_delay) FROM ({split_sql})"
    connect_duckdb(awkward).sql(perturbed_sql).select(
        *RECORD_SCHEMA.names
    ).write_parquet(str(tmp_path / "flights.parquet"))

    def fit_weights(data_dir: str) -> list[float]:
        experiment = Experiment.without_leaks(
            stage_prepared(read_table(spark, data_dir, "flights"))
        )
        return get_weights(
            experiment.tuner.fit({"ridge": SERVICE_MODEL})["ridge"]
        ).tolist()

    baseline_weights = fit_weights(awkward)
    assert baseline_weights and fit_weights(str(tmp_path)) == pytest.approx(
        baseline_weights
    )


def test_cleaning_pushes_down_filters_prunes_columns_and_shuffles_once(spark, awkward):
    plan = get_physical_plan(preparation.prepare_flights(spark, awkward))
    assert "EqualTo(cancelled,0)" in plan and "GreaterThan(crs_elapsed_time,0)" in plan
    assert "taxi_in" not in plan and plan.count("hashpartitioning") == 1


def test_encoding_avoids_shuffles_and_python_udfs(spark, awkward):
    plan = get_physical_plan(features.encode_features(spark, awkward))
    assert not any(
        operator in plan
        for operator in ("hashpartitioning", "Python", "Arrow", "NestedLoop")
    )
