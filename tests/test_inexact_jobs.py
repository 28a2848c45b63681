"""Randomized and approximate jobs stay within their error bounds."""

import math

import pytest

from gatecast.flights.schema import CATEGORICAL_FEATURES
from gatecast.queries import features, preparation_sql, profiles
from tests.support import assert_matches_sql, connect_duckdb, collect_sorted_rows


@pytest.fixture(scope="module")
def filled(medium_data):
    return connect_duckdb(medium_data).sql(preparation_sql.IMPUTE_FLIGHTS).df()


def test_random_split(spark, medium_data):
    split_df = features.random_split(spark, medium_data)
    assert_matches_sql(
        split_df.drop("side"),
        connect_duckdb(medium_data),
        preparation_sql.IMPUTE_FLIGHTS,
    )
    assert collect_sorted_rows(split_df) == collect_sorted_rows(
        features.random_split(spark, medium_data)
    )
    split_pdf = split_df.toPandas().assign(everything=0)
    for column in ("everything", "unique_carrier", "origin", "day_of_week"):
        for _, group in split_pdf.groupby(column).side:
            assert abs((group == "train").sum() - 0.7 * len(group)) <= 5 * math.sqrt(
                0.21 * len(group)
            )


def test_approx_outlier_report(spark, medium_data, filled):
    rows = profiles.approx_outlier_report(spark, medium_data).collect()
    n = len(filled)
    assert len(rows) == 4
    for column, n_rows, q1, q3, low, high, n_outliers in rows:
        values, tolerance = filled[column], 0.001 * n + 1
        for quartile, rank in ((q1, n / 4), (q3, 3 * n / 4)):
            assert (
                (values < quartile).sum() + 1 - tolerance
                <= rank
                <= (values <= quartile).sum() + tolerance
            )
        assert (n_rows, low, high) == (n, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        assert n_outliers == (~values.between(low, high)).sum()


def test_approx_feature_width(spark, medium_data, filled):
    rows = profiles.approx_feature_width(spark, medium_data).collect()
    assert tuple(row.column_name for row in rows) == CATEGORICAL_FEATURES
    for column, n_categories, n_slots in rows:
        assert (
            n_categories == pytest.approx(filled[column].nunique(), rel=0.03)
            and n_slots == n_categories - 1
        )
